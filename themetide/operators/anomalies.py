"""Anomaly lists, counts, busy periods and top-k rankings.

Every ranking sorts on a full key so that ties are broken the same way on
every run; ``orderBy(...).limit(k)`` plans as a per-partition top-k followed
by one small merge (``TakeOrderedAndProject``), never a global sort. Positions
are numbered after the cut, over at most ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themetide.functions.dates import week_start
from themetide.operators.rollup import level_prefixes
from themetide.schemas import LEVELS


def ranked(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order`` with a 1-based ``position``.

    The numbering window runs over the at most ``limit`` rows left after the
    top-k, so its single partition is bounded by the limit.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def anomaly_records(house_scores: DataFrame) -> DataFrame:
    """Flagged rows of all levels, tagged with level and code (one per level flagged)."""
    return (house_scores.where(F.col("is_anomaly"))
            .select("level", "date", "house", "tid", "count", "mean", "z_score"))


def anomalies_by_code(records: DataFrame) -> DataFrame:
    return records.groupBy("level", "tid").agg(F.count("*").alias("anomaly_count"))


def anomalies_by_date(records: DataFrame) -> DataFrame:
    return records.groupBy("date").agg(F.count("*").alias("anomaly_count"))


def anomaly_totals(records: DataFrame, z_threshold: float = 2.0,
                   min_observations: int = 10) -> DataFrame:
    """One row of headline figures; all counts 0 when there are no records."""
    return records.agg(
        F.count("*").alias("total_anomalies"),
        F.count_distinct("level", "tid").alias("unique_tids_with_anomalies"),
        F.count_distinct("date").alias("unique_dates_with_anomalies"),
    ).select("*", F.lit(float(z_threshold)).alias("z_threshold"),
             F.lit(int(min_observations)).alias("min_observations"))


def rolling_anomaly_counts(by_date: DataFrame, rows: int = 7) -> DataFrame:
    """Sum over each anomaly date and the up to ``rows - 1`` anomaly dates before it.

    The frame counts rows, not calendar days. The input has one row per date,
    so the single ordered window is bounded by the calendar.
    """
    w = Window.orderBy("date").rowsBetween(-(rows - 1), 0)
    return by_date.select("date", "anomaly_count",
                          F.sum("anomaly_count").over(w).cast("bigint").alias("rolling_7day"))


def anomaly_clusters(rolling: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` largest rolling sums, named by the last date of their window."""
    top = ranked(rolling, [F.desc("rolling_7day"), F.asc("date")], limit)
    return top.select("position", F.col("date").alias("center_date"),
                      F.col("rolling_7day").alias("anomaly_count_7day_window"),
                      F.col("anomaly_count").alias("anomaly_count_single_day"))


def top_anomalies(records: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` anomalies furthest from their baseline in either direction."""
    with_abs = records.withColumn("abs_z_score", F.abs("z_score"))
    top = ranked(with_abs, [F.desc("abs_z_score"), F.asc("level"), F.asc("date"),
                            F.asc("house"), F.asc("tid")], limit)
    return top.select("position", "date", "house", "level", "tid", "count", "mean",
                      "z_score", "abs_z_score")


def top_anomalous_codes(by_code: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` level-and-code pairs with the most anomalies, labelled ``level:tid``."""
    top = ranked(by_code, [F.desc("anomaly_count"), F.asc("level"), F.asc("tid")], limit)
    return top.select("position", F.concat_ws(":", "level", "tid").alias("tid"),
                      "anomaly_count")


def top_anomalous_dates(by_date: DataFrame, limit: int = 50) -> DataFrame:
    top = ranked(by_date, [F.desc("anomaly_count"), F.asc("date")], limit)
    return top.select("position", "date", "anomaly_count")


def pooled_flagged(pooled_scores: DataFrame) -> DataFrame:
    return pooled_scores.where(F.col("is_anomaly"))


def anomalies_by_week(pooled_scores: DataFrame) -> DataFrame:
    """Flagged pooled rows per Monday-to-Sunday week."""
    flagged = pooled_flagged(pooled_scores).where(F.col("date").isNotNull())
    return (flagged.groupBy(week_start("date").alias("week_start"))
            .agg(F.count("*").alias("anomaly_count"))
            .select("week_start", F.date_add("week_start", 6).alias("week_end"),
                    "anomaly_count"))


def top_weeks(by_week: DataFrame, limit: int = 10) -> DataFrame:
    top = ranked(by_week, [F.desc("anomaly_count"), F.asc("week_start")], limit)
    return top.select("position", "week_start", "week_end", "anomaly_count")


def top_spikes(pooled_scores: DataFrame, limit: int = 50) -> DataFrame:
    """Flagged pooled rows ranked by signed z (dips rank last), ties at the cut kept.

    ``rank() <= limit`` is planned with a per-partition group limit before
    the single ordered window, so only candidate rows reach it.
    """
    rank = F.rank().over(Window.orderBy(F.desc("z_score")))
    return (pooled_flagged(pooled_scores)
            .select("level", "date", "house", "tid", "count", "mean_count", "z_score",
                    rank.cast("int").alias("rank"))
            .where(F.col("rank") <= limit))


def top_pooled_codes(pooled_scores: DataFrame, limit: int = 30) -> DataFrame:
    by_code = (pooled_flagged(pooled_scores).groupBy("level", "tid")
               .agg(F.count("*").alias("anomaly_count")))
    top = ranked(by_code, [F.desc("anomaly_count"), F.asc("level"), F.asc("tid")], limit)
    return top.select("position", "level", "tid", "anomaly_count")


def level_summary(pooled_scores: DataFrame, pooled_base: DataFrame,
                  min_rows: int = 2) -> DataFrame:
    """Per level, always five rows: scored rows, anomalies, rate, series kept, |z| of anomalies."""
    spark = pooled_scores.sparkSession
    level_list = spark.createDataFrame([(lv,) for lv in LEVELS], "level string")
    flag = F.col("is_anomaly")
    absz = F.abs("z_score")
    scored = (pooled_scores.groupBy("level")
              .agg(F.count("*").alias("total_observations"),
                   F.count_if(flag).alias("total_anomalies"),
                   F.avg(F.when(flag, absz)).alias("_avg"),
                   F.max(F.when(flag, absz)).alias("_max")))
    series = (pooled_base.where(F.col("num_occurrences") >= min_rows)
              .groupBy("level").agg(F.count("*").alias("unique_tids")))
    rows = F.coalesce("total_observations", F.lit(0)).cast("bigint")
    anomalies = F.coalesce("total_anomalies", F.lit(0)).cast("bigint")
    rate = F.try_divide(F.lit(100).cast("decimal(38,0)") * anomalies.cast("decimal(38,0)"),
                        rows.cast("decimal(38,0)"))
    return (level_list.join(scored, "level", "left").join(series, "level", "left")
            .select("level", rows.alias("total_observations"),
                    anomalies.alias("total_anomalies"),
                    F.concat(F.coalesce(F.bround(rate, 2), F.lit(0))
                             .cast("decimal(38,2)").cast("string"), F.lit("%"))
                    .alias("anomaly_rate"),
                    F.coalesce("unique_tids", F.lit(0)).cast("bigint").alias("unique_tids"),
                    F.coalesce("_avg", F.lit(0.0)).alias("avg_z_score_absolute"),
                    F.coalesce("_max", F.lit(0.0)).alias("max_z_score_absolute")))


def anomaly_drivers(house_scores: DataFrame, validated: DataFrame, limit: int = 10) -> DataFrame:
    """The debates behind every unusually busy day: the ``limit`` with the highest counts, ties by file name.

    ``share`` is the debate's part of the day's count, and ``z_without`` the score that the day would have had
    without the debate: if that is low, this debate alone made the day unusual.
    """
    busy = house_scores.where(F.col("is_anomaly") & (F.col("z_score") > 0)).select(
        "level", "date", "house", "tid", F.col("count").alias("day_count"), "mean", "std_dev", "z_score")
    day = ["level", "date", "house", "tid"]
    debates = (level_prefixes(validated.where("tot > 0 or tot < 0"), ("filename", "tot")).join(busy, day)
               .groupBy(*day, "day_count", "mean", "std_dev", "z_score", "filename").agg(F.sum("tot").alias("count"))
               .where("count > 0"))
    place = F.row_number().over(Window.partitionBy(*day).orderBy(F.desc("count"), "filename"))
    top = debates.withColumn("position", place).where(F.col("position") <= limit)
    return top.select(*day, "position", "filename", "count", (F.col("count") / F.col("day_count")).alias("share"), "z_score",
                      ((F.col("day_count") - F.col("count") - F.col("mean")) / F.col("std_dev")).alias("z_without"))
