"""Baselines and z-score scoring of daily counts.

Two detectors share one scorer:

* **per-house** (the default): a series is ``(level, house, tid)``, only the
  level's active dates count, rows need a date and a house, and a series
  needs 10 rows;
* **pooled**: a series is ``(level, tid)`` with every ``(date, house)`` row one
  observation, null dates and houses included, and 2 rows suffice.

The baseline spans the whole period and includes the scored row; absent days
are not filled with zero. A series holds at most one row per date (and house),
so its size is bounded by the calendar and exact medians and percentiles are
affordable. Scoring uses window aggregates over the series key: one shuffle,
no join back to a baseline table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themetide.functions.dates import weekday_name
from themetide.functions.stats import EXACT, exceeds, exceeds_unit, guarded_deviation, spread
from themetide.operators.rollup import FULL, active_days
from themetide.schemas import LEVELS


@dataclass(frozen=True)
class Detector:
    """Parameters and output names of one detector."""

    keys: tuple[str, ...]
    min_rows: int
    threshold: float
    mean: str
    std: str
    median: str
    p95: str
    count_name: str


HOUSE = Detector(keys=("level", "house", "tid"), min_rows=10, threshold=2.0,
                 mean="mean", std="std_dev", median="median", p95="percentile_95",
                 count_name="observation_count")

POOLED = Detector(keys=("level", "tid"), min_rows=2, threshold=2.0,
                  mean="mean_count", std="std_count", median="median_count", p95="p95_count",
                  count_name="num_occurrences")


def _levels_only(levels: DataFrame) -> DataFrame:
    return levels.where(F.col("level") != FULL)


def house_series_rows(levels: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Daily rows the per-house baselines use: active non-null date and non-null house.

    ``active`` gives the active dates per level where ``levels`` holds only some of the series.
    """
    lv = _levels_only(levels)
    active = active_days(lv) if active is None else active
    kept = lv.where(F.col("date").isNotNull() & F.col("house").isNotNull())
    return kept.join(active.select("level", "date"), ["level", "date"], "left_semi")


def baseline(rows: DataFrame, det: Detector) -> DataFrame:
    """One row per series: row count, mean, guarded deviation, median and p95 of ``total_count``."""
    x = F.col("total_count")
    xd = x.cast(EXACT)
    agg = (rows.groupBy(*det.keys)
           .agg(F.count(x).alias("_n"), F.sum(xd).alias("_s"), F.sum(xd * xd).alias("_q"),
                F.percentile(x, [0.5, 0.95]).alias("_p")))
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    return agg.select(*det.keys,
                      n.alias(det.count_name),
                      (s.cast("double") / n).alias(det.mean),
                      guarded_deviation(n, spread(n, s, q)).alias(det.std),
                      F.get("_p", 0).alias(det.median),
                      F.get("_p", 1).alias(det.p95))


def house_baseline(levels: DataFrame) -> DataFrame:
    """Per-house baselines of every series over active days, regardless of length."""
    return baseline(house_series_rows(levels), HOUSE)


def pooled_baseline(levels: DataFrame) -> DataFrame:
    """Pooled baselines of every code over all rows, null date and house included."""
    return baseline(_levels_only(levels), POOLED)


def score(rows: DataFrame, det: Detector, min_rows: int | None = None,
          threshold: float | None = None) -> DataFrame:
    """Score each row against its series, keeping series with at least ``min_rows`` rows.

    Columns: level, date, house, tid, count, the four baseline statistics,
    z_score and is_anomaly (decided on exact integer moments).
    """
    min_rows = det.min_rows if min_rows is None else min_rows
    threshold = det.threshold if threshold is None else threshold
    w = Window.partitionBy(*det.keys)
    x = F.col("total_count")
    xd = x.cast(EXACT)
    stats = rows.select(
        "level", "date", "house", "tid", x.alias("count"),
        F.count(x).over(w).alias("_n"), F.sum(xd).over(w).alias("_s"),
        F.sum(xd * xd).over(w).alias("_q"),
        F.percentile(x, [0.5, 0.95]).over(w).alias("_p"))
    n, s = F.col("_n"), F.col("_s")
    v = spread(n, s, F.col("_q"))
    mean = s.cast("double") / n
    sd = guarded_deviation(n, v)
    return (stats.where(n >= min_rows)
            .select("level", "date", "house", "tid", "count",
                    mean.alias(det.mean), sd.alias(det.std),
                    F.get("_p", 0).alias(det.median), F.get("_p", 1).alias(det.p95),
                    ((F.col("count") - mean) / sd).alias("z_score"),
                    exceeds(F.col("count"), n, s, v, threshold).alias("is_anomaly")))


def house_scores(levels: DataFrame, min_rows: int = 10, threshold: float = 2.0) -> DataFrame:
    """Every active daily row of a series with enough days, scored against its house baseline."""
    return score(house_series_rows(levels), HOUSE, min_rows, threshold)


def pooled_scores(levels: DataFrame, min_rows: int = 2, threshold: float = 2.0) -> DataFrame:
    """Every daily row scored against the code's baseline pooled over houses, with weekday."""
    scored = score(_levels_only(levels), POOLED, min_rows, threshold)
    return scored.withColumn("day_of_week", weekday_name("date"))


def baseline_support(house_base: DataFrame, active: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per level: series in all and kept, mean rows per kept series, active days and rows."""
    spark = house_base.sparkSession
    level_list = spark.createDataFrame([(lv,) for lv in LEVELS], "level string")
    n = F.col("observation_count")
    series = (house_base.groupBy("level")
              .agg(F.count("*").alias("series_total"),
                   F.count_if(n >= min_rows).alias("series_kept"),
                   F.avg(F.when(n >= min_rows, n)).alias("mean_rows_per_kept_series"),
                   F.sum(n).alias("active_rows")))
    days = active.groupBy("level").agg(F.count("*").alias("active_days"))
    return (level_list.join(series, "level", "left").join(days, "level", "left")
            .select("level",
                    F.coalesce("series_total", F.lit(0)).cast("bigint").alias("series_total"),
                    F.coalesce("series_kept", F.lit(0)).cast("bigint").alias("series_kept"),
                    "mean_rows_per_kept_series",
                    F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
                    F.coalesce("active_rows", F.lit(0)).cast("bigint").alias("active_rows")))


def weekday_scores(levels: DataFrame, min_rows: int = 10, threshold: float = 2.0) -> DataFrame:
    """Per-house scoring against a baseline per weekday.

    Each day is compared only with the same weekday of its series, so a code
    that is busy every Tuesday is not flagged every Tuesday. Columns are those
    of ``house_scores`` plus ``day_of_week``.
    """
    rows = (house_series_rows(levels)
            .withColumn("day_of_week", weekday_name("date")))
    det = replace(HOUSE, keys=HOUSE.keys + ("day_of_week",))
    return (score(rows, det, min_rows, threshold)
            .withColumn("day_of_week", weekday_name("date")))


def house_share_by_code(levels: DataFrame) -> DataFrame:
    """Each house's share of a code's total on a sitting day, at every level.

    Shows which chamber drives a theme on a given day. The day total sums all
    houses, a missing house included; the share is null when that total is 0.
    The window runs over one (level, date, code) group, which holds at most
    one row per house.
    """
    day = Window.partitionBy("level", "date", "tid")
    total = F.sum("total_count").over(day)
    return (_levels_only(levels)
            .select("level", "date", "house", "tid", "total_count",
                    total.cast("bigint").alias("day_total"))
            .withColumn("share", F.try_divide(F.col("total_count").cast("double"),
                                              F.col("day_total").cast("double"))))


def series_history(levels: DataFrame, min_rows: int = 10, threshold: float = 2.0) -> DataFrame:
    """Per-house scores against earlier days only, for alerting without look-ahead.

    Each daily row of a per-house series (active days, as ``house_scores``)
    is compared with the rows of the same series on earlier dates:
    ``prior_days``, ``prior_mean`` and ``prior_std`` (sample deviation, 1.0
    when 0 or undefined). ``z_score`` and ``is_anomaly`` (exact test; with a
    constant history the guarded deviation 1.0 is used, so any move of more
    than the threshold from a flat history is flagged) are
    given once ``prior_days`` reaches ``min_rows``; before that z is null and
    the row is not flagged. The running window is ordered by date within a
    series, so it holds at most one row per sitting day.
    """
    rows = house_series_rows(levels)
    earlier = (Window.partitionBy(*HOUSE.keys).orderBy("date")
               .rowsBetween(Window.unboundedPreceding, -1))
    x = F.col("total_count")
    xd = x.cast(EXACT)
    stats = rows.select(
        "level", "date", "house", "tid", x.alias("count"),
        F.count(x).over(earlier).alias("_n"),
        F.coalesce(F.sum(xd).over(earlier), F.lit(0).cast(EXACT)).alias("_s"),
        F.coalesce(F.sum(xd * xd).over(earlier), F.lit(0).cast(EXACT)).alias("_q"))
    n, s_ = F.col("_n"), F.col("_s")
    v = spread(n, s_, F.col("_q"))
    mean = F.when(n > 0, s_.cast("double") / n)
    sd = guarded_deviation(n, v)
    enough = n >= min_rows
    return stats.select(
        "level", "date", "house", "tid", "count", n.alias("prior_days"),
        mean.alias("prior_mean"), F.when(n > 0, sd).alias("prior_std"),
        F.when(enough, (F.col("count") - mean) / sd).alias("z_score"),
        (enough & F.when(v > 0, exceeds(F.col("count"), n, s_, v, threshold))
         .otherwise(exceeds_unit(F.col("count"), n, s_, threshold))).alias("is_anomaly"))
