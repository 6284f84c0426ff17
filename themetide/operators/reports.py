"""The per-house and pooled anomaly reports as one-row nested DataFrames.

Each section is a small top-k or one-row aggregate; lists are gathered with
``collect_list`` of ``(position, row)`` and sorted by position, since
``collect_list`` alone does not keep order. The sections are combined with
one-row scalar subqueries, so nothing is paired up.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themetide.operators import anomalies as A

DAY = "yyyy-MM-dd"


def _run_time(run_time: datetime | None) -> Column:
    # From its text, so that no time zone of the driver or the session shifts it.
    ts = F.lit(run_time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz") if run_time else F.localtimestamp()
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def _ordered_list(df: DataFrame, order: Column, fields: list[Column]) -> Column:
    """A scalar subquery: the rows of ``df`` as an array of structs sorted by ``order``."""
    packed = df.select(F.struct(order.alias("_k"), F.struct(*fields).alias("_v")).alias("_e"))
    listed = packed.agg(F.array_sort(F.collect_list("_e")).alias("_l"))
    return listed.select(F.transform("_l", lambda e: e["_v"])).scalar()


def house_summary(records: DataFrame, run_time: datetime | None = None,
                  z_threshold: float = 2.0, min_observations: int = 10,
                  limit: int = 50, cluster_limit: int = 10) -> DataFrame:
    """Totals, top days, codes and dates, and the busiest stretches, in one row."""
    totals = A.anomaly_totals(records, z_threshold, min_observations)
    by_code = A.anomalies_by_code(records)
    by_date = A.anomalies_by_date(records)
    top_days = A.top_anomalies(records, limit)
    top_codes = A.top_anomalous_codes(by_code, limit)
    top_dates = A.top_anomalous_dates(by_date, limit)
    clusters = A.anomaly_clusters(A.rolling_anomaly_counts(by_date), cluster_limit)
    metadata = totals.select(F.struct(
        _run_time(run_time).alias("generated_at"),
        F.col("z_threshold"), F.col("min_observations"),
        F.col("total_anomalies"), F.col("unique_tids_with_anomalies"),
        F.col("unique_dates_with_anomalies")).alias("metadata"))
    return metadata.select(
        "metadata",
        _ordered_list(top_days, F.col("position"), [
            F.date_format("date", DAY).alias("date"), F.col("house"), F.col("level"),
            F.col("tid"), F.col("count"), F.col("mean"), F.col("z_score"),
            F.col("abs_z_score")]).alias("top_50_most_anomalous_days"),
        _ordered_list(top_codes, F.col("position"), [
            F.col("tid"), F.col("anomaly_count")]).alias("top_50_tids_by_anomaly_count"),
        _ordered_list(top_dates, F.col("position"), [
            F.date_format("date", DAY).alias("date"), F.col("anomaly_count")])
        .alias("top_50_dates_by_anomaly_count"),
        _ordered_list(clusters, F.col("position"), [
            F.date_format("center_date", DAY).alias("center_date"),
            F.col("anomaly_count_7day_window"), F.col("anomaly_count_single_day")])
        .alias("date_ranges_with_most_anomalies"))


def pooled_summary(scores: DataFrame, pooled_base: DataFrame,
                   run_time: datetime | None = None, min_occurrences: int = 2,
                   z_threshold: float = 2.0, spike_limit: int = 50, code_limit: int = 30,
                   week_limit: int = 10) -> DataFrame:
    """Per-level figures, top spikes, most anomalous codes and busiest weeks, in one row."""
    levels = A.level_summary(scores, pooled_base, min_occurrences)
    spikes = A.top_spikes(scores, spike_limit)
    codes = A.top_pooled_codes(scores, code_limit)
    weeks = A.top_weeks(A.anomalies_by_week(scores), week_limit)
    stats = ("total_observations", "total_anomalies", "anomaly_rate", "unique_tids",
             "avg_z_score_absolute", "max_z_score_absolute")
    by_level = (levels.agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct(F.col("level"), F.struct(*[F.col(s) for s in stats]))))).alias("_m"))
        .select("_m").scalar())
    spike_order = F.struct(-F.col("z_score"), F.col("level"), F.col("date"), F.col("house"),
                           F.col("tid"))
    base = scores.sparkSession.range(1)
    return base.select(
        _run_time(run_time).alias("generated_at"),
        F.struct(F.lit(int(min_occurrences)).alias("min_occurrences"),
                 F.lit(float(z_threshold)).alias("z_threshold")).alias("parameters"),
        by_level.alias("by_level"),
        _ordered_list(spikes, spike_order, [
            F.date_format("date", "yyyy-MM-dd 00:00:00").alias("date"), F.col("house"),
            F.col("level"), F.col("tid"), F.col("count"), F.col("mean_count"),
            F.col("z_score")]).alias("top_anomalous_days"),
        _ordered_list(codes, F.col("position"), [
            F.col("level"), F.col("tid"), F.col("anomaly_count")])
        .alias("anomaly_counts_by_tid"),
        _ordered_list(weeks, F.col("position"), [
            F.date_format("week_start", DAY).alias("week_start"),
            F.date_format("week_end", DAY).alias("week_end"), F.col("anomaly_count")])
        .alias("date_ranges_with_most_anomalies"))

