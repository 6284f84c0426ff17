"""Anomaly detection jobs over a folder of landed tables.

The daily level rollups are written once per session and input into the
shared work folder (see ``stored``): scoring reads them several times (active
days, baselines, scores), and the stored table both avoids recomputing the raw
merge and cuts the lineage, so a lost executor only recomputes from it.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themetide.operators import anomalies as A, shifts
from themetide.operators import reports, rollup, scoring
from themetide.plans.preparation import levels_table
from themetide.plans.stored import concurrently, stored
from themetide.schemas import LEVELS
from themetide.session import fresh_folder
from themetide.sources.tables import read_level, write_table

HOUSE_COLUMNS = ("level", "date", "house", "tid", "count", "mean", "std_dev", "median",
                 "percentile_95", "z_score", "is_anomaly")
SCORE_SCHEMA = ("level string, date date, house string, tid string, count bigint, mean double, "
                "std_dev double, median double, percentile_95 double, z_score double, "
                "is_anomaly boolean")
POOLED_COLUMNS = ("level", "date", "house", "tid", "count", "mean_count", "std_count",
                  "median_count", "p95_count", "z_score", "is_anomaly", "day_of_week")


def daily_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Levels 1..5 of the daily rollup as one long table, stored once per session and input."""
    return levels_table(spark, folder)


def active_days(spark: SparkSession, folder: str) -> DataFrame:
    return rollup.active_days(daily_levels(spark, folder))


def house_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.house_baseline(daily_levels(spark, folder))


def pooled_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.pooled_baseline(daily_levels(spark, folder))


def baseline_support(spark: SparkSession, folder: str, min_rows: int = 10) -> DataFrame:
    levels = daily_levels(spark, folder)
    return scoring.baseline_support(scoring.house_baseline(levels), rollup.active_days(levels),
                                    min_rows)


def write_scores(spark: SparkSession, scored: DataFrame, output: str,
                     write_empty: bool) -> DataFrame:
    """Write ``anomalies_s1..s5`` from one scoring pass and return their union.

    Per-house skips a level with no surviving series, pooled writes an empty table
    for it. A table that an earlier run left for a skipped level is emptied, so
    that the folder always holds the scores of one run.
    """
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    present = {r["level"] for r in scored.select("level").distinct().collect()}
    wanted = [lv for lv in LEVELS if lv in present or write_empty
              or read_level(spark, output, f"anomalies_{lv}") is not None]
    paths = concurrently([
        lambda lv=lv: write_table(scored.where(F.col("level") == lv), os.path.join(output, f"anomalies_{lv}"))
        for lv in wanted])
    scored.unpersist()
    return spark.read.schema(scored.schema).parquet(*paths) if paths else spark.createDataFrame([], scored.schema)


def house_scores(spark: SparkSession, folder: str, output: str | None = None,
                 min_rows: int = 10, threshold: float = 2.0) -> DataFrame:
    """Score every level with per-house baselines, writing ``anomalies_s{k}`` tables.

    Scores are recomputed in full from the daily rollup on every run: a new
    day moves its series' baseline and so every earlier score of the series.
    """
    root = output or fresh_folder(spark, "house_scores")
    scored = scoring.house_scores(daily_levels(spark, folder), min_rows, threshold)
    return write_scores(spark, scored.select(*HOUSE_COLUMNS), root, write_empty=False)


def pooled_scores(spark: SparkSession, folder: str, output: str | None = None,
                  min_rows: int = 2, threshold: float = 2.0) -> DataFrame:
    """Score every level against pooled baselines, in a folder apart from per-house output."""
    root = output or fresh_folder(spark, "pooled_scores")
    scored = scoring.pooled_scores(daily_levels(spark, folder), min_rows, threshold)
    return write_scores(spark, scored.select(*POOLED_COLUMNS), root, write_empty=True)


def weekday_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Per-house scores against a same-weekday baseline (see ``scoring.weekday_scores``)."""
    return scoring.weekday_scores(daily_levels(spark, folder))


def house_share_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each house's share of a code's daily total, at every level."""
    return scoring.house_share_by_code(daily_levels(spark, folder))


def series_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-house scores against earlier days only (no look-ahead)."""
    return scoring.series_history(daily_levels(spark, folder))


def theme_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When attention to each theme rose or fell for good, per house and at every level."""
    return shifts.theme_shifts(daily_levels(spark, folder))


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged per-house rows of all levels, stored once: every per-house report reads them."""
    return stored(spark, folder, "anomaly_records", ("observations",),
                  lambda: A.anomaly_records(scoring.house_scores(daily_levels(spark, folder))))


def _flagged_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled scores (all rows), stored once: every pooled report reads them."""
    return stored(spark, folder, "pooled_scores", ("observations",),
                  lambda: scoring.pooled_scores(daily_levels(spark, folder)))


def anomaly_records(spark: SparkSession, folder: str) -> DataFrame:
    return A.anomaly_records(scoring.house_scores(daily_levels(spark, folder)))


def anomalies_by_code(spark: SparkSession, folder: str) -> DataFrame:
    return A.anomalies_by_code(records(spark, folder))


def anomalies_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return A.anomalies_by_date(records(spark, folder))


def anomaly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.anomaly_totals(records(spark, folder))


def rolling_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.rolling_anomaly_counts(A.anomalies_by_date(records(spark, folder)))


def anomaly_clusters(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    by_date = A.anomalies_by_date(records(spark, folder))
    return A.anomaly_clusters(A.rolling_anomaly_counts(by_date), limit)


def top_anomalies(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    return A.top_anomalies(records(spark, folder), limit)


def top_anomalous_codes(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    return A.top_anomalous_codes(A.anomalies_by_code(records(spark, folder)), limit)


def top_anomalous_dates(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    return A.top_anomalous_dates(A.anomalies_by_date(records(spark, folder)), limit)


def anomalies_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return A.anomalies_by_week(_flagged_pooled(spark, folder))


def top_weeks(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return A.top_weeks(A.anomalies_by_week(_flagged_pooled(spark, folder)), limit)


def top_spikes(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    return A.top_spikes(_flagged_pooled(spark, folder), limit)


def top_pooled_codes(spark: SparkSession, folder: str, limit: int = 30) -> DataFrame:
    return A.top_pooled_codes(_flagged_pooled(spark, folder), limit)


def level_summary(spark: SparkSession, folder: str) -> DataFrame:
    levels = daily_levels(spark, folder)
    return A.level_summary(_flagged_pooled(spark, folder), scoring.pooled_baseline(levels))


def _write_report(spark: SparkSession, report: DataFrame, output: str | None,
                  label: str) -> DataFrame:
    path = output or fresh_folder(spark, label)
    report.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(report.schema).json(path)


def house_summary(spark: SparkSession, folder: str, output: str | None = None,
                  run_time: datetime | None = None) -> DataFrame:
    """Build the per-house report, write it as one JSON document and return it."""
    report = reports.house_summary(records(spark, folder), run_time)
    return _write_report(spark, report, output, "house_summary")


def pooled_summary(spark: SparkSession, folder: str, output: str | None = None,
                   run_time: datetime | None = None) -> DataFrame:
    """Build the pooled report, write it as one JSON document and return it."""
    levels = daily_levels(spark, folder)
    report = reports.pooled_summary(_flagged_pooled(spark, folder),
                                    scoring.pooled_baseline(levels), run_time)
    return _write_report(spark, report, output, "pooled_summary")


def written_scores(spark: SparkSession, scores_folder: str) -> DataFrame | None:
    """Union of the ``anomalies_s1..s5`` tables a scoring job wrote; missing levels are skipped."""
    tables = [t for t in (read_level(spark, scores_folder, f"anomalies_{lv}") for lv in LEVELS)
              if t is not None]
    if not tables:
        return None
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def house_summary_from_scores(spark: SparkSession, scores_folder: str, output: str,
                              run_time: datetime | None = None) -> DataFrame:
    """Build the per-house report from stored per-house score tables (as a separate step)."""
    scores = written_scores(spark, scores_folder)
    if scores is None:
        scores = spark.createDataFrame([], SCORE_SCHEMA)
    report = reports.house_summary(A.anomaly_records(scores), run_time)
    return _write_report(spark, report, output, "house_summary")
