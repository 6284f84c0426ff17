"""Structured Streaming jobs over landed observation deliveries.

Deliveries arrive as Parquet files in a landing folder (one or more files per
delivery, rows carrying ``loaded_at``). Each job reads the folder with
``readStream`` and applies every micro-batch with ``foreachBatch``. Progress is
recorded in the query's checkpoint location, so a restart resumes after the
last committed micro-batch. Every table a batch writes is a partition named by
the batch id and is written in overwrite mode, so a batch replayed after a
failure replaces its own output instead of adding to it.

Tables under a job's ``root`` folder:

* ``log``            every landed row, partitioned by ``epoch`` (the batch id);
* ``changes``        signed changes to the daily full-code rollup: when an id's
  current row changes, its old row is subtracted and its new row added;
* ``level_changes``  the same changes carried to levels 1..5;
* ``scores``, ``scored_series``  rescored rows of the series each batch touched;
* ``quality``, ``seen``  per landing day row and problem counts, and the
  ids and digests of the distinct rows already counted;
* ``early_totals``, ``seen_ids``, ``watermark_state``  watermarked early totals.

The current state is ``current_observations`` over the log, which does not
depend on arrival order; the rollup is the sum of the changes per group, so
only groups touched by a batch change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from themetide.functions.codes import NULL_TOKENS, code_is_valid, code_segments
from themetide.functions.dates import sitting_date
from themetide.functions.filters import cells_for, key_filter, with_match
from themetide.operators import rollup, scoring
from themetide.operators.deliveries import current_observations
from themetide.operators.validation import validated_raw
from themetide.schemas import OBSERVATIONS

ROW_COLUMNS = tuple(f.name for f in OBSERVATIONS.fields)
CHANGE_SCHEMA = "date date, house string, tid string, total_delta bigint, rows_delta bigint"
LEVEL_CHANGE_SCHEMA = ("level string, date date, house string, tid string, "
                       "total_delta bigint, rows_delta bigint")
SERIES_SCHEMA = "level string, house string, tid string"
SCORE_SCHEMA = ("level string, date date, house string, tid string, count bigint, "
                "mean double, std_dev double, median double, percentile_95 double, "
                "z_score double, is_anomaly boolean")
QUALITY_SCHEMA = ("landing_date date, rows bigint, missing_codes bigint, "
                  "malformed_codes bigint, bad_dates bigint, late_rows bigint, "
                  "repeated_rows bigint")
SEEN_SCHEMA = "landing_date date, id bigint, digest bigint"
FIRST_SCHEMA = "id bigint, landing_date date, date date, house string, tot bigint"
EARLY_SCHEMA = "date date, house string, total_count bigint, rows bigint"
GROUP = ("date", "house", "tid")
LATE_DAYS = 14


def delivery_stream(spark: SparkSession, landing: str, files_per_trigger: int = 8
                    ) -> DataFrame:
    """The landing folder as a stream of observation rows (declared schema, no inference)."""
    return (spark.readStream.schema(OBSERVATIONS)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (df.withColumn("epoch", F.lit(epoch).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def _with_epoch(schema):
    """The schema (a StructType or a DDL string) with the batch id column added."""
    if isinstance(schema, T.StructType):
        return T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    return f"{schema}, epoch bigint"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A batch-partitioned table read with its declared schema, so a table whose batches
    all wrote no rows (no data files yet) still reads as empty."""
    return spark.read.schema(_with_epoch(schema)).parquet(path)


def _read_before(spark: SparkSession, path: str, epoch: int, schema) -> DataFrame:
    """Rows of epochs before ``epoch``; an empty frame before the first batch."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return _read(spark, path, schema).where(F.col("epoch") < epoch).drop("epoch")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


SNAPSHOT_EVERY = 16
"""Every this many batches a change table is folded into a snapshot, so a batch
reads one snapshot plus at most this many recent partitions, not the whole history."""


def _last_snapshot(spark: SparkSession, root: str, name: str, epoch: int) -> int:
    """The batch of the latest snapshot of table ``name`` written before batch ``epoch``; -1 if none.

    It is read from the snapshots themselves, so the interval may change between runs.
    """
    path = os.path.join(root, f"{name}_snapshot")
    if not _exists(spark, path):
        return -1
    written = spark.read.schema("epoch bigint").parquet(path).where(F.col("epoch") < epoch)
    latest = written.agg(F.max("epoch")).first()[0]
    return -1 if latest is None else latest


def _history_before(spark: SparkSession, root: str, name: str, epoch: int, schema) -> DataFrame:
    """Rows of table ``name`` from batches before ``epoch``: the latest snapshot plus the
    partitions written since. Readers fold them (sum per key, latest row per id), and a
    snapshot is itself such a fold, so the result is the same as folding every partition."""
    recent_path = os.path.join(root, name)
    if not _exists(spark, recent_path):
        return spark.createDataFrame([], schema)
    snap = _last_snapshot(spark, root, name, epoch)
    recent = (_read(spark, recent_path, schema)
              .where((F.col("epoch") > snap) & (F.col("epoch") < epoch)).drop("epoch"))
    if snap < 0:
        return recent
    base = (_read(spark, os.path.join(root, f"{name}_snapshot"), schema)
            .where(F.col("epoch") == snap).drop("epoch"))
    return base.unionByName(recent)


def _maybe_snapshot(spark: SparkSession, root: str, name: str, epoch: int, schema, fold,
                    every: int = SNAPSHOT_EVERY) -> None:
    """After batch ``epoch``, write the folded history when a snapshot is due.

    A batch that runs again folds from the snapshot before its own, never from the one it replaces.
    """
    if (epoch + 1) % every:
        return
    earlier = _history_before(spark, root, name, epoch, schema)
    own = (_read(spark, os.path.join(root, name), schema)
           .where(F.col("epoch") == epoch).drop("epoch"))
    write_epoch(fold(earlier.unionByName(own)), os.path.join(root, f"{name}_snapshot"), epoch)


def _history(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of change table ``name``: latest snapshot plus later partitions."""
    schema = LEVEL_CHANGE_SCHEMA if name == "level_changes" else CHANGE_SCHEMA
    latest = _read(spark, os.path.join(root, name), schema).agg(F.max("epoch")).first()[0]
    return _history_before(spark, root, name, (latest or 0) + 1, schema)


def _sum_changes(changes: DataFrame, keys) -> DataFrame:
    return (changes.groupBy(*keys)
            .agg(F.sum("total_delta").alias("total_delta"),
                 F.sum("rows_delta").alias("rows_delta"))
            .where((F.col("total_delta") != 0) | (F.col("rows_delta") != 0)))


def _rollup_rows(current: DataFrame, sign: int) -> DataFrame:
    facts = validated_raw(current)
    return facts.select(*GROUP, (F.coalesce("tot", F.lit(0)) * sign).alias("total_delta"),
                        F.lit(sign).cast("bigint").alias("rows_delta"))


def apply_rollup_batch(batch: DataFrame, epoch: int, root: str,
                       every: int = SNAPSHOT_EVERY) -> None:
    """Fold one micro-batch of deliveries into the log and the rollup changes.

    Most ids land once: their rows are added to the rollup where they lie. Only rows of ids that
    land again, in this batch or after an earlier one, are merged with the earlier rows of these ids.
    """
    spark = batch.sparkSession
    write_epoch(batch.select(*ROW_COLUMNS), os.path.join(root, "log"), epoch)
    batch = _read(spark, os.path.join(root, "log"), OBSERVATIONS).where(F.col("epoch") == epoch).drop("epoch")
    earlier = _history_before(spark, root, "log", epoch, OBSERVATIONS)
    ids = batch.select("id")
    twice = ids.repartition("id").groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    again = earlier.select("id").join(ids, "id", "left_semi").unionByName(twice).distinct().persist()
    cells = cells_for(again.count())
    known = key_filter(again, "id", cells)
    # The filter keeps rows from travelling to a join with many ids; what it lets pass is compared exactly.
    earlier = (with_match(earlier, "id", known, cells, "again").where("again").drop("again")
               .join(again, "id", "left_semi").persist())
    landed = with_match(batch, "id", known, cells, "again")
    before = current_observations(earlier)
    after = current_observations(earlier.unionByName(landed.where("again").drop("again")))
    changes = _sum_changes(_rollup_rows(before, -1).unionByName(_rollup_rows(after, 1))
                           .unionByName(_rollup_rows(landed.where("not again"), 1)), GROUP)
    write_epoch(changes, os.path.join(root, "changes"), epoch)
    earlier.unpersist()
    again.unpersist()
    _maybe_snapshot(spark, root, "log", epoch, OBSERVATIONS, current_observations, every)
    _maybe_snapshot(spark, root, "changes", epoch, CHANGE_SCHEMA,
                    lambda df: _sum_changes(df, GROUP), every)


def rollup_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily full-code rollup as of the last committed batch."""
    return (_history(spark, root, "changes").groupBy(*GROUP)
            .agg(F.sum("total_delta").cast("bigint").alias("total_count"),
                 F.sum("rows_delta").alias("_rows"))
            .where(F.col("_rows") > 0)
            .select(*GROUP, *code_segments("tid"), "total_count"))


def start_incremental_rollup(stream: DataFrame, root: str, checkpoint: str,
                             available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY
                             ) -> StreamingQuery:
    """Keep the daily full-code rollup under ``root`` current as deliveries land."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, epoch: apply_rollup_batch(df, epoch, root, snapshot_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


SERIES = ("level", "house", "tid")


def _level_changes(changes: DataFrame) -> DataFrame:
    """Full-code rollup changes carried to every level a code reaches."""
    framed = changes.select("date", "house", *code_segments("tid"), "total_delta", "rows_delta")
    return (rollup.level_prefixes(framed, ("total_delta", "rows_delta"))
            .groupBy("level", "date", "house", "tid")
            .agg(F.sum("total_delta").alias("total_delta"),
                 F.sum("rows_delta").alias("rows_delta")))


def level_table(spark: SparkSession, root: str, upto: int) -> DataFrame:
    """Levels 1..5 of the streamed daily rollup as of batch ``upto``."""
    return _level_rows(_history_before(spark, root, "level_changes", upto + 1, LEVEL_CHANGE_SCHEMA))


def _level_rows(changes: DataFrame) -> DataFrame:
    """The daily rows that level changes add up to."""
    return (changes.groupBy("level", "date", "house", "tid")
            .agg(F.sum("total_delta").cast("bigint").alias("total_count"),
                 F.sum("rows_delta").alias("_rows"))
            .where(F.col("_rows") > 0).drop("_rows"))


def apply_rescore_batch(batch: DataFrame, epoch: int, root: str, min_rows: int = 10,
                        threshold: float = 2.0, every: int = SNAPSHOT_EVERY) -> None:
    """Fold the batch into the rollup and rescore only the series it touches.

    A series is touched when one of its daily rows changed, or when a date
    it has a row on became active or inactive at its level (that changes
    which rows its baseline uses). Touched series are rescored from the
    current level rollup and stored under this batch id, together with the
    list of touched series; a series' current scores are those of the latest
    batch that touched it, so a series that fell below the minimum simply has
    none. The per-house report is rebuilt from the current scores.
    """
    from themetide.operators import anomalies, reports
    spark = batch.sparkSession
    apply_rollup_batch(batch, epoch, root, every)
    changes = (_read(spark, os.path.join(root, "changes"), CHANGE_SCHEMA)
               .where(F.col("epoch") == epoch).drop("epoch"))
    write_epoch(_level_changes(changes), os.path.join(root, "level_changes"), epoch)
    _maybe_snapshot(spark, root, "level_changes", epoch, LEVEL_CHANGE_SCHEMA,
                    lambda df: _sum_changes(df, ("level", "date", "house", "tid")), every)
    touched = (_read(spark, os.path.join(root, "level_changes"), LEVEL_CHANGE_SCHEMA)
               .where(F.col("epoch") == epoch).drop("epoch"))
    history = _history_before(spark, root, "level_changes", epoch + 1, LEVEL_CHANGE_SCHEMA)
    day = ("level", "date")
    day_delta = touched.groupBy(*day).agg(F.sum("total_delta").alias("_delta"))
    days = (history.where(F.col("date").isNotNull()).groupBy(*day).agg(F.sum("total_delta").alias("_now"))
            .join(day_delta, list(day), "left").withColumn("_delta", F.coalesce("_delta", F.lit(0))).persist())
    active = days.where(F.col("_now") > 0).select(*day)
    flipped = days.where((F.col("_now") > 0) != (F.col("_now") - F.col("_delta") > 0)).select(*day)
    on_flipped = history.join(flipped, list(day), "left_semi")
    series = (touched.select(*SERIES).unionByName(on_flipped.select(*SERIES))
              .where(F.col("house").isNotNull()).distinct().persist())
    series.count()
    # Once the series are known, only their changes travel, dealt by series, and are summed and scored where they lie.
    levels = _level_rows(history.join(series, list(SERIES), "left_semi").repartition(*SERIES))
    scored = scoring.score(scoring.house_series_rows(levels, active), scoring.HOUSE, min_rows, threshold)
    write_epoch(scored, os.path.join(root, "scores"), epoch)
    write_epoch(series, os.path.join(root, "scored_series"), epoch)
    series.unpersist()
    days.unpersist()
    records = anomalies.anomaly_records(scores_table(spark, root)).persist()
    report = reports.house_summary(records)
    report.coalesce(1).write.mode("overwrite").json(os.path.join(root, "report"))
    records.unpersist()


def start_rescore(stream: DataFrame, root: str, checkpoint: str,
                  available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY
                  ) -> StreamingQuery:
    """Keep per-house scores and the report under ``root`` current as deliveries land."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, epoch: apply_rescore_batch(
                  df, epoch, root, every=snapshot_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def scores_table(spark: SparkSession, root: str) -> DataFrame:
    """Current per-house scores: for each series, the rows of the latest batch that touched it."""
    latest = (_read(spark, os.path.join(root, "scored_series"), SERIES_SCHEMA)
              .groupBy(*SERIES).agg(F.max("epoch").alias("epoch")))
    scores = _read(spark, os.path.join(root, "scores"), SCORE_SCHEMA)
    return (scores.join(latest, [*SERIES, "epoch"], "left_semi")
            .select("level", "date", "house", "tid", "count", "mean", "std_dev", "median",
                    "percentile_95", "z_score", "is_anomaly"))


def apply_quality_batch(batch: DataFrame, epoch: int, root: str,
                        late_days: int = LATE_DAYS) -> None:
    """Per landing day: rows, missing and malformed codes, bad dates, repeats and late rows.

    A row repeats when an identical row (all nine columns) was counted
    before, in this batch or an earlier one. Rows are compared by id and a digest of all
    columns, so only those travel and are kept. Identical rows share their
    landing time, so earlier rows are looked up only in the same landing days.
    """
    spark = batch.sparkSession
    rows = batch.select(*ROW_COLUMNS).withColumn("landing_date", F.to_date("loaded_at"))
    seen_path = os.path.join(root, "seen")
    # The digest skips nulls, so it also covers which columns are null.
    digest = F.xxhash64(*ROW_COLUMNS, *(F.col(c).isNull() for c in ROW_COLUMNS))
    landed = rows.select("landing_date", F.coalesce("id", F.lit(0)).alias("id"), digest.alias("digest"))
    seen = (_read_before(spark, seen_path, epoch, SEEN_SCHEMA)
            .join(F.broadcast(rows.select("landing_date").distinct()), "landing_date", "left_semi"))
    first = (landed.withColumn("first", F.lit(True)).unionByName(seen.withColumn("first", F.lit(False)))
             .groupBy(*landed.columns).agg(F.min("first").alias("first")).where("first").drop("first"))
    write_epoch(first, seen_path, epoch)
    distinct = (_read(spark, seen_path, SEEN_SCHEMA).where(F.col("epoch") == epoch)
                .groupBy("landing_date").agg(F.count("*").alias("distinct_rows")))
    tid = F.col("tid")
    missing = tid.isNull() | tid.isin(*NULL_TOKENS)
    dated = rows.withColumn("_date", sitting_date("year", "mon", "day"))
    metrics = (dated.groupBy("landing_date")
               .agg(F.count("*").alias("rows"),
                    F.count_if(missing).alias("missing_codes"),
                    F.count_if(~missing & ~F.coalesce(code_is_valid(tid), F.lit(False)))
                    .alias("malformed_codes"),
                    F.count_if(F.col("_date").isNull()).alias("bad_dates"),
                    F.count_if(F.col("_date") < F.date_sub("landing_date", late_days))
                    .alias("late_rows"))
               .join(distinct, "landing_date", "left")
               .withColumn("repeated_rows", F.col("rows") - F.coalesce("distinct_rows", F.lit(0)))
               .drop("distinct_rows"))
    write_epoch(metrics, os.path.join(root, "quality"), epoch)


def start_landing_quality(stream: DataFrame, root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream
              .foreachBatch(lambda df, epoch: apply_quality_batch(df, epoch, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def quality_table(spark: SparkSession, root: str) -> DataFrame:
    """Landing-day quality counts summed over all committed batches."""
    q = _read(spark, os.path.join(root, "quality"), QUALITY_SCHEMA)
    return (q.groupBy("landing_date")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in
                   ("rows", "missing_codes", "malformed_codes", "bad_dates", "repeated_rows",
                    "late_rows")]))


def apply_watermark_batch(batch: DataFrame, epoch: int, root: str,
                          delay_days: int = LATE_DAYS) -> None:
    """Early daily totals: count each id's first landing unless it lands too late.

    Deliveries are taken in landing order; a micro-batch may hold several
    landing days, and a day may span several micro-batches. The watermark of a
    landing day is the latest sitting date seen on all earlier landing days,
    minus ``delay_days``. Only an id's first landing counts (ties at its first
    landing time broken as in ``current_observations``); counted rows dated
    before the watermark are dropped. Ids whose first landing lies behind the
    watermarks of all the batch's landing days are not looked up: their rows
    would be dropped as late.
    """
    spark = batch.sparkSession
    rows = (batch.select(*ROW_COLUMNS)
            .withColumn("landing_date", F.to_date("loaded_at"))
            .withColumn("date", sitting_date("year", "mon", "day")))
    state_path = os.path.join(root, "watermark_state")
    seen_path = os.path.join(root, "seen_ids")
    days = rows.groupBy("landing_date").agg(F.max("date").alias("max_date"))
    prior = _read_before(spark, state_path, epoch, "landing_date date, max_date date")
    known = (prior.withColumn("now", F.lit(False)).unionByName(days.withColumn("now", F.lit(True)))
             .groupBy("landing_date").agg(F.max("max_date").alias("max_date"), F.max("now").alias("now")))
    earlier = Window.orderBy("landing_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = (known.withColumn("watermark", F.date_sub(F.max("max_date").over(earlier), delay_days))
             .where("now").select("landing_date", "watermark"))
    order = [F.col("loaded_at").asc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ("tot", "tid", "filename", "house", "year", "mon",
                                             "day")]
    first = (rows.withColumn("_r", F.row_number().over(Window.partitionBy("id").orderBy(*order)))
             .where(F.col("_r") == 1).drop("_r"))
    fresh = first.join(_read_before(spark, seen_path, epoch, "id long"), "id", "left_anti")
    write_epoch(fresh.select("id", "landing_date", "date", "house", "tot"), seen_path, epoch)
    fresh = _read(spark, seen_path, FIRST_SCHEMA).where(F.col("epoch") == epoch)
    counted = (fresh.where(F.col("date").isNotNull())
               .join(marks, "landing_date")
               .where(F.col("watermark").isNull() | (F.col("date") >= F.col("watermark"))))
    totals = (counted.groupBy("date", "house")
              .agg(F.sum(F.coalesce("tot", F.lit(0))).alias("total_count"),
                   F.count("*").alias("rows")))
    write_epoch(totals, os.path.join(root, "early_totals"), epoch)
    write_epoch(days, state_path, epoch)


def start_watermarked_totals(stream: DataFrame, root: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream
              .foreachBatch(lambda df, epoch: apply_watermark_batch(df, epoch, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def watermarked_totals_table(spark: SparkSession, root: str) -> DataFrame:
    t = _read(spark, os.path.join(root, "early_totals"), EARLY_SCHEMA)
    return (t.groupBy("date", "house")
            .agg(F.sum("total_count").cast("bigint").alias("total_count"),
                 F.sum("rows").cast("bigint").alias("rows")))
