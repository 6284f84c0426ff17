"""Newly landed themes per day, for a live view of the delivery stream.

An id counts on the day it lands, unless it also landed within the ninety days before; such
landings are deliveries made again. Spark's state store holds, per id, its last landing day and, for
the last two days, the row that stands for the id. It forgets an id once ninety days have passed without it, so the
memory depends on what lands in ninety days, not on how long the stream has run. Ids share the state of
a bucket, whose landings are compared as whole columns: a step of Python for each row would cost far more than the counting.

Each micro-batch adds signed changes under its batch id: when a later row of the same day replaces an id's
row, the old one is taken back. Their sums don't depend on how the stream is cut into batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from themetide.functions.codes import clean_code, code_segments
from themetide.operators.deliveries import TIE_ORDER
from themetide.streaming.deliveries import write_epoch

#: Days within which a repeated landing is a delivery made again.
MEMORY_DAYS = 90
_NUMBERS = ("tot", "year", "day")  # text on their way to Python, where pandas has no null for integers
_ROW = ("at", *TIE_ORDER, "s1")
_LANDING = ["id", "landed"]
_HELD = [*_LANDING, "counted", *_ROW]
_STATE = ("ids array<array<long>>, held array<struct<id:long,landed:long,counted:boolean,at:long,"
          + ",".join(f"{c}:string" for c in _ROW[1:]) + ">>")
_CHANGES = "landed int, s1 string, new_rows long, total_count long"
_DAY_MS = 86_400_000


def _rank(row: tuple) -> tuple:
    """Order of an id's rows within a day: by landing time, then as in the current state, nulls lowest."""
    values = (int(v) if c in _NUMBERS and v is not None else v for c, v in zip(TIE_ORDER, row[1:]))
    return row[0], *((v is not None, v) for v in values)


def _best(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per id and landing day, the greatest; only ids with several rows that day are ranked."""
    several = rows.duplicated(_LANDING, keep=False)
    if not several.any():
        return rows
    ranked = sorted(rows[several].itertuples(index=False, name=None), key=lambda row: _rank(row[2:]))
    return pd.concat([rows[~several], pd.DataFrame(ranked, columns=rows.columns).drop_duplicates(_LANDING, keep="last")])


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the landed rows of a bucket change in the counts."""
    if state.hasTimedOut:
        state.remove()
        return
    ids, held = state.get if state.exists else ((), ())
    known = pd.DataFrame(np.array(ids, np.int64).reshape(-1, 2), columns=_LANDING)
    held = pd.DataFrame([tuple(row) for row in held], columns=_HELD).astype(
        {"id": "int64", "landed": "int64", "counted": bool, "at": "int64"})
    best = _best(pd.concat([frame[[*_LANDING, *_ROW]] for frame in (*frames, held)], ignore_index=True))

    landings = pd.concat([known, best[_LANDING]]).drop_duplicates().sort_values(_LANDING, ignore_index=True)
    again = landings["id"].eq(landings["id"].shift()) & (landings["landed"].diff() <= MEMORY_DAYS)
    best = best.merge(landings.assign(counted=~again), on=_LANDING)
    now, before = best[best["counted"]], held[held["counted"]]
    yield pd.concat([pd.DataFrame({"landed": rows["landed"], "s1": rows["s1"], "new_rows": sign,
                                   "total_count": sign * rows["tot"].fillna("0").astype("int64")})
                     for rows, sign in ((now, 1), (before, -1))])

    today = state.getCurrentWatermarkMs() // _DAY_MS  # no more rows come from earlier days
    recent = landings["landed"].max() - 1  # nor from days before this one
    last = landings["id"].ne(landings["id"].shift(-1)) | (landings["landed"].shift(-1) >= recent)
    kept = landings[last & (landings["landed"] + MEMORY_DAYS >= today)]
    held = best.loc[best["landed"] >= recent, _HELD]
    state.update((kept.to_numpy().tolist(), list(held.astype(object).itertuples(index=False, name=None))))
    state.setTimeoutTimestamp(int(recent + 1 + MEMORY_DAYS + 1) * _DAY_MS)


def _landings(stream: DataFrame, buckets: int) -> DataFrame:
    """The rows with their landing day, as days since 1970, and landing time in microseconds."""
    at = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', loaded_at)")
    columns = [F.col(c).cast("string").alias(c) for c in TIE_ORDER]
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket")
    return (stream.select(bucket, "id", F.unix_date(F.to_date("loaded_at")).alias("landed"), at.alias("at"), *columns,
                          code_segments(clean_code("tid"))[0])
            .withColumn("landed_at", F.timestamp_micros("at")).withWatermark("landed_at", "1 day"))


def start_live_counts(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                      buckets: int = 512) -> StreamingQuery:
    """Keep the counts under ``root`` current. Rows land in the order of ``loaded_at``, give or take a day.

    A task holds the ids that one of the ``buckets`` got within ninety days; their number is fixed by the first start.
    """
    changes = _landings(stream, buckets).groupBy("bucket").applyInPandasWithState(
        _changes, _CHANGES, _STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def add(batch: DataFrame, epoch: int) -> None:
        summed = batch.groupBy("landed", "s1").agg(F.sum("new_rows").alias("new_rows"), F.sum("total_count").alias("total_count"))
        write_epoch(summed, os.path.join(root, "landed_themes"), epoch)

    writer = changes.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def live_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day and root segment: ids that landed newly, and the sum of their counts."""
    changes = spark.read.schema(f"{_CHANGES}, epoch long").parquet(os.path.join(root, "landed_themes"))
    return (changes.groupBy(F.date_from_unix_date("landed").alias("landing_date"), "s1")
            .agg(F.sum("new_rows").alias("new_rows"), F.sum("total_count").alias("total_count")).where("new_rows > 0"))
