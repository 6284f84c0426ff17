"""One current state from both delivery feeds, kept as a folder that deliveries are applied to.

The debate files and the CSV feed deliver rows under the same kind of id, and the source's own list of
deliveries says when each file was exported and whether it was withdrawn since. Per id
the row exported last counts, so an old copy that lands late changes nothing, and when a delivery is
withdrawn the version before it comes back. For that, every version stays in the folder.

``root`` holds a folder ``state=N`` for each time deliveries were applied, with ``rows`` (what landed, by source file),
``register`` (the list of deliveries as it was then), ``quarantine`` (feed lines that can't be read) and ``current``.
``current`` is written last: a state without it is ignored and replaced by the next run, so
a stop at any point leaves the state before it in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themetide.operators.deliveries import TIE_ORDER, with_repeats
from themetide.plans.stored import hadoop_path
from themetide.schemas import OBSERVATION_COLUMNS
from themetide.session import fresh_folder
from themetide.sources import feed
from themetide.sources.tables import write_table

#: What decides between versions of an id, left to right; nulls are lowest.
VERSION_ORDER = ("exported_at", "loaded_at", *TIE_ORDER, "delivery_id")
COLUMNS = (*OBSERVATION_COLUMNS, "delivery_id", "exported_at", "loaded_at")


def last_state(spark: SparkSession, root: str) -> int:
    """Number of the latest complete state in ``root``; -1 if there is none."""
    path, fs = hadoop_path(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    numbers = [int(name.removeprefix("state=")) for name in names if name.startswith("state=")]
    done = [n for n in numbers if fs.exists(hadoop_path(spark, f"{root}/state={n}/current/_SUCCESS")[0])]
    return max(done, default=-1)


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The merged rows as of the latest complete state."""
    return spark.read.parquet(f"{root}/state={last_state(spark, root)}/current")


def _landed(observations: DataFrame, classified: DataFrame) -> DataFrame:
    """Rows of both feeds with the file they came in; only debate files know when they landed."""
    lines = classified.where(F.col("reason").isNull() & F.col("id").isNotNull())
    return (observations.select(F.col("filename").alias("file_name"), "loaded_at", F.lit(False).alias("is_feed"),
                                *OBSERVATION_COLUMNS)
            .unionByName(lines.select(F.col("csv_file").alias("file_name"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
                                      F.lit(True).alias("is_feed"), *OBSERVATION_COLUMNS)))


def _register(parts: DataFrame) -> DataFrame:
    """The list of deliveries over all states: what is known once stays known, a withdrawal stays too."""
    known = ("file_name", "exported_at", "loaded_at", "withdrawn")
    return parts.groupBy("delivery_id").agg(*(F.max(c).alias(c) for c in known))


def newest_versions(rows: DataFrame, register: DataFrame) -> DataFrame:
    """One row per id: of the versions that aren't withdrawn, the one exported last.

    A debate file belongs to the delivery with its name and landing time, a file of the CSV feed to the
    one with its name; of several the greatest ``delivery_id`` holds. Rows without a delivery are
    older than all others. Only versions of ids with more than one row are moved to be compared.
    """
    rows = with_repeats(rows)
    landed = register.where(F.col("loaded_at").isNotNull())
    newest = F.max(F.struct("delivery_id", "exported_at", "withdrawn", "loaded_at")).alias("delivery")
    by_landing = landed.groupBy("file_name", "loaded_at").agg(newest)
    by_name = landed.groupBy("file_name").agg(newest)
    matched = (rows.where("not is_feed").join(by_landing, ["file_name", "loaded_at"], "left")
               .unionByName(rows.where("is_feed").join(by_name, "file_name", "left")))
    stay = matched.where(~F.coalesce("delivery.withdrawn", F.lit(False))).select(
        "again", *OBSERVATION_COLUMNS, "delivery.delivery_id", "delivery.exported_at",
        F.coalesce("loaded_at", "delivery.loaded_at").alias("loaded_at"))
    compared = stay.where("again").groupBy("id").agg(F.max(F.struct(*VERSION_ORDER)).alias("version"))
    return (compared.select(*(F.col(c if c == "id" else f"version.{c}").alias(c) for c in COLUMNS))
            .unionByName(stay.where("not again").select(*COLUMNS)))


def apply_deliveries(spark: SparkSession, root: str, observations: DataFrame, lines: DataFrame,
                     deliveries: DataFrame) -> DataFrame:
    """Apply landed rows and the current list of deliveries to the state in ``root``; returns the new one.

    Only ids that landed again, or whose deliveries changed in the list, are decided anew, from all their
    versions; the others are carried over. The order in which deliveries are applied doesn't matter, and
    applying one twice changes nothing.
    """
    last = last_state(spark, root)
    here = f"{root}/state={last + 1}"
    classified = feed.classify_lines(lines)
    write_table(classified.where(F.col("reason").isNotNull()).select("csv_file", "line_no", "text", "reason"), f"{here}/quarantine")
    write_table(_landed(observations, classified), f"{here}/rows")
    write_table(deliveries, f"{here}/register")
    states = [f"{root}/state={n}" for n in range(last + 2)]
    rows = spark.read.parquet(*(f"{s}/rows" for s in states))
    register = _register(spark.read.parquet(*(f"{s}/register" for s in states)))
    if last < 0:
        merged = newest_versions(rows, register)
    else:
        earlier = _register(spark.read.parquet(*(f"{s}/register" for s in states[:-1])))
        files = register.subtract(earlier).select("file_name").distinct()
        ids = (spark.read.parquet(f"{here}/rows").select("id")
               .unionByName(rows.join(files, "file_name", "left_semi").select("id")).distinct())
        ids = spark.read.parquet(write_table(ids, fresh_folder(spark, "touched-ids")))
        carried = spark.read.parquet(f"{root}/state={last}/current").join(ids, "id", "left_anti")
        merged = carried.unionByName(newest_versions(rows.join(ids, "id", "left_semi"), register))
    return spark.read.parquet(write_table(merged, f"{here}/current"))
