"""Readers and writers for the Parquet tables the jobs consume and produce.

Inputs are read with their declared schemas and only the declared columns
are selected, so column pruning reaches the Parquet scan.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themetide import schemas

CODECS = ("snappy", "gzip", "lz4", "zstd", "none", "uncompressed")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table and project it onto a declared schema (by name, with casts)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Landed observation rows: one theme code counted in one debate file per row."""
    return read_declared(spark, table_path(folder, "observations"), schemas.OBSERVATIONS)


def read_observation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the CSV delivery feed, one row per physical line."""
    return read_declared(spark, table_path(folder, "observation_lines"),
                         schemas.OBSERVATION_LINES)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The source's own list of delivered files, one row per announcement."""
    return read_declared(spark, table_path(folder, "deliveries"), schemas.DELIVERIES)


def read_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """The thematic headings file, one row per line, segments kept as text."""
    return read_declared(spark, table_path(folder, "taxonomy"), schemas.TAXONOMY)


def read_observations_csv(spark: SparkSession, path: str, null_token: str = "NULL"
                          ) -> DataFrame:
    """Read observation CSV files (with a header) against the declared schema.

    No type inference: the header is checked against the schema's names and
    the ``null_token`` spelling (and empty fields) read as null. Codes spelt
    ``NULL`` are nulled again by the validation step in any case. A line with an
    unreadable value keeps its other values and stands whole in ``malformed_line``,
    which is null for all other lines.
    """
    fields = [f for f in schemas.OBSERVATIONS.fields if f.name in schemas.OBSERVATION_COLUMNS]
    schema = T.StructType([*fields, T.StructField("malformed_line", T.StringType())])
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("nullValue", null_token).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "malformed_line").csv(path)
            .withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))


def read_taxonomy_csv(spark: SparkSession, path: str, line_col: str | None = None) -> DataFrame:
    """Read headings CSV files (columns ``s1..s5`` and ``thematicheading``) with every segment as text.

    ``path`` is a file or a folder searched at any depth. Each file has its own header,
    and columns are taken by name, so their order and further columns don't matter; a file
    that lacks one is refused. Segments stay strings, so ``01`` keeps its zero; empty
    fields are null. ``line_no`` comes from ``line_col``; without one it is an ordinal that
    increases with the position in the file, which is all "the later line wins" needs.
    """
    wanted = [*([line_col] if line_col else []), *schemas.LEVELS, "thematicheading"]
    found = None
    for name in sorted(spark.read.option("recursiveFileLookup", True).text(path).inputFiles()):
        file = unquote(name)
        rows = spark.read.options(header=True, multiLine=True, escape='"').csv(file)
        missing = [c for c in wanted if c not in rows.columns]
        if missing:
            raise ValueError(f"{file} has no column {', '.join(missing)}")
        rows = rows.select(*(F.nullif(F.col(c), F.lit("")).alias(c) for c in wanted))
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return spark.createDataFrame([], schemas.TAXONOMY)
    line_no = F.col(line_col).cast("bigint") if line_col else F.monotonically_increasing_id()
    return found.select(line_no.alias("line_no"), *schemas.LEVELS, "thematicheading")


def read_level(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read one written table; ``None`` when it does not exist (a skipped level)."""
    try:
        return spark.read.parquet(os.path.join(folder, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def write_table(df: DataFrame, path: str, compression: str = "snappy",
                partition_by: list[str] | None = None) -> str:
    """Write a table as Parquet, replacing any earlier run's output at the same path.

    Overwrite mode makes a rerun after a stop idempotent: the new files
    replace the old ones instead of being appended next to them.
    """
    if compression not in CODECS:
        raise ValueError(f"unsupported Parquet codec {compression!r}; use one of {CODECS}")
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
