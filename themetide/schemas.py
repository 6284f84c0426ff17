"""Declared schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

LEVELS = ("s1", "s2", "s3", "s4", "s5")
"""Hierarchy segment columns, root first."""

MAX_DEPTH = len(LEVELS)

OBSERVATION_COLUMNS = ("id", "filename", "house", "year", "mon", "day", "tid", "tot")

OBSERVATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("house", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("mon", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("tid", T.StringType()),
    T.StructField("tot", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

OBSERVATION_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("csv_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("withdrawn", T.BooleanType()),
])

TAXONOMY = T.StructType([
    T.StructField("line_no", T.LongType()),
    *[T.StructField(s, T.StringType()) for s in LEVELS],
    T.StructField("thematicheading", T.StringType()),
])

VALIDATED_COLUMNS = ("id", "filename", "house", "year", "mon", "day", "date", "tid",
                     *LEVELS, "tot")

VALIDATED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("house", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("mon", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("tid", T.StringType()),
    *[T.StructField(s, T.StringType()) for s in LEVELS],
    T.StructField("tot", T.LongType()),
])
