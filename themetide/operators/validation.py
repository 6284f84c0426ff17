"""Build the validated fact table and its validation reports.

Validation only reports: facts with missing or malformed codes are flagged in
``invalid_codes`` but stay in the validated table and in every rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themetide.functions.codes import (NULL_TOKENS, clean_code, code_depth, code_segments,
                                       invalid_reason)
from themetide.functions.dates import month_number, sitting_date


def validated_raw(current: DataFrame, null_tokens=NULL_TOKENS) -> DataFrame:
    """Current rows with a cleaned code, its five segments and a sitting date (14 columns).

    ``NULL`` and empty codes become null; other codes stay verbatim and are
    split at every colon. The date is null only for rows whose own parts are
    missing, misspelt or impossible.
    """
    tid = clean_code("tid", null_tokens)
    return (current
            .withColumn("tid", tid)
            .withColumns({"date": sitting_date("year", "mon", "day")})
            .select("id", "filename", "house", "year", "mon", "day", "date", "tid",
                    *code_segments("tid"), "tot"))


def split_hierarchy(current: DataFrame, null_tokens=NULL_TOKENS) -> DataFrame:
    """Each row's cleaned code, its depth and its five segments."""
    return (current
            .select("id", clean_code("tid", null_tokens).alias("tid"))
            .select("id", "tid", code_depth("tid").alias("depth"), *code_segments("tid")))


def assemble_date(current: DataFrame) -> DataFrame:
    """Year, month name and day as stored, the month number and the sitting date."""
    return current.select("id", "year", "mon", "day",
                          month_number("mon").alias("month"),
                          sitting_date("year", "mon", "day").alias("date"))


def invalid_codes(validated: DataFrame) -> DataFrame:
    """Facts whose code is missing or fails the format check, with the reason."""
    return (validated.select("id", "tid", invalid_reason("tid").alias("reason"))
            .where(F.col("reason").isNotNull()))


def invalid_code_sample(validated: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` invalid facts with the smallest ids (a top-k, not a full sort)."""
    return invalid_codes(validated).orderBy("id").limit(limit)
