"""Distinct themes of any period, from a small mergeable sketch for each date and house."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2^12 registers: a standard error of about 1.6% in a few KB.
REGISTERS_LOG2 = 12


def day_summaries(validated: DataFrame) -> DataFrame:
    """One sketch of the codes of each date and house (a null house is one of its own)."""
    return (validated.where("date is not null and tid is not null").groupBy("date", "house")
            .agg(F.hll_sketch_agg("tid", F.lit(REGISTERS_LOG2)).alias("codes")))


def write_day_summaries(validated: DataFrame, path: str) -> None:
    """Store the summaries of the dates in ``validated``; those of other dates in ``path`` stay as they are.

    Each date must come with all its facts.
    """
    (day_summaries(validated).repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def distinct_codes_between(summaries: DataFrame, first_date, last_date) -> DataFrame:
    """Estimated distinct codes per house from ``first_date`` to ``last_date``, both included."""
    return (summaries.where(F.col("date").between(F.lit(first_date), F.lit(last_date))).groupBy("house")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("codes")).cast("double").alias("distinct_codes")))


def codes_over_months(summaries: DataFrame) -> DataFrame:
    """Estimated distinct codes per house for every run of months that starts and ends with a month in the data.

    Returns ``house``, ``from_month``, ``to_month`` (their first days) and ``distinct_codes``. Each house has as many
    rows as pairs of months, a number bounded by the calendar.
    """
    months = (summaries.groupBy("house", F.trunc("date", "month").alias("from_month"))
              .agg(F.hll_union_agg("codes").alias("codes")))
    later = Window.partitionBy("house").orderBy("from_month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    month = F.struct(F.col("from_month").alias("to_month"), "codes")
    pairs = (months.select("house", "from_month", F.collect_list(month).over(later).alias("later"))
             .select("house", "from_month", F.inline("later")))
    upto = Window.partitionBy("house", "from_month").orderBy("to_month")
    return pairs.select("house", "from_month", "to_month",
                        F.hll_sketch_estimate(F.hll_union_agg("codes").over(upto)).cast("double").alias("distinct_codes"))
