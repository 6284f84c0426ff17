"""Daily rollups at every level of the code hierarchy.

Rollups are ragged: a code counts at its own depth and at every shallower
level, so children may sum to less than their parent, and a code that stops
at level 2 never appears at level 3.

Plan: the validated facts are summed once by ``(date, house, tid)`` (partial
aggregation before the shuffle collapses the hot root code to one row per
task and key). The much smaller full-code table is brought together by date and
house, where every code explodes into its level-1..5 prefixes and is summed again
by ``(level, date, house, prefix)``. The five level tables are filters of that one long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themetide.functions.codes import code_segments, prefix_code
from themetide.schemas import LEVELS

FULL = "full"


def _measure_sum(col: str) -> F.Column:
    # A group whose measure is all null sums to 0, not null.
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def daily_full_tid(validated: DataFrame) -> DataFrame:
    """Sum of ``tot`` by sitting date, house and whole code; null keys form their own groups."""
    return (validated.groupBy("date", "house", "tid")
            .agg(_measure_sum("tot").alias("total_count"))
            .select("date", "house", "tid", *code_segments("tid"), "total_count"))


def level_prefixes(full: DataFrame, measures: tuple[str, ...] = ("total_count",)) -> DataFrame:
    """One row per full-code row and level it reaches: ``level``, ``tid`` = s1..sk joined,
    and the row's ``measures``."""
    prefixes = F.array(*[
        F.when(F.col(s).isNotNull(), F.struct(F.lit(s).alias("level"),
                                              prefix_code(k).alias("tid")))
        for k, s in enumerate(LEVELS, start=1)])
    return (full.select("date", "house", *measures,
                        F.explode(F.filter(prefixes, lambda p: p.isNotNull())).alias("_p"))
            .select(F.col("_p.level").alias("level"), "date", "house",
                    F.col("_p.tid").alias("tid"), *measures))


def daily_levels(full: DataFrame) -> DataFrame:
    """The level-1..5 rollups as one long table ``(level, date, house, tid, total_count)``.

    The full-code rows travel once, by date and house, and not as one row per level.
    """
    return (level_prefixes(full.repartition("date", "house")).groupBy("level", "date", "house", "tid")
            .agg(F.sum("total_count").cast("bigint").alias("total_count")))


def all_levels(full: DataFrame, levels: DataFrame | None = None) -> DataFrame:
    """Full-code rows (level ``full``) and levels 1..5 in one long table."""
    levels = daily_levels(full) if levels is None else levels
    full_rows = full.select(F.lit(FULL).alias("level"), "date", "house", "tid", "total_count")
    return full_rows.unionByName(levels)


def daily_level(levels: DataFrame, k: int) -> DataFrame:
    """The ``daily_s{k}`` table: date, house, s1..sk and total_count."""
    name = LEVELS[k - 1]
    parts = F.split("tid", ":", -1)
    return (levels.where(F.col("level") == name)
            .select("date", "house", *[F.get(parts, i).alias(LEVELS[i]) for i in range(k)],
                    "total_count"))


def active_days(levels: DataFrame) -> DataFrame:
    """Per level, the non-null dates whose total over all houses (null house included) is positive.

    The result is bounded by the calendar (five levels times the sitting days).
    """
    return (levels.where(F.col("date").isNotNull())
            .groupBy("level", "date")
            .agg(F.sum("total_count").cast("bigint").alias("total_count"))
            .where(F.col("total_count") > 0))
