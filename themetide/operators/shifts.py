"""Lasting shifts: the day from which on a theme got more or less attention than before.

A series has a value on every sitting date of its house, zero where the theme didn't come up. It is
split into an earlier and a later part so that the counts lie as close as possible to the
mean of their part. Zeros are never written out: between two dates with a count the fit gets
better towards one of them, so only the splits beside such dates, and the first and last allowed, can be best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("level", "house", "tid")


def sitting_dates(levels: DataFrame) -> DataFrame:
    """Each house's dates with any theme, numbered from 1 as ``place``, and their number ``dates``."""
    days = levels.where("level = 's1' and date is not null and house is not null").select("house", "date").distinct()
    by_house = Window.partitionBy("house")  # bounded by the calendar
    return days.select("house", "date", F.row_number().over(by_house.orderBy("date")).alias("place"),
                       F.count("*").over(by_house).cast("int").alias("dates"))


def _gain(place: Column, before: Column) -> Column:
    """How much closer the counts lie after a split at ``place``, up to a factor that the splits of a series share.

    ``(dates * before - place * total)^2 / (place * (dates - place))``; fourteen digits after the integer part of
    such a fraction tell any two unequal ones apart for up to 2,000 sitting dates.
    """
    whole = lambda c, digits: c.cast(f"decimal({digits},0)")
    distance = whole(whole(F.col("dates"), 5) * whole(before, 14) - whole(place, 5) * whole(F.col("total"), 14), 13)
    return whole(distance * distance, 26) / whole(place * (F.col("dates") - place), 11)


def theme_shifts(levels: DataFrame, min_dates: int = 10) -> DataFrame:
    """The best split of every series into parts of at least ``min_dates`` sitting dates; the earliest of equal ones.

    Returns ``level``, ``house``, ``tid``, ``shift_date`` (first date of the later part), ``mean_before``,
    ``mean_after`` and ``explained``, the share of the squared distances from the overall mean that the split removes.
    """
    dates = sitting_dates(levels)
    rows = levels.where(F.col("tid").isNotNull()).join(dates.where(F.col("dates") >= 2 * min_dates), ["house", "date"])
    series = Window.partitionBy(*SERIES)
    first, last = F.lit(min_dates), F.col("dates") - min_dates
    sums = rows.select(
        *SERIES, "place", "dates", "total_count",
        F.sum("total_count").over(series.orderBy("place")).alias("upto"),
        F.sum("total_count").over(series).alias("total"),
        F.sum(F.col("total_count").cast("decimal(38,0)") * F.col("total_count")).over(series).alias("squares"),
        F.sum(F.when(F.col("place") <= first, F.col("total_count")).otherwise(0)).over(series).alias("upto_first"),
        F.sum(F.when(F.col("place") <= last, F.col("total_count")).otherwise(0)).over(series).alias("upto_last"))
    splits = F.array(*(F.struct(place.alias("split"), before.alias("before")) for place, before in (
        (F.col("place") - 1, F.col("upto") - F.col("total_count")), (F.col("place"), F.col("upto")),
        (first, F.col("upto_first")), (last, F.col("upto_last")))))
    splits = sums.select(*SERIES, "dates", "total", "squares", F.inline(splits)).where(F.col("split").between(first, last))
    best = F.max(F.struct(_gain(F.col("split"), F.col("before")).alias("gain"), (-F.col("split")).alias("sooner"), "before"))
    found = splits.groupBy(*SERIES, "dates", "total", "squares").agg(best.alias("best")).withColumn("split", -F.col("best.sooner"))
    spread = F.col("dates") * F.col("squares") - F.col("total").cast("decimal(19,0)") * F.col("total")
    starts = dates.select("house", F.col("date").alias("shift_date"), (F.col("place") - 1).alias("split"))
    return found.join(starts, ["house", "split"]).select(
        *SERIES, "shift_date", (F.col("best.before") / F.col("split")).alias("mean_before"),
        ((F.col("total") - F.col("best.before")) / (F.col("dates") - F.col("split"))).alias("mean_after"),
        F.when(spread == 0, 0.0).otherwise(F.col("best.gain").cast("double") / spread.cast("double")).alias("explained"))
