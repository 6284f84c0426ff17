"""Bursts: periods in which a theme took up far more of its house's debates than usual.

On a usual day a theme has its overall share of the house's counts, in a burst twice that. Each sitting date
gains or loses by how much better the doubled share explains it, and every burst costs the logarithm of the
number of sitting dates, so that chance alone makes none. A burst starts and ends on dates with the theme, as all
others lose; these alone are stored, and the house's running totals give the loss of the dates between them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themetide.operators.rollup import daily_full_tid, daily_levels

SERIES = ("level", "house", "tid")

#: Sums of gains that differ by less are equal; then fewer dates win.
SAME = 1e-9


def best_runs(places: list[int], counts: list[int], totals: list[int], upto: list[int], share: float,
              dates: int) -> list[tuple[int, int]]:
    """The runs of dates with the greatest gain, as first and last position in the given lists.

    The lists hold, for each date with the theme, its number among the house's sitting dates, the theme's and
    the house's count, and the house's running total. Of equal sets of runs the one with fewest dates is returned.
    """
    more, fewer, price = math.log(2), math.log((1 - 2 * share) / (1 - share)), math.log(dates)

    def better(a, b):
        """The state (gain, dates, first date of the open run, closed runs) with more gain, or fewer dates."""
        return a if (a[0] > b[0] + SAME or a[0] > b[0] - SAME and a[1] <= b[1]) else b

    closed = (0.0, 0, None, None)
    running = (-math.inf, 0, None, None)
    for i, place in enumerate(places):
        if i:
            between = upto[i] - totals[i] - upto[i - 1]
            running = (running[0] + between * fewer, running[1] + place - places[i - 1] - 1, *running[2:])
        gain, held, first, runs = better((closed[0] - price, closed[1], i, closed[3]), running)
        running = (gain + counts[i] * more + (totals[i] - counts[i]) * fewer, held + 1, first, runs)
        closed = better(closed, (*running[:2], None, (running[2], i, running[3])))
    found, runs = [], closed[3]
    while runs:
        found.append(runs[:2])
        runs = runs[2]
    return found[::-1]


def theme_bursts(validated: DataFrame) -> DataFrame:
    """Every burst of each theme, per house and at every level; themes with half of all counts or more have none.

    Facts without date, house, code or a positive count are left out. Returns ``level``, ``house``, ``tid``,
    ``first_date``, ``last_date``, ``sitting_dates``, ``count``, ``expected`` (at the usual share) and ``weight``.
    """
    counted = validated.where("date is not null and house is not null and s1 is not null and tot > 0")
    levels = daily_levels(daily_full_tid(counted))
    by_house = Window.partitionBy("house")  # bounded by the calendar
    days = levels.where("level = 's1'").groupBy("house", "date").agg(F.sum("total_count").alias("total"))
    days = days.select("house", "date", "total", F.row_number().over(by_house.orderBy("date")).alias("place"),
                       F.sum("total").over(by_house.orderBy("date")).alias("upto"),
                       F.count("*").over(by_house).alias("dates"), F.sum("total").over(by_house).alias("overall"))
    entry = F.struct("place", "date", F.col("total_count").alias("count"), "total", "upto")
    series = (levels.join(days, ["house", "date"]).groupBy(*SERIES, "dates", "overall")
              .agg(F.sort_array(F.collect_list(entry)).alias("days"), (F.sum("total_count") / F.col("overall")).alias("share"))
              .where("share < 0.5"))
    runs = F.udf(best_runs, "array<struct<first: int, last: int>>", useArrow=True)
    found = series.select("*", F.inline(runs("days.place", "days.count", "days.total", "days.upto", "share", "dates")))
    first, last = F.get("days", F.col("first")), F.get("days", F.col("last"))
    counts = F.slice("days.count", F.col("first") + 1, F.col("last") - F.col("first") + 1)
    found = found.select(
        *SERIES, "share", "dates", first["date"].alias("first_date"), last["date"].alias("last_date"),
        (last["place"] - first["place"] + 1).alias("sitting_dates"),
        F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("count"),
        (last["upto"] - first["upto"] + first["total"]).alias("total"))
    share, count = F.col("share"), F.col("count")
    weight = count * math.log(2) + (F.col("total") - count) * F.log((1 - 2 * share) / (1 - share)) - F.log("dates")
    return found.select(*SERIES, "first_date", "last_date", "sitting_dates", "count",
                        (share * F.col("total")).alias("expected"), weight.alias("weight"))
