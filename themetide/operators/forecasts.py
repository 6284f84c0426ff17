"""Forecasts of how often a theme comes up on its house's next sitting date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themetide.operators.shifts import SERIES, sitting_dates


def theme_forecast(levels: DataFrame, memory: int = 60, min_dates: int = 20) -> DataFrame:
    """For each theme and sitting date its count and the forecast made before that date.

    A forecast is the mean of the ``memory`` sitting dates before, on which a theme that didn't come up counts 0.
    It starts after ``min_dates`` dates of the house; the last row of a series, without date and count, is the
    forecast for the sitting date after all data. Returns ``level``, ``house``, ``tid``, ``date``, ``count``, ``forecast``.
    """
    dates = sitting_dates(levels).where(F.col("dates") > min_dates)
    series = Window.partitionBy(*SERIES).orderBy("place")
    rows = levels.where(F.col("tid").isNotNull()).join(dates, ["house", "date"])
    # Each row also writes the zeros up to the next one, the first row those before it too.
    start = F.when(F.lag("place").over(series).isNull(), 1).otherwise(F.col("place"))
    end = F.coalesce(F.lead("place").over(series) - 1, F.col("dates") + 1)
    filled = (rows.select(*SERIES, "total_count", F.col("place").alias("own"), start.alias("start"), end.alias("end"))
              .select(*SERIES, "total_count", "own", F.explode(F.sequence("start", "end")).alias("place")))
    filled = filled.select(*SERIES, "place", F.when(F.col("place") == F.col("own"), F.col("total_count")).otherwise(0).alias("count"))
    before = filled.withColumn("forecast", F.avg("count").over(series.rowsBetween(-memory, -1)))
    return (before.where(F.col("place") > min_dates).join(dates.select("house", "place", "date"), ["house", "place"], "left")
            .select(*SERIES, "date", F.when(F.col("date").isNotNull(), F.col("count")).alias("count"), "forecast"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per level: forecasts that a count followed, their mean error (above 0: too high) and root mean square error."""
    miss = F.col("forecast") - F.col("count")
    return (forecasts.where(F.col("date").isNotNull()).groupBy("level")
            .agg(F.count("*").alias("forecasts"), F.avg(miss).alias("mean_error"), F.sqrt(F.avg(miss * miss)).alias("rms_error")))
