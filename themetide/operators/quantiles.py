"""Exact quantiles without gathering a column into one task.

Equal values are counted first, so a value that fills most of a column is one row.
The counted values are range-partitioned (Spark samples the bounds), so slice ``i``
holds the i-th part of the sorted column; the slices' row counts give each one's
starting rank, and only the slices that contain a wanted rank are sorted to read off
the order statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themetide.session import fresh_folder

NAMES = {0.25: "q25", 0.5: "q50", 0.75: "q75"}


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], slices: int | None = None) -> DataFrame:
    """One row per column with the linearly interpolated quantiles (position p*(n-1)).

    Output columns are ``column`` and one double per probability, named
    ``q25``/``q50``/``q75`` for the quartiles and ``p<prob>`` otherwise.
    Columns with no non-null value get nulls. ``slices`` defaults to the session's
    number of shuffle partitions.
    """
    names = [NAMES.get(p, f"p{p}") for p in probs]
    spark = df.sparkSession
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])))
    counted = values.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n"))
    by_range = (counted.repartitionByRange(slices, "column", "value") if slices
                else counted.repartitionByRange("column", "value"))
    staged = fresh_folder(spark, "counted-values")
    by_range.withColumn("slice", F.spark_partition_id()).write.parquet(staged)
    stored = spark.read.parquet(staged)

    before = Window.partitionBy("column").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (stored.groupBy("column", "slice").agg(F.sum("n").alias("rows"))
             .withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0))))
    position = F.col("p") * (F.col("total") - 1)
    wanted = (sizes.groupBy("column").agg(F.sum("rows").alias("total"))
              .select("column", "total", F.explode(F.array(*map(F.lit, probs))).alias("p"))
              .select("column", "p", position.alias("position"),
                      F.explode(F.array(F.floor(position), F.ceil(position))).alias("rank")))
    located = wanted.join(sizes, "column").where("rank >= start and rank < start + rows")
    up_to_value = Window.partitionBy("column", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ends = (stored.join(located.select("column", "slice", "start").distinct(), ["column", "slice"])
            .select("column", "slice", "value", "n", (F.col("start") + F.sum("n").over(up_to_value)).alias("end")))
    found = (located.select("column", "slice", "p", "position", "rank").join(ends, ["column", "slice"])
             .where("rank < end and rank >= end - n")
             .groupBy("column", "p", "position").agg(F.min("value").alias("low"), F.max("value").alias("high")))
    between = F.col("low") + (F.col("position") - F.floor("position")) * (F.col("high") - F.col("low"))
    quantiles = found.groupBy("column").agg(*[
        F.max(F.when(F.col("p") == p, between)).alias(name) for p, name in zip(probs, names)])
    return spark.createDataFrame([(c,) for c in columns], "column string").join(quantiles, "column", "left")
