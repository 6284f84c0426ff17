"""Groups of debates with similar themes, by k-means over each debate's shares of the theme roots.

Debates with the same shares count as one weighted profile, so the clustering works on the different
profiles only. Theme roots are two-letter codes, so a profile is a short vector.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themetide.session import fresh_folder
from themetide.sources.tables import write_table


def debate_profiles(validated: DataFrame) -> DataFrame:
    """``filename`` and ``profile``: the share of each theme root in the debate's counts, ordered by root.

    Facts without a code are left out, and so are debates that count nothing.
    """
    sums = validated.where(F.col("s1").isNotNull()).groupBy("filename", "s1").agg(F.sum("tot").alias("n"))
    themes = F.sort_array(F.collect_list(F.struct("s1", "n")))
    debates = sums.where("n != 0").groupBy("filename").agg(themes.alias("themes"), F.sum("n").alias("total")).where("total != 0")
    share = F.transform("themes", lambda t: F.struct(t["s1"].alias("s1"), (t["n"] / F.col("total")).alias("share")))
    return debates.select("filename", share.alias("profile"))


def _distance(profile: Column, centre: Column) -> Column:
    """Euclidean distance between a profile and a centre, a map of shares by root."""
    squares = F.map_zip_with(F.map_from_entries(profile), centre,
                             lambda _, a, b: F.pow(F.coalesce(a, F.lit(0.0)) - F.coalesce(b, F.lit(0.0)), F.lit(2.0)))
    return F.sqrt(F.aggregate(F.map_values(squares), F.lit(0.0), lambda total, square: total + square))


def _with_centres(grouped: DataFrame, roots: list[str]) -> DataFrame:
    """Each profile with its group's ``centre``, the mean over the group's debates, their number and its distance."""
    mean = vector_to_array(Summarizer.mean(F.col("features"), F.col("debates").cast("double")))
    centre = F.map_filter(F.map_from_arrays(F.lit(roots), mean), lambda _, share: share != 0)
    centres = grouped.groupBy("group_id").agg(centre.alias("centre"), F.sum("debates").alias("members"))
    return grouped.join(centres, "group_id").withColumn("distance", _distance(F.col("profile"), F.col("centre")))


def group_profiles(profiles: DataFrame, k: int = 20, seed: int = 1) -> DataFrame:
    """Sort the different profiles into ``k`` groups, none of them empty; up to ``k`` profiles are a group each.

    Returns ``profile``, ``group_id`` from 0, ``distance`` to the group's centre, ``centre`` and ``members`` (debates
    of the group). ``profiles`` is read several times and should be a stored table.
    """
    roots = [r.s1 for r in profiles.select(F.explode("profile.s1").alias("s1")).distinct().orderBy("s1").collect()]
    shares = F.map_from_entries("profile")
    vector = F.transform(F.lit(roots or [""]), lambda root: F.coalesce(shares[root], F.lit(0.0)))
    different = (profiles.groupBy("profile").agg(F.count("*").alias("debates"))
                 .withColumn("dense", array_to_vector(vector)))
    # Stored once, as every step below reads it; the assembler turns mostly empty vectors into sparse ones.
    different = VectorSizeHint(inputCol="dense", size=len(roots or [""]), handleInvalid="optimistic").transform(different)
    different = VectorAssembler(inputCols=["dense"], outputCol="features").transform(different).drop("dense")
    spark = profiles.sparkSession
    different = spark.read.parquet(write_table(different, fresh_folder(spark, "different-profiles")))
    if different.limit(k + 1).count() <= k:
        found = different.withColumn("group_id", F.row_number().over(Window.orderBy("profile")) - 1)
    else:
        model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, weightCol="debates", predictionCol="group_id").fit(different)
        found = model.transform(different)
        used = {r.group_id for r in found.select("group_id").distinct().collect()}
        for empty in sorted(set(range(k)) - used):  # takes the profile farthest from its centre
            farthest = _with_centres(found, roots).orderBy(F.desc("distance"), "profile").first().features
            moved = vector_to_array("features") == F.lit(farthest.toArray().tolist())
            found = found.withColumn("group_id", F.when(moved, empty).otherwise(F.col("group_id")))
    return _with_centres(found, roots).select("profile", "group_id", "distance", "centre", "members")


def group_centres(groups: DataFrame) -> DataFrame:
    """``group_id``, ``members`` and ``centre`` of each group."""
    return groups.groupBy("group_id").agg(F.first("members").alias("members"), F.first("centre").alias("centre"))


def nearest_groups(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """``filename``, ``group_id`` and ``distance`` of the nearest centre, for debates old or new."""
    every = centres.agg(F.collect_list(F.struct("group_id", "centre"))).scalar()
    distances = F.transform("centres", lambda c: F.struct(_distance(F.col("profile"), c["centre"]).alias("distance"),
                                                          c["group_id"].alias("group_id")))
    return (profiles.withColumn("centres", every).withColumn("nearest", F.array_min(distances))
            .select("filename", "nearest.group_id", "nearest.distance"))
