"""What a browser of the themes shows: the tree of codes, with each code's heading, daily counts and unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themetide.functions.codes import SEPARATOR, code_depth, code_parts


def _first_parts(n: Column) -> Column:
    return F.array_join(F.slice(code_parts(), 1, n), SEPARATOR)


def with_ancestors(codes: DataFrame) -> DataFrame:
    """The distinct codes (``tid``) and whatever precedes a colon in them, each with ``depth``, ``parent`` and own ``segment``."""
    prefixes = F.transform(F.sequence(F.lit(1), code_depth()), _first_parts)
    parent = F.when(F.col("depth") > 1, _first_parts(F.col("depth") - 1))
    return (codes.where(F.col("tid").isNotNull()).select("tid").distinct().select(F.explode(prefixes).alias("tid")).distinct()
            .select("tid", code_depth().alias("depth")).withColumns({"parent": parent, "segment": F.element_at(code_parts(), -1)}))


def labels(lookup: DataFrame) -> DataFrame:
    """``tid`` and ``label``: the headings without outer spaces; codes with an empty heading are left out."""
    return lookup.select("tid", F.trim("thematicheading").alias("label")).where("label != ''")


def theme_documents(levels: DataFrame, flagged: DataFrame, lookup: DataFrame) -> DataFrame:
    """One document for each code that the daily level rollups or the headings have, and for each of their ancestors.

    ``flagged`` holds the unusual rows of ``levels``. A code's days are bounded by the calendar and the number of houses.
    """
    nodes = with_ancestors(levels.select("tid").union(lookup.select("tid")))
    children = (nodes.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("tid"))
                .agg(F.sort_array(F.collect_list("tid")).alias("children")))
    key = ["level", "date", "house", "tid"]
    day = F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), "house", F.col("total_count").alias("count"),
                   F.coalesce("is_anomaly", F.lit(False)).alias("is_anomaly"))
    days = (levels.join(flagged.select(*key, F.lit(True).alias("is_anomaly")), key, "left").groupBy("tid")
            .agg(F.sum("total_count").alias("total_count"), F.sort_array(F.collect_list(day)).alias("days")))
    return (nodes.join(labels(lookup), "tid", "left").join(children, "tid", "left").join(days, "tid", "left")
            .select("tid", "depth", "parent", "label", F.coalesce("children", F.array().cast("array<string>")).alias("children"),
                    F.coalesce("total_count", F.lit(0)).cast("bigint").alias("total_count"),
                    F.coalesce("days", F.array().cast(days.schema["days"].dataType)).alias("days")))


def _quoted(text: str) -> Column:
    """A string column as a JSON string; null stays null."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)


def _members(entries: Column) -> Column:
    """A JSON object of the group's ``"name":value`` entries, in order."""
    return F.concat(F.lit("{"), F.array_join(F.sort_array(F.collect_list(entries)), ","), F.lit("}"))


def heading_tree(lookup: DataFrame) -> DataFrame:
    """The headings as one nested JSON document (column ``value``): each segment with its ``label`` and ``children``.

    Built from the deepest codes upwards, one grouping for each depth. The document
    is as large as the headings file, which does not grow with the facts.
    """
    nodes = with_ancestors(lookup).join(labels(lookup), "tid", "left")
    depth = nodes.agg(F.max("depth")).first()[0] or 1
    inner = None
    for k in range(depth, 0, -1):
        level = nodes.where(F.col("depth") == k)
        level = level.withColumn("inner", F.lit(None).cast("string")) if inner is None else level.join(inner, "tid", "left")
        entry = F.concat(_quoted("segment"), F.lit(':{"label":'), F.when(F.col("label").isNull(), "null").otherwise(_quoted("label")),
                         F.lit(',"children":'), F.coalesce("inner", F.lit("{}")), F.lit("}"))
        inner = level.groupBy(F.col("parent").alias("tid")).agg(_members(entry).alias("inner"))
    return inner.agg(F.coalesce(F.first("inner"), F.lit("{}")).alias("value"))


def heading_labels(lookup: DataFrame) -> DataFrame:
    """The headings as one flat JSON document (column ``value``) from code to label."""
    return labels(lookup).agg(_members(F.concat(_quoted("tid"), F.lit(":"), _quoted("label"))).alias("value"))
