"""Jobs that publish the results: documents for a browser of the themes, and a manifest of all output tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themetide.functions.codes import prefix_code
from themetide.operators import explorer, scoring
from themetide.plans import detection, preparation
from themetide.plans.stored import hadoop_path
from themetide.schemas import LEVELS
from themetide.session import fresh_folder
from themetide.sources.tables import write_table

MANIFEST_SCHEMA = ("table_name string, present boolean, rows bigint, first_date date, last_date date, codes bigint, "
                   "top_codes array<struct<tid:string,facts:bigint>>, bytes bigint")
OUTPUTS = ("validated_raw", "daily_full_tid", *(f"daily_{lv}" for lv in LEVELS), *(f"anomalies_{lv}" for lv in LEVELS))


def theme_documents(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write ``documents`` (a row per theme), ``hierarchy`` (nested JSON) and ``labels`` (flat JSON); return the documents."""
    root = output or fresh_folder(spark, "themes")
    lookup = preparation.lookup(spark, folder)
    found = explorer.theme_documents(detection.daily_levels(spark, folder), detection.records(spark, folder), lookup)
    explorer.heading_tree(lookup).coalesce(1).write.mode("overwrite").text(os.path.join(root, "hierarchy"))
    explorer.heading_labels(lookup).coalesce(1).write.mode("overwrite").text(os.path.join(root, "labels"))
    return spark.read.parquet(write_table(found, os.path.join(root, "documents")))


def _most_facts(validated: DataFrame, k: int, limit: int = 10) -> Column:
    """The level-k codes with the most facts, as a scalar subquery."""
    top = (validated.where(F.col(LEVELS[k - 1]).isNotNull()).groupBy(prefix_code(k).alias("tid")).agg(F.count("*").alias("facts"))
           .orderBy(F.desc("facts"), "tid").limit(limit))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("facts")).alias("order"), "tid", "facts")))
    return top.agg(F.transform(ordered, lambda t: F.struct(t["tid"].alias("tid"), t["facts"].alias("facts")))).scalar()


def describe_outputs(spark: SparkSession, root: str) -> DataFrame:
    """One row for each table that preparation and scoring should have written to ``root``.

    A table counts as present once its write was completed, which Spark marks with a ``_SUCCESS`` file; a missing
    or half-written one has no rows, codes or bytes. A level without scores has no table of anomalies.
    """
    def describe(name: str) -> DataFrame:
        path = os.path.join(root, name)
        marker, files = hadoop_path(spark, os.path.join(path, "_SUCCESS"))
        if not files.exists(marker):
            return spark.createDataFrame([(name, False, 0, None, None, 0, None, 0)], MANIFEST_SCHEMA)
        size = files.getContentSummary(marker.getParent()).getLength()
        table = spark.read.parquet(path)
        level = int(name[-1]) if name.startswith("daily_s") else None
        top = F.lit(None)
        if level in (1, 2) and files.exists(hadoop_path(spark, os.path.join(root, "validated_raw", "_SUCCESS"))[0]):
            top = _most_facts(spark.read.parquet(os.path.join(root, "validated_raw")), level)
        code = prefix_code(level) if level else F.col("tid")
        found = table.agg(F.count("*").alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                          F.count_distinct(code).alias("codes"))
        present = F.col("rows") > 0 if name.startswith("anomalies") else F.lit(True)
        return found.select(F.lit(name).alias("table_name"), present.alias("present"), "rows", "first_date", "last_date", "codes",
                            top.cast("array<struct<tid:string,facts:bigint>>").alias("top_codes"),
                            F.when(present, F.lit(size)).otherwise(0).cast("bigint").alias("bytes"))

    tables = [describe(name) for name in OUTPUTS]
    found = tables[0]
    for table in tables[1:]:
        found = found.unionByName(table)
    return found


def data_manifest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run preparation and scoring into one folder, then write ``manifest`` there as one JSON document and return its tables.

    The document also holds the taxonomy's coverage of the data's codes.
    """
    root = output or fresh_folder(spark, "published")
    levels = spark.read.parquet(preparation.prepare(spark, folder, root)["daily_levels"])
    detection.write_scores(spark, scoring.house_scores(levels).select(*detection.HOUSE_COLUMNS), root, write_empty=False)
    tables = describe_outputs(spark, root)
    coverage = spark.read.parquet(os.path.join(root, "taxonomy_coverage"))
    document = tables.agg(F.sort_array(F.collect_list(F.struct(*tables.columns))).alias("tables")).select(
        "tables", coverage.select(F.struct(*coverage.columns)).scalar().alias("taxonomy_coverage"))
    path = os.path.join(root, "manifest")
    document.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return spark.read.schema(document.schema).json(path).select(F.inline("tables"))
