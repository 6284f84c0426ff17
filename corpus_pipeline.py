"""From raw documents to packed training sequences, in five stages.

Every stage works on the Parquet output of the one before, so a stage that fails or
loses executors starts again from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themetide.llm import decontamination, exact_dedup, near_duplicates, packing, toxicity
from themetide.session import fresh_folder
from themetide.sources.tables import table_path

#: Score from which on a document counts as toxic.
TOXIC = 0.5


def _row_key(docs: DataFrame) -> DataFrame:
    """The texts under a key that tells rows apart even where ids repeat."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``rejected``."""
    key = F.xxhash64(docs["doc_id"], docs["text"])
    return docs.join(rejected.select(F.col("key").alias("rejected_key")).distinct(),
                     key == F.col("rejected_key"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    scores = toxicity.score(_row_key(docs), toxicity.train(docs, labels), id_col="key")
    return _without(docs, scores.where(F.col("score") >= TOXIC).withColumnRenamed("doc_id", "key"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of documents with equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(_row_key(docs), id_col="key")
    return _without(docs, groups.where("doc_id != component_id").withColumnRenamed("doc_id", "key"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    found = decontamination.contamination(_row_key(docs), items, id_col="key")
    return _without(docs, found.where("n_hit > 0").withColumnRenamed("doc_id", "key"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        path = fresh_folder(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
