"""The corpus operators over a folder of tables, with digests that make results easy to compare.

Each function takes the session and the folder that holds ``documents``, ``benchmark``,
``labels`` and ``pages`` as Parquet, and returns a row per document or page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from themetide.llm import (chat, conversation_repair, decontamination, exact_dedup, languages, line_dedup, manifest,
                           near_duplicates, packing, similarity_join, substring_dedup, toxicity, warc)
from themetide.llm.blocks import batch_of, keep, rows_of
from themetide.session import fresh_folder
from themetide.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _remainder(doc_id: str, parts: int) -> Column:
    """Which of ``parts`` equal shares of the documents an id falls into."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside ten-word passages of benchmark items, and the items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the documents is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(_remainder("doc_id", 5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC archives, normalise those, and describe each record as read back."""
    shared = fresh_folder(spark, "warc")
    written = warc.write_archives(_table(spark, folder, "pages"), f"{shared}/crawled")
    records = warc.read_records(warc.normalise(written, f"{shared}/normalised"))
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the twenty-word windows that also start earlier."""
    kept = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a quarter of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    found = languages.identify(docs, languages.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays of each."""
    return exact_dedup.copy_groups(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 80 % common four-word shingles."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without runs of lines that stand earlier."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each as read back from the formatted windows."""
    windows = keep(chat.format_conversations(turns), "chat-windows")
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n, said, chars, learned, formatted = None, 0, None, 0, None, 0
        rows = []
        for conv, text, repeated, loss in rows_of(batches):
            if current != (conv,):
                if current:
                    rows.append((*current, n, said.hexdigest(), chars, learned.hexdigest(), formatted))
                current, n, said, chars, learned, formatted = (conv,), 0, hashlib.sha256(), 0, hashlib.sha256(), 0
            for role, words in chat.read_turns(text)[repeated:]:
                said.update(f"{role}\n{words}\n".encode())
                n += 1
            target = chat.read_loss(text, loss)
            learned.update(target.encode())
            chars, formatted = chars + len(target), formatted + len(text)
            if len(rows) == 5000:
                yield batch_of(schema, rows)
                rows = []
        if current:
            rows.append((*current, n, said.hexdigest(), chars, learned.hexdigest(), formatted))
        yield batch_of(schema, rows)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.select("conv_id", "text", "repeated", "loss").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def check_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Check each document of a copy against the manifest of ``docs``."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    return manifest.verify(manifest.build(docs, columns), copy, columns)


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired text of each of ``conversations`` (``conv_id``), also of those without turns."""
    found = conversation_repair.repair(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
        for conv, said in groupby(rows_of(batches), key=lambda row: row[0]):
            whole = hashlib.sha256()
            for _, position, role, text in said:
                whole.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield batch_of(schema, [(conv, whole.hexdigest())])

    digests = (found.turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
               .mapInArrow(digest, "conv_id long, repaired_sha256 string"))
    return (conversations.select("conv_id").distinct().join(found.audits, "conv_id", "left").join(digests, "conv_id", "left")
            .na.fill(0).na.fill("", ["audit"]).na.fill(hashlib.sha256().hexdigest(), ["repaired_sha256"]))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 90 % common three-word shingles."""
    return similarity_join.similarity_groups(_table(spark, folder, "documents"), shingle_words=3, percent=90)
