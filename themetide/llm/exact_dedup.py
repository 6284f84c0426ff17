"""Exact deduplication in two passes with a bounded membership filter.

The first pass marks, in a filter of bounded size, the bits that two or more text
hashes set. In the second, a row whose hash misses the filter is certainly unique
and passes straight through; only the possibly repeated rows shuffle, to be grouped by
their full hash. Rows of very large groups meet their group's result by broadcast, so
no task receives all copies of a text. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themetide.llm.blocks import keep
from themetide.llm.filters import cells_for, repeat_filter, with_match

#: Groups that hold more than one of this many equal shares of the rows don't shuffle; there are fewer than that.
SHARES = 1000


def text_hash(text: Column) -> Column:
    """SHA-256 of the text after each run of ASCII white space became one space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row stays of each group of equal texts, for every row.

    Returns ``doc_id``, ``keep_id`` (smallest id of the group, null after all others),
    ``group_size``, ``kept`` (exactly one row of a group, also where ids repeat) and
    ``text_sha256``.
    """
    rows = keep(docs.select(docs[id_col].alias("doc_id"), text_hash(docs[text_col]).alias("text_sha256"),
                            F.monotonically_increasing_id().alias("row")), "text-hashes")
    n_rows = rows.count()
    cells = cells_for(n_rows)
    marked = with_match(rows, "text_sha256", repeat_filter(rows, "text_sha256", cells), cells, "repeated")
    unique = marked.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = marked.where("repeated")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    groups = keep(maybe.groupBy("text_sha256").agg(F.min(order).alias("first"), F.count("*").alias("group_size")),
                  "copy-groups")
    is_large = F.col("group_size") > n_rows // SHARES
    large = F.broadcast(groups.where(is_large))
    members = maybe.join(large, "text_sha256").unionByName(
        maybe.join(large, "text_sha256", "left_anti").join(groups.where(~is_large), "text_sha256"))
    return unique.unionByName(members.select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, without later copies of equal texts."""
    rows = docs.select(F.struct("*").alias("doc"), docs[id_col].alias("id"), text_hash(docs[text_col]).alias("hash"))
    hashes = keep(rows.select("hash"), "text-hashes")
    cells = cells_for(hashes.count())
    marked = with_match(rows, "hash", repeat_filter(hashes, "hash", cells), cells, "repeated")
    order = F.struct(F.col("id").isNull().alias("last"), "id")
    first = marked.where("repeated").groupBy("hash").agg(F.min_by("doc", order).alias("doc"))
    return marked.where("not repeated").select("doc").unionByName(first.select("doc")).select("doc.*")
