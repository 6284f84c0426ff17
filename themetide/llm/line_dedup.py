"""Removal of runs of lines that occur earlier, found by the hashes of their shortest parts.

A run counts if it has enough words. Any such run is made of shorter ones that have just
enough: from each line on, and back from each line, as few lines as reach the limit. These
have a hash each, at most two for a line, and those that don't stand at the first place of
their hash are repeats. A repeated run of any length is thus found whole, wherever its lines
stand first. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themetide.llm.blocks import keep

#: Runs that make up more than one of this many equal shares of all don't shuffle; there are fewer than that.
SHARES = 1000
_SPACE = " \t\r\f\v"
#: Where a word ends: at spaces, and before each character of scripts that are written without them.
_WORD_END = (r"[ \t\r\f\x0B]+|(?<=[^ \t\r\f\x0B])"
             r"(?=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])")


def _worded_lines(lines: Column, min_words: int) -> Column:
    """Place, hash and number of words (counted up to ``min_words``) of each line that isn't blank."""
    def describe(line: Column, at: Column) -> Column:
        text = F.trim(line, F.lit(_SPACE))
        words = F.when(text == "", 0).otherwise(F.size(F.split(text, _WORD_END, min_words)))
        return F.struct(at.alias("at"), F.xxhash64(text).alias("hash"), words.alias("words"))

    return F.filter(F.transform(lines, describe), lambda line: line["words"] > 0)


def _shortest_run(lines: Column, min_words: int, seed: int) -> Column:
    """Size, hash and words of the first lines that together have ``min_words``, or of all if they have fewer."""
    start = F.struct(F.lit(0).alias("size"), F.lit(0).alias("words"), F.lit(seed).cast("long").alias("hash"))
    return F.aggregate(lines, start, lambda run, line: F.when(run["words"] >= min_words, run).otherwise(F.struct(
        (run["size"] + 1).alias("size"), (run["words"] + line["words"]).alias("words"),
        F.xxhash64(run["hash"], line["hash"]).alias("hash"))))


def _runs(lines: Column, min_words: int) -> Column:
    """(hash, start, size) of the shortest runs from each line on and back from each line.

    Both hash their lines in the order they take them, from different seeds.
    """
    def run(start: Column, found: Column) -> Column:
        return F.struct(found["hash"].alias("hash"), start.cast("int").alias("start"),
                        found["size"].alias("size"), found["words"].alias("words"))

    def onwards(_: Column, i: Column) -> Column:
        return run(i, _shortest_run(F.slice(lines, i + 1, min_words), min_words, 0))

    def back(line: Column, i: Column) -> Column:
        size = F.least(i + 1, F.lit(min_words))
        found = _shortest_run(F.reverse(F.slice(lines, i - size + 2, size)), min_words, 1)
        return F.when(line["words"] < min_words, run(i - found["size"] + 1, found))

    return F.filter(F.concat(F.transform(lines, onwards), F.transform(lines, back)), lambda r: r["words"] >= min_words)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = 5) -> DataFrame:
    """Delete every run of lines with at least ``min_words`` words that also stands earlier.

    Earlier means in a document with a smaller id (null before all others; of rows that share
    an id, one comes first), or higher up in the same text. Lines are compared without
    surrounding white space and blank lines not at all: these stay beside a line that stays. A
    single line is a run too; shorter repeats, such as lone brackets, stay. In scripts without
    spaces each character is a word. Returns ``doc_id``, ``n_lines``, ``n_removed`` and
    ``text`` (the kept lines), a row for each input row. Null texts have no lines and stay null.
    """
    split = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"),
                        F.split(docs[text_col], "\n").alias("lines"))
    rows = keep(split.withColumn("worded", _worded_lines(F.col("lines"), min_words)), "document-lines")

    runs = keep(rows.select("row", "id", F.explode(_runs(F.col("worded"), min_words)).alias("run"))
                .select("row", "id", "run.hash", "run.start", "run.size"), "line-runs")
    firsts = keep(runs.groupBy("hash").agg(F.min(F.struct("id", "row", "start")).alias("first"), F.count("*").alias("n"))
                  .where("n > 1").select("hash", "first.row", "first.start", "n")
                  .toDF("hash", "first_row", "first_start", "n"), "first-runs")
    is_large = F.col("n") > runs.count() // SHARES
    large = F.broadcast(firsts.where(is_large))
    repeats = (runs.join(large, "hash").unionByName(
        runs.join(large, "hash", "left_anti").join(firsts.where(~is_large), "hash"))
        .where("row != first_row or start != first_start"))
    gone = repeats.groupBy("row").agg(F.collect_list(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("gone"))

    # A worded line that stays keeps the blank ones around it: all between the worded lines before and after it.
    edges = F.concat(F.array(F.lit(-1)), F.col("worded.at"), F.array(F.size("lines")))
    texts = rows.select("row", "id", "lines", edges.alias("edges")).join(gone, "row", "left")
    stays = F.array_except(F.sequence(F.lit(0), F.size("edges") - 3), F.flatten("gone"))
    around = F.transform(stays, lambda k: F.sequence(F.get("edges", k) + 1, F.get("edges", k + 2) - 1))
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(
        F.transform(F.array_distinct(F.flatten(around)), lambda at: F.get("lines", at)))
    n_lines = F.coalesce(F.when(F.col("lines").isNotNull(), F.size("lines")), F.lit(0)).cast("long")
    return texts.withColumn("kept", kept).select(
        F.col("id").alias("doc_id"), n_lines.alias("n_lines"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
        F.array_join("kept", "\n").alias("text"))
