"""Language identification by rank-order profiles of character n-grams.

A language's profile ranks its most frequent n-grams of one to three characters,
counted over all its training texts. A text is ranked the same way; its distance to
a profile is the sum of how far each of its n-grams is out of place there, and
the language with the least distance is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themetide.llm.blocks import rows_of

#: N-grams in a profile, of a language or of a text.
PROFILE = 400
#: Predicted for texts without letters.
UNKNOWN = "und"
_SPACE = 32
#: N-grams a task gathers before it adds up equal ones.
_HELD = 4_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(text: str) -> np.ndarray:
    """Codes of all n-grams within words, which a space encloses; empty if the text has no letter."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points[~_letters()[points]] = _SPACE
    space = points == _SPACE
    points = points[~(space & np.concatenate([[False], space[:-1]]))]
    space = points == _SPACE
    pairs = points[:-1] << 21 | points[1:]
    triples = (pairs[:-1] << 21 | points[2:])[~space[1:-1]]
    return np.concatenate([points[~space], pairs, triples]) if not space.all() else points[:0]


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE) -> DataFrame:
    """The profile of each language: ``lang``, ``gram`` and ``rank`` from 0. Null texts and languages are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        sizes: dict[str, int] = {}

        def summed(parts: list) -> tuple[np.ndarray, np.ndarray]:
            codes, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            return codes, np.bincount(which, np.concatenate([p[1] for p in parts]), len(codes)).astype(np.int64)

        for lang, text in rows_of(batches):
            parts = held.setdefault(lang, [])
            parts.append(np.unique(grams(text), return_counts=True))
            sizes[lang] = sizes.get(lang, 0) + len(parts[-1][0])
            if sizes[lang] > _HELD:
                held[lang], sizes[lang] = [summed(parts)], 0
        for lang, parts in held.items():
            codes, counts = summed(parts)
            yield pa.record_batch({"lang": pa.array([lang] * len(codes), pa.string()), "gram": codes, "n": counts})

    known = docs.select(docs[lang_col].alias("lang"), docs[text_col].alias("text")).where("lang is not null and text is not null")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    # A filter on the row number itself lets every task keep its own first rows only.
    first = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= size)
    return first.select("lang", "gram", (F.col("place") - 1).alias("rank"))


class Profiles:
    """The ranks of every n-gram that is in some language's profile."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int):
        self.langs, self.size = sorted({r[0] for r in rows}), size
        self.grams = np.unique(np.array([r[1] for r in rows], np.int64))
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), -1, np.int64)  # the last: in no profile
        for lang, gram, rank in rows:
            self.ranks[self.langs.index(lang), np.searchsorted(self.grams, gram)] = rank

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (nothing in common) to 1 (the same ranks)."""
        found = grams(text or "")
        if not len(found) or not self.langs:
            return UNKNOWN, 0.0
        codes, counts = np.unique(found, return_counts=True)
        codes = codes[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.searchsorted(self.grams, codes)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != codes] = len(self.grams)
        ranks = self.ranks[:, at]
        distance = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(codes)))).sum(axis=1)
        best = int(distance.argmin())
        return self.langs[best], 1 - float(distance[best]) / (self.size * len(codes))


def identify(docs: DataFrame, profiles: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             size: int = PROFILE) -> DataFrame:
    """``doc_id``, ``lang`` and ``score`` (0 to 1) of every row of ``docs``.

    Texts that are null or have no letter, and all texts if no language was learned, are
    ``und`` with score 0. Equally near languages: the first by name. Profiles have at most
    ``size`` rows a language and are sent to every task.
    """
    rows = [tuple(r) for r in profiles.select("lang", "gram", "rank").collect()]
    sent = docs.sparkSession.sparkContext.broadcast(Profiles(rows, size))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.nearest(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["id"], "lang": pa.array([f[0] for f in found], pa.string()),
                                   "score": pa.array([f[1] for f in found], pa.float64())})

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return texts.mapInArrow(predict, f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang string, score double")
