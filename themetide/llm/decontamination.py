"""Benchmark decontamination over a distributed positional inverted index.

Training documents are indexed in segments of bounded size, each made whole by
one task: for every term of a segment, the sorted positions at which it stands.
A phrase is looked up from its rarest term: that term's positions, moved back
by the term's place in the phrase, are intersected with the moved lists of the
other terms, rarest first, until only true occurrences are left. Segments hold
whole documents, so a lookup needs no shuffle and no term can become a hot key.

Terms are kept as 64-bit hashes; a false occurrence would need a hash collision
beside matches of all the other words of the phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themetide.llm.blocks import (WordHashes, ascii_lower, batch_of, id_and_bytes, keep, pack, ramps,
                                  rows_of, unpack)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words of a segment; one task holds one segment at a time.
SEGMENT_WORDS = 1_000_000
#: Phrases looked up in one pass over the index; they are sent to every task.
PHRASES_PER_PASS = 50_000
#: Positions compared at once within a task.
CANDIDATES = 2_000_000


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Store the word positions of every document and return the stored index.

    One row per segment: ``segment``, the documents' ``ids`` and first positions
    (``starts``, with the end of the last one), the sorted ``terms``, the number
    of positions of each (``counts``) and the ``positions`` term by term. Null and
    empty texts are documents without words. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        schema, ids, texts, held = None, [], [], 0

        def segment() -> pa.RecordBatch:
            text = np.concatenate(texts)
            order = np.argsort(text, kind="stable").astype(np.int32)
            terms, counts = np.unique(text[order], return_counts=True)
            starts = np.cumsum([0, *map(len, texts)])
            return batch_of(schema, [(ids, starts.tolist(), pack(terms), pack(counts.astype(np.int32)),
                                      pack(np.diff(order, prepend=np.int32(0))))])

        for batch in batches:
            schema = schema or pa.schema([
                ("ids", pa.list_(batch.schema.field("id").type)), ("starts", pa.list_(pa.int32())),
                ("terms", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary())])
            for doc_id, text in rows_of([batch]):
                found = _WORD_BYTES.findall(text.lower())
                if ids and held + len(found) > segment_words:
                    yield segment()
                    ids, texts, held = [], [], 0
                ids.append(doc_id)
                texts.append(words.of(found))
                held += len(found)
        if ids:
            yield segment()

    rows = id_and_bytes(docs, id_col, text_col).mapInArrow(
        index, f"ids array<{id_type}>, starts array<int>, terms binary, counts binary, positions binary")
    return keep(rows.select(F.monotonically_increasing_id().alias("segment"), "*"), "word-index")


class Segment:
    """One row of the index, ready for lookups."""

    def __init__(self, ids: list, starts: list[int], terms: bytes, counts: bytes, positions: bytes):
        self.ids, self.starts = ids, np.array(starts)
        self.terms, self.counts = unpack(terms, np.uint64), unpack(counts, np.int32).astype(np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.positions = np.cumsum(unpack(positions, np.int32), dtype=np.int64)
        #: Term number and position as one sorted key: a list's members are found by binary search.
        self.keys = np.repeat(np.arange(len(self.terms)), self.counts) << 32 | self.positions

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def _known(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases whose terms all occur here, the terms' numbers, and their places by rarity."""
        if not len(self.terms):
            return np.zeros(0, int), phrases[:0].astype(int), phrases[:0].astype(int)
        slots = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        rows = np.flatnonzero((self.terms[slots] == phrases).all(axis=1))
        slots = slots[rows]
        return rows, slots, np.argsort(self.counts[slots], axis=1, kind="stable")

    def _anchors(self, slots: np.ndarray, rarest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(phrase, position of its rarest term), in portions of bounded size."""
        terms = slots[np.arange(len(slots)), rarest]
        sizes = self.counts[terms]
        low = 0
        while low < len(slots):
            high = max(low + 1, low + int(np.searchsorted(np.cumsum(sizes[low:]), CANDIDATES, side="right")))
            part = sizes[low:high]
            at = np.repeat(self.firsts[terms[low:high]], part) + ramps(part)
            yield np.repeat(np.arange(low, high), part), self.positions[at]
            low = high

    def exact(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first position) of every occurrence; ``phrases`` has a row of terms for each."""
        rows, slots, order = self._known(phrases)
        found = []
        for phrase, start in self._anchors(slots, order[:, 0]):
            start = start - order[phrase, 0]
            for k in range(1, phrases.shape[1]):
                place = order[phrase, k]
                wanted = slots[phrase, place] << 32 | np.maximum(start, 0) + place
                at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                same = (self.keys[at] == wanted) & (start >= 0)
                phrase, start = phrase[same], start[same]
            whole = self.document(start) == self.document(start + phrases.shape[1] - 1)
            found.append((rows[phrase[whole]], start[whole]))
        return _joined(found)

    def near(self, phrases: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first position) of the spans of ``within`` words that hold all terms, in any order.

        A span is reported by its first position where one of the terms stands.
        """
        rows, slots, order = self._known(phrases)
        found = []
        for phrase, anchor in self._anchors(slots, order[:, 0]):
            for back in range(within):
                start = anchor - back
                ok = (start >= 0) & (self.document(start) == self.document(anchor))
                end = np.minimum(start + within, self.starts[self.document(anchor) + 1])
                starts_here = np.zeros(len(start), bool)
                for k in range(phrases.shape[1]):
                    least = slots[phrase, k] << 32 | np.maximum(start, 0)
                    at = np.minimum(np.searchsorted(self.keys, least), len(self.keys) - 1)
                    ok &= (self.keys[at] >= least) & (self.keys[at] < (slots[phrase, k] << 32 | end))
                    starts_here |= self.keys[at] == least
                found.append((rows[phrase[ok & starts_here]], start[ok & starts_here]))
        phrase, start = _joined(found)
        pairs = np.unique(np.stack([phrase, start], axis=1), axis=0)
        return pairs[:, 0], pairs[:, 1]


def _joined(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def item_windows(items: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """Every run of ``length`` words of the items' texts as hashed terms (``item``, ``window``).

    An item of fewer words is one window; one without words has none. A null id becomes ''.
    """
    words = F.regexp_extract_all(ascii_lower(items[text_col]), F.lit(WORD), F.lit(0))
    hashed = items.select(F.coalesce(items[id_col].cast("string"), F.lit("")).alias("item"),
                          F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (hashed.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at"))
            .select("item", F.slice("words", F.col("at"), length).alias("window")).distinct())


def _passes(windows: DataFrame) -> Iterator[list[tuple[int, list[str], np.ndarray]]]:
    """The windows in portions small enough to send to every task, grouped by their length."""
    windows = keep(windows, "benchmark-windows")
    parts = max(1, -(-windows.count() // PHRASES_PER_PASS))
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("item", "window"), F.lit(parts)) == part).collect()
        by_length: dict[int, list] = {}
        for row in rows:
            by_length.setdefault(len(row.window), []).append(row)
        yield [(n, [r.item for r in same], np.array([r.window for r in same], np.int64).view(np.uint64))
               for n, same in by_length.items()]


def _search(index: DataFrame, windows: DataFrame, matches, schema: str) -> DataFrame:
    """Apply ``matches(segment number, segment, phrases, type of ids)`` to every segment, pass by pass."""
    found = None
    for phrases in _passes(windows):
        sent = index.sparkSession.sparkContext.broadcast(phrases)

        def look_up(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                id_type = batch.schema.field("ids").type.value_type
                for number, *row in rows_of([batch]):
                    yield from matches(number, Segment(*row), sent.value, id_type)

        part = index.mapInArrow(look_up, schema)
        found = part if found is None else found.unionByName(part)
    return found


def find_passages(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text",
                  length: int = 10, within: int | None = None) -> DataFrame:
    """Where item windows of ``length`` words stand in the indexed documents.

    Returns ``item``, ``doc_id`` and the word position ``start`` within the
    document: of exact occurrences, or with ``within``, of spans of that many
    words that hold all the window's words in any order. An empty table of items
    or documents gives no rows.
    """
    id_type = index.schema["ids"].dataType.elementType.simpleString()

    def matches(_, segment: Segment, phrases: list, ids: pa.DataType) -> Iterator[pa.RecordBatch]:
        for _, items_of, terms in phrases:
            row, start = segment.near(terms, within) if within else segment.exact(terms)
            doc = segment.document(start)
            yield pa.record_batch({
                "item": pa.array([items_of[r] for r in row], pa.string()),
                "doc_id": pa.array([segment.ids[d] for d in doc], ids),
                "start": pa.array((start - segment.starts[doc]).astype(np.int32))})

    return _search(index, item_windows(items, item_col, text_col, length), matches,
                   f"item string, doc_id {id_type}, start int").distinct()


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", length: int = 10) -> DataFrame:
    """One row per document row: its words, those inside benchmark passages, and the items they are from.

    Returns ``doc_id``, ``n_words``, ``n_hit`` and ``items`` (sorted ids as text, each
    once). Documents without words have zeros and no items; rows that share an id
    stay separate rows.
    """
    index = build_index(docs, id_col, text_col)
    id_type = index.schema["ids"].dataType.elementType.simpleString()

    def matches(number: int, segment: Segment, phrases: list, ids: pa.DataType) -> Iterator[pa.RecordBatch]:
        covered = np.zeros(segment.starts[-1] + 1, np.int32)
        named: list[set[str]] = [set() for _ in segment.ids]
        for n, items_of, terms in phrases:
            row, start = segment.exact(terms)
            np.add.at(covered, start, 1)
            np.add.at(covered, start + n, -1)
            for doc, r in zip(segment.document(start).tolist(), row.tolist()):
                named[doc].add(items_of[r])
        hit = np.cumsum(covered) > 0
        bounds = zip(segment.starts[:-1].tolist(), segment.starts[1:].tolist())
        hits = [np.flatnonzero(hit[a:b]).astype(np.int32) if named[k] else [] for k, (a, b) in enumerate(bounds)]
        yield pa.record_batch({
            "segment": pa.array([number] * len(hits), pa.int64()),
            "place": pa.array(range(len(hits)), pa.int32()),
            "doc_id": pa.array(segment.ids, ids),
            "n_words": pa.array(np.diff(segment.starts).astype(np.int64)),
            "hits": pa.array(hits, pa.list_(pa.int32())),
            "items": pa.array([sorted(x) for x in named], pa.list_(pa.string()))})

    found = _search(index, item_windows(items, item_col, item_text_col, length), matches,
                    f"segment long, place int, doc_id {id_type}, n_words long, hits array<int>, items array<string>")
    merged = found.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return merged.select("doc_id", "n_words", "n_hit", "items")
