"""Removal of long word sequences that documents share, by hashes of all windows.

Every window of ``length`` consecutive words gets a Rabin-Karp hash. The
distinct hashes of a segment of documents are dealt out by hash range, so each
range sees a hash once per segment however often the segment repeats it, and
counts who else holds it. Windows that also start earlier are marked, and the
marked windows of a document merge into maximal removal intervals.

Texts are stored once, compressed, in segments of bounded size; between the
steps only hashes and one bit per hash travel. Hashes have 64 bits: among n
different windows, about n * n / 2**65 pairs collide by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themetide.llm.blocks import WordHashes, batch_of, id_and_bytes, keep, pack, rolling, rows_of, unpack

#: Bytes of text in a segment; one task holds one segment at a time.
SEGMENT_BYTES = 12_000_000
#: Bytes of text whose window hashes one range is meant to hold.
RANGE_BYTES = 10_000_000
_LAST_ID = np.iinfo(np.int64).max


def _segments(docs: DataFrame, id_col: str, text_col: str, segment_bytes: int) -> DataFrame:
    """The texts in compressed segments, each sorted by document id: ``ids``, ``sizes``, ``texts``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                            ("n_bytes", pa.int64()), ("texts", pa.binary())])
        rows, held = [], 0

        def segment() -> pa.RecordBatch:
            rows.sort(key=lambda r: (r[0] is None, r[0]))
            texts = b"".join(r[1] for r in rows)
            return batch_of(schema, [([r[0] for r in rows], [len(r[1]) for r in rows], len(texts),
                                      zstandard.ZstdCompressor(level=3).compress(texts))])

        for doc_id, text in rows_of(batches):
            if rows and held + len(text) > segment_bytes:
                yield segment()
                rows, held = [], 0
            rows.append((doc_id, text))
            held += len(text)
        if rows:
            yield segment()

    plain = id_and_bytes(docs, id_col, text_col).select(F.col("id").cast("long"), "text")
    rows = plain.mapInArrow(gather, "ids array<long>, sizes array<int>, n_bytes long, texts binary")
    return keep(rows.select(F.monotonically_increasing_id().alias("segment"), "*"), "text-segments")


class _Windows:
    """All windows of a segment: their hashes, distinct and sorted, and where each first starts."""

    def __init__(self, ids: list, sizes: list[int], texts: bytes, length: int):
        text, at, words, known = zstandard.ZstdDecompressor().decompress(texts), 0, [], WordHashes()
        for size in sizes:
            words.append(known.of(text[at:at + size].split()))
            at += size
        self.text, self.sizes = text, sizes
        self.n_words = np.array([len(w) for w in words])
        self.starts = np.cumsum(self.n_words) - self.n_words
        # A window belongs to the document that holds all of its words.
        counts = np.maximum(self.n_words - length + 1, 0)
        self.doc = np.repeat(np.arange(len(ids)), counts)
        self.at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + self.starts[self.doc]
        hashes = rolling(np.concatenate(words), length)[self.at]
        self.hashes, self.first, self.which = np.unique(hashes, return_index=True, return_inverse=True)
        self.ids = np.array([_LAST_ID if i is None else i for i in ids], np.int64)

    def ranges(self, n: int) -> np.ndarray:
        """Bounds of the ``n`` hash ranges within the sorted hashes."""
        edges = [(k << 64) // n for k in range(1, n)]
        return np.concatenate([[0], np.searchsorted(self.hashes, np.array(edges, np.uint64)), [len(self.hashes)]])


def _later(windows: _Windows, elsewhere: np.ndarray) -> np.ndarray:
    """Which windows start later than an equal one; ``elsewhere``: hashes first seen in another segment."""
    order = np.arange(len(windows.which))
    first = windows.first[windows.which]
    later = elsewhere[windows.which] | (order != first)
    # Rows that share the first one's id don't precede each other: each keeps its own first window.
    twins = np.flatnonzero(later & ~elsewhere[windows.which] & (windows.doc != windows.doc[first])
                           & (windows.ids[windows.doc] == windows.ids[windows.doc[first]]))
    if len(twins):
        _, own = np.unique(np.stack([windows.doc[twins], windows.which[twins]]), axis=1, return_index=True)
        later[twins[own]] = False
    return later


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20,
                   segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Remove every word inside a window of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller integer id (null: after all others),
    or before it in the same row; rows that share an id don't precede each other.
    Words are separated by ASCII white space and compared as they are. Returns
    ``doc_id``, ``n_words``, ``removed`` (word intervals, end exclusive, in order) and
    ``text`` (the kept words joined by one space), a row for each input row. Null
    and empty texts have no words; texts shorter than a window stay whole.
    """
    segments = _segments(docs, id_col, text_col, segment_bytes)
    total = segments.agg(F.sum("n_bytes")).first()[0] or 0
    n_ranges = max(1, -(-total // RANGE_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, ids, sizes, texts in rows_of(batches):
            windows = _Windows(ids, sizes, texts, length)
            bounds, owner = windows.ranges(n_ranges), windows.ids[windows.doc[windows.first]]
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if a < b:
                    steps = np.diff(windows.hashes[a:b], prepend=np.uint64(0))
                    yield pa.record_batch({"range": [k], "segment": [segment], "hashes": [pack(steps)],
                                           "owners": [pack(np.ascontiguousarray(owner[a:b]))]})

    dealt = segments.select("segment", "ids", "sizes", "texts").mapInArrow(
        deal, "range long, segment long, hashes binary, owners binary")

    def count(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in table["hashes"].to_pylist()]
        owners = np.concatenate([unpack(x, np.int64) for x in table["owners"].to_pylist()])
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        new = np.concatenate([[True], np.diff(hashes[order]) != 0])
        least = np.minimum.reduceat(owners[order], np.flatnonzero(new))
        late = np.empty(len(hashes), bool)
        late[order] = owners[order] > least[np.cumsum(new) - 1]
        ends = np.cumsum([len(p) for p in parts])
        marks = [np.packbits(late[e - len(p):e]).tobytes() for p, e in zip(parts, ends)]
        return pa.table({"segment": table["segment"], "range": table["range"],
                         "marks": pa.array([m if any(m) else None for m in marks], pa.binary())})

    marks = (dealt.groupBy("range").applyInArrow(count, "segment long, range long, marks binary")
             .where("marks is not null")
             .groupBy("segment").agg(F.collect_list(F.struct("range", "marks")).alias("marks")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                            ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                            ("text", pa.binary())])
        for ids, sizes, texts, marked in rows_of(batches):
            windows = _Windows(ids, sizes, texts, length)
            elsewhere, bounds = np.zeros(len(windows.hashes), bool), windows.ranges(n_ranges)
            for mark in marked or []:
                a, b = bounds[mark["range"]], bounds[mark["range"] + 1]
                elsewhere[a:b] = np.unpackbits(np.frombuffer(mark["marks"], np.uint8), count=b - a)
            start = windows.at[_later(windows, elsewhere)]
            covered = np.zeros(windows.n_words.sum() + 1, np.int32)
            covered[start] += 1
            covered[start + length] -= 1
            gone = np.cumsum(covered) > 0
            rows, at = [], 0
            for doc, size in enumerate(sizes):
                words = windows.text[at:at + size].split()
                at += size
                out = gone[windows.starts[doc]:windows.starts[doc] + len(words)]
                edges = np.flatnonzero(np.diff(out, prepend=False, append=False)).tolist() if out.any() else []
                spans, kept, last = list(zip(edges[::2], edges[1::2])), [], 0
                for a, b in spans:
                    kept += words[last:a]
                    last = b
                rows.append((ids[doc], len(words), [{"start": a, "end": b} for a, b in spans],
                             b" ".join(kept + words[last:])))
            yield batch_of(schema, rows)

    kept = segments.join(marks, "segment", "left").select("ids", "sizes", "texts", "marks").mapInArrow(
        cut, "doc_id long, n_words long, removed array<struct<start:int,end:int>>, text binary")
    return kept.withColumn("text", F.col("text").cast("string"))
