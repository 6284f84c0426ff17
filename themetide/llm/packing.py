"""Packing of tokenised documents into training sequences by bin completion.

Pieces of equal length are interchangeable, so the search works on the number of
pieces of each length, which has at most ``capacity`` entries at any input size. It
fills the sequence of the longest piece left with a filling that no other
dominates, once or more often; a partial solution is given up when its
waste already rules out an improvement on the best one known, at first that of
best fit. Spark tokenises, counts, numbers the pieces of each length and places them.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themetide.llm.blocks import batch_of, keep, rows_of
from themetide.llm.tokens import encoding

#: Partial solutions and fillings that the search looks at before it returns the best one so far.
SEARCH_STEPS = 20_000

#: How often a sequence with these piece lengths is made.
Patterns = list[tuple[int, tuple[int, ...]]]


def best_fit(counts: dict[int, int], capacity: int) -> Patterns:
    """Longest pieces first, each into the fullest sequence that still has room for it."""
    open_bins: list[tuple[int, tuple[int, ...], int]] = []  # room, lengths, how many; sorted
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(open_bins, (length,))
            room, held, n = open_bins.pop(at) if at < len(open_bins) else (capacity, (), left)
            each = min(room // length, left)
            used = min(n, left // each)
            left -= used * each
            insort(open_bins, (room - each * length, held + (length,) * each, used))
            if held and n > used:
                insort(open_bins, (room, held, n - used))
    return [(n, held) for _, held, n in open_bins]


def _spread(sums: int, n: int) -> int:
    """The set of ``sums`` (a bit for each), each also with 1 to ``n`` added."""
    done = 0
    while done < n:
        step = min(done + 1, n - done)
        sums |= sums << step
        done += step
    return sums


def _dominated(filling: tuple[int, ...], waste: int, free: int) -> bool:
    """Whether a piece in the set ``free`` could take the place of none, one shorter or several in ``filling``."""
    one = several = 0
    for length in filling:
        several |= (several | one) << length
        one |= 1 << length
    longer = _spread(1 | one, waste - 1) << 1 if waste else 0
    return bool(free & (longer | _spread(several, waste)))


def fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...] | None]:
    """All undominated ways to use ``room``, least waste first, each made when it is asked for.

    A filling is dominated if some of its pieces could be exchanged for a single longer
    piece that is at hand and fits: the short ones are easier to place later. None stands for
    a start that was given up for this, so that the caller can limit the work.
    """
    sizes = np.flatnonzero(counts[:room + 1])[::-1]
    if not room or not len(sizes):
        return iter([()])
    if counts[room]:
        return iter([(room,)])
    other = room - sizes
    exact = sizes[(counts[other] > (other == sizes)) & (other <= sizes)]
    return chain(((int(a), room - int(a)) for a in exact), _other_fillings(sizes, counts[sizes], room))


def _other_fillings(sizes: np.ndarray, counts: np.ndarray, room: int) -> Iterator[tuple[int, ...] | None]:
    """The undominated fillings but pairs without waste; ``sizes`` go from long to short."""
    pieces = list(zip(sizes.tolist(), counts.tolist()))
    within = (1 << room + 1) - 1
    sums = [1]  # what the pieces from each size on can add up to
    for length, n in reversed(pieces):
        reach, step, n = sums[-1], 1, min(n, room // length)
        while n:
            step = min(step, n)
            reach |= reach << step * length & within
            n, step = n - step, step * 2
        sums.append(reach)
    sums.reverse()
    every = sum(1 << length for length, _ in pieces)

    for waste in range(room):
        # Next size, room left for it, pieces so far, and the longer sizes of which some are still at hand.
        open_parts = [(0, room - waste, (), 0)] if sums[0] >> room - waste & 1 else []
        while open_parts:
            at, left, held, free = open_parts.pop()
            if not left:
                free |= every & (2 << pieces[at][0]) - 1 if at < len(pieces) else 0
            if _dominated(held, waste, free):
                yield None
            elif not left:
                yield held if waste or len(held) != 2 else None
            else:
                length, n = pieces[at]
                for k in range(min(n, left // length) + 1):
                    if sums[at + 1] >> left - k * length & 1:
                        open_parts.append((at + 1, left - k * length, held + (length,) * k, free | (k < n) << length))


def complete_bins(counts: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> Patterns:
    """As few sequences as the search finds for ``counts`` pieces of each length.

    A first search uses every filling as often as the counts allow, which soon gets far with many pieces. Where it stays
    above the lower bound, a second one also tries each filling fewer times and so can reach every packing.
    """
    best = best_fit(counts, capacity)
    for fewer_uses in (False, True):
        best = _search(counts, capacity, steps, best, fewer_uses)
    return best


def _search(counts: dict[int, int], capacity: int, steps: int, best: Patterns, fewer_uses: bool) -> Patterns:
    """The best packing found in ``steps`` steps, or ``best`` if none has fewer sequences."""
    total = sum(length * n for length, n in counts.items())
    bound = -(-total // capacity)
    fewest = sum(n for n, _ in best)
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    path: Patterns = []
    used = wasted = 0

    def options() -> Iterator[tuple[int, tuple[int, ...]]]:
        """How often to use which filling; 0 times for a start that was given up."""
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        ways = fillings(left, capacity - longest)
        left[longest] += 1
        for way in ways:
            if way is None:
                yield 0, ()
                continue
            lengths = (longest, *way)
            most = min(int(left[s]) // lengths.count(s) for s in set(lengths))
            for n in range(most, 0 if fewer_uses else most - 1, -1):
                yield n, lengths

    open_choices = [options()] if total else []
    while open_choices and fewest > bound and steps:
        steps -= 1
        choice = next(open_choices[-1], None)
        if choice is None:
            open_choices.pop()
            if path:
                n, undone = path.pop()
                np.add.at(left, list(undone), n)
                used, wasted = used - n, wasted - n * (capacity - sum(undone))
            continue
        n, lengths = choice
        if not n:
            continue
        np.subtract.at(left, list(lengths), n)
        path.append(choice)
        used, wasted = used + n, wasted + n * (capacity - sum(lengths))
        if wasted > (fewest - 1) * capacity - total:
            open_choices.append(iter(()))
        elif left.any():
            open_choices.append(options())
        else:
            best, fewest = list(path), used
            open_choices.append(iter(()))
    return best


class _Places:
    """Sequence and offset for the k-th piece of a length."""

    def __init__(self, patterns: Patterns):
        slots: dict[int, list[tuple[int, int, list[int]]]] = {}
        first = 0
        for n, lengths in patterns:
            offsets: dict[int, list[int]] = {}
            at = 0
            for length in lengths:
                offsets.setdefault(length, []).append(at)
                at += length
            for length, own in offsets.items():
                slots.setdefault(length, []).append((n * len(own), first, own))
            first += n
        self._slots = {length: (np.cumsum([0] + [s[0] for s in own]), own) for length, own in slots.items()}

    def of(self, length: int, rank: int) -> tuple[int, int]:
        ends, own = self._slots[length]
        k = int(np.searchsorted(ends, rank, side="right")) - 1
        _, first, offsets = own[k]
        sequence, copy = divmod(rank - int(ends[k]), len(offsets))
        return first + sequence, offsets[copy]


def token_pieces(docs: DataFrame, id_col: str, text_col: str, capacity: int, end_id: int,
                 tokenizer_dir: str) -> DataFrame:
    """Tokenise every text, add ``end_id`` and cut what is longer than ``capacity``.

    All pieces but the first are full. ``task`` and ``rank`` number the pieces of each length.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoding(tokenizer_dir).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            schema = pa.schema([("doc_id", batch.schema.field("id").type), ("piece", pa.int32()), ("start", pa.int64()),
                                ("length", pa.int64()), ("ids_crc32", pa.int64()), ("task", pa.int32()), ("rank", pa.int64())])
            rows = []
            for doc_id, text in rows_of([batch]):
                ids = np.array([*encode(text, allowed_special="all"), end_id], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, seen[b - a]))
                    seen[b - a] += 1
            yield batch_of(schema, rows)

    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return keep(texts.mapInArrow(tokenise, f"doc_id {id_type}, piece int, start long, length long, "
                                           "ids_crc32 long, task int, rank long"), "token-pieces")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                   end_id: int = 0, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens, using few sequences.

    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) holds the vocabulary. Each
    text is followed by ``end_id``; null and empty texts are that id alone. Documents stay
    whole unless longer than a sequence. Returns a row per piece: ``doc_id``, ``piece``,
    ``start`` (its first token in the document), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset`` (its place there, without gaps).
    """
    pieces = token_pieces(docs, id_col, text_col, capacity, end_id, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    patterns = pieces.sparkSession.sparkContext.broadcast(complete_bins(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Places(patterns.value)
        for batch in batches:
            found = [places.of(n, k) for n, k in zip(batch["length"].to_pylist(), batch["rank"].to_pylist())]
            rest = batch.drop_columns(["rank"])
            yield (rest.append_column("sequence_id", pa.array([f[0] for f in found], pa.int64()))
                   .append_column("offset", pa.array([f[1] for f in found], pa.int64())))

    ranked = pieces.join(offsets, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("earlier")).alias("rank"))
    id_type = pieces.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
