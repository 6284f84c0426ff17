"""Near-duplicate documents by b-bit MinHash over word shingles.

Bands of full minima name the documents worth comparing. Of these documents' minima
only the low bit is kept, packed into 64-bit words. Two packed signatures agree by
chance in half of the bits of different minima, so the similarity is estimated as
``2 * equal / all - 1``, and links are confirmed on the full sets.

Documents with the same shingle set are one node, however many copies there are.
What a node shares with any other is at most the shingles that some other candidate
has too; that bound alone rules out most pairs. A first pass compares each node with
one member of its bands only, the one with the fewest shingles of its own, which is
usually the text that the others were copied from. A second compares those members
of a band that the first has not connected and whose bounds allow a link. So a group of
copies costs about one comparison per member and not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themetide.llm.blocks import WordHashes, batch_of, id_and_bytes, keep, pack, rolling, rows_of, unpack
from themetide.llm.components import components
from themetide.llm.filters import cells_for, key_filter, with_match

#: Minima of which a bit is kept.
MINIMA = 2048
#: Minima in a band.
BAND_ROWS = 5
#: Chance to miss a pair of just the wanted similarity, by its bands and by its estimate.
MISSES = 1e-6
#: Hash values held at once.
_VALUES = 1 << 18


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; fewer words make one shingle."""
    return np.unique(rolling(words, min(size, max(len(words), 1))))


def minima(shingles: np.ndarray, n: int) -> np.ndarray:
    """The least value of a non-empty set under each of ``n`` hash functions."""
    factors = np.random.default_rng(1).integers(0, 1 << 31, (n, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    values, step = (shingles >> np.uint64(32)).astype(np.uint32), max(1, _VALUES // n)
    return np.min([(factors * values[k:k + step]).min(axis=1) for k in range(0, len(values), step)], axis=0)


def low_bits(least: np.ndarray) -> list[int]:
    """A bit of each mixed minimum, packed into signed 64-bit words."""
    mixed = (least ^ least >> np.uint32(15)) * np.uint32(0x85EBCA6B)
    return np.packbits((mixed >> np.uint32(16)) & np.uint32(1)).view(np.int64).tolist()


def estimate(a: str, b: str) -> Column:
    """Similarity of two packed signatures, corrected for bits that agree by chance."""
    unequal = sum(F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(MINIMA // 64))
    return 1 - 2 * unequal / MINIMA


def _signatures(docs: DataFrame, id_col: str, text_col: str, size: int, bands: int) -> DataFrame:
    """Per document row: ``id``, number of shingles, ``node`` (hash of the set, null if empty), band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        mixers = np.random.default_rng(2).integers(1, 1 << 63, (bands, BAND_ROWS), np.uint64)
        for batch in batches:
            schema = pa.schema([("id", batch.schema.field("id").type), ("n_shingles", pa.int64()), ("node", pa.int64()),
                                ("bands", pa.list_(pa.int64()))])
            rows = []
            for doc_id, text in rows_of([batch]):
                words = known.of(text.lower().split())
                if not len(words):
                    rows.append((doc_id, 0, None, None))
                    continue
                shingles = shingle_set(words, size)
                least = minima(shingles, bands * BAND_ROWS)
                keys = (least.reshape(bands, BAND_ROWS) * mixers).sum(axis=1, dtype=np.uint64)
                rows.append((doc_id, len(shingles), set_hash(shingles), keys.view(np.int64).tolist()))
            yield batch_of(schema, rows)

    id_type = docs.schema[id_col].dataType.simpleString()
    signed = id_and_bytes(docs, id_col, text_col).mapInArrow(
        sign, f"id {id_type}, n_shingles long, node long, bands array<long>")
    return keep(signed, "signatures")


def set_hash(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def _sets(docs: DataFrame, id_col: str, text_col: str, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and packed shingle set of the wanted nodes (``node``, ``id`` of one document each)."""
    wanted = keep(nodes.select("node", "id").distinct(), "wanted-nodes")
    cells = cells_for(wanted.count())
    texts = with_match(id_and_bytes(docs, id_col, text_col), "id", key_filter(wanted, "id", cells), cells, "wanted")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sets = [shingle_set(known.of(text.lower().split()), size) for (text,) in rows_of([batch])]
            yield pa.record_batch({"node": pa.array([set_hash(s) for s in sets], pa.int64()),
                                   "shingles": pa.array([pack(np.diff(s, prepend=np.uint64(0))) for s in sets], pa.binary())})

    found = texts.where("wanted").select("text").mapInArrow(shingle, "node long, shingles binary")
    return keep(found.join(wanted.select("node"), "node", "semi").dropDuplicates(["node"]), "shingle-sets")


def _bits(sets: DataFrame) -> DataFrame:
    """``node`` and the packed low bits of its set's minima."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [low_bits(minima(np.cumsum(unpack(packed, np.uint64), dtype=np.uint64), MINIMA))
                    for packed in batch["shingles"].to_pylist()]
            yield pa.record_batch({"node": batch["node"], "bits": pa.array(bits, pa.list_(pa.int64()))})

    return sets.select("node", "shingles").mapInArrow(sign, "node long, bits array<long>")


def own_shingles(sets: DataFrame) -> DataFrame:
    """``node`` and ``own``: how many of its shingles no other set has."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, packed in rows_of(batches):
            shingles = np.cumsum(unpack(packed, np.uint64), dtype=np.uint64).view(np.int64)
            yield pa.record_batch({"node": np.full(len(shingles), node, np.int64), "shingle": shingles})

    owners = sets.select("node", "shingles").mapInArrow(spread, "node long, shingle long").groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last"))
    return owners.where("node = last").groupBy("node").agg(F.count("*").alias("own"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets share at least ``percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        for batch in batches:
            linked = []
            for a, b, left, right in rows_of([batch]):
                left, right = (np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * both >= percent * (len(left) + len(right) - both):
                    linked.append((a, b))
            yield batch_of(schema, linked)

    with_sets = (pairs.select("a", "b")
                 .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
                 .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))
    return keep(with_sets.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Words are separated by ASCII white space, A-Z lower-cased. Returns a row for each
    input row: ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, the
    smallest id reachable over links. A text of fewer than ``shingle_words`` words is
    one shingle; null and empty texts have none and are linked with nothing.
    """
    wanted = percent / 100
    bands = math.ceil(math.log(MISSES) / math.log(1 - wanted ** BAND_ROWS))
    equal = (1 + wanted) / 2
    least = wanted - 5 * 2 * math.sqrt(equal * (1 - equal) / MINIMA)

    signed = _signatures(docs, id_col, text_col, shingle_words, bands)
    nodes = keep(signed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.any_value("n_shingles").alias("size"), F.any_value("bands").alias("bands")), "nodes")

    places = nodes.select("node", "id", F.posexplode("bands").alias("band", "key"))
    shared = places.groupBy("band", "key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = keep(places.join(shared.select("band", "key"), ["band", "key"]), "band-members")

    sets = _sets(docs, id_col, text_col, members, shingle_words)
    own = F.coalesce("own", F.lit(0))
    able = keep(nodes.join(_bits(sets), "node").join(own_shingles(sets), "node", "left")
                .select("node", "size", (F.col("size") - own).alias("common"), "bits", "bands")
                .where(100 * F.col("common") >= percent * F.col("size")), "able-nodes")
    members = members.select("node", "band", "key").join(
        able.select("node", (1 - F.col("common") / F.col("size")).alias("own_share")), "node")
    pivots = members.groupBy("band", "key").agg(F.min(F.struct("own_share", "node")).alias("pivot"), F.count("*").alias("n"))
    members = keep(members.join(pivots.where("n > 1"), ["band", "key"])
                   .select("band", "key", "node", F.col("pivot.node").alias("pivot")), "band-members")

    def sided(side: str) -> DataFrame:
        return able.select(*(F.col(c).alias(f"{c}_{side}") for c in able.columns))

    both = F.least("common_a", "common_b")
    possible = ((100 * both >= percent * (F.col("size_a") + F.col("size_b") - both))
                & (estimate("bits_a", "bits_b") >= least))
    pairs = (members.where("node != pivot").select(F.col("node").alias("node_a"), F.col("pivot").alias("node_b")).distinct()
             .join(sided("a"), "node_a").join(sided("b"), "node_b").where(possible))
    first = pairs.groupBy(F.col("node_a").alias("a")).agg(F.max_by("node_b", estimate("bits_a", "bits_b")).alias("b"))
    links = confirmed(first, sets, percent)
    grouped = components(links)

    label = F.coalesce("component", "node").alias("component")
    labelled = keep(members.select("node", "band", "key").join(grouped, "node", "left")
                    .select("node", "band", "key", label), "labelled-members")
    mixed = (labelled.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band", "key"))
    open_members = keep(labelled.join(mixed, ["band", "key"]).join(able, "node"), "open-members")
    left, right = (open_members.select(*(F.col(c).alias(f"{c}_{side}") for c in open_members.columns)) for side in "ab")
    first_shared = F.array_position(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), True) - 1
    rest = left.join(right, (F.col("band_a") == F.col("band_b")) & (F.col("key_a") == F.col("key_b"))
                     & (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b")) & possible
                     & (first_shared == F.col("band_a")))
    rest = keep(rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "candidates")
    grouped = components(links.unionByName(confirmed(rest, sets, percent)))

    named = nodes.select("node", "id").join(grouped, "node", "left").select("node", "id", label)
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    by_node = named.join(smallest, "component").select("node", "component_id")
    return signed.join(by_node, "node", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
