"""Exact Jaccard join of word shingle sets with adaptive multi-match prefixes.

All shingles have one global order, that of their hashes. Let ``d`` be how many shingles of a
set a similar one may lack. Two similar sets share at least one of their first ``d + 1``
shingles, and at least ``d + 2`` of their first ``2 * (d + 1)``: each lengthening of the prefix
demands as many more matches. The second bound alone rules out most documents, those with
too many shingles of their own.

What is left pairs up by common prefix shingles, as long as the estimated number of
candidates, from the shingles' frequencies, is low. A document with a costly prefix takes
its whole set instead and must match another in 16 shingles at once (at 90 %): each key joins
the first shingles in 16 further orders, and 128 such keys miss a similar pair once in 10^11.
Documents with too many shingles that no other costly one has are out here too.

Of a large group of copies each one is first compared with the most typical text near it. A
copy is covered if it is similar to that text, not smaller, and shares nothing with any other
document that the typical text lacks: whatever is similar to the copy is then similar to the
typical text too. Covered copies take no further part, so neither do they meet each other. Only
the other documents meet by their keys, where a group holds one small enough to be similar.

Documents with the same set are one node. All links are confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themetide.llm.blocks import WordHashes, batch_of, id_and_bytes, keep, pack, rows_of, unpack
from themetide.llm.components import components
from themetide.llm.filters import cells_for, key_filter, with_match
from themetide.llm.near_duplicates import MINIMA, confirmed, estimate, low_bits, minima, own_shingles, set_hash, shingle_set

#: Meetings by a common prefix shingle, from which on a document's prefix is too costly.
COSTLY = 2000
#: Keys that find the typical text near a document, and minima in each.
_NEAR = (8, 8)
#: Chance that a pair of just the wanted similarity shares a key of several shingles.
_KEY_CHANCE = 0.185


def _lacking(size: int | Column, percent: int):
    """How many shingles of a set another may lack to be similar."""
    share = size * (100 - percent)
    return F.floor(share / 100) if isinstance(size, Column) else share // 100


def _matches(size: Column, percent: int) -> Column:
    """Prefix shingles that a set shares with a similar one, at least; the smallest of such has ``percent`` of its size."""
    smallest = F.ceil(size * percent / 100)
    return F.least(_lacking(smallest, percent) + 2, smallest)


def _signed(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, ``node`` (hash of the set, null if empty) and ``prefix``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            schema = pa.schema([("id", batch.schema.field("id").type), ("n_shingles", pa.int64()), ("node", pa.int64()),
                                ("prefix", pa.list_(pa.int64()))])
            rows = []
            for doc_id, text in rows_of([batch]):
                words = known.of(text.lower().split())
                shingles = shingle_set(words, size) if len(words) else words
                prefix = shingles[:2 * (_lacking(len(shingles), percent) + 1)]
                rows.append((doc_id, len(shingles), set_hash(shingles) if len(words) else None, prefix.view(np.int64)))
            yield batch_of(schema, rows)

    id_type = docs.schema[id_col].dataType.simpleString()
    return keep(id_and_bytes(docs, id_col, text_col).mapInArrow(
        sign, f"id {id_type}, n_shingles long, node long, prefix array<long>"), "prefixes")


def _with_partners(nodes: DataFrame, percent: int) -> DataFrame:
    """The nodes of which enough prefix shingles occur in other nodes' prefixes too."""
    tokens = nodes.select("node", F.explode("prefix").alias("token"))
    single = tokens.groupBy("token").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
    own = single.groupBy("node").agg(F.count("*").alias("own"))
    shared = F.size("prefix") - F.coalesce("own", F.lit(0))
    return keep(nodes.join(own, "node", "left").where(shared >= _matches(F.col("size"), percent)).drop("own"), "nodes")


def _sets(docs: DataFrame, id_col: str, text_col: str, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and packed shingle set of the given nodes, from the text of one document each."""
    cells = cells_for(nodes.count())
    texts = with_match(id_and_bytes(docs, id_col, text_col), "id", key_filter(nodes, "id", cells), cells, "wanted")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sets = [shingle_set(known.of(text.lower().split()), size) for text in batch["text"].to_pylist()]
            packed = [pack(np.diff(s, prepend=np.uint64(0))) for s in sets]
            yield pa.record_batch({"node": pa.array(map(set_hash, sets), pa.int64()), "shingles": pa.array(packed, pa.binary())})

    found = texts.where("wanted").select("text").mapInArrow(shingle, "node long, shingles binary")
    return keep(found.join(nodes.select("node"), "node", "semi").dropDuplicates(["node"]), "shingle-sets")


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``keys`` of several shingles at once, looser keys ``near``, and the packed low bits of their minima."""
    together = max(2, round(math.log(_KEY_CHANCE) / math.log(percent / 100))) if percent < 100 else 16
    draws = MINIMA // together

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixers = np.random.default_rng(3).integers(1, 1 << 63, (draws, together), np.uint64)
        near_mixers = np.random.default_rng(4).integers(1, 1 << 63, _NEAR, np.uint64)

        def mixed(least: np.ndarray, factors: np.ndarray) -> np.ndarray:
            return (least[:factors.size].reshape(factors.shape) * factors).sum(axis=1, dtype=np.uint64).view(np.int64)

        longs = pa.list_(pa.int64())
        for batch in batches:
            keys, near, bits = [], [], []
            for packed in batch["shingles"].to_pylist():
                least = minima(np.cumsum(unpack(packed, np.uint64), dtype=np.uint64), MINIMA)
                bits.append(low_bits(least))
                keys.append(mixed(least, mixers))
                near.append(mixed(least, near_mixers))
            yield pa.record_batch({"node": batch["node"], "keys": pa.array(keys, longs), "near": pa.array(near, longs),
                                   "bits": pa.array(bits, longs)})

    return sets.select("node", "shingles").mapInArrow(sign, "node long, keys array<long>, near array<long>, bits array<long>")


def _sided(rows: DataFrame, side: str) -> DataFrame:
    return rows.select(*(F.col(c).alias(f"{c}_{side}") for c in rows.columns))


def _sizes_fit(percent: int) -> Column:
    return 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")


def _by_prefix(members: DataFrame, percent: int) -> DataFrame:
    """Pairs with enough common prefix shingles, at least one of each pair not costly."""
    left, right = _sided(members.where("not costly"), "a"), _sided(members, "b")
    meet = left.join(right, (F.col("token_a") == F.col("token_b")) & _sizes_fit(percent)
                     & ((F.col("node_a") < F.col("node_b")) | (F.col("costly_b") & (F.col("node_a") != F.col("node_b")))))
    smaller = F.least("size_a", "size_b")
    return (meet.groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"), smaller.alias("smaller"))
            .agg(F.count("*").alias("common"))
            .where(F.col("common") >= F.least(_lacking(F.col("smaller"), percent) + 2, F.col("smaller"))).select("a", "b"))


def _typical_links(costly: DataFrame, alike: Column, sets: DataFrame, percent: int) -> DataFrame:
    """Links of nodes (``a``) to the most typical node near them (``b``), and whether it covers them.

    Typical is what has the least share of shingles of its own. Covering nodes come first in the order
    of size, common shingles and number, so no two nodes cover each other.
    """
    order = F.struct((1 - F.col("common") / F.col("size")).alias("own_share"), "size", "node")
    places = costly.select("node", order.alias("place"), F.explode(F.array_distinct("near")).alias("key"))
    pivot = F.min("place").over(Window.partitionBy("key"))["node"]
    signs = costly.select("node", "size", "common", "bits")
    pairs = (places.select(F.col("node").alias("node_a"), pivot.alias("node_b")).where("node_a != node_b").distinct()
             .join(_sided(signs, "a"), "node_a").join(_sided(signs, "b"), "node_b").where(alike))
    nearest = pairs.groupBy(F.col("node_a").alias("a")).agg(F.max_by("node_b", estimate("bits_a", "bits_b")).alias("b"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("both", pa.int64())])
        for batch in batches:
            rows = []
            for a, b, left, right in rows_of([batch]):
                left, right = (np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in (left, right))
                rows.append((a, b, len(np.intersect1d(left, right, assume_unique=True))))
            yield batch_of(schema, rows)

    with_sets = (nearest.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
                 .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))
    shared = with_sets.select("a", "b", "left", "right").mapInArrow(count, "a long, b long, both long")
    sizes = costly.select("node", "size", "common")
    shared = (shared.join(_sided(sizes, "a").withColumnRenamed("node_a", "a"), "a")
              .join(_sided(sizes, "b").withColumnRenamed("node_b", "b"), "b"))
    first = F.struct("size_b", -F.col("common_b"), "b") < F.struct("size_a", -F.col("common_a"), "a")
    return keep(shared.where(100 * F.col("both") >= percent * (F.col("size_a") + F.col("size_b") - F.col("both")))
                .select("a", "b", ((F.col("both") == F.col("common_a")) & first).alias("covered")), "typical-links")


def similarity_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                      percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Words are separated by ASCII white space, A-Z lower-cased. Returns a row for each input row:
    ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, the smallest id reachable over
    links. A text of fewer than ``shingle_words`` words is one shingle; null and empty texts have none and
    are linked with nothing.
    """
    signed = _signed(docs, id_col, text_col, shingle_words, percent)
    nodes = keep(signed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.any_value("n_shingles").alias("size"), F.any_value("prefix").alias("prefix")), "nodes")
    able = _with_partners(_with_partners(nodes, percent), percent)
    sets = _sets(docs, id_col, text_col, able, shingle_words)

    tokens = able.select("node", "size", F.explode("prefix").alias("token"))
    often = tokens.groupBy("token").agg((F.count("*") - 1).alias("others")).where("others > 0")
    members = keep(tokens.join(often, "token"), "prefix-members")
    weights = members.groupBy("node", "size").agg(F.sum("others").alias("meetings"))
    weights = keep(weights.withColumn("costly", F.col("meetings") > COSTLY), "weights")
    links = confirmed(keep(_by_prefix(members.drop("others").join(weights.select("node", "costly"), "node"), percent),
                           "candidates"), sets, percent)

    costly = weights.where("costly").select("node", "size")
    costly_sets = keep(sets.join(costly, "node", "semi"), "costly-sets")
    common = F.col("size") - F.coalesce("own", F.lit(0))  # what a costly node can share with another one
    costly = (costly.join(own_shingles(costly_sets), "node", "left").withColumn("common", common).drop("own")
              .where(100 * F.col("common") >= percent * F.col("size")))
    costly = keep(_keys(costly_sets, percent).join(costly, "node"), "costly-nodes")
    wanted = percent / 100
    least = wanted - 5 * math.sqrt((1 + wanted) * (1 - wanted) / MINIMA)  # five standard deviations below
    both = F.least("common_a", "common_b")
    alike = ((100 * both >= percent * (F.col("size_a") + F.col("size_b") - both))
             & (estimate("bits_a", "bits_b") >= least))

    typical = _typical_links(costly, alike, sets, percent)
    links = keep(links.unionByName(typical.select("a", "b")), "links")
    grouped = components(links)

    label = F.coalesce("component", "node").alias("component")
    apart = (costly.drop("near").join(typical.where("covered").select(F.col("a").alias("node")), "node", "anti")
             .join(grouped, "node", "left").select("node", "size", "common", "keys", "bits", label))
    # No set larger than this is similar, as no more than ``common`` shingles can be shared.
    largest = F.floor(F.col("common") * (100 + percent) / percent) - F.col("size")
    group = Window.partitionBy("key")
    meeting = (apart.select("node", "component", "size", largest.alias("largest"), F.explode(F.array_distinct("keys")).alias("key"))
               .select("*", F.min("component").over(group).alias("low"), F.max("component").over(group).alias("high"),
                       F.min("size").over(group).alias("smallest"))
               .where("low < high and smallest <= largest").select("key", "node"))
    apart = keep(keep(meeting, "keys").join(apart, "node"), "apart")
    first_common = F.array_position(F.zip_with("keys_a", "keys_b", lambda x, y: x == y), True).cast("int")
    rest = _sided(apart, "a").join(_sided(apart, "b"), (F.col("key_a") == F.col("key_b")) & (F.col("node_a") < F.col("node_b"))
                                   & (F.col("component_a") != F.col("component_b")) & alike
                                   & (F.get("keys_a", first_common - 1) == F.col("key_a")))  # each pair once
    rest = keep(rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "candidates")
    grouped = components(links.unionByName(confirmed(rest, sets, percent)))

    named = nodes.select("node", "id").join(grouped, "node", "left").select("node", "id", label)
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    by_node = named.join(smallest, "component").select("node", "component_id")
    return signed.join(by_node, "node", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
