"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves. Within a group they stand by id; every eight consecutive nodes
become one, up to the group's own root, and the groups' roots become the dataset's root
in the same way. A copy of the dataset can then be checked row by row against the
manifest: changed, missing and added rows show, and no row vouches for another.

Where a leaf stands follows without sorting the rows. The ids of a group form a bitmap
of 64-bit words, without the empty ones, merged from all tasks; a directory holds the
number of set bits before each word. A row's place is that number plus the set bits below its own.
Nodes are then keyed by place, gathered in arrays of 512 slots and reduced by three levels at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themetide.llm.blocks import batch_of, keep, rows_of

#: Nodes that become one node of the next level.
RUN = 8
#: Levels that one task reduces at a time, and the nodes that it holds for that.
LEVELS = 3
SPAN = RUN ** LEVELS

_TOP = "top"  # name of the tree over the groups; groups are named "" (null) or "=" and their value
_PATH = "array<struct<run:array<string>,slot:int>>"
_PATH_TYPE = pa.list_(pa.struct([("run", pa.list_(pa.string())), ("slot", pa.int32())]))


@dataclass
class Manifest:
    """``places``: the bitmaps and their directory; ``bundles``: leaves by place, with the path to the root."""

    places: DataFrame
    bundles: DataFrame


def _sha(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value's byte count, a colon and the value; ``-`` where it is null."""
    text = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def _leaves(docs: DataFrame, columns: list[str], id_col: str, group_col: str) -> DataFrame:
    """``tree``, ``id`` and ``leaf``; of rows with the same group and id, the smallest digest."""
    tree = F.coalesce(F.concat(F.lit("="), docs[group_col].cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), docs[id_col].cast("long").alias("id"),
                       row_digest(*(docs[c] for c in columns)).alias("leaf"))
    return keep(rows.groupBy("tree", "id").agg(F.min("leaf").alias("leaf")), "leaves")


def _before(rows: DataFrame, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows that come earlier in ``order``."""
    rows = keep(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    parts = rows.groupBy("part").agg(F.sum(value).alias("total"))  # a row per partition
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(F.broadcast(parts), "part")
            .withColumn("before", F.col("start") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("part", "start"))


def _bit() -> Column:
    return F.col("id").bitwiseAND(F.lit(63)).cast("int")


def _places(leaves: DataFrame) -> DataFrame:
    """Per tree and word of its bitmap: the bits, the leaves ``before`` it and the ``size`` of the tree."""
    words = (leaves.where("id is not null").groupBy("tree", F.shiftright("id", 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit())).alias("bits"))
             .withColumn("n", F.bit_count("bits").cast("long")))
    words = keep(_before(words, ["tree", "word"], "n"), "places")
    trees = words.groupBy("tree").agg(F.min("before").alias("first"), F.sum("n").alias("size"))
    return words.join(trees, "tree").select("tree", "word", "bits", (F.col("before") - F.col("first")).alias("before"), "size")


def _placed(leaves: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``index``, the leaf's place in its tree (null if the tree has no such id), and the tree's ``size``."""
    lower = F.call_function("shiftleft", F.lit(-1).cast("long"), _bit())
    is_set = F.call_function("shiftright", F.col("bits"), _bit()).bitwiseAND(F.lit(1)) == 1
    index = F.when(is_set, F.col("before") + F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(lower))))
    return (leaves.withColumn("word", F.shiftright("id", 6)).join(places, ["tree", "word"], "left")
            .select("tree", "id", "leaf", index.alias("index"), "size"))


def _height(size: Column) -> Column:
    """Levels above ``size`` nodes: how often eight can be divided out, rounded up."""
    return F.length(F.conv((size - 1).cast("string"), 10, 8)) - (size == 1).cast("int")


def _bundled(nodes: DataFrame, *more: str) -> DataFrame:
    """Gather nodes (``tree``, ``height``, ``index``, ``digest``) in arrays of ``SPAN`` consecutive ones."""
    slot = F.struct((F.col("index") % SPAN).cast("int").alias("slot"), "digest", *more)
    return keep(nodes.groupBy("tree", "height", F.floor(F.col("index") / SPAN).alias("bundle"))
                .agg(F.array_sort(F.collect_list(slot)).alias("slots")), "bundles")


def _levels(digests: list[str], height: int) -> list[list[str]]:
    """The nodes of a bundle, level by level; the last level is one node."""
    levels = [digests]
    for _ in range(min(height, LEVELS)):
        below = levels[-1]
        levels.append([_sha(below[k:k + RUN]) for k in range(0, len(below), RUN)])
    return levels


def _path(levels: list[list[str]], at: int) -> list[dict]:
    """The run and the slot in it that node ``at`` has on each level below the bundle's root."""
    path = []
    for level in levels[:-1]:
        start = at - at % RUN
        path.append({"run": level[start:start + RUN], "slot": at - start})
        at //= RUN
    return path


def _reduced(bundles: DataFrame) -> DataFrame:
    """One node for each bundle."""
    schema = pa.schema([("tree", pa.string()), ("height", pa.int32()), ("index", pa.int64()), ("digest", pa.string())])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of(schema, [(tree, max(height - LEVELS, 0), bundle, _levels(slots, height)[-1][0])
                                    for tree, height, bundle, slots in rows_of([batch])])

    return bundles.select("tree", "height", "bundle", "slots.digest").mapInArrow(
        reduce, "tree string, height int, index long, digest string")


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The bundles of every third level, lowest first, and the one node left of each tree."""
    rounds, more = [], [c for c in nodes.columns if c == "id"]
    height = nodes.agg(F.max("height")).first()[0] or 0
    while not rounds or height > 0:
        rounds.append(_bundled(nodes, *more))
        nodes, more, height = _reduced(rounds[-1]), [], height - LEVELS
    return rounds, nodes


def _paths_down(bundles: DataFrame, paths: DataFrame) -> DataFrame:
    """From the paths of bundles to those of their nodes: ``tree``, ``bundle`` (the node's place), ``path``."""
    schema = pa.schema([("tree", pa.string()), ("bundle", pa.int64()), ("path", _PATH_TYPE)])

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, height, bundle, digests, above in rows_of(batches):
            levels = _levels(digests, height)
            yield batch_of(schema, [(tree, bundle * SPAN + k, _path(levels, k) + above) for k in range(len(digests))])

    return bundles.join(paths, ["tree", "bundle"]).select("tree", "height", "bundle", "slots.digest", "path").mapInArrow(
        descend, f"tree string, bundle long, path {_PATH}")


def build(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang") -> Manifest:
    """The manifest of ``docs`` over the given columns; each group is a tree of its own.

    Ids are integers. Groups stand by name, null first. Rows without an id aren't covered. Rows that share group
    and id are one leaf, the smallest of their digests, so that repeated rows change nothing.
    """
    leaves = _leaves(docs, columns, id_col, group_col)
    places = _places(leaves)
    nodes = _placed(leaves.where("id is not null"), places).select(
        "tree", _height(F.col("size")).alias("height"), "index", F.col("leaf").alias("digest"), "id")
    rounds, subroots = _grown(nodes)

    subroots = keep(_before(subroots.select("tree", "digest", F.lit(1).cast("long").alias("n")), ["tree"], "n"), "subroots")
    groups = max(subroots.count(), 1)
    top_rounds, root = _grown(subroots.select(F.lit(_TOP).alias("tree"), _height(F.lit(groups)).alias("height"),
                                              F.col("before").alias("index"), "digest"))
    paths = root.select("tree", F.col("index").alias("bundle"), F.array().cast(_PATH).alias("path"))
    for bundles in reversed(top_rounds):
        paths = _paths_down(bundles, paths)
    top = root.first()
    named = subroots.select("tree", F.col("digest").alias("subroot"), F.col("before").alias("bundle"),
                            F.lit(top.digest if top else None).cast("string").alias("root"))
    paths = paths.select("bundle", "path").join(named, "bundle").select("tree", F.lit(0).cast("long").alias("bundle"), "path")
    for bundles in reversed(rounds[1:]):
        paths = _paths_down(bundles, paths)
    bundles = rounds[0].join(paths, ["tree", "bundle"]).join(named.select("tree", "subroot", "root"), "tree")
    return Manifest(places, keep(bundles, "manifest"))


def _folded(digest: str, path: list[dict]) -> str:
    """The root that follows from a node and the runs it stands in."""
    for step in path:
        run = list(step["run"])
        run[step["slot"]] = digest
        digest = _sha(run)
    return digest


def verify(manifest: Manifest, copy: DataFrame, columns: list[str], id_col: str = "doc_id",
           group_col: str = "lang") -> DataFrame:
    """Check a copy of the dataset row by row.

    Returns a row per leaf: ``doc_id``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256`` (digest of all
    sibling nodes, from the leaf's level up), ``folded_root`` (what the copy's row and those siblings give) and ``verified``.
    A row that the copy lacks has no ``folded_root``; one that only the copy has, or that has no id, has nothing else
    than its id. Neither is verified.
    """
    claims = keep(_placed(_leaves(copy, columns, id_col, group_col), manifest.places), "claims")
    claimed = (claims.where("index is not null").groupBy("tree", F.floor(F.col("index") / SPAN).alias("bundle"))
               .agg(F.collect_list(F.struct((F.col("index") % SPAN).cast("int").alias("slot"), "leaf")).alias("claimed")))
    schema = pa.schema([("doc_id", pa.int64())] + [(name, pa.string()) for name in (
        "leaf", "subroot", "root", "proof_sha256", "folded_root")] + [("verified", pa.bool_())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for height, slots, above, subroot, root, given in rows_of(batches):
            levels, found, rows = _levels([s["digest"] for s in slots], height), {}, []
            for claim in given or ():
                found[claim["slot"]] = claim["leaf"]
            for k, slot in enumerate(slots):
                path = _path(levels, k) + above
                siblings = [node for step in path for at, node in enumerate(step["run"]) if at != step["slot"]]
                folded = _folded(found[k], path) if k in found else None
                rows.append((slot["id"], slot["digest"], subroot, root, _sha(siblings), folded, folded == root))
            yield batch_of(schema, rows)

    types = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
             "verified boolean")
    checked = (manifest.bundles.join(claimed, ["tree", "bundle"], "left")
               .select("height", "slots", "path", "subroot", "root", "claimed").mapInArrow(check, types))
    none = [F.lit(None).cast("string").alias(name) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
    return checked.unionByName(claims.where("index is null").select(
        F.col("id").alias("doc_id"), *none, F.lit(False).alias("verified")))
