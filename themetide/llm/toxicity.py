"""Toxicity by a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct n-grams it holds, hashed into buckets. For each
bucket the ratio of its share among toxic and among clean training texts is
counted in Spark; the most telling buckets are kept, and a logistic regression
learns weights for them with the log ratios as feature values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themetide.llm.blocks import batch_of, keep, pack, rows_of, unpack

#: Lengths of the n-grams; spaces count, so word starts and ends do too.
ORDERS = (3, 4, 5)
BUCKETS = 1 << 20
#: Labelled rows that training uses at most, chosen by a hash of their ids.
TRAINING_ROWS = 30_000
#: Buckets that keep a weight.
FEATURES = 3_000
_BLOCK = BUCKETS // 32


def grams(text: str) -> np.ndarray:
    """Buckets of all n-grams of a text, with repeats."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    found, hashed = [], points
    for n in range(2, max(ORDERS) + 1):
        if len(points) < n:
            break
        hashed = hashed[:-1] * np.uint32(0x01000193) + points[n - 1:]
        if n in ORDERS:
            mixed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x85EBCA6B)
            found.append(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass
class Model:
    """Weight of each bucket (0: not a feature) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        found = grams(text)
        found = np.unique(found[self.weights[found] != 0])
        return _sigmoid(self.weights[found].sum(dtype=np.float64) + self.intercept)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _ratios(sample: DataFrame, totals: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratio of each bucket, and how telling it is; counted over the sample in Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int32)
        for label, text in rows_of(batches):
            seen[label, np.unique(grams(text))] += 1
        for block in range(BUCKETS // _BLOCK):
            part = np.ascontiguousarray(seen[:, block * _BLOCK:(block + 1) * _BLOCK]).reshape(-1)
            yield pa.record_batch({"block": [block], "counts": [pack(part)]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpack(x, np.int32).astype(np.int64) for x in table["counts"].to_pylist())
        return pa.table({"block": table["block"][:1], "counts": [pack(total)]})

    blocks = sample.mapInArrow(count, "block long, counts binary").groupBy("block").applyInArrow(add, "block long, counts binary")
    counts = np.zeros((2, BUCKETS))
    for block, packed in blocks.collect():
        counts[:, block * _BLOCK:(block + 1) * _BLOCK] = unpack(packed, np.int64).reshape(2, -1)
    shares = (counts + 1) / (np.array([[totals[0]], [totals[1]]]) + 2)
    ratio = np.log(shares[1] / shares[0])
    return ratio, np.abs((shares[1] - shares[0]) * ratio)


def _fit(rows: list[tuple[int, np.ndarray]], ratio: np.ndarray, steps: int = 300, rate: float = 0.01,
         penalty: float = 1e-3) -> Model:
    """Logistic regression on the rows' buckets by Adam; both labels weigh the same in all."""
    labels = np.array([label for label, _ in rows], float)
    sizes = np.array([len(found) for _, found in rows])
    features, columns = np.unique(np.concatenate([found for _, found in rows]), return_inverse=True)
    row, values = np.repeat(np.arange(len(rows)), sizes), ratio[features][columns]
    importance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(rows) - labels.sum()))
    weights, mean, square = (np.zeros(len(features) + 1) for _ in range(3))  # the last: the intercept
    for step in range(1, steps + 1):
        raw = np.bincount(row, weights[columns] * values, len(rows)) + weights[-1]
        error = (_sigmoid(raw) - labels) * importance
        slope = np.append(np.bincount(columns, error[row] * values, len(features)) + penalty * weights[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    table = np.zeros(BUCKETS, np.float32)
    table[features] = weights[:-1] * ratio[features]
    return Model(table, float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = TRAINING_ROWS) -> Model:
    """Learn from the texts of ``docs`` whose id has a label of 0 or 1 in ``labels``.

    At most ``max_rows`` labelled ids are used, chosen by a hash. An id labelled both ways
    counts as toxic. If only one label occurs, or none, every text scores its share (0 if none).
    """
    known = (labels.where(labels[label_col].isin(0, 1)).groupBy(labels[id_col].alias("id"))
             .agg(F.max(label_col).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    sample = keep(texts.join(F.broadcast(known), "id").select("label", "text"), "toxicity-sample")
    seen = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(seen) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 500.0 if 1 in seen else -500.0)
    ratio, telling = _ratios(sample, seen)
    chosen = np.zeros(BUCKETS, bool)
    chosen[np.argsort(-telling, kind="stable")[:FEATURES]] = True
    sent = sample.sparkSession.sparkContext.broadcast(chosen)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("label", pa.int32()), ("found", pa.binary())])
        for batch in batches:
            rows = ((label, grams(text)) for label, text in rows_of([batch]))
            yield batch_of(schema, [(label, np.unique(g[sent.value[g]]).tobytes()) for label, g in rows])

    rows = sample.mapInArrow(select, "label int, found binary").collect()
    return _fit([(r.label, np.frombuffer(r.found, np.uint32)) for r in rows], ratio)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row; null counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(sent.value.score(text)) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["id"], "score": pa.array(scores, pa.float64())})

    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return texts.mapInArrow(rate, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double")
