"""Small helpers for work inside Spark tasks: Arrow columns, word codes, packed arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themetide.session import fresh_folder

_BASE = np.uint64(0x9E3779B97F4A7C15)
LOWER_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from stored rows: an executor lost afterwards costs
    only its own tasks, and values made during a task never change between reads.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator works on, as ``id`` and UTF-8 ``text`` bytes (null: empty)."""
    text = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    return docs.select(docs[id_col].alias("id"), text.alias("text"))


def ascii_lower(column):
    """Lower-case A-Z only; every other character stays."""
    return F.translate(column, LOWER_LETTERS.upper(), LOWER_LETTERS)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batch_of(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    """An Arrow batch from tuples in the schema's column order."""
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class WordHashes(dict):
    """The 64-bit hash of each word, equal to Spark's ``xxhash64``; known words are looked up."""

    #: Words remembered at most; beyond that the memory starts anew.
    LIMIT = 300_000

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word, seed=42)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every ``length`` consecutive word hashes."""
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for k in range(length):
        hashes = hashes * _BASE + words[k:k + len(hashes)]
    hashes ^= hashes >> np.uint64(32)  # spread over the high bits too
    return hashes * _BASE


def pack(values: np.ndarray) -> bytes:
    """Compress an integer array byte plane by byte plane; small values take few bytes."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: bytes, dtype: type) -> np.ndarray:
    """The array that :func:`pack` compressed."""
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).reshape(-1).view(dtype)


def ramps(counts: np.ndarray) -> np.ndarray:
    """0..n-1 for every n in ``counts``, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
