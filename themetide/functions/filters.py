"""Membership filters of bounded size, built and probed with DataFrame functions only.

A filter is a table of 64-bit words (``cell``, ``bits``); each key sets three bits of one
word. It never has more than ``MAX_CELLS`` rows, so it may be sent to every
executor at any input size. A filter too small for its keys lets more rows pass,
which costs time but changes no result, as callers check the passing rows exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a filter at most: 16 bytes each, 32 MB in all.
MAX_CELLS = 1 << 21


def cells_for(n_keys: int) -> int:
    """Words for about 16 bits a key, within the bound."""
    return min(MAX_CELLS, max(64, n_keys // 4))


def _cell(key: Column, cells: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(cells))


def _bit(key: Column, k: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(k)), F.lit(64)).cast("int")


def _mask(key: Column) -> Column:
    one = F.lit(1).cast("long")
    masks = [F.call_function("shiftleft", one, _bit(key, k)) for k in range(3)]
    return masks[0].bitwiseOR(masks[1]).bitwiseOR(masks[2])


def key_filter(keys: DataFrame, key: str, cells: int) -> DataFrame:
    """The filter of all values in column ``key``."""
    return keys.groupBy(_cell(F.col(key), cells).alias("cell")).agg(F.bit_or(_mask(F.col(key))).alias("bits"))


def repeat_filter(rows: DataFrame, key: str, cells: int) -> DataFrame:
    """The filter of bits that two or more rows set: every repeated value passes, few others do."""
    bits = F.explode(F.array_distinct(F.array(*[_bit(F.col(key), k) for k in range(3)])))
    twice = (rows.select(_cell(F.col(key), cells).alias("cell"), bits.alias("bit"))
             .groupBy("cell", "bit").agg(F.count("*").alias("n")).where("n > 1"))
    return twice.groupBy("cell").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))


def with_match(rows: DataFrame, key: str, built: DataFrame, cells: int, name: str) -> DataFrame:
    """Add the boolean column ``name``: whether the row's key may be in the filter."""
    small = F.broadcast(built.select(F.col("cell").alias(f"{name}_cell"), F.col("bits").alias(f"{name}_bits")))
    mask = _mask(F.col(key))
    joined = rows.join(small, _cell(F.col(key), cells) == F.col(f"{name}_cell"), "left")
    match = F.coalesce(F.col(f"{name}_bits").bitwiseAND(mask) == mask, F.lit(False))
    return joined.withColumn(name, match).drop(f"{name}_cell", f"{name}_bits")
