"""Baseline statistics and an exact threshold test for z-scores.

A z-score compared against a threshold flips on rounding: for the series
``9,3,3,3,7,6,6,4,4,5`` the first value has z exactly 2, yet a floating-point
standard deviation may come out as 1.9999999999999998 depending on how the
rows were partitioned. The flag is therefore decided on exact integer moments
``n``, ``S = sum(x)`` and ``Q = sum(x*x)`` held as decimals:

    |z| > t  <=>  (n*x - S)^2 * (n - 1) > t^2 * n * V,   V = n*Q - S^2

``V = 0`` marks a constant (or one-row) series, whose deviation is replaced by
1.0. The reported mean, deviation and z remain doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def moment_aggregates(x: str = "count") -> list[Column]:
    """Aggregates giving ``_n``, ``_s`` and ``_q`` (count, exact sum and sum of squares)."""
    xd = F.col(x).cast(EXACT)
    return [F.count(x).alias("_n"), F.sum(xd).alias("_s"), F.sum(xd * xd).alias("_q")]


def spread(n: Column, s: Column, q: Column) -> Column:
    """``V = n*Q - S^2``, exact; ``n*(n-1)`` times the sample variance."""
    return n.cast(EXACT) * q - s * s


def guarded_deviation(n: Column, v: Column) -> Column:
    """Sample standard deviation, 1.0 where it is 0 or undefined."""
    sd = F.sqrt(v.cast("double") / (n * (n - F.lit(1))).cast("double"))
    return F.when((n >= 2) & (v > 0), sd).otherwise(F.lit(1.0))


def exceeds(x: Column, n: Column, s: Column, v: Column, threshold: float) -> Column:
    """Exact ``|x - mean| / sd > threshold`` from integer moments; false for V = 0.

    The threshold's square is written as an integer over a power of ten so that
    both sides of the comparison stay integral decimals.
    """
    t = Decimal(repr(float(threshold)))
    t2 = t * t
    scale = max(0, -t2.as_tuple().exponent)
    numerator = int(t2.scaleb(scale))
    dev = n.cast(EXACT) * x.cast(EXACT) - s
    lhs = dev * dev * (n - F.lit(1)).cast(EXACT) * F.lit(10 ** scale).cast(EXACT)
    rhs = F.lit(numerator).cast(EXACT) * n.cast(EXACT) * v
    return F.coalesce((v > 0) & (lhs > rhs), F.lit(False))


def exceeds_unit(x: Column, n: Column, s: Column, threshold: float) -> Column:
    """Exact ``|x - S/n| > threshold``: the test when the deviation is guarded to 1.0."""
    t = Decimal(repr(float(threshold)))
    t2 = t * t
    scale = max(0, -t2.as_tuple().exponent)
    numerator = int(t2.scaleb(scale))
    dev = n.cast(EXACT) * x.cast(EXACT) - s
    nd = n.cast(EXACT)
    return F.coalesce((n > 0) & (dev * dev * F.lit(10 ** scale).cast(EXACT)
                                 > F.lit(numerator).cast(EXACT) * nd * nd), F.lit(False))
