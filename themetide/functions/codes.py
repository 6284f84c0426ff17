"""Column expressions for theme codes.

A theme code is a colon-separated path such as ``KX:07:c:02:a``: a root of two
capital letters, then alternately numeric and lower-case segments. The
expressions here clean, split and check codes without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from themetide.schemas import LEVELS, MAX_DEPTH

SEPARATOR = ":"

NULL_TOKENS = ("NULL", "")
"""Spellings of a missing code in the delivered data."""

CODE_PATTERN = r"^(?:[A-Z]{2}[:0-9a-z]*|[0-9]{2}:[0-9]{2})\z"
"""Format check for a code: two ASCII capitals then any digits, lower-case
letters and colons, or a numeric pair ``dd:dd``. ``\\z`` anchors at the true
end, so a trailing line feed does not pass."""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(tid: str | Column = "tid", null_tokens=NULL_TOKENS) -> Column:
    """The code with the null tokens turned into SQL null; anything else verbatim."""
    c = _col(tid)
    if not null_tokens:
        return c
    return F.when(c.isin(*null_tokens), F.lit(None).cast("string")).otherwise(c)


def code_parts(tid: str | Column = "tid") -> Column:
    """All colon-separated segments, empty ones included (``QA:`` gives ``QA`` and ``''``)."""
    return F.split(_col(tid), SEPARATOR, -1)


def code_depth(tid: str | Column = "tid") -> Column:
    """Number of segments; 0 for a null code."""
    return F.coalesce(F.size(code_parts(tid)), F.lit(0)).cast("int")


def code_segments(tid: str | Column = "tid") -> list[Column]:
    """``s1..s5``: segment i, null past the code's depth; segments past the fifth are dropped."""
    parts = code_parts(tid)
    return [F.get(parts, i).alias(name) for i, name in enumerate(LEVELS)]


def code_is_valid(tid: str | Column = "tid") -> Column:
    """True when a non-null code passes the format check; null for a null code."""
    return _col(tid).rlike(CODE_PATTERN)


def invalid_reason(tid: str | Column = "tid") -> Column:
    """``missing`` for a null code, ``malformed`` when the format check fails, else null."""
    c = _col(tid)
    return (F.when(c.isNull(), F.lit("missing"))
            .when(~code_is_valid(c), F.lit("malformed")))


def prefix_code(k: int, levels=LEVELS) -> Column:
    """The level-k code: segments s1..sk joined with colons."""
    if not 1 <= k <= MAX_DEPTH:
        raise ValueError(f"level must be 1..{MAX_DEPTH}, got {k}")
    return F.concat_ws(SEPARATOR, *[F.col(s) for s in levels[:k]])


def level_name(k: int) -> str:
    return LEVELS[k - 1]
