"""Column expressions for sitting dates and calendar weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
"""Lower-case month names as the debate exports spell them, January first."""


def month_number(mon: str | Column = "mon") -> Column:
    """1..12 for an exact lower-case month name, null for anything else (case-sensitive)."""
    c = F.col(mon) if isinstance(mon, str) else mon
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), c)
    return F.nullif(pos, F.lit(0)).cast("int")


def sitting_date(year: str | Column = "year", mon: str | Column = "mon",
                 day: str | Column = "day") -> Column:
    """The calendar date, or null when a part is missing or the date does not exist.

    ``try_make_timestamp_ntz`` returns null instead of raising, so one bad row
    only nulls its own date.
    """
    y = F.col(year) if isinstance(year, str) else year
    d = F.col(day) if isinstance(day, str) else day
    ts = F.try_make_timestamp_ntz(y, month_number(mon), d, F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def week_start(date: str | Column = "date") -> Column:
    """Monday on or before the date."""
    c = F.col(date) if isinstance(date, str) else date
    return F.trunc(c, "week")


def weekday_name(date: str | Column = "date") -> Column:
    """Full English weekday name (``Monday``..``Sunday``); null for a null date."""
    c = F.col(date) if isinstance(date, str) else date
    return F.date_format(c, "EEEE")
