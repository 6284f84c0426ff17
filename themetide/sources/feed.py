"""Parse the raw CSV delivery feed, one stored line at a time.

Each delivered file starts with the header ``id,filename,house,year,mon,day,
tid,tot``; every other line should be one record. Lines are split with a
regular expression evaluated on the JVM, typed against the declared schema
without inference, and every line that cannot be read is set aside with a
reason instead of being dropped or guessed at.

Splitting rules: one trailing carriage return is dropped; the comma separates
fields; a field wrapped in double quotes may hold commas, and a doubled quote
inside it is a quote. A field that is exactly ``NULL`` or empty is null. A line
is good when it has exactly eight fields and ``id``, ``year``, ``day`` and
``tot`` are null or, after trimming spaces, an optional minus and 1 to 18 ASCII
digits (``year`` and ``day`` also fitting 32 bits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themetide.schemas import OBSERVATION_COLUMNS

FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'
"""One field preceded by its comma (the line is matched with a comma prepended).
Possessive quantifiers keep matching linear on very long junk lines."""

INTEGER = r"^-?[0-9]{1,18}\z"
NULL_FIELDS = ("NULL", "")
INT32 = (-(2 ** 31), 2 ** 31 - 1)
NUMERIC = ("id", "year", "day", "tot")
INT_COLUMNS = ("year", "day")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def _spaces_trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +| +\z", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header, non-empty line with its parsed fields and ``reason`` (null when good).

    Columns: csv_file, line_no, text (as stored), reason, and the eight
    observation columns typed as declared (null on quarantined lines).
    """
    body = F.regexp_replace(F.col("text"), r"\r\z", "")
    framed = F.concat(F.lit(","), F.col("_body"))
    matches = F.regexp_extract_all(framed, F.lit(FIELD), 0)
    fields = F.regexp_extract_all(framed, F.lit(FIELD), 1)
    staged = (lines.where(F.col("line_no") != 1)
              .withColumn("_body", body)
              .where(F.col("_body") != "")
              .withColumn("_whole", F.array_join(matches, "") == framed)
              .withColumn("_f", F.transform(fields, _unquote)))
    raw = {c: F.get("_f", i) for i, c in enumerate(OBSERVATION_COLUMNS)}
    value = {c: F.when(~raw[c].isin(*NULL_FIELDS), raw[c]) for c in OBSERVATION_COLUMNS}
    digits = {c: _spaces_trimmed(value[c]) for c in NUMERIC}
    number_ok = F.lit(True)
    for c in NUMERIC:
        ok = value[c].isNull() | digits[c].rlike(INTEGER)
        if c in INT_COLUMNS:
            as_long = digits[c].try_cast("bigint")
            ok = ok & (value[c].isNull() | as_long.between(*INT32))
        number_ok = number_ok & F.coalesce(ok, F.lit(False))
    shape_ok = F.col("_whole") & (F.size("_f") == len(OBSERVATION_COLUMNS))
    reason = (F.when(~shape_ok, F.lit("fields"))
              .when(~number_ok, F.lit("number")))
    typed = {
        "id": digits["id"].cast("bigint"),
        "filename": value["filename"],
        "house": value["house"],
        "year": digits["year"].cast("int"),
        "mon": value["mon"],
        "day": digits["day"].cast("int"),
        "tid": value["tid"],
        "tot": digits["tot"].cast("bigint"),
    }
    good = reason.isNull()
    return staged.select(
        "csv_file", "line_no", "text", reason.alias("reason"),
        *[F.when(good, expr).alias(name) for name, expr in typed.items()])


def parse_observation_lines(lines: DataFrame) -> DataFrame:
    """Good lines as typed observation rows (repeated lines kept)."""
    return (classify_lines(lines).where(F.col("reason").isNull())
            .select("csv_file", "line_no", *OBSERVATION_COLUMNS))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as observations, as stored, with ``fields`` or ``number``."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("csv_file", "line_no", "text", "reason"))
