"""Taxonomy of thematic headings and its coverage of the data's codes.

The headings file is a fixed-size dimension (a few thousand lines), so its
lookup is broadcast once its size has been checked. Headings are only used to
measure coverage; they are never joined onto results.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themetide.functions.codes import SEPARATOR, code_depth, code_is_valid
from themetide.operators.anomalies import ranked
from themetide.schemas import LEVELS


def taxonomy_codes(taxonomy: DataFrame) -> DataFrame:
    """Each heading line's code: its non-null, non-empty segments joined in order.

    Segments are kept verbatim (a leading space stays, ``01`` keeps its zero);
    a gap is skipped, so ``QA, '', b`` gives ``QA:b``. Lines without any
    segment are left out.
    """
    segs = [F.nullif(F.col(s), F.lit("")) for s in LEVELS]
    return (taxonomy.select("line_no", F.concat_ws(SEPARATOR, *segs).alias("tid"),
                            "thematicheading")
            .where(F.col("tid") != ""))


def taxonomy_lookup(codes: DataFrame) -> DataFrame:
    """One row per code, from its line with the largest ``line_no`` (the later line wins)."""
    last = F.row_number().over(Window.partitionBy("tid").orderBy(F.desc("line_no")))
    return (codes.withColumn("_r", last).where(F.col("_r") == 1)
            .select("tid", "line_no", "thematicheading", code_depth("tid").alias("depth")))


def taxonomy_duplicates(codes: DataFrame) -> DataFrame:
    """Codes defined on two or more lines, with the heading that wins."""
    return (codes.groupBy("tid")
            .agg(F.count("*").alias("lines"),
                 F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no"),
                 F.count_distinct("thematicheading").alias("headings"),
                 F.max_by(F.struct("thematicheading"), "line_no").alias("_kept"))
            .where(F.col("lines") >= 2)
            .select("tid", "lines", "first_line_no", "last_line_no", "headings",
                    F.col("_kept.thematicheading").alias("kept_heading")))


def distinct_codes(validated: DataFrame) -> DataFrame:
    """Every distinct code with its fact count; the missing code is one more row."""
    return validated.groupBy("tid").agg(F.count("*").alias("rows"))


def matched_codes(validated: DataFrame, lookup: DataFrame) -> DataFrame:
    """The data's distinct codes that have a heading, with that heading."""
    codes = validated.where(F.col("tid").isNotNull()).select("tid").distinct()
    return codes.join(lookup.select("tid", "thematicheading"), "tid")


def unmatched_codes(validated: DataFrame, lookup: DataFrame) -> DataFrame:
    """The data's codes without a heading, with fact counts; a null code is one of them."""
    return distinct_codes(validated).join(lookup.select("tid"),
                                          "tid", "left_anti")


def unmatched_code_sample(unmatched: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` unmatched non-null codes in code-point order."""
    top = ranked(unmatched.where(F.col("tid").isNotNull()), [F.asc("tid")], limit)
    return top.select("position", "tid")


def taxonomy_coverage(validated: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct data codes (null counted once), lookup size, matched and unmatched with shares."""
    side = lookup.select("tid", F.lit(True).alias("_hit"))
    data = validated.select("tid").distinct().join(side, "tid", "left")
    in_taxonomy = lookup.agg(F.count("*")).scalar()
    counted = data.agg(F.count("*").alias("codes_in_data"),
                       F.count_if(F.col("_hit")).alias("matched"))
    n = F.col("codes_in_data")

    def share(part):
        return F.coalesce(F.bround(F.try_divide(F.lit(100.0) * part, n.cast("double")), 1),
                          F.lit(0.0))

    return counted.select(
        "codes_in_data", in_taxonomy.alias("codes_in_taxonomy"), "matched",
        (n - F.col("matched")).alias("unmatched"),
        share(F.col("matched")).alias("matched_pct"),
        share(n - F.col("matched")).alias("unmatched_pct"))


def _spellings(form: Column) -> Column:
    """``form`` and all ways to delete one of its characters: any two forms one edit apart share one."""
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(form), F.lit(1))),
                      lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))
    return F.array_distinct(F.array_append(cut, form))


def code_suggestions(unmatched: DataFrame, lookup: DataFrame) -> DataFrame:
    """Headings that each misspelt code may stand for: those nearest to it, at most one edit away.

    Only letters and digits are compared, and the case of A-Z doesn't matter. Well-formed codes right below a code with a heading
    are no misspellings and are left out. Returns ``tid``, ``rows``, ``suggested_tid``, ``thematicheading`` and
    ``distance``; ties give several rows, and a code without suggestion one row with nulls.
    """
    plain = F.translate(F.regexp_replace("tid", r"[^\p{L}\p{Nd}]", ""), ascii_uppercase, ascii_lowercase)
    parent = F.regexp_extract("tid", r"(?s)^(.*):[^:]+\z", 1)
    codes = unmatched.where(F.col("tid").isNotNull()).select(
        "tid", "rows", plain.alias("form"), F.when(code_is_valid("tid") & F.col("tid").rlike(r"(?s):[^:]+\z"), parent).alias("parent"))
    codes = codes.join(lookup.select(F.col("tid").alias("parent")), "parent", "left_anti").drop("parent")
    headings = lookup.select(F.col("tid").alias("suggested_tid"), "thematicheading", plain.alias("heading_form"))
    longest = headings.agg(F.max(F.length("heading_form"))).scalar()  # longer codes match nothing
    near = (codes.where(F.length("form") <= longest + 1).select("tid", "form", F.explode(_spellings(F.col("form"))).alias("spelling"))
            .join(headings.select("*", F.explode(_spellings(F.col("heading_form"))).alias("spelling")), "spelling")
            .select("tid", "suggested_tid", "thematicheading", F.levenshtein("form", "heading_form").alias("distance"))
            .where("distance <= 1").distinct())
    nearest = near.withColumn("least", F.min("distance").over(Window.partitionBy("tid"))).where("distance = least")
    return codes.select("tid", "rows").join(nearest.drop("least"), "tid", "left")
