"""What single debates are about, compared with all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themetide.functions.codes import prefix_code

SIGNIFICANT = 3.84
"""Log-likelihood from which a difference is significant at the 5% level."""


def _term(count: Column, expected: Column) -> Column:
    """A cell's part of the log-likelihood; 0 for an empty cell."""
    return F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)


def debate_key_themes(validated: DataFrame, lookup: DataFrame, limit: int = 10) -> DataFrame:
    """The themes (first two code segments) that a debate mentions far more than others do.

    A theme's count in the debate is compared with its count elsewhere by the
    log-likelihood ratio; up to ``limit`` significant ones per debate, the strongest first.
    The totals per theme are a small table; a debate holds a bounded number of themes.
    """
    counts = (validated.where(F.col("s2").isNotNull()).groupBy("filename", prefix_code(2).alias("tid"))
              .agg(F.coalesce(F.sum("tot"), F.lit(0)).alias("count")))
    everything = counts.agg(F.sum("count")).scalar()
    debate = F.sum("count").over(Window.partitionBy("filename"))
    themes = counts.groupBy("tid").agg(F.sum("count").alias("theme"))
    cells = (counts.withColumns({"debate": debate, "everything": everything}).where("count > 0").join(themes, "tid"))

    share = F.col("theme") / F.col("everything")
    elsewhere = F.col("theme") - F.col("count")
    likelihood = 2 * (_term(F.col("count"), F.col("debate") * share)
                      + _term(elsewhere, (F.col("everything") - F.col("debate")) * share))
    wide = "decimal(19,0)"
    more_than_expected = (F.col("count").cast(wide) * F.col("everything").cast(wide)
                          > F.col("debate").cast(wide) * F.col("theme").cast(wide))
    strongest = Window.partitionBy("filename").orderBy(F.desc("log_likelihood"), "tid")
    top = (cells.where(more_than_expected).select("filename", "tid", "count", likelihood.alias("log_likelihood"))
           .where(F.col("log_likelihood") >= SIGNIFICANT)
           .withColumn("position", F.row_number().over(strongest)).where(F.col("position") <= limit))
    return top.join(lookup.select("tid", "thematicheading"), "tid", "left").select(
        "filename", "position", "tid", "thematicheading", "count", "log_likelihood")
