"""Validation and profiling reports over the validated facts and any table.

Each report is one global aggregate (partial aggregates per task, one tiny
merge) or a grouped count; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themetide.operators.anomalies import ranked
from themetide.operators.quantiles import exact_quantiles
from themetide.schemas import LEVELS

DESCRIBED_COLUMNS = ("id", "year", "day", "tot")
QUARTILES = (0.25, 0.5, 0.75)
APPROX_ACCURACY = 10_000
"""``percentile_approx`` accuracy: rank error at most n / 10,000."""
TRACKED_CODES = 10_000
"""Codes that the sketch of frequent codes tracks: counts are off by less than 0.1% of all rows."""
STATISTICS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def _pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half-even; 0 when ``whole`` is 0."""
    share = F.try_divide(F.lit(100.0) * part, whole.cast("double"))
    return F.coalesce(F.bround(share, digits), F.lit(0.0))


def _long(df: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn one wide row into several rows via ``inline`` of an array of structs."""
    return df.select(F.inline(F.array(*rows)))


def _missing(field: T.StructField) -> Column:
    """How many values of a column are missing; NaN counts as missing for floating columns."""
    missing = F.col(field.name).isNull()
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        missing = missing | F.isnan(field.name)
    return F.count_if(missing)


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing for floating columns)."""
    rows = [F.struct(F.lit(f.name).alias("column"), _missing(f).alias("missing"),
                     _pct(_missing(f), F.count("*")).alias("pct")) for f in df.schema.fields]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def calendar_profile(validated: DataFrame) -> DataFrame:
    """Years and month spellings present, and day and date ranges (one row)."""
    return validated.agg(
        F.sort_array(F.collect_set("year")).alias("years"),
        F.sort_array(F.collect_set("mon")).alias("months"),
        F.min("day").alias("min_day"), F.max("day").alias("max_day"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def code_profile(validated: DataFrame) -> DataFrame:
    return validated.agg(F.count_distinct("tid").alias("distinct_codes"),
                         F.count_if(F.col("tid").isNull()).alias("missing_codes"))


def measure_profile(validated: DataFrame) -> DataFrame:
    """Rows, total, mean and exact median of ``tot`` (see ``exact_quantiles``)."""
    median = exact_quantiles(validated, ["tot"], [0.5]).select("q50").scalar()
    return validated.agg(F.count("*").alias("rows"),
                         F.coalesce(F.sum("tot"), F.lit(0)).cast("bigint").alias("total_tot"),
                         F.avg("tot").alias("mean_tot")).withColumn("median_tot", median)


def approx_measure_profile(validated: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    return validated.agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum("tot"), F.lit(0)).cast("bigint").alias("total_tot"),
        F.avg("tot").alias("mean_tot"),
        F.percentile_approx("tot", 0.5, accuracy).cast("double").alias("approx_median_tot"))


def house_distribution(validated: DataFrame) -> DataFrame:
    """Facts per non-null house and their share of all facts (null houses in the denominator)."""
    total = validated.agg(F.count("*")).scalar()
    return (validated.where(F.col("house").isNotNull())
            .groupBy("house").agg(F.count("*").alias("rows"))
            .select("house", "rows", _pct(F.col("rows"), total).alias("pct")))


def level_profile(validated: DataFrame) -> DataFrame:
    """Facts reaching each level and distinct segment values at that level.

    Each fact is unpivoted into its (level, segment) pairs and counted per
    pair first; partial aggregation collapses the pairs on every task, since
    segment values are few, so only a small table is shuffled and no
    distinct-count expansion of the facts is needed.
    """
    pairs = validated.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("level"), F.col(s).alias("segment")) for s in LEVELS])))
    per_segment = (pairs.where(F.col("segment").isNotNull())
                   .groupBy("level", "segment").agg(F.count("*").alias("n")))
    per_level = per_segment.groupBy("level").agg(
        F.sum("n").cast("bigint").alias("non_null"),
        F.count("*").alias("unique_segments"))
    all_levels = validated.sparkSession.createDataFrame([(s,) for s in LEVELS], "level string")
    return all_levels.join(per_level, "level", "left").select(
        "level", F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("unique_segments", F.lit(0)).cast("bigint").alias("unique_segments"))


def _statistics(column: str, quartiles: Column) -> dict[str, Column]:
    """The aggregates that describe a numeric column, by name."""
    x = F.col(column).cast("double")
    q25, q50, q75 = (F.get(quartiles, i).cast("double") for i in range(3))
    return dict(zip(STATISTICS, (F.count(column), F.avg(x), F.stddev_samp(x), F.min(x), q25, q50, q75, F.max(x))))


def _describe(df: DataFrame, columns, quartiles) -> DataFrame:
    rows = [F.struct(F.lit(c).alias("column"), *[x.alias(name) for name, x in _statistics(c, quartiles(c)).items()])
            for c in columns]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def describe_table(validated: DataFrame, columns=DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    Quartiles are exact. They come from a rank search over counted values
    (see ``exact_quantiles``), so no single task ever holds a whole column.
    """
    base = _describe(validated, columns, lambda c: F.array(F.lit(None).cast("double")))
    q = exact_quantiles(validated, list(columns), list(QUARTILES))
    return (base.drop("q25", "q50", "q75").join(q, "column", "left")
            .select("column", *STATISTICS))


def approx_describe_table(validated: DataFrame, columns=DESCRIBED_COLUMNS,
                          accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``describe_table`` with quartiles from a mergeable quantile sketch."""
    return _describe(validated, columns,
                     lambda c: F.percentile_approx(c, list(QUARTILES), accuracy))


def table_shape(df: DataFrame) -> DataFrame:
    """Columns in order with the type name the reader gives them, and the row count."""
    counted = df.agg(F.count("*").alias("rows"))
    cols = [F.struct(F.lit(i).cast("int").alias("position"), F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("type"))
            for i, f in enumerate(df.schema.fields, start=1)]
    return counted.select(F.inline(F.array(*cols)), "rows")


def top_codes(validated: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` non-null codes on the most facts, with their share of all facts."""
    total = validated.agg(F.count("*")).scalar()
    counts = (validated.where(F.col("tid").isNotNull())
              .groupBy("tid").agg(F.count("*").alias("rows")))
    top = ranked(counts, [F.desc("rows"), F.asc("tid")], limit)
    return top.select("position", "tid", "rows", _pct(F.col("rows"), total).alias("pct"))


def approx_top_codes(validated: DataFrame, limit: int = 10, tracked: int = TRACKED_CODES) -> DataFrame:
    """The most frequent codes from a mergeable sketch of ``tracked`` codes; nothing shuffles per code."""
    top = validated.where(F.col("tid").isNotNull()).agg(F.expr(f"approx_top_k(tid, {limit}, {tracked})").alias("top"))
    return top.select(F.inline("top")).toDF("tid", "approx_rows")


def approx_distinct_codes_daily(validated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct codes per (date, house) from HyperLogLog++ sketches (relative error ``rsd``)."""
    return (validated.groupBy("date", "house")
            .agg(F.approx_count_distinct("tid", rsd).cast("double").alias("distinct_codes")))


def head_rows(df: DataFrame, n: int = 10, key: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest key (a top-k, not a full sort)."""
    return df.orderBy(key).limit(n)


def profile_table(df: DataFrame, n: int = 10) -> DataFrame:
    """Shape and types, first rows, numeric statistics and missing counts, as one long table.

    Columns: ``section`` (shape, head, describe, missing), ``position``,
    ``column``, ``metric`` and ``value`` (text). One aggregation gives all figures
    and a top-k the first rows.
    """
    def entry(section: str, position, column: str | None, metric: str, value: Column) -> Column:
        position = position if isinstance(position, Column) else F.lit(position)
        return F.struct(F.lit(section).alias("section"), position.cast("int").alias("position"),
                        F.lit(column).cast("string").alias("column"), F.lit(metric).alias("metric"),
                        value.cast("string").alias("value"))

    fields = df.schema.fields
    entries = [entry("shape", 0, None, "rows", F.count("*"))]
    for i, f in enumerate(fields, start=1):
        entries += [entry("shape", i, f.name, "type", F.lit(f.dataType.simpleString())),
                    entry("missing", None, f.name, "missing", _missing(f)),
                    entry("missing", None, f.name, "pct", _pct(_missing(f), F.count("*")))]
        if isinstance(f.dataType, T.NumericType):
            quartiles = F.percentile_approx(f.name, list(QUARTILES), APPROX_ACCURACY)
            entries += [entry("describe", None, f.name, name, x) for name, x in _statistics(f.name, quartiles).items()]
    figures = df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))

    key = fields[0].name
    first = head_rows(df, n, key).withColumn("_position", F.row_number().over(Window.orderBy(key)))
    cells = [entry("head", F.col("_position"), f.name, "value", F.col(f.name)) for f in fields]
    return figures.unionByName(first.select(F.inline(F.array(*cells))))
