"""Merge repeated and re-delivered observation rows into the current state.

Files can be appended twice (identical rows), re-delivered later with the same
ids and corrected counts, and single rows can repeat. The current state keeps,
per id, the row of its latest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from themetide.functions.dates import sitting_date
from themetide.functions.filters import MAX_CELLS, key_filter, with_match

TIE_ORDER = ("tot", "tid", "filename", "house", "year", "mon", "day")
"""Columns that break a tie between distinct rows sharing an id and landing time,
compared left to right after ``loaded_at``."""


def current_observations(observations: DataFrame) -> DataFrame:
    """One row per id: the row with the latest ``loaded_at``.

    Ties between different rows at that time are broken by the greatest
    ``(tot, tid, filename, house, year, mon, day)``, nulls lowest, strings by
    code point. The result does not depend on row order, identical repeats
    count once, and adding older deliveries of an id changes nothing.

    Plan: one shuffle on ``id`` that carries each row once, as that struct; within each id the greatest
    ``(loaded_at, tot, tid, ...)`` struct is found by a window maximum (the
    partition is sorted on ``id`` alone), rows equal to it are kept, and
    identical copies are merged by a distinct that reuses the ``id``
    partitioning, so no second shuffle and no map-side pre-sort are planned.
    Ids are near-unique, so no partition holds a hot key.
    """
    rows = observations.select("id", F.struct("loaded_at", *TIE_ORDER).alias("row"))
    latest = F.max("row").over(Window.partitionBy("id"))
    return (rows.withColumn("latest", latest).where(F.col("row") == F.col("latest"))
            .select("id", *(F.col(f"row.{c}").alias(c) for c in
                            ("filename", "house", "year", "mon", "day", "tid", "tot", "loaded_at")))
            .distinct())


def with_repeats(rows: DataFrame) -> DataFrame:
    """Add the column ``again``: false only where no other row has the same ``id``.

    Just the ids are shuffled to find the repeated ones, which reach the rows as a filter of bounded size. It may
    let a few single rows pass as repeated.
    """
    repeated = rows.select("id").repartition("id").groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
    return with_match(rows, "id", key_filter(repeated, "id", MAX_CELLS), MAX_CELLS, "again")


def merged_observations(observations: DataFrame) -> DataFrame:
    """The rows of ``current_observations``, for deliveries in which most ids occur once: those rows stay where they are."""
    marked = with_repeats(observations)
    merged = current_observations(marked.where("again").drop("again"))
    return merged.unionByName(marked.where("not again").select(*merged.columns))


def delivery_changes(observations: DataFrame) -> DataFrame:
    """Ids delivered more than once: landings, first and last landing, and changed counts.

    The first and last landing of each id show which ones landed more than once; only
    the rows of those few are then looked at closely.
    """
    again = (observations.groupBy("id")
             .agg(F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
             .where(F.col("first_loaded_at") < F.col("last_loaded_at")))
    counts = (observations.select("id", "loaded_at", "tot").join(again.select("id"), "id", "left_semi").groupBy("id")
              .agg(F.size(F.collect_set("loaded_at")).cast("bigint").alias("deliveries"),
                   F.size(F.collect_set("tot")).cast("bigint").alias("tot_values")))
    return again.join(counts, "id").select("id", "deliveries", "first_loaded_at", "last_loaded_at", "tot_values",
                                           (F.col("tot_values") > 1).alias("changed"))


def published_totals(observations: DataFrame) -> DataFrame:
    """Each daily total per house as it stood after every landing day that changed it.

    An id's latest row of a landing day replaces its row of the landing day before: the
    old one is taken out of its date and house, the new one added to its own. One shuffle on
    ``id`` serves both steps; only the summed changes travel further.
    """
    landed = observations.select("id", F.to_date("loaded_at").alias("landing_date"),
                                 F.struct("loaded_at", *TIE_ORDER).alias("row"))
    latest = landed.repartition("id").groupBy("id", "landing_date").agg(F.max("row").alias("row"))
    replaced = F.lag("row").over(Window.partitionBy("id").orderBy("landing_date"))
    signed = (latest.select("landing_date", "row", replaced.alias("replaced"))
              .select("landing_date", F.inline(F.array(F.struct(F.col("row"), F.lit(1).alias("sign")),
                                                       F.struct(F.col("replaced").alias("row"), F.lit(-1).alias("sign")))))
              .where(F.col("row").isNotNull()))
    changes = (signed.groupBy(sitting_date("row.year", "row.mon", "row.day").alias("date"),
                              F.col("row.house").alias("house"), "landing_date")
               .agg(F.sum(F.col("sign") * F.coalesce("row.tot", F.lit(0))).alias("change"),
                    F.sum("sign").alias("new_facts"))
               .where("change != 0 or new_facts != 0"))
    so_far = (Window.partitionBy("date", "house").orderBy("landing_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return changes.select("date", "house", "landing_date", F.sum("change").over(so_far).alias("total_count"),
                          F.sum("new_facts").over(so_far).alias("facts"), "change")


def reconcile_deliveries(deliveries: DataFrame, observations: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare announced deliveries with what landed in both feeds.

    A landing is a debate file at one landing time, or a file of the CSV feed. Each delivery
    gets the landing it announced, and each landing that nobody announced a row of its own.
    ``status`` is ``unannounced``, ``missing`` (never landed), ``superseded`` (announced
    again under a higher ``delivery_id``), ``uncounted`` (no count to compare with),
    ``short``, ``surplus`` or ``complete``.
    """
    files = (observations.select("filename", "loaded_at", "id").distinct()
             .groupBy(F.col("filename").alias("file_name"), "loaded_at").agg(F.count("id").alias("file_rows")))
    record = F.regexp_replace("text", r"\r\z", "")
    feed = (lines.select(F.col("csv_file").alias("file_name"),
                         F.when((F.col("line_no") != 1) & (record != ""), record).alias("record")).distinct()
            .groupBy("file_name").agg(F.count("record").alias("feed_rows")))

    in_feed = deliveries.where(F.col("loaded_at").isNotNull()).select("file_name").distinct()
    announced = deliveries.join(files, ["file_name", "loaded_at"], "left").join(feed, "file_name", "left")
    of_file = F.when(F.col("file_rows").isNotNull(), F.col("loaded_at"))
    landed = F.when(F.col("loaded_at").isNotNull(), F.coalesce("file_rows", "feed_rows"))
    announced = announced.select("delivery_id", "file_name", "loaded_at", "row_count", landed.alias("landed_rows"),
                                 of_file.alias("of_file"))
    newest = F.max("delivery_id").over(Window.partitionBy("file_name", "of_file", F.col("landed_rows").isNull()))
    status = (F.when(F.col("landed_rows").isNull(), "missing").when(newest > F.col("delivery_id"), "superseded")
              .when(F.col("row_count").isNull(), "uncounted").when(F.col("landed_rows") < F.col("row_count"), "short")
              .when(F.col("landed_rows") > F.col("row_count"), "surplus").otherwise("complete"))

    unannounced = (files.join(deliveries, ["file_name", "loaded_at"], "left_anti").toDF("file_name", "loaded_at", "landed_rows")
                   .unionByName(feed.join(in_feed, "file_name", "left_anti").select(
                       "file_name", F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.col("feed_rows").alias("landed_rows"))))
    nothing = F.lit(None).cast("bigint")
    return announced.select("delivery_id", "file_name", "loaded_at", "row_count", "landed_rows", status.alias("status")).unionByName(
        unannounced.select(nothing.alias("delivery_id"), "file_name", "loaded_at", nothing.alias("row_count"), "landed_rows",
                           F.lit("unannounced").alias("status")))
