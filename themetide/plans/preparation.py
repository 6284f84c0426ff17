"""Preparation jobs over a folder of landed tables.

Every public function takes ``(spark, folder)``, where ``folder`` holds
``observations.parquet``, ``observation_lines.parquet`` and
``taxonomy.parquet``, and returns a DataFrame. Jobs whose purpose is to
produce a stored table write it (to ``output``, or to a new folder under the
session's shared work folder) and return the table read back, so callers get a
cheap scan whose lineage no longer reaches the raw deliveries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themetide.functions.codes import SEPARATOR
from themetide.operators import debates, deliveries, profiling, related, rollup, taxonomy, validation
from themetide.plans import merged_feeds
from themetide.plans.stored import concurrently, stored
from themetide.schemas import LEVELS
from themetide.session import fresh_folder
from themetide.sources import feed
from themetide.sources.tables import (read_deliveries, read_observation_lines, read_observations, read_level, read_taxonomy,
                                      read_taxonomy_csv, table_path, write_table)


def _out(spark: SparkSession, output: str | None, label: str) -> str:
    return output or fresh_folder(spark, label)


# ---------------------------------------------------------------- current rows

def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of the observations: one row per id from its latest delivery."""
    return deliveries.merged_observations(read_observations(spark, folder))


def current_observations(spark: SparkSession, folder: str, output: str | None = None
                         ) -> DataFrame:
    """Upsert the folder's deliveries by id into the current-state table and return it.

    A table that ``output`` already holds is the earlier state: ids that don't occur
    in ``folder`` stay, and of the others the latest delivery wins. The new state is
    written apart first, as the old one is read meanwhile. Applying the same
    deliveries twice changes nothing.
    """
    path = _out(spark, output, "current_observations")
    state = read_level(spark, path, "") if output else None
    if state is not None:
        merged = upsert_current(state, read_observations(spark, folder))
        merged = spark.read.parquet(write_table(merged, fresh_folder(spark, "merged_observations")))
    else:
        merged = current_rows(spark, folder)
    write_table(merged, path)
    return spark.read.parquet(path)


def upsert_current(state: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """New current state after applying ``deliveries_df`` to ``state`` (idempotent)."""
    return deliveries.current_observations(state.unionByName(deliveries_df))


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once, with landing times and whether the count changed."""
    return deliveries.delivery_changes(read_observations(spark, folder))


def published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per house after every landing day that changed them, to reproduce earlier reports."""
    return deliveries.published_totals(read_observations(spark, folder))


def merge_feeds(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Apply both feeds and the list of deliveries to the merged state in ``output`` (or a new one) and return it."""
    return merged_feeds.apply_deliveries(spark, _out(spark, output, "merged_feeds"), read_observations(spark, folder),
                                         read_observation_lines(spark, folder), read_deliveries(spark, folder))


def reconcile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Announced deliveries against what landed: missing, short and unannounced files."""
    return deliveries.reconcile_deliveries(read_deliveries(spark, folder), read_observations(spark, folder),
                                           read_observation_lines(spark, folder))


# ------------------------------------------------------------- validated facts

def computed_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The validated fact table as a plan over the raw observations (not stored)."""
    return validation.validated_raw(current_rows(spark, folder))


def facts(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """The validated fact table, written once per session and input and then reused."""
    return stored(spark, folder, "validated_raw", ("observations",),
                  lambda: computed_facts(spark, folder), write)


def lookup(spark: SparkSession, folder: str) -> DataFrame:
    return taxonomy.taxonomy_lookup(taxonomy.taxonomy_codes(read_taxonomy(spark, folder)))


def validated_raw(spark: SparkSession, folder: str, output: str | None = None,
                  compression: str = "snappy") -> DataFrame:
    """Write the validated fact table with its validation reports beside it.

    ``output/validated_raw`` holds the facts; ``invalid_codes``,
    ``null_profile`` and ``taxonomy_coverage`` are written next to it. The
    reports are computed from the stored facts, so the raw deliveries are
    read and merged once. Without ``output`` the facts are the session's stored table.
    """
    root = _out(spark, output, "validated")
    if output is None:
        written = facts(spark, folder)
    else:
        written = spark.read.parquet(write_table(facts(spark, folder, write=False),
                                                 os.path.join(root, "validated_raw"), compression))
    write_table(validation.invalid_codes(written), os.path.join(root, "invalid_codes"))
    write_table(profiling.null_profile(written), os.path.join(root, "null_profile"))
    write_table(taxonomy.taxonomy_coverage(written, lookup(spark, folder)),
                os.path.join(root, "taxonomy_coverage"))
    return written


def split_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return validation.split_hierarchy(current_rows(spark, folder))


def assemble_date(spark: SparkSession, folder: str) -> DataFrame:
    return validation.assemble_date(current_rows(spark, folder))


def invalid_codes(spark: SparkSession, folder: str) -> DataFrame:
    return validation.invalid_codes(facts(spark, folder))


def invalid_code_sample(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return validation.invalid_code_sample(facts(spark, folder), limit)


# ------------------------------------------------------------------- profiles

def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(facts(spark, folder))


def calendar_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.calendar_profile(facts(spark, folder))


def code_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.code_profile(facts(spark, folder))


def measure_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.measure_profile(facts(spark, folder))


def approx_measure_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_measure_profile(facts(spark, folder))


def house_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.house_distribution(facts(spark, folder))


def level_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.level_profile(facts(spark, folder))


def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_table(facts(spark, folder))


def approx_describe_table(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_describe_table(facts(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, types and row count of the observations as their files hold them."""
    return profiling.table_shape(spark.read.parquet(table_path(folder, "observations")))


def top_codes(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return profiling.top_codes(facts(spark, folder), limit)


def approx_top_codes(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return profiling.approx_top_codes(facts(spark, folder), limit)


def approx_distinct_codes_daily(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_codes_daily(facts(spark, folder))


def head_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return profiling.head_rows(facts(spark, folder), n)


def profile_table(spark: SparkSession, folder: str, table: str = "observations") -> DataFrame:
    """Shape, first rows, statistics and missing counts of one stored table of the folder."""
    return profiling.profile_table(spark.read.parquet(os.path.join(folder, f"{table}.parquet")))


# ------------------------------------------------------------------- taxonomy

def taxonomy_codes(spark: SparkSession, folder: str) -> DataFrame:
    return taxonomy.taxonomy_codes(read_taxonomy(spark, folder))


def taxonomy_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookup(spark, folder)


def headings_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headings of all CSV files under ``path``, read by column name, each with its code (null: no segment)."""
    headings = read_taxonomy_csv(spark, path, line_col="line_no")
    return headings.withColumn("tid", F.nullif(F.concat_ws(SEPARATOR, *LEVELS), F.lit("")))


def taxonomy_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return taxonomy.taxonomy_duplicates(taxonomy.taxonomy_codes(read_taxonomy(spark, folder)))


def distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    return taxonomy.distinct_codes(facts(spark, folder))


def matched_codes(spark: SparkSession, folder: str) -> DataFrame:
    return taxonomy.matched_codes(facts(spark, folder), lookup(spark, folder))


def unmatched_codes(spark: SparkSession, folder: str) -> DataFrame:
    return taxonomy.unmatched_codes(facts(spark, folder), lookup(spark, folder))


def unmatched_code_sample(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    return taxonomy.unmatched_code_sample(
        taxonomy.unmatched_codes(facts(spark, folder), lookup(spark, folder)), limit)


def taxonomy_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return taxonomy.taxonomy_coverage(facts(spark, folder), lookup(spark, folder))


def debate_key_themes(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """The themes that set each debate apart from all others, with their headings."""
    return debates.debate_key_themes(facts(spark, folder), lookup(spark, folder), limit)


def related_debates(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """For each debate the others most alike in their themes."""
    vectors = stored(spark, folder, "debate_vectors", ("observations",), lambda: related.debate_vectors(facts(spark, folder)))
    return related.related_debates(vectors, limit)


# -------------------------------------------------------------------- rollups

def full_table(spark: SparkSession, folder: str) -> DataFrame:
    """The daily full-code rollup, stored once per session and input.

    It reads the facts once, so they are not written for it if no other job has stored them.
    """
    return stored(spark, folder, "daily_full_tid", ("observations",),
                  lambda: rollup.daily_full_tid(facts(spark, folder, write=False)))


def levels_table(spark: SparkSession, folder: str) -> DataFrame:
    """Levels 1..5 of the daily rollup as one long table, summed from the stored
    full-code rollup and stored once per session and input."""
    return stored(spark, folder, "daily_levels", ("observations",),
                  lambda: rollup.daily_levels(full_table(spark, folder)))


def daily_full_tid(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The daily full-code rollup, written to ``output`` or stored for the session."""
    full = full_table(spark, folder)
    return full if output is None else spark.read.parquet(write_table(full, output))


def _daily_sk(k: int):
    def job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
        level = rollup.daily_level(levels_table(spark, folder), k)
        return level if output is None else spark.read.parquet(write_table(level, output))
    job.__name__ = f"daily_s{k}"
    job.__doc__ = (f"The level-{k} daily rollup (date, house, s1..s{k}), written to ``output`` "
                   "or read from the session's stored levels.")
    return job


daily_s1 = _daily_sk(1)
daily_s2 = _daily_sk(2)
daily_s3 = _daily_sk(3)
daily_s4 = _daily_sk(4)
daily_s5 = _daily_sk(5)


def prepare(spark: SparkSession, folder: str, output: str, compression: str = "snappy"
            ) -> dict[str, str]:
    """The whole preparation job; returns the paths it wrote.

    Steps: merge re-deliveries into current rows; build and write
    ``validated_raw``; write the validation reports (invalid codes, null,
    calendar, code, measure, house and level profiles) and the taxonomy
    coverage report; write ``daily_full_tid`` and ``daily_s1..daily_s5``.
    Every write overwrites, so a rerun after a stop leaves no duplicates.
    The level tables are summed from the written full-code table, which is
    summed from the written facts, so the raw rows are merged once and each
    table is written once, to ``output`` alone.
    """
    paths: dict[str, str] = {}

    def put(name: str, df: DataFrame, codec: str = "snappy") -> str:
        paths[name] = write_table(df, os.path.join(output, name), codec)
        return paths[name]

    put("validated_raw", facts(spark, folder, write=False), compression)
    validated = spark.read.parquet(paths["validated_raw"])

    def rollups() -> None:
        put("daily_full_tid", rollup.daily_full_tid(validated), compression)
        full = spark.read.parquet(paths["daily_full_tid"])
        put("daily_levels", rollup.daily_levels(full), compression)
        levels = spark.read.parquet(paths["daily_levels"])
        concurrently([lambda k=k: put(f"daily_s{k}", rollup.daily_level(levels, k), compression)
                      for k in range(1, 6)])

    reports = {
        "invalid_codes": lambda: validation.invalid_codes(validated),
        "null_profile": lambda: profiling.null_profile(validated),
        "calendar_profile": lambda: profiling.calendar_profile(validated),
        "code_profile": lambda: profiling.code_profile(validated),
        "measure_profile": lambda: profiling.measure_profile(validated),
        "house_distribution": lambda: profiling.house_distribution(validated),
        "level_profile": lambda: profiling.level_profile(validated),
        "taxonomy_coverage": lambda: taxonomy.taxonomy_coverage(validated, lookup(spark, folder)),
    }
    concurrently([rollups] + [lambda n=n, f=f: put(n, f()) for n, f in reports.items()])
    return paths


def prepare_rollups(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the preparation job and return all daily rollups as one long table.

    Columns ``level`` (``full``, ``s1``..``s5``), date, house, tid, total_count.
    """
    root = _out(spark, output, "prepared")
    paths = prepare(spark, folder, root)
    full = spark.read.parquet(paths["daily_full_tid"])
    levels = spark.read.parquet(paths["daily_levels"])
    return rollup.all_levels(full, levels)


# ------------------------------------------------------------------- CSV feed

def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feed.classify_lines(read_observation_lines(spark, folder))


def parse_observation_lines(spark: SparkSession, folder: str, output: str | None = None
                            ) -> DataFrame:
    """Parse the feed, writing good rows to ``output/parsed`` and bad lines to
    ``output/quarantine`` (file, line number, text, reason); returns the parsed rows."""
    root = _out(spark, output, "feed")
    staged = write_table(classified_lines(spark, folder), os.path.join(root, "classified"))
    lines = spark.read.parquet(staged)
    write_table(lines.where(F.col("reason").isNotNull())
                .select("csv_file", "line_no", "text", "reason"),
                os.path.join(root, "quarantine"))
    write_table(lines.where(F.col("reason").isNull())
                .select("csv_file", "line_no", "id", "filename", "house", "year", "mon",
                        "day", "tid", "tot"),
                os.path.join(root, "parsed"))
    return spark.read.parquet(os.path.join(root, "parsed"))


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feed.quarantined_lines(read_observation_lines(spark, folder))


def csv_feed_rollup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse the feed (quarantining bad lines) and write its daily full-code rollup.

    Every good line counts, repeats included: the feed carries no delivery
    time to merge re-deliveries by.
    """
    root = _out(spark, output, "feed_rollup")
    parsed = parse_observation_lines(spark, folder, os.path.join(root, "feed"))
    rows = validation.validated_raw(parsed)
    path = write_table(rollup.daily_full_tid(rows), os.path.join(root, "daily_full_tid"))
    return spark.read.parquet(path)


# ------------------------------------------------------------------ footprint

FOOTPRINT_TABLES = ("validated_raw", "daily_full_tid", "daily_s1", "daily_s2", "daily_s3",
                    "daily_s4", "daily_s5")


def table_footprint(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows and stored bytes of each written table, and their shares of ``validated_raw``.

    Bytes are the sizes of the table's data files, read from each scan's
    ``_metadata`` column, so the figures come from the storage itself.
    """
    parts = []
    for name in FOOTPRINT_TABLES:
        df = spark.read.parquet(paths[name])
        files = (df.select(F.col("_metadata.file_path").alias("f"),
                           F.col("_metadata.file_size").alias("size"))
                 .groupBy("f").agg(F.count("*").alias("rows"), F.max("size").alias("size")))
        parts.append(files.agg(F.lit(name).alias("table"),
                               F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                               F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    base = out.where(F.col("table") == "validated_raw")
    base_rows = base.select("rows").scalar()
    base_bytes = base.select("bytes").scalar()

    def share(c, whole):
        return F.coalesce(F.bround(F.try_divide(F.lit(100.0) * F.col(c), whole), 2), F.lit(0.0))

    return out.select("table", "rows", "bytes", share("rows", base_rows).alias("rows_pct"),
                      share("bytes", base_bytes).alias("bytes_pct"))


def rollup_footprint(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the preparation job and report the footprint of what it wrote."""
    root = _out(spark, output, "footprint")
    return table_footprint(spark, prepare(spark, folder, root))
