"""Jobs that show what the daily flags don't: kinds of debates, bursts, forecasts, periods and misspelt codes.

Every function takes ``(spark, folder)`` like the preparation jobs, and writes its tables to ``output`` or to a new
folder under the session's shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from themetide.operators import anomalies, bursts, forecasts, groups, periods, scoring, taxonomy
from themetide.plans import preparation
from themetide.plans.stored import stored
from themetide.session import fresh_folder
from themetide.sources.tables import write_table


def debate_groups(spark: SparkSession, folder: str, output: str | None = None, k: int = 20) -> DataFrame:
    """All debates in ``k`` groups by what they are about.

    ``centres``, written beside ``groups``, lets ``groups.nearest_groups`` assign new debates.
    """
    root = output or fresh_folder(spark, "debate-groups")
    profiles = stored(spark, folder, "debate_profiles", ("observations",),
                      lambda: groups.debate_profiles(preparation.facts(spark, folder)))
    found = spark.read.parquet(write_table(groups.group_profiles(profiles, k), os.path.join(root, "profiles")))
    write_table(groups.group_centres(found), os.path.join(root, "centres"))
    debates = profiles.join(found, "profile").select("filename", "group_id", "distance")
    return spark.read.parquet(write_table(debates, os.path.join(root, "groups")))


def theme_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which a theme was debated far more than usual, per house and at every level."""
    return bursts.theme_bursts(preparation.facts(spark, folder))


def theme_forecast(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Forecasts for every theme and sitting date, and for the next one; ``errors`` per level is written beside them."""
    root = output or fresh_folder(spark, "theme-forecast")
    levels = preparation.levels_table(spark, folder)
    found = spark.read.parquet(write_table(forecasts.theme_forecast(levels), os.path.join(root, "forecasts")))
    write_table(forecasts.forecast_errors(found), os.path.join(root, "errors"))
    return found


def codes_over_period(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Estimated distinct codes per house for every period of whole months, from stored daily summaries.

    With an earlier run's ``output``, only the summaries of the dates in ``folder`` are replaced.
    """
    path = os.path.join(output or fresh_folder(spark, "codes-over-period"), "day_summaries")
    periods.write_day_summaries(preparation.facts(spark, folder), path)
    return periods.codes_over_months(spark.read.parquet(path))


def code_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The headings that each misspelt code may stand for."""
    return taxonomy.code_suggestions(preparation.unmatched_codes(spark, folder), preparation.lookup(spark, folder))


def anomaly_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The debates behind every unusually busy day, and how unusual it would have been without each of them."""
    scores = scoring.house_scores(preparation.levels_table(spark, folder))
    return anomalies.anomaly_drivers(scores, preparation.facts(spark, folder))
