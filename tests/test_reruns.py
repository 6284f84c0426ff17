"""Jobs that run again: streams with other settings, scoring without survivors, the stored current state."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from themetide.operators import reports
from themetide.operators.deliveries import current_observations
from themetide.plans import detection, preparation
from themetide.schemas import OBSERVATIONS, TAXONOMY
from themetide.session import work_root
from themetide.sources import tables
from themetide.streaming import deliveries as S


def landed(spark, rows):
    """Made-up observation rows from (id, day in January 2001, total, landing time)."""
    return spark.createDataFrame([(i, f"f{i}", "Commons", 2001, "jan", day, "KX:01", tot, dt.datetime(2001, 2, *at))
                                  for i, day, tot, at in rows], OBSERVATIONS)


def test_preparation_writes_each_table_once(spark, tmp_path):
    folder, work = str(tmp_path / "in"), work_root(spark).removeprefix("file:")
    landed(spark, [(1, 5, 2, (1, 1)), (2, 5, 3, (1, 1))]).write.parquet(f"{folder}/observations.parquet")
    spark.createDataFrame([(2, "KX", "01", None, None, None, "heading")], TAXONOMY).write.parquet(f"{folder}/taxonomy.parquet")
    before = set(os.listdir(work)) if os.path.isdir(work) else set()
    paths = preparation.prepare(spark, folder, str(tmp_path / "out"))
    stored = {name.rsplit("-", 1)[0] for name in set(os.listdir(work)) - before}
    assert stored == {"counted-values"}  # only what the exact median is read from
    assert spark.read.parquet(paths["daily_s2"]).first()["total_count"] == 5


def test_snapshot_interval_may_change_between_runs(spark, tmp_path):
    root = str(tmp_path)
    for epoch in range(19):
        batch = landed(spark, [(epoch, epoch % 28 + 1, 1, (1, epoch)), (0, 1, epoch, (1, epoch))])
        S.apply_rollup_batch(batch, epoch, root, every=3 if epoch < 8 else 5)
    totals = {r.date.day: r.total_count for r in S.rollup_table(spark, root).collect()}
    assert totals == {1: 18, **{k: 1 for k in range(2, 20)}}


def test_landing_day_over_two_batches_equals_one(spark, tmp_path):
    first = [(1, 20, 1, (1, 1))]
    day = [(2, 28, 1, (2, 1)), (3, 8, 1, (2, 2)), (4, 2, 1, (2, 3))]  # 8 January is within 14 days of the 20th only
    found = []
    for name, batches in (("one", [first, day]), ("two", [first, day[:1], day[1:]])):
        for epoch, rows in enumerate(batches):
            S.apply_watermark_batch(landed(spark, rows), epoch, f"{tmp_path}/{name}")
        found.append(rows_of(S.watermarked_totals_table(spark, f"{tmp_path}/{name}")))
    assert found[0] == found[1] and len(found[0]) == 3


def test_correction_with_a_later_date_counts_no_id_again(spark, tmp_path):
    first, later = [(1, 1, 3, (1, 1)), (2, 28, 1, (2, 1))], [(1, 27, 5, (3, 1))]
    for name, batches in (("one", [first + later]), ("two", [first, later])):
        for epoch, rows in enumerate(batches):
            S.apply_watermark_batch(landed(spark, rows), epoch, f"{tmp_path}/{name}")
        totals = {r.date.day: r.total_count for r in S.watermarked_totals_table(spark, f"{tmp_path}/{name}").collect()}
        assert totals == {1: 3, 28: 1}


@pytest.fixture
def folder(spark, tmp_path):
    rows = landed(spark, [(k, k % 28 + 1, k % 5 + 1, (1, 1)) for k in range(60)])
    rows.write.parquet(f"{tmp_path}/in/observations.parquet")
    return f"{tmp_path}/in"


def test_scores_without_survivors_and_on_a_rerun(spark, tmp_path, folder):
    output = f"{tmp_path}/scores"
    assert detection.house_scores(spark, folder, output, min_rows=10).count() > 0
    none = detection.house_scores(spark, folder, output, min_rows=1000)
    assert none.count() == 0 and none.columns == list(detection.HOUSE_COLUMNS)
    assert detection.written_scores(spark, output).count() == 0
    assert detection.pooled_scores(spark, folder, min_rows=1000).columns == list(detection.POOLED_COLUMNS)


def test_current_state_is_an_upsert(spark, tmp_path):
    deliveries = [landed(spark, [(1, 1, 1, (1, 1)), (2, 1, 1, (1, 1))]), landed(spark, [(2, 1, 9, (2, 1)), (3, 1, 1, (2, 1))])]
    output = f"{tmp_path}/state"
    for k in (0, 1, 1, 0):  # the last two change nothing
        deliveries[k].write.mode("overwrite").parquet(f"{tmp_path}/{k}/observations.parquet")
        state = rows_of(preparation.current_observations(spark, f"{tmp_path}/{k}", output))
    assert state == rows_of(current_observations(deliveries[0].unionByName(deliveries[1])))
    assert [r[7] for r in state] == [1, 9, 1]


def test_merge_shuffles_each_row_once(spark):
    plan = current_observations(landed(spark, [(1, 1, 1, (1, 1))]))._jdf.queryExecution().executedPlan().toString()
    below = plan.split("Exchange hashpartitioning(id")[-1]
    assert below.count("AS row#") == 1 and "_w0" not in below


def test_run_time_is_written_as_given(spark):
    at = dt.datetime(2024, 5, 1, 12, 0)
    assert spark.range(1).select(reports._run_time(at)).first()[0].startswith("2024-05-01T12:00:00")


def test_headings_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "headings.csv").write_text("no,s1,s2,s3,s4,s5,thematicheading\n9,QA,01,,,,Made-up heading\n")
    row = tables.read_taxonomy_csv(spark, str(tmp_path / "headings.csv")).first()
    assert (row.s1, row.s2, row.thematicheading) == ("QA", "01", "Made-up heading")
