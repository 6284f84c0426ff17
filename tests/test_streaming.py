"""Streaming jobs: results equal the batch queries and survive a restart.

Deliveries are small made-up rows written here as landing files.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tests.conftest import rows_of
from themetide.operators import rollup, scoring, validation
from themetide.operators.deliveries import current_observations
from themetide.schemas import OBSERVATIONS
from themetide.streaming import deliveries as S


def _land(spark, folder, name, rows, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, OBSERVATIONS).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _deliveries():
    t1, t2, t3 = (dt.datetime(2001, 1, d, 9) for d in (2, 3, 20))
    first = [(1, "a.xml", "Commons", 2001, "jan", 1, "QA:01", 3, t1),
             (2, "a.xml", "Commons", 2001, "jan", 1, "QA:01", 2, t1),
             (3, "b.xml", "Lords", 2001, "jan", 1, "NULL", 4, t1),
             (3, "b.xml", "Lords", 2001, "jan", 1, "NULL", 4, t1)]
    second = [(4, "c.xml", "Commons", 2001, "jan", 2, "QB", 1, t2),
              (5, "c.xml", None, 2001, "Jan", 2, "QB:02:a", None, t2)]
    redelivered = [(1, "a.xml", "Commons", 2001, "jan", 1, "QA:01", 9, t3),
                   (2, "a.xml", "Commons", 2001, "jan", 1, "QC", 2, t3)]
    return [first, second, redelivered]


def _batch_rollup(spark, batches):
    rows = spark.createDataFrame([r for b in batches for r in b], OBSERVATIONS)
    return rollup.daily_full_tid(validation.validated_raw(current_observations(rows)))


def test_incremental_rollup_survives_restart(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "live")
    checkpoint = os.path.join(root, "_checkpoint")
    batches = _deliveries()
    now = time.time() - 100
    for i, b in enumerate(batches[:2]):
        _land(spark, landing, f"d{i}", b, now + i)
    S.start_incremental_rollup(S.delivery_stream(spark, landing, 1), root,
                               checkpoint).awaitTermination()
    assert rows_of(S.rollup_table(spark, root)) == rows_of(_batch_rollup(spark, batches[:2]))
    _land(spark, landing, "d2", batches[2], now + 2)
    S.start_incremental_rollup(S.delivery_stream(spark, landing, 1), root,
                               checkpoint).awaitTermination()
    assert rows_of(S.rollup_table(spark, root)) == rows_of(_batch_rollup(spark, batches))


def test_watermark_drops_late_first_landings(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "early")
    d1, d2 = dt.datetime(2001, 3, 2, 8), dt.datetime(2001, 3, 3, 8)
    _land(spark, landing, "a", [(1, "a.xml", "Commons", 2001, "mar", 1, "QA", 2, d1)], 1000)
    _land(spark, landing, "b", [(2, "b.xml", "Commons", 2001, "feb", 1, "QA", 5, d2),
                                (3, "b.xml", "Commons", 2001, "feb", 20, "QA", 7, d2),
                                (1, "a.xml", "Commons", 2001, "mar", 1, "QA", 9, d2)], 2000)
    S.start_watermarked_totals(S.delivery_stream(spark, landing, 1), root,
                               os.path.join(root, "_cp")).awaitTermination()
    got = {(r["date"], r["house"]): (r["total_count"], r["rows"])
           for r in S.watermarked_totals_table(spark, root).collect()}
    # 2001-02-01 is more than 14 days before the 2001-03-01 seen in the first batch.
    assert got == {(dt.date(2001, 3, 1), "Commons"): (2, 1),
                   (dt.date(2001, 2, 20), "Commons"): (7, 1)}


def test_first_landing_day_may_span_batches(spark, tmp_path):
    d1, d2 = dt.datetime(2001, 3, 2, 8), dt.datetime(2001, 3, 3, 8)
    old = (1, "a.xml", "Commons", 2001, "feb", 1, "QA", 2, d1)
    batches = [[old, (2, "a.xml", "Commons", 2001, "mar", 1, "QA", 3, d1)],
               [old, (3, "b.xml", "Commons", 2001, "mar", 1, "QA", 4, d2)]]
    for epoch, rows in enumerate(batches):
        S.apply_watermark_batch(spark.createDataFrame(rows, OBSERVATIONS), epoch, str(tmp_path))
    got = {r["date"]: (r["total_count"], r["rows"]) for r in S.watermarked_totals_table(spark, str(tmp_path)).collect()}
    assert got == {dt.date(2001, 2, 1): (2, 1), dt.date(2001, 3, 1): (7, 2)}


@pytest.mark.parametrize("every", [1, 2])
def test_snapshots_do_not_change_results(spark, tmp_path, every):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "live")
    batches = _deliveries()
    now = time.time() - 100
    for i, b in enumerate(batches):
        _land(spark, landing, f"d{i}", b, now + i)
    S.start_rescore(S.delivery_stream(spark, landing, 1), root, os.path.join(root, "_cp"),
                    snapshot_every=every).awaitTermination()
    assert rows_of(S.rollup_table(spark, root)) == rows_of(_batch_rollup(spark, batches))
    want = rollup.daily_levels(_batch_rollup(spark, batches))
    assert rows_of(S.level_table(spark, root, len(batches) - 1)) == rows_of(want)


def test_repeated_rows_are_known_by_id_and_digest(spark, tmp_path):
    t1, t2 = dt.datetime(2001, 1, 2, 9), dt.datetime(2001, 1, 3, 9)
    row = (1, "a", "QA", 2001, "jan", 1, None, 3, t1)
    moved = (1, "a", None, 2001, "jan", 1, "QA", 3, t1)  # the same values, but another column is null
    batches = [[row, row, (2, "a", "Lords", 2001, "jan", 1, "QA", None, t1)], [row, moved, (*row[:-1], t2)]]
    for epoch, rows in [*enumerate(batches), (1, batches[1])]:  # the second batch runs again
        S.apply_quality_batch(spark.createDataFrame(rows, OBSERVATIONS), epoch, str(tmp_path))
    got = {r["landing_date"].day: (r["rows"], r["repeated_rows"]) for r in S.quality_table(spark, str(tmp_path)).collect()}
    assert got == {2: (5, 2), 3: (1, 0)}
    assert set(spark.read.parquet(str(tmp_path / "seen")).columns) == {"landing_date", "id", "digest", "epoch"}


def test_totals_come_from_the_stored_first_landings(spark, tmp_path):
    at = dt.datetime(2001, 1, 2, 9)
    rows = [(1, "a", "Lords", 2001, "jan", 1, "QA", 3, at), (1, "a", "Lords", 2001, "jan", 1, "QA", 2, at),
            (2, "a", None, 2001, "jan", 1, "QA", None, at)]
    S.apply_watermark_batch(spark.createDataFrame(rows, OBSERVATIONS), 0, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "seen_ids")).select("id", "house", "tot").collect()
    assert sorted(map(tuple, stored)) == [(1, "Lords", 3), (2, None, None)]


def test_only_rows_of_ids_that_land_again_are_merged(spark, tmp_path, monkeypatch):
    plans = []

    def merge(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return current_observations(rows)

    monkeypatch.setattr(S, "current_observations", merge)
    for epoch, rows in enumerate(_deliveries()):
        S.apply_rollup_batch(spark.createDataFrame(rows, OBSERVATIONS), epoch, str(tmp_path))
    earlier = plans[-2].split("LeftSemi")[1]
    assert "InMemoryRelation [id" in earlier.replace("#", " ")


def test_rows_of_ids_that_land_once_are_not_merged(spark, tmp_path, monkeypatch):
    merged = []

    def merge(rows):
        merged.append({r["id"] for r in rows.select("id").collect()})
        return current_observations(rows)

    monkeypatch.setattr(S, "current_observations", merge)
    batches = _deliveries()
    for epoch, rows in enumerate(batches):
        S.apply_rollup_batch(spark.createDataFrame(rows, OBSERVATIONS), epoch, str(tmp_path))
    # Before and after each batch: id 3 lands twice at once, ids 1 and 2 land again later.
    assert merged == [set(), {3}, set(), set(), {1, 2}, {1, 2}]
    assert rows_of(S.rollup_table(spark, str(tmp_path))) == rows_of(_batch_rollup(spark, batches))


def test_a_date_that_turns_inactive_changes_the_scores_of_its_series(spark, tmp_path):
    t1, t2 = dt.datetime(2001, 2, 1, 9), dt.datetime(2001, 2, 2, 9)
    first = [(day, "a.xml", "Lords", 2001, "jan", day, "QA", day % 4 + 1, t1) for day in range(1, 13)]
    # On 20 January only the row of the other house counts anything, until it is corrected to 0.
    first += [(20, "a.xml", "Lords", 2001, "jan", 20, "QA", 0, t1), (21, "b.xml", "Commons", 2001, "jan", 20, "QB", 5, t1)]
    batches = [first, [(21, "b.xml", "Commons", 2001, "jan", 20, "QB", 0, t2)]]
    for upto, rows in enumerate(batches):
        S.apply_rescore_batch(spark.createDataFrame(rows, OBSERVATIONS), upto, str(tmp_path))
        want = scoring.house_scores(rollup.daily_levels(_batch_rollup(spark, batches[:upto + 1])))
        got = rows_of(S.scores_table(spark, str(tmp_path)))
        assert len(got) == 13 - upto
        assert got == rows_of(want.select(*S.scores_table(spark, str(tmp_path)).columns))
