"""The merged state of both feeds: order, repeats, withdrawals and stops. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from itertools import permutations

import pytest

from tests.conftest import rows_of
from themetide.operators.deliveries import current_observations, merged_observations
from themetide.plans import merged_feeds
from themetide.schemas import DELIVERIES, OBSERVATION_LINES, OBSERVATIONS
from themetide.sources.tables import write_table

HEADER = "id,filename,house,year,mon,day,tid,tot"


def at(day):
    return dt.datetime(2001, 3, day)


def parts(spark, files, lines=(), announced=()):
    """Frames from (id, tot, file, landing day), (file, line number, text) and (delivery, file, exported, landed, withdrawn)."""
    return (spark.createDataFrame([(i, file, "Lords", 2001, "mar", 1, "QA", tot, at(day)) for i, tot, file, day in files], OBSERVATIONS),
            spark.createDataFrame([(n, file, no, text) for n, (file, no, text) in enumerate(lines)], OBSERVATION_LINES),
            spark.createDataFrame([(i, file, at(out), at(day), 1, gone) for i, file, out, day, gone in announced], DELIVERIES))


@pytest.fixture(scope="module")
def deliveries(spark):
    """An old copy that lands last, a newer one, and a feed file with a line that can't be read."""
    return [parts(spark, [(1, 10, "a", 2), (2, 20, "a", 2)], announced=[(1, "a", 2, 2, False)]),
            parts(spark, [(1, 11, "a", 9)], announced=[(2, "a", 1, 9, False)]),
            parts(spark, [], [("f", 1, HEADER), ("f", 2, "2,x.xml,Lords,2001,mar,1,QB,22"), ("f", 3, "broken")],
                  [(3, "f", 5, 6, False)])]


def totals(df):
    return {r.id: r.tot for r in df.collect()}


def test_order_and_repeats_do_not_matter(spark, tmp_path, deliveries):
    found = []
    for n, order in enumerate([*list(permutations(range(3)))[::2], (0, 1, 2, 1)]):
        for k in order:
            state = merged_feeds.apply_deliveries(spark, f"{tmp_path}/{n}", *deliveries[k])
        found.append(rows_of(state))
    assert all(rows == found[0] for rows in found)
    assert totals(state) == {1: 10, 2: 22}
    assert [r.text for r in spark.read.parquet(f"{tmp_path}/0/state=2/quarantine").collect()] == ["broken"]


def test_withdrawal_brings_the_version_before_back(spark, tmp_path, deliveries):
    for given in deliveries:
        merged_feeds.apply_deliveries(spark, str(tmp_path), *given)
    gone = parts(spark, [], announced=[(3, "f", 5, 6, True), (1, "a", 2, 2, False)])
    assert totals(merged_feeds.apply_deliveries(spark, str(tmp_path), *gone)) == {1: 10, 2: 20}
    gone = parts(spark, [], announced=[(1, "a", 2, 2, True)])
    assert totals(merged_feeds.apply_deliveries(spark, str(tmp_path), *gone)) == {1: 11}


def test_a_stopped_run_leaves_the_state_before_it(spark, tmp_path, deliveries):
    merged_feeds.apply_deliveries(spark, str(tmp_path), *deliveries[0])
    write_table(deliveries[1][0], f"{tmp_path}/state=1/rows")  # stopped before its current state was written
    os.makedirs(f"{tmp_path}/state=1/current")
    assert totals(merged_feeds.current_state(spark, str(tmp_path))) == {1: 10, 2: 20}
    assert totals(merged_feeds.apply_deliveries(spark, str(tmp_path), *deliveries[2])) == {1: 10, 2: 22}


def test_only_repeated_ids_are_compared(spark, monkeypatch):
    """Single rows are not moved to find the latest version of the others."""
    rows = parts(spark, [(n, 1, "a", 2) for n in range(500)] + [(7, 2, "a", 3), (7, 2, "a", 3), (8, 3, "a", 1)])[0]
    compared = []
    monkeypatch.setattr("themetide.operators.deliveries.current_observations",
                        lambda df: compared.append(df.count()) or current_observations(df))
    merged = merged_observations(rows)
    assert rows_of(merged) == rows_of(current_observations(rows))
    assert 5 <= compared[0] < 50
