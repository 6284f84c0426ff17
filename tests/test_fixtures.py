"""Hand-computed cases for the semantics that are easy to get wrong.

All inputs are small rows built here; codes, houses and dates are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from themetide.operators import anomalies as A
from themetide.operators import rollup, scoring, taxonomy, validation
from themetide.operators.deliveries import current_observations
from themetide.schemas import OBSERVATIONS, TAXONOMY

D0 = dt.date(2001, 1, 1)
TS = dt.datetime(2001, 1, 2, 8, 0, 0)


def obs(spark, rows):
    """Rows of (id, house, year, mon, day, tid, tot) landed at one time."""
    full = [(i, f"f{i % 3}.xml", h, y, m, d, t, n, TS) for (i, h, y, m, d, t, n) in rows]
    return spark.createDataFrame(full, OBSERVATIONS)


def levels_from(spark, rows):
    v = validation.validated_raw(current_observations(obs(spark, rows)))
    return rollup.daily_levels(rollup.daily_full_tid(v))


def series_rows(totals, house="Commons", tid="QA", start=0):
    """One code's daily totals on consecutive January days, one row per day."""
    return [(start + i, house, 2001, "jan", i + 1, tid, t) for i, t in enumerate(totals)]


@pytest.mark.parametrize("tid,valid,segments", [
    ("QA", True, ["QA", None, None, None, None]),
    ("QA:07:c:02:d", True, ["QA", "07", "c", "02", "d"]),
    ("QA:07:c:02:d:09", True, ["QA", "07", "c", "02", "d"]),
    ("QZ05", True, ["QZ05", None, None, None, None]),
    ("03:12", True, ["03", "12", None, None, None]),
    ("QA:", True, ["QA", "", None, None, None]),
    ("qa:07", False, ["qa", "07", None, None, None]),
    ("AB-01", False, ["AB-01", None, None, None, None]),
    ("AB:01 ", False, ["AB", "01 ", None, None, None]),
    (None, False, [None] * 5),
    ("NULL", False, [None] * 5),
])
def test_code_split_and_check(spark, tid, valid, segments):
    v = validation.validated_raw(current_observations(obs(spark, [(1, "Commons", 2001, "apr", 2, tid, 1)])))
    row = v.first()
    assert [row[s] for s in ("s1", "s2", "s3", "s4", "s5")] == segments
    bad = validation.invalid_codes(v).collect()
    assert (len(bad) == 0) == valid
    if bad:
        assert bad[0]["reason"] == ("missing" if tid in (None, "NULL") else "malformed")


@pytest.mark.parametrize("year,mon,day,expected", [
    (2001, "apr", 2, dt.date(2001, 4, 2)),
    (2001, "Apr", 2, None),
    (2001, "feb", 30, None),
    (None, "apr", 2, None),
    (2001, None, 2, None),
])
def test_dates(spark, year, mon, day, expected):
    rows = [(1, "Commons", year, mon, day, "QA", 1), (2, "Commons", 2001, "may", 1, "QA", 1)]
    got = {r["id"]: r["date"] for r in validation.assemble_date(obs(spark, rows)).collect()}
    assert got[1] == expected
    assert got[2] == dt.date(2001, 5, 1)


def _house_scores(spark, totals):
    return scoring.house_scores(levels_from(spark, series_rows(totals))).orderBy("date").collect()


def test_spike_and_dip(spark):
    spike = _house_scores(spark, [1] * 9 + [11])
    assert spike[-1]["is_anomaly"] and spike[-1]["z_score"] == pytest.approx(2.846050, abs=1e-6)
    assert spike[-1]["median"] == 1 and spike[-1]["percentile_95"] == pytest.approx(6.5)
    assert spike[-1]["std_dev"] == pytest.approx(3.162278, abs=1e-6)
    dip = _house_scores(spark, [11] * 9 + [1])
    assert dip[-1]["is_anomaly"] and dip[-1]["z_score"] == pytest.approx(-2.846050, abs=1e-6)


@pytest.mark.parametrize("partitions", [1, 2, 3, 5, 8])
def test_threshold_is_exact(spark, partitions):
    rows = series_rows([9, 3, 3, 3, 7, 6, 6, 4, 4, 5])
    levels = levels_from(spark, rows).repartition(partitions)
    scored = scoring.house_scores(levels).orderBy("date").collect()
    assert scored[0]["z_score"] == pytest.approx(2.0)
    assert not any(r["is_anomaly"] for r in scored)
    assert scored[0]["median"] == 4.5 and scored[0]["percentile_95"] == pytest.approx(8.1)


def test_constant_and_short_series(spark):
    const = _house_scores(spark, [7] * 10)
    assert all(r["z_score"] == 0 and r["std_dev"] == 1.0 for r in const)
    assert _house_scores(spark, [1] * 8 + [50]) == []


def test_ragged_rollup_and_null_measure(spark):
    rows = [(1, "Commons", 2001, "jan", 1, "QA", 5), (2, "Commons", 2001, "jan", 1, "QA:01", 3),
            (3, "Commons", 2001, "jan", 1, "QA:01:a", 2), (4, "Commons", 2001, "jan", 1, None, 4),
            (5, "Lords", 2001, "jan", 1, "QB", None)]
    v = validation.validated_raw(current_observations(obs(spark, rows)))
    full = rollup.daily_full_tid(v)
    assert full.agg(F.sum("total_count")).first()[0] == 14
    assert full.where("tid = 'QB'").first()["total_count"] == 0
    lv = {(r["level"], r["tid"]): r["total_count"] for r in rollup.daily_levels(full).collect()}
    assert lv[("s1", "QA")] == 10 and lv[("s2", "QA:01")] == 5 and lv[("s3", "QA:01:a")] == 2
    assert not [k for k in lv if k[0] in ("s4", "s5")]


def test_inactive_day_dropped_per_house_only(spark):
    rows = series_rows([1] * 10) + [(99, "Lords", 2001, "feb", 1, "QZ", 0)]
    levels = levels_from(spark, rows)
    dates = {r["date"] for r in rollup.active_days(levels).collect()}
    assert dt.date(2001, 2, 1) not in dates
    pooled = scoring.pooled_scores(levels, min_rows=1).where("tid = 'QZ'").count()
    assert pooled == 1


def test_baseline_key(spark):
    rows = series_rows([1] * 10, "Commons") + series_rows([9] * 10, "Lords", start=100)
    levels = levels_from(spark, rows)
    assert all(r["z_score"] == 0 for r in scoring.house_scores(levels).collect())
    pooled = {round(abs(r["z_score"]), 6) for r in scoring.pooled_scores(levels).collect()}
    assert pooled == {0.974679}


def test_row_window(spark):
    by_date = spark.createDataFrame(
        [(D0 + dt.timedelta(days=10 * i), i + 1) for i in range(8)], "date date, anomaly_count long")
    got = [r["rolling_7day"] for r in A.rolling_anomaly_counts(by_date).orderBy("date").collect()]
    assert got == [1, 3, 6, 10, 15, 21, 28, 35]


def test_signed_and_absolute_ranking(spark):
    rows = [("s1", D0, "Commons", "QA", 5, 1.0, 3.0), ("s1", D0, "Commons", "QB", 5, 1.0, 3.0),
            ("s1", D0, "Commons", "QC", 5, 1.0, 2.5), ("s1", D0, "Commons", "QD", 5, 1.0, -4.0)]
    pooled = spark.createDataFrame(rows, "level string, date date, house string, tid string, "
                                         "count long, mean_count double, z_score double") \
        .withColumn("is_anomaly", F.lit(True))
    assert sorted(r["tid"] for r in A.top_spikes(pooled, 1).collect()) == ["QA", "QB"]
    records = pooled.withColumnRenamed("mean_count", "mean").drop("is_anomaly")
    assert [r["tid"] for r in A.top_anomalies(records, 1).collect()] == ["QD"]


def test_week_edge(spark):
    rows = [("s1", dt.date(2001, 1, 14), "Commons", "QA", 1, 0.0, 3.0, True),
            ("s1", dt.date(2001, 1, 15), "Commons", "QA", 1, 0.0, 3.0, True)]
    pooled = spark.createDataFrame(rows, "level string, date date, house string, tid string, "
                                         "count long, mean_count double, z_score double, "
                                         "is_anomaly boolean")
    weeks = {r["week_start"]: r["week_end"] for r in A.anomalies_by_week(pooled).collect()}
    assert weeks == {dt.date(2001, 1, 8): dt.date(2001, 1, 14),
                     dt.date(2001, 1, 15): dt.date(2001, 1, 21)}


def test_taxonomy_duplicate_gap_and_coverage(spark):
    tax = spark.createDataFrame([
        (2, "QA", "01", None, None, None, "first"), (3, "QA", "01", "", "", "", "second"),
        (4, "QA", "", "b", None, None, "gap"), (5, "QA", None, None, None, None, "root"),
        (6, "QC", None, None, None, None, "unused"), (7, "", None, None, None, None, "empty"),
    ], TAXONOMY)
    codes = taxonomy.taxonomy_codes(tax)
    assert {r["line_no"]: r["tid"] for r in codes.collect()} == {
        2: "QA:01", 3: "QA:01", 4: "QA:b", 5: "QA", 6: "QC"}
    lookup = taxonomy.taxonomy_lookup(codes)
    assert lookup.where("tid = 'QA:01'").first()["thematicheading"] == "second"
    facts = validation.validated_raw(current_observations(obs(spark, [
        (1, "Commons", 2001, "jan", 1, "QA", 1), (2, "Commons", 2001, "jan", 1, "QB", 1),
        (3, "Commons", 2001, "jan", 1, None, 1)])))
    cov = taxonomy.taxonomy_coverage(facts, lookup).first()
    assert (cov["codes_in_data"], cov["matched"], cov["unmatched"]) == (3, 1, 2)
    sample = [r["tid"] for r in taxonomy.unmatched_code_sample(
        taxonomy.unmatched_codes(facts, lookup)).collect()]
    assert sample == ["QB"]


def test_current_rows_latest_delivery_wins(spark):
    later = TS + dt.timedelta(days=3)
    rows = [(1, "a.xml", "Commons", 2001, "jan", 1, "QA", 1, TS),
            (1, "a.xml", "Commons", 2001, "jan", 1, "QA", 1, TS),
            (1, "a.xml", "Commons", 2001, "jan", 1, "QA", 7, later),
            (2, "b.xml", "Lords", 2001, "jan", 1, "QB", 2, TS),
            (2, "b.xml", "Lords", 2001, "jan", 1, "QB", 5, TS),
            (2, "b.xml", "Lords", 2001, "jan", 1, "QB", None, TS)]
    cur = {r["id"]: r["tot"] for r in current_observations(
        spark.createDataFrame(rows, OBSERVATIONS)).collect()}
    assert cur == {1: 7, 2: 5}


def test_empty_input_keeps_schemas(spark):
    empty = spark.createDataFrame([], OBSERVATIONS)
    levels = rollup.daily_levels(rollup.daily_full_tid(
        validation.validated_raw(current_observations(empty))))
    records = A.anomaly_records(scoring.house_scores(levels))
    totals = A.anomaly_totals(records).first()
    assert (totals["total_anomalies"], totals["unique_dates_with_anomalies"]) == (0, 0)
    assert A.top_anomalies(records).count() == 0
    assert scoring.pooled_scores(levels).columns[-1] == "day_of_week"


def test_csv_round_trip(spark, tmp_path):
    from themetide.sources.tables import read_observations_csv, read_taxonomy_csv
    rows = [(1, "Commons", 2001, "apr", 2, "QA:01", 3), (2, "Lords", 2001, "feb", 30, "NULL", None),
            (3, "Commons", 2002, "dec", 1, "", 5)]
    src = obs(spark, rows).drop("loaded_at")
    out = str(tmp_path / "obs_csv")
    src.write.option("header", True).csv(out)
    back = read_observations_csv(spark, out)
    v = {r["id"]: r for r in validation.validated_raw(back).collect()}
    assert v[1]["s2"] == "01" and v[1]["date"] == dt.date(2001, 4, 2)
    assert v[2]["tid"] is None and v[2]["tot"] is None and v[2]["date"] is None
    assert v[3]["tid"] is None
    tax_out = str(tmp_path / "tax_csv")
    spark.createDataFrame([("QA", "01", None, None, None, "first"),
                           ("QA", "01", None, None, None, "second")],
                          "s1 string, s2 string, s3 string, s4 string, s5 string, "
                          "thematicheading string").coalesce(1).write.option("header", True).csv(tax_out)
    lookup = taxonomy.taxonomy_lookup(taxonomy.taxonomy_codes(read_taxonomy_csv(spark, tax_out)))
    assert [(r["tid"], r["thematicheading"]) for r in lookup.collect()] == [("QA:01", "second")]


def test_headings_file_without_a_column_is_refused(spark, tmp_path):
    from themetide.sources.tables import read_taxonomy_csv
    (tmp_path / "short.csv").write_text("s1,s2,s3,s4,thematicheading\nQA,01,,,first\n")
    with pytest.raises(ValueError, match="short.csv has no column s5"):
        read_taxonomy_csv(spark, str(tmp_path))


def test_csv_lines_with_unreadable_values_are_kept(spark, tmp_path):
    from themetide.sources.tables import read_observations_csv
    # The bad count is made up for the test.
    lines = ["id,filename,house,year,mon,day,tid,tot", "1,a.xml,Commons,2001,apr,2,QA,3", "2,a.xml,Commons,2001,apr,2,QA,2x"]
    (tmp_path / "day.csv").write_text("\n".join(lines))
    got = {r["id"]: (r["tot"], r["malformed_line"]) for r in read_observations_csv(spark, str(tmp_path)).collect()}
    assert got == {1: (3, None), 2: (None, lines[2])}


def test_report_from_written_level_tables(spark, data_dir, tmp_path):
    import os
    from themetide.plans import detection
    folder = os.path.join(data_dir, "sf0.001")
    scores = str(tmp_path / "scores")
    detection.house_scores(spark, folder, scores)
    direct = detection.house_summary(spark, folder, str(tmp_path / "a"), dt.datetime(2001, 1, 1))
    again = detection.house_summary_from_scores(spark, scores, str(tmp_path / "b"),
                                                dt.datetime(2001, 1, 1))
    assert direct.collect() == again.collect()


def test_weekday_baseline_finds_an_unusual_monday(spark):
    start = dt.date(2001, 1, 1)  # a Monday
    rows, i = [], 0
    for week in range(10):
        for wd in range(5):
            day = start + dt.timedelta(days=7 * week + wd)
            count = 5 if wd == 1 or (wd == 0 and week == 9) else 1
            rows.append((i, "Commons", day.year, day.strftime("%b").lower(), day.day, "QA", count))
            i += 1
    levels = levels_from(spark, rows)
    assert scoring.house_scores(levels).where("is_anomaly").count() == 0
    weekly = scoring.weekday_scores(levels)
    assert weekly.count() == 50
    flagged = weekly.where("is_anomaly").collect()
    assert [(r["date"], r["day_of_week"]) for r in flagged] == [(dt.date(2001, 3, 5), "Monday")]


def test_series_history_uses_only_earlier_days(spark):
    levels = levels_from(spark, series_rows([1] * 10 + [11] + [1]))
    rows = scoring.series_history(levels).orderBy("date").collect()
    assert [r["prior_days"] for r in rows] == list(range(12))
    assert rows[0]["prior_mean"] is None and rows[9]["z_score"] is None
    assert rows[10]["z_score"] == pytest.approx(10.0) and rows[10]["is_anomaly"]
    # The spike is now part of the history: 1 is well inside the widened spread.
    assert not rows[11]["is_anomaly"]
    assert rows[11]["prior_mean"] == pytest.approx(21 / 11)
