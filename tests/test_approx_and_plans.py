"""Approximate queries stay within their error bounds; plans stay on the JVM."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from themetide.operators import profiling, rollup
from themetide.operators.quantiles import exact_quantiles
from themetide.plans import detection, preparation, stored


@pytest.fixture(scope="module")
def facts(spark, data_dir):
    return preparation.facts(spark, os.path.join(data_dir, "sf0.001")).cache()


def test_approx_distinct_codes_within_bounds(facts):
    est = profiling.approx_distinct_codes_daily(facts)
    exact = facts.groupBy("date", "house").agg(F.count_distinct("tid").alias("n"))
    cond = (est["date"].eqNullSafe(exact["date"])) & (est["house"].eqNullSafe(exact["house"]))
    rows = est.join(exact, cond, "full").collect()
    assert all(r["distinct_codes"] is not None and r["n"] is not None for r in rows)
    errs = [abs(r["distinct_codes"] - r["n"]) / max(r["n"], 1) for r in rows]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_median_rank_error(facts):
    got = profiling.approx_measure_profile(facts).first()["approx_median_tot"]
    vals = [r["tot"] for r in facts.where("tot IS NOT NULL").select("tot").collect()]
    n = len(vals)
    assert sum(v < got for v in vals) <= n / 2 + 0.01 * n
    assert sum(v > got for v in vals) <= n / 2 + 0.01 * n


@pytest.mark.parametrize("slices", [None, 7])
def test_exact_quartiles_match_brute_force(facts, slices):
    got = {r["column"]: r for r in exact_quantiles(facts, ["id", "tot"], [0.25, 0.5, 0.75], slices).collect()}
    for c in ("id", "tot"):
        vals = sorted(r[c] for r in facts.where(F.col(c).isNotNull()).select(c).collect())
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            pos = p * (len(vals) - 1)
            lo = int(pos)
            hi = min(lo + 1, len(vals) - 1)
            want = vals[lo] + (pos - lo) * (vals[hi] - vals[lo])
            assert got[c][name] == pytest.approx(want)


def test_approx_top_codes_within_bounds(facts):
    got = profiling.approx_top_codes(facts).collect()
    exact = {r["tid"]: r["n"] for r in facts.where("tid IS NOT NULL").groupBy("tid")
             .agg(F.count("*").alias("n")).collect()}
    n = facts.count()
    tenth = sorted(exact.values(), reverse=True)[9]
    assert len(got) == 10
    for r in got:
        assert abs(r["approx_rows"] - exact[r["tid"]]) <= 0.001 * n
        assert exact[r["tid"]] >= tenth - 0.001 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_top_k_is_bounded(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    top = preparation.top_codes(spark, folder)
    plan = _plan(top)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "TakeOrderedAndProject" in plan


def test_levels_are_summed_where_a_day_lies(spark, data_dir):
    """Rows travel once by date and house, not again for every level."""
    full = preparation.full_table(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(rollup.daily_levels(full))
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(level" not in plan


def test_reports_on_anomalies_do_not_store_the_facts(spark, data_dir):
    stored.forget()
    detection.anomalies_by_code(spark, os.path.join(data_dir, "sf0.001"))
    assert "validated_raw" not in {label for _, _, label, _ in stored._WRITTEN}


def test_quartiles_of_a_column_with_mostly_equal_values(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 800, 5).otherwise(F.col("id")).alias("x"),
                                    F.lit(None).cast("int").alias("nothing"))
    got = {r["column"]: tuple(r)[1:] for r in exact_quantiles(rows, ["x", "nothing"], [0.25, 0.5, 0.9], 4).collect()}
    assert got == {"x": (5.0, 5.0, pytest.approx(899.1)), "nothing": (None, None, None)}


def test_approx_quartiles_within_rank_error(facts):
    got = {r["column"]: r for r in profiling.approx_describe_table(facts).collect()}
    for c in ("id", "tot"):
        values = [r[0] for r in facts.where(F.col(c).isNotNull()).select(c).collect()]
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert sum(v < got[c][name] for v in values) <= (p + 0.01) * len(values)
            assert sum(v > got[c][name] for v in values) <= (1 - p + 0.01) * len(values)


def test_scan_reads_only_the_columns_used(spark, facts, tmp_path):
    facts.write.parquet(str(tmp_path / "facts"))
    plan = _plan(profiling.code_profile(spark.read.parquet(str(tmp_path / "facts"))))
    assert "ReadSchema: struct<tid:string>" in plan


def test_profile_table_sections(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    prof = preparation.profile_table(spark, folder)
    obs = spark.read.parquet(os.path.join(folder, "observations.parquet"))
    got = {(r["section"], r["column"], r["metric"]): r["value"] for r in prof.collect()
           if r["section"] != "head"}
    assert got[("shape", None, "rows")] == str(obs.count())
    assert got[("missing", "tid", "missing")] == str(obs.where("tid IS NULL").count())
    assert got[("describe", "tot", "max")] == str(float(obs.agg(F.max("tot")).first()[0]))
    assert prof.where("section = 'head'").select("position").distinct().count() == 10


def test_command_line_prepare(spark, data_dir, tmp_path):
    from themetide.__main__ import main
    out = str(tmp_path / "prepared")
    main(["prepare", os.path.join(data_dir, "sf0.001"), out])
    written = sorted(os.listdir(out))
    assert {"validated_raw", "daily_full_tid", "daily_s5", "taxonomy_coverage"} <= set(written)
