"""Groups of debates, bursts, forecasts, distinct codes of periods and suggested codes, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from tests.conftest import folder
from themetide.operators import bursts, forecasts, groups, periods, scoring, taxonomy
from themetide.plans import insights, preparation

FACTS = "filename string, date date, house string, tid string, s1 string, s2 string, s3 string, s4 string, s5 string, tot int"


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def facts_frame(spark, rows):
    """Facts from (file name, date, house, code, count)."""
    return spark.createDataFrame([(*r[:4], *((r[3] or "").split(":") + [None] * 5)[:5], r[4]) for r in rows], FACTS)


# ------------------------------------------------------------------- debate groups

def test_debate_groups(spark, data_dir, tmp_path):
    path = folder(data_dir, "sf0.001")
    found = {r.filename: r for r in insights.debate_groups(spark, path, str(tmp_path / "out")).collect()}
    sums = defaultdict(Counter)
    for r in preparation.facts(spark, path).where("s1 is not null").select("filename", "s1", "tot").collect():
        sums[r.filename][r.s1] += r.tot or 0
    profiles = {f: {s: n / sum(c.values()) for s, n in c.items()} for f, c in sums.items() if sum(c.values())}
    assert profiles.keys() == found.keys()

    def mean(files):
        total = Counter()
        for f in files:
            total.update(profiles[f])
        return {s: n / len(files) for s, n in total.items()}

    def distance(a, b):
        return math.sqrt(sum((a.get(s, 0) - b.get(s, 0)) ** 2 for s in a.keys() | b.keys()))

    members = defaultdict(list)
    for f, r in found.items():
        members[r.group_id].append(f)
    assert sorted(members) == list(range(20))
    centres = {g: mean(files) for g, files in members.items()}
    overall = mean(list(profiles))
    assert all(abs(r.distance - distance(profiles[f], centres[r.group_id])) < 1e-6 for f, r in found.items())
    astray = sum(min(distance(profiles[f], c) for c in centres.values()) < r.distance - 1e-9 for f, r in found.items())
    assert astray <= 0.01 * len(found)
    within = sum(r.distance ** 2 for r in found.values())
    assert within <= 0.65 * sum(distance(p, overall) ** 2 for p in profiles.values())
    stored = spark.read.parquet(str(tmp_path / "out" / "centres"))
    again = groups.nearest_groups(groups.debate_profiles(preparation.facts(spark, path)), stored).collect()
    assert sum(r.group_id != found[r.filename].group_id for r in again) <= 0.01 * len(found)


@pytest.mark.parametrize("different, expected", [(0, 0), (3, 3), (5, 5), (9, 5)])
def test_groups_of_few_profiles(spark, different, expected):
    rows = [(f"f{i}-{copy}", day(0), "A", code, n) for i in range(different) for copy in range(3)
            for code, n in (("AA:1", i + 1), ("BB", 2 * different), (None, 5), ("CC", None))]
    profiles = groups.debate_profiles(facts_frame(spark, [*rows, ("zero", day(0), "A", "AA", 0)]))
    found = groups.group_profiles(profiles, k=5).collect()
    assert len(found) == different
    assert {r.group_id for r in found} == set(range(expected))
    if different <= 5:
        assert all(r.distance < 1e-12 and r.members == 3 for r in found)


def test_profiles_are_merged_once_for_all_steps(spark):
    rows = [(f"f{i}", day(0), "A", code, n) for i in range(9) for code, n in (("AA:1", i + 1), ("BB", 5))]
    found = groups.group_profiles(groups.debate_profiles(facts_frame(spark, rows)), k=3)
    assert found.inputFiles() and all("different-profiles" in path for path in found.inputFiles())


# -------------------------------------------------------------------- theme bursts

def plain_bursts(counts, totals):
    """All sets of runs, by brute force: the greatest gain, then fewest dates."""
    share, n = sum(counts) / sum(totals), len(counts)
    gain = [r * math.log(2) + (t - r) * math.log((1 - 2 * share) / (1 - share)) for r, t in zip(counts, totals)]
    best = (0.0, 0, ())
    for chosen in itertools.product((0, 1), repeat=n):
        runs = [list(g) for on, g in itertools.groupby(range(n), key=lambda i: chosen[i]) if on]
        value = sum(map(sum, ([gain[i] for i in run] for run in runs))) - len(runs) * math.log(n)
        if value > best[0] + 1e-9 or abs(value - best[0]) <= 1e-9 and sum(chosen) < best[1]:
            best = (value, sum(chosen), tuple((run[0], run[-1]) for run in runs))
    return best[2]


def test_bursts_equal_brute_force(spark):
    draw = random.Random(5)
    rows, expected = [], set()
    for house in map(str, range(40)):
        counts = [draw.choice([0, 0, 0, 1, 2, 5, 9]) for _ in range(10)]
        totals = [c + draw.randint(1, 12) for c in counts]
        for i, (c, t) in enumerate(zip(counts, totals)):
            rows += [("f", day(i), house, "AA:1", c), ("f", day(i), house, "BB", t - c)]
        for tid, own in (("AA", counts), ("BB", [t - c for c, t in zip(counts, totals)])):
            if 0 < 2 * sum(own) < sum(totals):
                expected |= {(house, tid, day(a), day(b), b - a + 1, sum(own[a:b + 1])) for a, b in plain_bursts(own, totals)}
    rows += [("f", None, "0", "AA", 9), ("f", day(3), None, "AA", 9), ("f", day(3), "0", None, 9), ("f", day(77), "0", "AA", None)]
    found = bursts.theme_bursts(facts_frame(spark, rows)).collect()
    assert {(r.house, r.tid, r.first_date, r.last_date, r.sitting_dates, r["count"]) for r in found if r.level == "s1"} == expected
    assert expected and all(r.weight > 0 and r.expected < r["count"] for r in found)
    assert bursts.theme_bursts(facts_frame(spark, [])).count() == 0


# ------------------------------------------------------------------ theme forecast

def test_forecasts_equal_a_plain_loop(spark):
    draw = random.Random(8)
    counts = {("s1", "A", t): [draw.choice([0, 0, 3, 8]) for _ in range(30)] for t in ("AA", "BB")}
    rows = [(level, day(i), house, t, n) for (level, house, t), own in counts.items() for i, n in enumerate(own) if n or i % 2]
    rows += [("s1", day(i), "A", "CC", 1) for i in range(30)] + [("s1", day(i), "short", "AA", 1) for i in range(20)]
    counts["s1", "A", "CC"] = [1] * 30
    levels = spark.createDataFrame([*rows, ("s1", None, "A", "AA", 4)], "level string, date date, house string, tid string, total_count long")
    expected = {(*key, day(i) if i < 30 else None): (own[i] if i < 30 else None, sum(own[max(0, i - 25):i]) / min(i, 25))
                for key, own in counts.items() for i in range(20, 31)}
    found = {(r.level, r.house, r.tid, r.date): (r["count"], r.forecast) for r in forecasts.theme_forecast(levels, memory=25).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == expected[k][0] and abs(found[k][1] - expected[k][1]) < 1e-9 for k in expected)


def test_forecasts_beat_the_last_count(spark, data_dir, tmp_path):
    insights.theme_forecast(spark, folder(data_dir, "sf0.001"), str(tmp_path)).createOrReplaceTempView("forecasts")
    shares = spark.sql("""
        select level, sum(pow(forecast - count, 2)) / sum(pow(last - count, 2)) share from
          (select *, lag(count) over (partition by level, house, tid order by date) last from forecasts where date is not null)
        where last is not null group by level""").collect()
    errors = spark.read.parquet(str(tmp_path / "errors")).collect()
    assert len(shares) == len(errors) == 5 and all(r.share <= 0.6 for r in shares)


# --------------------------------------------------------------- codes over periods

def test_codes_over_period(spark, data_dir, tmp_path):
    path = folder(data_dir, "sf0.001")
    found = {(r.house, r.from_month, r.to_month): r.distinct_codes for r in insights.codes_over_period(spark, path, str(tmp_path)).collect()}
    months = defaultdict(lambda: defaultdict(set))
    for r in preparation.facts(spark, path).where("date is not null and tid is not null").collect():
        months[r.house][r.date.replace(day=1)].add(r.tid)
    exact = {}
    for house, own in months.items():
        for first in own:
            seen = set()
            for last in sorted(m for m in own if m >= first):
                seen |= own[last]
                exact[house, first, last] = len(seen)
    assert found.keys() == exact.keys()
    off = [abs(found[k] / exact[k] - 1) for k in exact]
    assert max(off) <= 0.15 and sum(o <= 0.05 for o in off) >= 0.95 * len(off)


def test_a_corrected_day_replaces_only_its_own_summary(spark, tmp_path):
    path = str(tmp_path / "days")
    periods.write_day_summaries(facts_frame(spark, [("f", day(0), "A", "AA", 1), ("f", day(1), "A", "BB", 1), ("f", day(1), None, "BB", 1)]), path)
    periods.write_day_summaries(facts_frame(spark, [("f", day(1), "A", c, 1) for c in ("AA", "CC", "CC", "DD")]), path)
    summaries = spark.read.parquet(path)
    both = periods.distinct_codes_between(summaries, day(0), day(1)).collect()
    assert [(r.house, round(r.distinct_codes)) for r in both] == [("A", 3)]
    assert round(periods.distinct_codes_between(summaries, day(0), day(0)).first().distinct_codes) == 1


# ----------------------------------------------------------------- code suggestions

def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_code_suggestions(spark):
    draw = random.Random(3)
    headings = {"KX:14": "Tax", "KX:15": None, "QA": "Ports", "KX:14:a": "Duty", "É:1": "Accents", ":": "Colon", **{
        "".join(draw.choices("AB:1", k=draw.randint(1, 5))): "made up" for _ in range(60)}}
    codes = {"kx-14", "KX14", "KX:1", "KX:14:b", "KX:14:", "QA:03:c", "é1", "::", "x" * 5000, "K\nX:14", *(
        "".join(draw.choices("ABab:1 ", k=draw.randint(1, 7))) for _ in range(200))} - headings.keys()
    plain = lambda c: "".join(x.lower() if x.isascii() else x for x in c if x.isalpha() or x.isdecimal())
    expected = set()
    valid = {r.tid for r in spark.createDataFrame([(c,) for c in codes], "tid string").where(taxonomy.code_is_valid("tid")).collect()}
    for code in codes:
        parent, colon, rest = code.rpartition(":")
        if code in valid and colon and rest and parent in headings:
            continue
        near = {h: edits(plain(code)[:20], plain(h)) for h in headings}
        least = min(near.values())
        expected |= {(code, 2, h, headings[h], d) for h, d in near.items() if d == least} if least <= 1 else {(code, 2, None, None, None)}
    unmatched = spark.createDataFrame([*((c, 2) for c in codes), (None, 7)], "tid string, rows long")
    lookup = spark.createDataFrame(list(headings.items()), "tid string, thematicheading string")
    found = taxonomy.code_suggestions(unmatched, lookup).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert taxonomy.code_suggestions(unmatched, lookup.limit(0)).count() == len(codes)


# ------------------------------------------------------------------ anomaly drivers

def test_anomaly_drivers(spark, data_dir):
    path = folder(data_dir, "sf0.001")
    debates = defaultdict(Counter)
    for r in preparation.facts(spark, path).where("date is not null and house is not null and tid is not null").collect():
        parts = r.tid.split(":")[:5]
        for k in range(len(parts)):
            debates[f"s{k + 1}", r.date, r.house, ":".join(parts[:k + 1])][r.filename] += r.tot or 0
    expected = {}
    for s in scoring.house_scores(preparation.levels_table(spark, path)).where("is_anomaly and z_score > 0").collect():
        key = (s.level, s.date, s.house, s.tid)
        top = sorted((-n, f) for f, n in debates[key].items() if n > 0)[:10]
        expected |= {(*key, i): (f, -n, -n / s["count"], s.z_score, (s["count"] + n - s["mean"]) / s.std_dev)
                     for i, (n, f) in enumerate(top, 1)}
    found = {tuple(r[:5]): tuple(r[5:]) for r in insights.anomaly_drivers(spark, path).collect()}
    assert found.keys() == expected.keys() and expected
    assert all(found[k][:2] == expected[k][:2] and found[k][2:] == pytest.approx(expected[k][2:]) for k in expected)
