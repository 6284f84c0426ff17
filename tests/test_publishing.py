"""Theme documents and the manifest of outputs, compared with plain versions."""

from __future__ import annotations

import json
import os
from collections import defaultdict

from tests.conftest import folder
from themetide.operators import explorer
from themetide.plans import detection, preparation, publishing
from themetide.schemas import LEVELS


def plain_documents(levels, flagged, lookup):
    """The documents from collected rows, as dictionaries by code."""
    unusual = {(r.level, r.date, r.house, r.tid) for r in flagged}
    codes = {r.tid for r in levels} | {r.tid for r in lookup}
    codes |= {code[:k] for code in codes for k, c in enumerate(code) if c == ":"}
    labels = {r.tid: (r.thematicheading or "").strip(" ") or None for r in lookup}
    days, children = defaultdict(list), defaultdict(list)
    for r in levels:
        days[r.tid].append((r.date and str(r.date), r.house, r.total_count, (r.level, r.date, r.house, r.tid) in unusual))
    for code in codes:
        if ":" in code:
            children[code.rpartition(":")[0]].append(code)
    return {code: (code.count(":") + 1, code.rpartition(":")[0] if ":" in code else None, labels.get(code), sorted(children[code]),
                   sum(d[2] for d in days[code]), sorted(days[code], key=lambda d: [(x is not None, x or "") for x in d[:2]]))
            for code in codes}


def test_documents_and_their_json(spark, data_dir, tmp_path):
    given = folder(data_dir, "sf0.001")
    found = publishing.theme_documents(spark, given, str(tmp_path)).collect()
    lookup = preparation.lookup(spark, given).collect()
    expected = plain_documents(detection.daily_levels(spark, given).collect(), detection.records(spark, given).collect(), lookup)
    assert len(found) == len(expected)
    for r in found:
        assert (r.depth, r.parent, r.label, r.children, r.total_count, [tuple(d) for d in r.days]) == expected[r.tid]
        assert r.parent is None or r.parent in expected

    headings = plain_documents([], [], lookup)
    tree = json.loads(spark.read.text(f"{tmp_path}/hierarchy").first().value)
    read = {}

    def walk(children, above):
        for segment, node in children.items():
            code = f"{above}:{segment}" if above is not None else segment
            read[code] = node["label"]
            walk(node["children"], code)

    walk(tree, None)
    assert read == {code: node[2] for code, node in headings.items()}
    labels = json.loads(spark.read.text(f"{tmp_path}/labels").first().value)
    assert labels == {code: node[2] for code, node in headings.items() if node[2] is not None}


def test_odd_codes_and_headings(spark):
    """Made-up codes: missing ancestors, empty segments, quotes, more than five levels; and no headings at all."""
    rows = [("QA::b", ' say "so"\n'), ("QB:01:a:02:b:03:c", "déjà"), ("QA", " "), ("Q\"C", None)]
    lookup = spark.createDataFrame(rows, "tid string, thematicheading string")
    tree = json.loads(explorer.heading_tree(lookup).first().value)
    assert tree["QA"] == {"label": None, "children": {"": {"label": None, "children": {"b": {"label": 'say "so"\n', "children": {}}}}}}
    assert tree["QB"]["children"]["01"]["children"]["a"]["children"]["02"]["children"]["b"]["children"]["03"]["children"] == {
        "c": {"label": "déjà", "children": {}}}
    assert tree['Q"C'] == {"label": None, "children": {}}
    assert explorer.heading_tree(lookup.limit(0)).first().value == explorer.heading_labels(lookup.limit(0)).first().value == "{}"


def test_manifest_describes_what_was_written(spark, data_dir, tmp_path):
    given = folder(data_dir, "sf0.001")
    found = {r.table_name: r for r in publishing.data_manifest(spark, given, str(tmp_path)).collect()}
    assert sorted(found) == sorted(publishing.OUTPUTS)
    scores = defaultdict(list)
    for r in detection.house_scores(spark, given).collect():
        scores[f"anomalies_{r.level}"].append(r)
    levels = defaultdict(list)
    for r in detection.daily_levels(spark, given).collect():
        levels[f"daily_{r.level}"].append(r)
    validated = preparation.facts(spark, given).collect()
    tables = {"validated_raw": validated, "daily_full_tid": preparation.full_table(spark, given).collect(), **levels, **scores}
    for name, r in found.items():
        rows = tables.get(name, [])
        dates = [x.date for x in rows if x.date]
        assert (r.present, r.rows, r.codes) == (bool(rows), len(rows), len({x.tid for x in rows} - {None})), name
        assert (r.first_date, r.last_date) == (min(dates, default=None), max(dates, default=None)), name
        stored = sum(e.stat().st_size for e in os.scandir(tmp_path / name) if e.name.startswith("part-")) if rows else 0
        assert r.bytes == stored, name
        if name not in ("daily_s1", "daily_s2"):
            assert r.top_codes is None
            continue
        facts = defaultdict(int)
        for x in validated:
            if x[name[-2:]] is not None:
                facts[":".join([x.s1, x.s2][:int(name[-1])])] += 1
        assert [tuple(t) for t in r.top_codes] == sorted(facts.items(), key=lambda t: (-t[1], t[0]))[:10]
    document = [line.value for line in spark.read.text(f"{tmp_path}/manifest").collect()]
    assert len(document) == 1 and json.loads(document[0])["taxonomy_coverage"]["codes_in_data"] > 0


def test_half_written_tables_are_not_counted(spark, tmp_path):
    table = spark.createDataFrame([(None, "QA", "QA")], "date date, tid string, s1 string")
    table.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(f"{tmp_path}/validated_raw")
    table.write.parquet(f"{tmp_path}/daily_s1")
    table.limit(0).write.parquet(f"{tmp_path}/anomalies_s1")
    found = {r.table_name: r for r in publishing.describe_outputs(spark, str(tmp_path)).collect()}
    assert len(found) == 12 and [name for name, r in found.items() if r.present] == ["daily_s1"]
    assert (found["validated_raw"].rows, found["validated_raw"].bytes, found["anomalies_s1"].bytes) == (0, 0, 0)
    assert found["daily_s1"].rows == 1 and found["daily_s1"].top_codes is None
