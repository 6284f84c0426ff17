"""Debates alike in their themes, compared with the cosines of all pairs."""

from __future__ import annotations

import math
from collections import defaultdict

from tests.conftest import folder
from themetide.plans import preparation


def plain_vectors(facts):
    """Unit vectors over codes, from (file name, code, count) rows."""
    counts = defaultdict(lambda: defaultdict(int))
    for name, tid, tot in facts:
        if tid is not None and tot:
            counts[name][tid] += tot
    spread = defaultdict(int)
    for themes in counts.values():
        for tid in themes:
            spread[tid] += 1
    vectors = {}
    for name, themes in counts.items():
        weights = {t: n * math.log(len(counts) / spread[t]) for t, n in themes.items() if spread[t] < len(counts)}
        length = math.sqrt(sum(w * w for w in weights.values()))
        if length:
            vectors[name] = {t: w / length for t, w in weights.items()}
    return vectors


def all_similarities(vectors):
    """For each debate the others with a similarity above 0."""
    under = defaultdict(list)
    for name, themes in vectors.items():
        for tid, weight in themes.items():
            under[tid].append((name, weight))
    for name, themes in vectors.items():
        alike = defaultdict(float)
        for tid, weight in themes.items():
            for other, its in under[tid]:
                alike[other] += weight * its
        del alike[name]
        yield name, alike


def check(rows, facts, limit=10):
    """Check every listed row and return the share of the exact lists that was found."""
    listed, wanted, found = defaultdict(list), 0, 0
    for r in rows:
        listed[r.filename].append((r.position, r.related, r.similarity))
    for name, alike in all_similarities(plain_vectors(facts)):
        best = sorted(alike.values(), reverse=True)[:limit]
        got = sorted(listed.pop(name, []))
        assert [p for p, _, _ in got] == list(range(1, len(got) + 1)) and len({o for _, o, _ in got}) == len(got) <= limit
        assert got == sorted(got, key=lambda g: (-g[2], g[1]))
        assert all(abs(alike[other] - similarity) < 1e-6 for _, other, similarity in got)
        wanted += len(best)
        found += sum(similarity >= best[-1] - 1e-6 for _, _, similarity in got)
    assert not listed
    return found / wanted


def test_lists_hold_nearly_all_of_the_most_alike(spark, data_dir):
    rows = preparation.related_debates(spark, folder(data_dir, "sf0.001")).collect()
    facts = preparation.facts(spark, folder(data_dir, "sf0.001")).select("filename", "tid", "tot").collect()
    assert check(rows, facts) >= 0.95
