"""Plain single-process versions of the operators, to compare their results with."""

from __future__ import annotations

import hashlib
import re
from functools import cache
from itertools import combinations

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def contamination(docs, items, length=10):
    """(id, words, words hit, items) of each document."""
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {}
    for item, text in items:
        own = re.findall(pattern, lower(text))
        for at in range(max(len(own) - length + 1, 1) if own else 0):
            windows.setdefault(tuple(own[at:at + length]), set()).add("" if item is None else str(item))
    sizes, rows = {len(w) for w in windows}, []
    for doc_id, text in docs:
        own, hit, named = re.findall(pattern, lower(text)), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if found := windows.get(tuple(own[at:at + size])):
                    hit.update(range(at, at + size))
                    named |= found
        rows.append((doc_id, len(own), len(hit), sorted(named)))
    return rows


def without_repeats(docs, length=20):
    """(id, words, words removed, kept text) of each document; rows that share an id keep their own first window."""
    first: dict[tuple, int] = {}
    order = [(float("inf") if i is None else i, text) for i, text in docs]
    for key, text in order:
        own = words(text)
        for at in range(len(own) - length + 1):
            window = tuple(own[at:at + length])
            first[window] = min(first.get(window, key), key)
    rows = []
    for (doc_id, text), (key, _) in zip(docs, order):
        own, gone, seen = words(text), set(), set()
        for at in range(len(own) - length + 1):
            window = tuple(own[at:at + length])
            if first[window] < key or window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        rows.append((doc_id, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return rows


def near_groups(docs, size=5, percent=80):
    """(id, shingles, smallest linked id) of each document, from all pairs."""
    sets = []
    for _, text in docs:
        own = words(lower(text))
        n = min(size, len(own))
        sets.append({tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set())
    distinct: dict[frozenset, int] = {}
    which = [distinct.setdefault(frozenset(s), len(distinct)) for s in sets]
    parent = list(range(len(distinct)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for (a, i), (b, j) in combinations(distinct.items(), 2):
        if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
            both = len(a & b)
            if 100 * both >= percent * (len(a) + len(b) - both):
                parent[root(i)] = root(j)
    least: dict[int, int] = {}
    for (doc_id, _), k in zip(docs, which):
        least[root(k)] = min(least.get(root(k), doc_id), doc_id)
    return [(doc_id, len(s), least[root(k)] if s else doc_id) for (doc_id, _), s, k in zip(docs, sets, which)]


def copies(docs):
    """(id, id that stays, size of the group, hash) of each document."""
    groups: dict[str, list] = {}
    for doc_id, text in docs:
        groups.setdefault(sha(SPACE.sub(" ", text or "")), []).append(doc_id)
    return [(i, min((x for x in ids if x is not None), default=None), len(ids), key) for key, ids in groups.items() for i in ids]


def without_repeated_lines(docs, min_words=5):
    """(id, lines, lines removed, kept text) of each document, from all runs of worded lines; ids are distinct."""
    seen, rows = set(), []
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        worded = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for b in range(len(worded)):  # by last line, so that runs higher up in the text are known
            for a in range(b + 1):
                run = tuple(lines[k].strip() for k in worded[a:b + 1])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in seen:
                        gone.update(worded[a:b + 1])
                    seen.add(run)
        stay = [k for k in worded if k not in gone]
        for k, line in enumerate(lines):
            beside = [max((w for w in worded if w < k), default=-1), min((w for w in worded if w > k), default=-1)]
            if not line.strip() and gone and not set(beside) & set(stay):
                gone.add(k)
        rows.append((doc_id, len(lines), len(gone), "\n".join(x for k, x in enumerate(lines) if k not in gone)))
    return rows


def _tree(nodes):
    """The root over ``nodes``, eight at a time, and the (run, slot) path of each."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][k:k + 8])) for k in range(0, len(levels[-1]), 8)])
    return levels[-1][0], [[(level[at // 8 ** (k + 1) * 8:][:8], at // 8 ** k % 8) for k, level in enumerate(levels[:-1])]
                           for at in range(len(nodes))]


def manifest(docs, copy):
    """(id, leaf, group's root, root, proof, root from the copy's row, verified) for (id, group, text) rows with distinct ids."""
    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups, claims, rows = {}, {r[:2]: leaf(r) for r in copy}, []
    for row in sorted(docs):
        groups.setdefault(row[1], []).append((row[0], leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([digest for _, digest in groups[g]]) for g in names]
    root, upper = _tree([subroot for subroot, _ in trees])
    for name, (subroot, paths), above in zip(names, trees, upper):
        for (doc_id, digest), path in zip(groups[name], paths):
            folded, siblings = claims.pop((doc_id, name), None), []
            for run, slot in path + above:
                siblings += run[:slot] + run[slot + 1:]
                folded = folded and sha("".join(run[:slot] + [folded] + run[slot + 1:]))
            rows.append((doc_id, digest, subroot, root, sha("".join(siblings)), folded, folded == root))
    return rows + [(doc_id, None, None, None, None, None, False) for doc_id, _ in claims]


def cheapest_repair(turns):
    """(cost, audit) for (initial, must be deleted, truncated) turns, from the last turn back with whole strings."""
    @cache
    def rest(read, before, inserts):
        ways = [(0, "")] if read == len(turns) and before in ("", "a") else []

        def add(cost, edit, role, *at):
            if (before, role) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                ways.append((cost + rest(*at)[0], edit + rest(*at)[1]))

        if inserts < 2:
            for role in "ua":
                add(3, "I", role, read, role, inserts + 1)
        if read < len(turns):
            role, doomed, truncated = turns[read]
            ways.append((4 + rest(read + 1, before, 0)[0], "D" + rest(read + 1, before, 0)[1]))
            for given, cost, edit in () if doomed else ((role, 0, "K"), ("u", 3, "R"), ("a", 3, "R")):
                add(cost + 3 * truncated, edit, given, read + 1, given, 0)
        return min(ways, default=(float("inf"), ""))

    return rest(0, "", 0)


def repaired(rows):
    """{id: (gaps, blank, duplicate, truncated, illegal, cost, audit, repaired role:text lines)} of (id, turn, role, text) rows."""
    talks, found = {}, {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv, turns in talks.items():
        counts, seen, steps = [0, 0, 0], set(), []
        for _, _, role, text in sorted(turns):
            faults = [not words(text), (role, text) in seen, SPACE.sub(" ", text).rstrip()[-1:] not in (".", "!", "?")]
            seen.add((role, text))
            if any(faults):
                counts[faults.index(True)] += 1
            steps.append((role[:1], faults[0] or faults[1], faults[2]))
        numbers = {n for known, n, *_ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(steps, steps[1:]))
        cost, audit = cheapest_repair(steps)
        left, lines = iter(sorted(turns)), []
        for edit in audit:
            _, _, role, text = (0, 0, "", "") if edit == "I" else next(left)
            if edit in "IR":
                role = "assistant" if lines and lines[-1][0] == "u" else "user"
            if edit != "D":
                lines.append(f"{role}:{text}")
        found[conv] = (gaps, *counts, illegal, cost, audit, "\n".join(lines))
    return found
