"""Repair the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn, then user and assistant alternate and the
assistant ends it. Each turn is kept, given another role or deleted, and empty turns may be
inserted anywhere. The initials of the edits in order (K, R, D, I) are the conversation's audit;
of equally cheap repairs the one whose audit comes first in ASCII order is made.

A dynamic program goes over the turns and keeps the best way to each of four states. Ways
share their beginnings: an edit is a node that points to the one before it. Each node also has
a rolling hash of its audit and a pointer to a far ancestor, at distances that grow by
powers of two, so that two audits are compared by searching for their longest common prefix
instead of letter by letter. A common prefix found by hash is verified on the nodes.

Texts don't take part in this: a turn is a role, the hash of its text and two flags. The texts are joined to the
repaired turns afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themetide.llm.blocks import batch_of, keep, rows_of

REROLE = INSERT = TRUNCATED = 3
DELETE = 4

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: States that a turn with this initial may follow, and the state it leads to.
_STEPS = {"s": ((_START,), _SYSTEM), "u": ((_START, _SYSTEM, _ASSISTANT), _USER), "a": ((_USER,), _ASSISTANT)}
_GIVEN = (_STEPS["u"], _STEPS["a"])  # roles that an edit can give
_FOLLOWS = {"su", "ua", "au"}
_MODULUS = (1 << 61) - 1


class Audits:
    """Audits as linked nodes; node 0 is the empty one."""

    def __init__(self, base: int = 1_000_003, modulus: int = _MODULUS):
        self.base, self.modulus = base, modulus
        self.edit, self.parent, self.jump, self.length, self.hash = [""], [0], [0], [0], [0]

    def extend(self, node: int, edit: str) -> int:
        """The node of the same audit with one more edit."""
        far, length = self.jump[node], self.length
        even = length[node] - length[far] == length[far] - length[self.jump[far]]
        self.edit.append(edit)
        self.parent.append(node)
        self.jump.append(self.jump[far] if even else node)
        length.append(length[node] + 1)
        self.hash.append((self.hash[node] * self.base + ord(edit)) % self.modulus)
        return len(length) - 1

    def _cut(self, node: int, length: int) -> int:
        """The ancestor that holds the first ``length`` edits."""
        while self.length[node] > length:
            far = self.jump[node]
            node = far if self.length[far] >= length else self.parent[node]
        return node

    def _first_difference(self, a: int, b: int) -> tuple[int, int]:
        """Where two audits of equal length first differ, edit by edit from their ends; (0, 0) if nowhere."""
        found = 0, 0
        while a != b:
            if self.edit[a] != self.edit[b]:
                found = a, b
            a, b = self.parent[a], self.parent[b]
        return found

    def precedes(self, a: int, b: int) -> bool:
        """Whether the audit of ``a`` comes before that of ``b`` in ASCII order."""
        short = min(self.length[a], self.length[b])
        x, y = self._cut(a, short), self._cut(b, short)
        if self.hash[x] != self.hash[y]:
            while self.hash[self.parent[x]] != self.hash[self.parent[y]]:
                far = self.jump[x], self.jump[y]
                x, y = far if self.hash[far[0]] != self.hash[far[1]] else (self.parent[x], self.parent[y])
            before = self._first_difference(self.parent[x], self.parent[y])
            x, y = before if any(before) else (x, y)  # the hashes of different prefixes were equal
        else:
            x, y = self._first_difference(x, y)
        return self.edit[x] < self.edit[y] if x != y else self.length[a] < self.length[b]

    def text(self, node: int) -> str:
        edits = []
        while node:
            edits.append(self.edit[node])
            node = self.parent[node]
        return "".join(reversed(edits))


def cheapest_repair(turns: list[tuple[str, bool, bool]], audits: Audits | None = None) -> tuple[int, str]:
    """Cost and audit for turns given as (initial of the role, must be deleted, is truncated)."""
    audits = audits or Audits()
    best: list[tuple[int, int] | None] = [(0, 0), None, None, None]

    def offer(ways: list, state: int, cost: int, node: int, edit: str) -> bool:
        known = ways[state]
        if known and cost > known[0]:
            return False
        node = audits.extend(node, edit)
        if known and cost == known[0] and not audits.precedes(node, known[1]):
            return False
        ways[state] = cost, node
        return True

    def with_inserts(ways: list) -> list:
        changed = True
        while changed:
            changed = False
            for sources, target in _GIVEN:
                for state in sources:
                    if ways[state]:
                        changed |= offer(ways, target, ways[state][0] + INSERT, ways[state][1], "I")
        return ways

    best = with_inserts(best)
    for initial, doomed, truncated in turns:
        ways: list[tuple[int, int] | None] = [None] * 4
        for state, way in enumerate(best):
            if way:
                offer(ways, state, way[0] + DELETE, way[1], "D")
        if not doomed:
            extra = TRUNCATED * truncated
            options = [(_STEPS[initial], extra, "K")] if initial in _STEPS else []
            for (sources, target), cost, edit in options + [(step, extra + REROLE, "R") for step in _GIVEN]:
                for state in sources:
                    if best[state]:
                        offer(ways, target, best[state][0] + cost, best[state][1], edit)
        best = with_inserts(ways)
    ends = [None]
    for way in (best[_START], best[_ASSISTANT]):
        if way and (not ends[0] or way[0] < ends[0][0] or way[0] == ends[0][0] and audits.precedes(way[1], ends[0][1])):
            ends[0] = way
    return ends[0][0], audits.text(ends[0][1])


@dataclass
class Repair:
    """``audits``: a row per conversation; ``turns``: the repaired turns."""

    audits: DataFrame
    turns: DataFrame


def _examined(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Audit each conversation; rows of one stand together in order."""
    for conv, turns in groupby(rows, key=lambda row: row[0]):
        faults, steps, said, numbers, order = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set(), set(), []
        for _, turn, role, key, blank, truncated in turns:
            repeated = (role, key) in said
            said.add((role, key))
            fault = "blank" if blank else "duplicate" if repeated else "truncated" if truncated else None
            if fault:
                faults[fault] += 1
            if turn is not None:
                numbers.add(turn)
            steps.append((role[:1], blank or repeated, truncated))
            order.append((role, key))
        cost, audit = cheapest_repair(steps)
        repaired, left = [], iter(order)
        for edit in audit:
            role, key = (None, None) if edit == "I" else next(left)
            if edit != "D":
                given = "assistant" if repaired and repaired[-1]["role"][:1] == "u" else "user"
                repaired.append({"role": role if edit == "K" else given, "key": key})
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0] + b[0] not in _FOLLOWS for a, b in zip(steps, steps[1:]))
        yield conv, gaps, *faults.values(), illegal, cost, audit, repaired


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> Repair:
    """Audit and repair all conversations.

    Turns go by ``turn_col``, null first, equal ones by role and text (its first 100 characters, then its hash). Null roles
    and texts are one space. A turn without text is blank, one with role and text of an earlier turn a duplicate, one that
    doesn't end in ``.``, ``!`` or ``?`` truncated; the first fault that holds counts. Blank and duplicate turns are
    deleted. Rows without a conversation id form one conversation.

    ``audits`` has ``conv_id``, ``gaps`` (numbers missing between the first and last turn), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and ``audit``. ``turns`` has
    ``conv_id``, ``position`` from 0, ``role`` and ``text``. One task reads a conversation's turns, without texts, and
    holds some hundred bytes for each.
    """
    text = F.coalesce(turns[text_col], F.lit(" "))
    rows = turns.select(turns[conv_col].alias("conv_id"), turns[turn_col].cast("long").alias("turn"),
                        F.coalesce(turns[role_col], F.lit(" ")).alias("role"), text.alias("text"),
                        F.sha2(text, 256).alias("key"))
    compact = (rows.select("conv_id", "turn", "role", "key", (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                           (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
                           F.left("text", F.lit(100)).alias("start"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "start", "key").drop("start"))
    conv = rows.schema["conv_id"].dataType.simpleString()
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *((name, pa.int64()) for name in names), ("audit", pa.string()),
                            ("repaired", pa.list_(pa.struct([("role", pa.string()), ("key", pa.string())])))])
        held, size = [], 0
        for found in _examined(row for part in ([first], batches) for row in rows_of(part)):
            held.append(found)
            size += len(found[-1]) + 1
            if size > 20_000:
                yield batch_of(schema, held)
                held, size = [], 0
        yield batch_of(schema, held)

    found = keep(compact.mapInArrow(examine, f"conv_id {conv}, {', '.join(f'{name} long' for name in names)}, "
                                             "audit string, repaired array<struct<role:string,key:string>>"), "audits")
    repaired = found.select("conv_id", F.posexplode("repaired").alias("position", "turn")).select(
        "conv_id", "position", "turn.role", "turn.key")
    texts = rows.select(F.col("conv_id").alias("of"), F.col("key").alias("text_key"), "text").dropDuplicates(["of", "text_key"])
    joined = repaired.join(texts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("text_key")), "left")
    return Repair(found.drop("repaired"), joined.select("conv_id", "position", "role", F.coalesce("text", F.lit("")).alias("text")))
