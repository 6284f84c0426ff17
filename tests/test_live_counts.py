"""Live counts of newly landed themes: repeats, expiry, batches and restarts. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from types import SimpleNamespace

import pandas as pd

from tests.conftest import rows_of
from themetide.schemas import OBSERVATIONS
from themetide.streaming import deliveries, live_counts

START = dt.datetime(2001, 1, 1)


def landings():
    """Ids that land again after a few or many days, some twice a day with other values."""
    made = random.Random(5)
    rows = []
    for i in range(25):
        day = 0
        while day < 400:
            for _ in range(made.choice([1, 1, 2])):
                at = START + dt.timedelta(days=day, hours=made.choice([1, 9]))
                rows.append((i, "f", made.choice([None, "Lords"]), 2001, "jan", made.choice([None, 1]),
                             made.choice(["QA:01", "QB", "NULL", None]), made.choice([None, 0, 3, 12]), at))
            day += made.choice([1, 30, 90, 91, 200])
    return sorted(rows, key=lambda r: r[-1])


def expected(rows):
    """The same counts from whole days."""
    days, counts = {}, {}
    for row in rows:
        days.setdefault((row[0], row[-1].date()), []).append(row)
    for (i, day), found in days.items():
        if any((i, day - dt.timedelta(days=k)) in days for k in range(1, 91)):
            continue
        order = (8, 7, 6, 1, 2, 3, 4, 5)
        best = max(found, key=lambda r: [(r[k] is not None, r[k]) for k in order])
        s1 = None if best[6] in (None, "NULL") else best[6].split(":")[0]
        n, total = counts.get((day, s1), (0, 0))
        counts[day, s1] = n + 1, total + (best[7] or 0)
    return {(day, s1, n, total) for (day, s1), (n, total) in counts.items()}


def test_counts_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    rows, landing, root = landings(), str(tmp_path / "landing"), str(tmp_path / "live")
    cuts = [0, 30, 31, 75, len(rows) - 20, len(rows)]  # some within a day
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        path = f"{landing}/{n}"
        spark.createDataFrame(rows[a:b], OBSERVATIONS).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1000 + n, 1000 + n))
        if n in (2, 4):  # start, and start again from the checkpoint
            stream = deliveries.delivery_stream(spark, landing, 1)
            query = live_counts.start_live_counts(stream, root, f"{root}/_checkpoint")
            query.awaitTermination()
    assert set(rows_of(live_counts.live_counts_table(spark, root))) == expected(rows)


def test_ids_are_forgotten_after_ninety_days():
    class State:
        """Stands in for the stored state of one bucket."""
        exists, hasTimedOut, get, watermark = False, False, None, 0

        def update(self, value):
            self.exists, self.get = True, value

        def getCurrentWatermarkMs(self):
            return self.watermark * 86_400_000

        def setTimeoutTimestamp(self, at):
            self.ends = at // 86_400_000

    state = State()
    for day in (100, 150, 200):
        row = (day, day, 0, *["1"] * len(live_counts.TIE_ORDER), "QA")
        frame = pd.DataFrame([row], columns=["id", "landed", *live_counts._ROW])
        list(live_counts._changes((0,), iter([frame]), state))
        state.watermark = day
    assert [(i, landed) for i, landed, *_ in state.get[0]] == [(100, 100), (150, 150), (200, 200)]
    list(live_counts._changes((0,), iter([frame]), state))
    assert [i for i, *_ in state.get[0]] == [150, 200] and state.ends == 291


def test_rows_of_past_days_are_not_kept():
    """A batch may span many days; the stored state holds whole rows of the last two only."""
    kept = []
    state = SimpleNamespace(exists=False, hasTimedOut=False, getCurrentWatermarkMs=lambda: 0,
                            update=kept.append, setTimeoutTimestamp=lambda at: None)
    rows = [(i, day, 0, *["1"] * len(live_counts.TIE_ORDER), "QA") for i, day in enumerate((100, 148, 149, 150))]
    frame = pd.DataFrame(rows, columns=["id", "landed", *live_counts._ROW])
    changes = pd.concat(live_counts._changes((0,), iter([frame]), state))
    assert changes["new_rows"].sum() == changes["total_count"].sum() == 4
    ids, held = kept[0]
    assert [i for i, *_ in ids] == [0, 1, 2, 3] and [i for i, *_ in held] == [2, 3]
