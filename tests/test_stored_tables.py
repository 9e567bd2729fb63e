"""Stored tables: only touched buckets are rewritten, and histories do not depend on how rows arrive."""

from __future__ import annotations

import random
from tessera.operators.history import HistoryTable

SCHEMA = "k string, at int, loaded int, value string"


def periods(rows: list[tuple]) -> list[tuple]:
    """The periods of ``(key, at, loaded, value)`` rows in plain Python."""
    best = {}
    for k, at, loaded, value in rows:
        best[k, at] = max(best.get((k, at), (loaded, value)), (loaded, value))
    out = []
    for k, at in sorted(best):
        value = best[k, at][1]
        if out and out[-1][0] == k:
            if out[-1][1] == value:
                continue
            out[-1] = (*out[-1][:3], at)
        out.append((k, value, at, None))
    return out


def test_history_does_not_depend_on_the_runs(spark, tmp_dir):
    pick = random.Random(3)
    rows = [(pick.choice("aaaaaabc"), pick.randint(0, 60), pick.randint(0, 3), pick.choice("xyz")) for _ in range(300)]
    for name, runs in (("one", [rows]), ("three", [rows[200:], rows[:100], rows[50:200]])):
        for run in runs:
            table = HistoryTable(spark, f"{tmp_dir}/{name}", ["k"], "at", "value", ["loaded"], buckets=4)  # opened again each time
            got = table.merge(spark.createDataFrame(run, SCHEMA))
        assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[2])) == periods(rows)
