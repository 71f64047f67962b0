"""Changes between deliveries: applying them gives the later one.  All lines are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tagwatch.operators.changes import delivery_changes
from tagwatch.plans import landing_jobs
from tagwatch.schema import READING_LINES_SCHEMA


def _longest_series(a, b):
    """Length of the longest series of once-only lines in the same order."""
    once = [line for line in a if a.count(line) == b.count(line) == 1]
    places = [b.index(line) for line in once]
    best = []
    for i, p in enumerate(places):
        best.append(1 + max((best[j] for j in range(i) if places[j] < p), default=0))
    return max(best, default=0)


def _check(deliveries, found):
    """``deliveries``: (name, time) -> lines; ``found``: rows of the changes."""
    changes = defaultdict(lambda: {"removed": {}, "added": {}})
    for r in found:
        assert r["position"] not in changes[r["file_name"], r["delivered_at"]][r["change"]]
        changes[r["file_name"], r["delivered_at"]][r["change"]][r["position"]] = r["line"]
    by_name = defaultdict(list)
    for name, at in sorted(deliveries):
        by_name[name].append(at)
    assert {(n, at) for n, at in changes} <= {(n, at) for n, times in by_name.items() for at in times[1:]}
    for name, times in by_name.items():
        for before, at in zip(times, times[1:]):
            earlier, later, change = deliveries[name, before], deliveries[name, at], changes[name, at]
            assert all(earlier[p - 1] == line for p, line in change["removed"].items())
            kept = iter([line for p, line in enumerate(earlier, 1) if p not in change["removed"]])
            assert [change["added"].get(p) if p in change["added"] else next(kept, None) for p in range(1, len(later) + 1)] == later
            assert next(kept, None) is None
            assert len(earlier) - len(change["removed"]) >= _longest_series(earlier, later)
            assert earlier != later or not (change["removed"] or change["added"])


def test_changes_lead_from_each_delivery_to_the_next(spark):
    rng = random.Random(6)
    deliveries, rows = {}, []
    for name in range(12):
        lines = [rng.choice(["", "again", f"line {i}", f"line {i}"]) for i in range(rng.choice([0, 1, 30, 60]))]
        for day in range(rng.choice([1, 2, 4])):
            at = dt.datetime(2026, 1, 1 + day)
            deliveries[f"{name}.txt", at] = list(lines) or ["only"]
            rows += [(f"{name}.txt", at, 3 * i + 2, line) for i, line in enumerate(lines or ["only"])]
            for _ in range(rng.choice([0, 1, 6])):
                a, b = sorted(rng.randrange(len(lines) + 1) for _ in range(2))
                new = [f"new {rng.random()}", ""][: rng.randrange(3)]
                moved = lines[a:b][:7]
                lines = lines[:a] + new + lines[a + len(moved):] if rng.random() < 0.5 else lines[:a] + lines[a + len(moved):] + moved
    df = spark.createDataFrame(rows + rows[:50], READING_LINES_SCHEMA).repartition(5)
    for size in (2, 10, 4096):
        _check(deliveries, delivery_changes(df, size).collect())
    assert delivery_changes(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job(spark, folder, request):
    tables = request.getfixturevalue(folder)
    lines = {(r["file_name"], r["delivered_at"], r["line_no"]): r["line"] for r in spark.read.parquet(f"{tables}/reading_lines.parquet").collect()}
    deliveries = defaultdict(list)
    for (name, at, _), line in sorted(lines.items()):
        deliveries[name, at].append(line)
    found = landing_jobs.delivery_changes(spark, tables).collect()
    _check(deliveries, found)
    assert Counter(r["change"] for r in found).keys() <= {"removed", "added"}
