"""Overlapping spans against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random

from tagwatch.operators.overlaps import overlapping_recordings

SCHEMA = "trial_id long, subject_id long, room int, start timestamp_ntz, end timestamp_ntz, size int, bin long"


def test_pairs_of_any_length(spark):
    rng = random.Random(3)
    rows = []
    for trial in rng.sample(range(1000), 120):
        start = dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.choice([rng.randrange(100), rng.random() * 5000]))
        length = dt.timedelta(hours=rng.choice([0, 1, 2, 0.01, 64, 700, 20_000]))
        rows.append((trial, rng.choice([None, 1, 2, 3]), rng.choice([None, 1, 2]), start, start + length, 0, 0))
    expected = []
    for a in rows:
        for b in rows:
            subject, room = (a[i] is not None and a[i] == b[i] for i in (1, 2))
            if a[0] < b[0] and (subject or room) and a[3] <= b[4] and b[3] <= a[4]:
                expected.append((a[0], b[0], subject, room, max(a[3], b[3]), min(a[4], b[4])))
    found = overlapping_recordings(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert overlapping_recordings(spark.createDataFrame([], SCHEMA)).count() == 0
