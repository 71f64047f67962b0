"""Episodes across bucket borders, against a plain walk over each trial."""

from __future__ import annotations

import random
from itertools import groupby

from tagwatch.operators.episodes import activity_episodes

SCHEMA = "trial_id long, line_no int, reading_id long, time_s double, activity int"


def _walk(rows):
    out = []
    for trial, readings in groupby(sorted(r for r in rows if r[4] is not None), key=lambda r: r[0]):
        before = None
        for number, (activity, run) in enumerate(groupby(readings, key=lambda r: r[4]), 1):
            run = list(run)
            out.append((trial, number, activity, before, len(run), run[0][3], run[-1][3]))
            before = activity
    return out


def test_episodes_of_any_length_and_bucket(spark):
    rng = random.Random(3)
    rows, reading = [], 0
    for trial in range(6):
        activity = 1
        for line in range(rng.choice([1, 20, 90])):
            activity = rng.choice([activity] * (3 * trial + 1) + [1, 2, 9])
            for _ in range(rng.choice([1, 1, 2])):
                reading += 1
                rows.append((trial, line * 3, reading, float(reading), None if rng.random() < 0.1 else activity))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for lines in (1, 7, 4096):
        assert sorted(map(tuple, activity_episodes(df, lines).collect())) == _walk(rows)
    assert activity_episodes(df.where("activity is null")).count() == 0
