"""Places like a movement against a comparison of every place with every other."""

from __future__ import annotations

import math
import random

from tagwatch.operators.movement_search import find_movement
from tagwatch.plans import common, readings_jobs

READINGS = "reading_id long, trial_id long, line_no int, time_s double, acc_frontal double, acc_vertical double, acc_lateral double, position int, bucket int"


def _plainly(rows, movement, limit):
    out, length = [], len(movement)
    for trial in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == trial and all(v is not None and math.isfinite(v) for v in r[4:7])), key=lambda r: (r[2], r[0]))
        distance = [round(math.sqrt(sum((x - y) ** 2 for r, m in zip(own[i:], movement) for x, y in zip(r[4:7], m))), 6) for i in range(len(own) - length + 1)]
        for i, d in enumerate(distance):
            near = range(max(0, i - length + 1), min(len(distance), i + length))
            if d <= limit and not any((distance[j], j) < (d, i) for j in near):
                out.append((trial, own[i][0], own[i][3], own[i + length - 1][3], d))
    return sorted(out)


def test_no_place_is_lost_for_any_bucket_size(spark):
    rng = random.Random(1)
    movement = [(0.0, 0.0, 0.0), (1.0, 0.0, 0.0), (1.0, 1.0, 0.0)]
    rows = []
    for trial, n in enumerate([1, 2, 3, 50, 200]):
        for i in range(n):
            values = [rng.choice([0.0, 1.0, 1.0, 0.25]) for _ in range(3)]
            if rng.random() < 0.05:
                values[rng.randrange(3)] = rng.choice([math.nan, math.inf, None])
            rows.append((1000 * trial + i, trial, rng.randrange(n * 2), float(i), *values, 1, 2))
    df = spark.createDataFrame(rows, READINGS).repartition(4)
    for limit in (0.0, 1.1, 3.0):
        for size in (2, 7, 4096):
            assert sorted(map(tuple, find_movement(df, movement, limit, size).collect())) == _plainly(rows, movement, limit)
    assert find_movement(df.limit(0)).count() == 0


def test_job_finds_what_a_full_search_finds(spark, small_dir):
    movement = [(0.1, 0.2, 0.0)] * 10 + [(0.6, 0.8, 0.0)] * 10
    columns = ["reading_id", "trial_id", "line_no", "time_s", "acc_frontal", "acc_vertical", "acc_lateral"]
    expected = _plainly([tuple(r) for r in common.readings(spark, small_dir).select(*columns).collect()], movement, 1.5)
    assert sorted(map(tuple, readings_jobs.find_movement(spark, small_dir).collect())) == expected
