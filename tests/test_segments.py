"""Segments against the cheapest of all segmentations, found without any shortcut."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np

from tagwatch.operators.segments import acceleration_segments
from tagwatch.plans import common, readings_jobs

READINGS = "reading_id long, trial_id long, line_no int, time_s double, acc_frontal double, acc_vertical double, acc_lateral double, position int, bucket int"


def _cost(values):
    return float(((values - values.mean(axis=0)) ** 2).sum())


def _least(values, cut_cost=2.0):
    best = [-cut_cost]
    for end in range(1, len(values) + 1):
        best.append(cut_cost + min(best[begin] + _cost(values[begin:end]) for begin in range(end)))
    return best[-1]


def _check(rows, found, least=_least):
    by_trial, segments = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if all(v is not None and math.isfinite(v) for v in r[4:7]):
            by_trial[r[1]].append(r)
    for r in sorted(found, key=lambda r: (r.trial_id, r.segment_no)):
        segments[r.trial_id].append(r)
    assert set(by_trial) == set(segments)
    for trial, own in by_trial.items():
        assert [s.segment_no for s in segments[trial]] == list(range(1, len(segments[trial]) + 1))
        at, cost, values = 0, -2.0, np.array([r[4:7] for r in own], float)
        for s in segments[trial]:
            part = values[at : at + s.readings]
            assert (s.first_reading_id, s.start_s, s.end_s) == (own[at][0], own[at][3], own[at + s.readings - 1][3])
            assert np.allclose((s.mean_frontal, s.mean_vertical, s.mean_lateral), part.mean(axis=0))
            at, cost = at + s.readings, cost + 2 + _cost(part)
        assert at == len(own) and cost <= 1.01 * least(values) + 1e-6


def test_segmentation_is_close_to_the_cheapest_for_any_bucket_size(spark):
    rng = random.Random(2)
    rows = []
    for trial, n in enumerate([1, 2, 40, 150, 150]):
        level = [0.0, 0.0, 1000.0]
        for i in range(n):
            if rng.random() < 0.08:
                level = [rng.choice([0.0, 1.0, 3.0]) for _ in range(3)]
            values = [v + rng.gauss(0, 0.3) * (trial != 4) for v in level]
            if rng.random() < 0.03:
                values[rng.randrange(3)] = rng.choice([math.nan, math.inf, None])
            rows.append((1000 * trial + i, trial, rng.randrange(2 * n), float(i), *values, 1, 2))
    rows += [(9000 + i, 9, i, float(i), 0.1, 1e5, -0.3, 1, 2) for i in range(100)]
    df = spark.createDataFrame(rows, READINGS).repartition(4)
    for size in (5, 60, 8192):
        found = acceleration_segments(df, readings_per_bucket=size).collect()
        _check(rows, found)
        assert sum(r.trial_id == 9 for r in found) == 1
    assert acceleration_segments(df.limit(0)).count() == 0


def test_job_covers_every_reading(spark, small_dir):
    columns = ["reading_id", "trial_id", "line_no", "time_s", "acc_frontal", "acc_vertical", "acc_lateral"]
    rows = [tuple(r) for r in common.readings(spark, small_dir).select(*columns).collect()]
    _check(rows, readings_jobs.acceleration_segments(spark, small_dir).collect(), least=lambda values: math.inf)
