"""Smoothed sequences against a trial of every possible sequence."""

from __future__ import annotations

import random
from itertools import product

import pytest

from tagwatch.operators.smoothing import smooth_activities
from tagwatch.plans import readings_jobs

SCHEMA = "trial_id long, line_no int, reading_id long, activity int, smoothed int"


def _cheapest(recorded):
    """Of all sequences the cheapest, the smallest of equally cheap ones."""
    if not any(a in (1, 2, 3, 4) for a in recorded):
        return [None] * len(recorded)

    def cost(sequence):
        changed = sum(a in (1, 2, 3, 4) and a != b for a, b in zip(recorded, sequence))
        return changed + 2 * sum(a != b for a, b in zip(sequence, sequence[1:])), sequence

    return list(min(product((1, 2, 3, 4), repeat=len(recorded)), key=cost))


def _trials(rng, lengths, labels):
    rows, reading = [], 0
    for trial, length in enumerate(lengths):
        line = 0
        for _ in range(length):
            line, reading = line + rng.choice([0, 1, 1, 1, 9]), reading + 1
            rows.append((trial, line, reading, rng.choice(labels), 7))
    return rows


def _smoothed(df, lines):
    return {r.reading_id: (r.trial_id, r.activity, r.smoothed) for r in smooth_activities(df, lines).collect()}


def test_smoothing_finds_the_cheapest_sequence_for_any_bucket_size(spark):
    rng = random.Random(8)
    rows = _trials(rng, [1, 2, 5, 6, 7, 7, 7, 7] * 5, [1, 2, 3, 4, None, 0]) + [(100 + t, i, 1000 * (t + 1) + i, None if i % 2 else 9, 7) for t in range(2) for i in range(3)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = {}
    for trial in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == trial), key=lambda r: r[1:3])
        for r, smoothed in zip(own, _cheapest([r[3] for r in own])):
            expected[r[2]] = (trial, r[3], smoothed)
    for lines in (1, 3, 4096):
        assert _smoothed(df, lines) == expected


def test_long_trials_do_not_depend_on_buckets_and_smoothing_again_changes_nothing(spark):
    rng = random.Random(9)
    rows = []
    for trial in range(3):
        activity = 1
        for line in range(2000):
            activity = rng.choice([activity] * 15 + [1, 2, 3, 4])
            rows.append((trial, line, trial * 10_000 + line, rng.choice([activity] * 6 + [1, 4, None]), 7))
    df = spark.createDataFrame(rows, SCHEMA)
    whole = _smoothed(df, 4096)
    assert whole == _smoothed(df, 17)
    again = spark.createDataFrame([(t, i % 10_000, i, s, 7) for i, (t, _, s) in whole.items()], SCHEMA)
    assert all(activity == smoothed for _, activity, smoothed in _smoothed(again, 100).values())


def test_a_stray_label_takes_the_activity_around_it(spark):
    df = spark.createDataFrame([(1, i, i, 2 if i == 20 else 3, 7) for i in range(40)], SCHEMA)
    assert {s for _, _, s in _smoothed(df, 16).values()} == {3}
    assert smooth_activities(df.limit(0)).count() == 0


def test_trials_go_through_python_in_batches(spark):
    """A call per trial takes longer than smoothing it."""
    df = spark.createDataFrame([(t, 1, t, 3, 7) for t in range(9)], SCHEMA)
    assert "FlatMapGroupsInPandas" not in smooth_activities(df)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_returns_every_reading_once(spark, folder, request):
    tables = request.getfixturevalue(folder)
    found = readings_jobs.smooth_activities(spark, tables)
    stored = readings_jobs.dedupe_redeliveries(spark, tables)
    assert found.count() == stored.count() == found.join(stored, ["reading_id", "trial_id"]).count()
    assert found.where("smoothed is null or smoothed not between 1 and 4").count() == 0
