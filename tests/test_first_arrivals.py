"""Repeated readings: the earliest copy stays, and no task holds its whole input to find it."""

from __future__ import annotations

import datetime as dt

import pytest

from tagwatch.schema import SENSOR_READINGS_SCHEMA
from tagwatch.sources import readings as R


@pytest.fixture(scope="module")
def log(spark):
    """Three readings made up for the test: one sent again with other values, one stored twice."""
    at = dt.datetime(2026, 1, 1)
    rows = [(1, 5, at + dt.timedelta(hours=1)), (1, None, at), (2, 7, at), (2, 7, at), (3, 8, at)]
    return spark.createDataFrame(
        [(key, 1, 1, 0.1, 0.0, 0.0, 0.0, 1, -50.0, 1.0, 920.0, activity, received) for key, activity, received in rows],
        SENSOR_READINGS_SCHEMA,
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_keeps_the_earliest_copy_without_collecting_rows_before_the_shuffle(log):
    firsts = R.dedupe_readings(log)
    assert sorted((r["reading_id"], r["activity"]) for r in firsts.collect()) == [(1, None), (2, 7), (3, 8)]
    assert "Aggregate" not in _plan(firsts)
