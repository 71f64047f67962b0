"""Approximate profiles checked against exact answers computed here."""

from __future__ import annotations

import bisect
import datetime as dt
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tagwatch.operators import features as FT
from tagwatch.operators.daily_profiles import daily_profiles, merge_profiles
from tagwatch.plans import common
from tagwatch.plans.feature_jobs import QUANTILES
from tagwatch.schema import FEATURES, MEASUREMENT


def test_quantiles_fall_within_rank_error(spark, small_dir):
    ex = common.examples(spark, small_dir)
    got = FT.approx_quantiles(ex, ["room"], QUANTILES).collect()
    values = {}
    for r in ex.select("room", *FEATURES).collect():
        for f in FEATURES:
            values.setdefault((r["room"], f), []).append(float(r[f]))
    for v in values.values():
        v.sort()
    last = {}
    for r in sorted(got, key=lambda r: (r["room"], r["feature"], r["q"])):
        v = values[(r["room"], r["feature"])]
        n = len(v)
        lo_rank, hi_rank = bisect.bisect_left(v, r["value"]) + 1, bisect.bisect_right(v, r["value"])
        assert hi_rank >= lo_rank, "value must be one of the feature's values"
        assert lo_rank <= (r["q"] + 0.001) * n and hi_rank >= (r["q"] - 0.001) * n
        key = (r["room"], r["feature"])
        assert r["value"] >= last.get(key, float("-inf"))
        last[key] = r["value"]


def test_distinct_estimate_within_five_percent(spark, odd_dir):
    ex = common.examples(spark, odd_dir)
    exact = {r["room"]: r["d"] for r in ex.groupBy("room").agg(
        F.count_distinct(*[F.col(c) for c in MEASUREMENT]).alias("d")).collect()}
    for r in FT.approx_distinct_rows(ex, ["room"], MEASUREMENT).collect():
        assert abs(r["distinct_estimate"] - exact[r["room"]]) <= 0.05 * exact[r["room"]]
        assert r["distinct_estimate"] <= 1.05 * r["examples"]


def test_profiles_without_signal_strength(spark):
    schema = "room int, started_at timestamp_ntz, time_s double, acc_frontal double, acc_vertical double, acc_lateral double, rssi double"
    start = dt.datetime(2026, 1, 31, 23, 59)
    df = spark.createDataFrame([(1, start, t, 0.5, t, None, rssi) for t, rssi in ((0.0, None), (30.0, float("nan")), (90.0, -50.0), (float("nan"), -1.0))], schema)
    found = merge_profiles(daily_profiles(df), F.trunc("day", "month")).orderBy("period").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 2, 2, None, None), (1, 1, 1, -50.0, -50.0)]
    assert merge_profiles(daily_profiles(df.limit(0)), F.trunc("day", "month")).count() == 0
