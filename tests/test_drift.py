"""Distances between distributions against a comparison at every value."""

from __future__ import annotations

import random
import re

import pytest

from tagwatch.operators.drift import SENSOR_FEATURES, delivery_drift
from tagwatch.plans import common, landing_jobs


def _plainly(delivered, stored):
    out = {}
    for name, room in {(r["file_name"], r["room"]) for r in delivered}:
        own, others = [r for r in delivered if r["file_name"] == name], [r for r in stored if r["room"] == room]
        for f in SENSOR_FEATURES:
            a, b = sorted(r[f] for r in own), sorted(r[f] for r in others)
            distance = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b}) if b else None
            out[name, f] = (room, len(own), distance)
    return out


def test_distances_equal_a_plain_comparison(spark):
    rng = random.Random(3)
    schema = "file_name string, room int, acc_frontal double, acc_vertical double, acc_lateral double, antenna_id int, rssi double, phase double, frequency double, value int, n int"

    def row(name, room):
        return (name, room, rng.gauss(0, 1), rng.choice([0.0, 0.5]), 7.0, rng.randrange(4), -60.0 + room, rng.choice([0.1, 1e9]), 920.25, 1, 2)

    stored = spark.createDataFrame([row(None, 1) for _ in range(150)], schema).repartition(3)
    delivered = spark.createDataFrame([row(n, r) for n, r in (("a", 1), ("b", 1), ("c", 2)) for _ in range(40)] + [row("d", 1)], schema)
    expected = _plainly(delivered.collect(), stored.collect())
    found = {(r["file_name"], r["feature"]): (r["room"], r["readings"], r["distance"]) for r in delivery_drift(delivered, stored).collect()}
    assert set(found) == set(expected) and all(found[k] == pytest.approx(expected[k]) for k in found)
    twice = delivery_drift(delivered, stored.unionByName(stored)).collect()
    assert all(r["distance"] == pytest.approx(found[r["file_name"], r["feature"]][2]) for r in twice)
    assert delivery_drift(delivered.limit(0), stored).count() == 0


def test_each_side_is_counted_once(spark):
    schema = "file_name string, room int, " + ", ".join(f"{f} double" for f in SENSOR_FEATURES)
    rows = spark.createDataFrame([("a", 1, *[float(i)] * 7) for i in range(30)], schema).repartition(2)
    found = delivery_drift(rows, rows.drop("file_name"))
    assert all(r["distance"] == 0 for r in found.collect())
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    counted = [line for line in plan.splitlines() if " Exchange hashpartitioning(" in line and "ReusedExchange" not in line]
    keys = [re.sub(r"#\d+L?", "", line).partition("hashpartitioning(")[2] for line in counted]
    assert sum(k.startswith("file_name, room, feature, value") for k in keys) == 1
    assert sum(k.startswith("file_name, room, feature, _bucket") for k in keys) == 1


def test_missing_values_and_unnamed_files_are_left_out(spark):
    schema = "file_name string, room int, " + ", ".join(f"{f} double" for f in SENSOR_FEATURES)

    def row(name, room, value):
        return (name, room, value, *[1.0] * 6)

    stored = spark.createDataFrame([row(None, 1, v) for v in (1.0, 2.0, 3.0, 4.0)] + [row(None, None, 1.0)], schema)
    delivered = spark.createDataFrame([row("a", 1, 1.0), row("a", 1, 1.0), row("b", 1, None), row(None, 1, 2.0), row("c", None, 2.0)], schema)
    found = {(r["file_name"], r["feature"]): (r["readings"], r["distance"]) for r in delivery_drift(delivered, stored).collect()}
    assert set(found) == {("a", f) for f in SENSOR_FEATURES} | {("b", f) for f in SENSOR_FEATURES[1:]}
    assert found["a", "acc_frontal"] == (2, 0.75) and found["b", "phase"] == (1, 0.0)


def test_job_compares_every_delivered_file(spark, small_dir):
    found = landing_jobs.delivery_drift(spark, small_dir).collect()
    files = landing_jobs.ingest_trial_files(spark, small_dir).where("room in (1, 2)").groupBy("file_name").count().collect()
    assert {(r["file_name"], r["readings"]) for r in found} == {(r["file_name"], r["count"]) for r in files}
    assert len(found) == 7 * len(files) and all(0 <= r["distance"] <= 1 for r in found)
    assert {r["room"] for r in found} <= {r["room"] for r in common.examples(spark, small_dir).select("room").distinct().collect()}
