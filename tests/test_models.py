"""Laws the trained models must satisfy on the small tables.

Trained scores shift with partitioning and summation order, so these tests
check properties (shapes, probability sums, beating the majority class,
consistency between reports) rather than fixed numbers.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tagwatch.plans import evaluation, feature_jobs, model_jobs


@pytest.fixture(scope="module")
def test_rows(spark, small_dir):
    rows = feature_jobs.minmax_scale(spark, small_dir).where("room = 1 and split = 'test'")
    return {r["reading_id"]: r["activity"] for r in rows.collect()}


def _majority_share(activities):
    counts = {}
    for a in activities:
        counts[a] = counts.get(a, 0) + 1
    return max(counts.values()) / len(activities)


@pytest.mark.parametrize("job,bar", [
    (model_jobs.fit_logistic_regression, "third"),
    (model_jobs.fit_decision_tree, "third"),
    (model_jobs.fit_mlp, "majority"),
])
def test_holdout_predictions(spark, small_dir, test_rows, job, bar):
    rows = job(spark, small_dir).collect()
    assert {r["reading_id"]: r["activity"] for r in rows} == test_rows
    m = _majority_share(list(test_rows.values()))
    acc = sum(r["prediction"] == r["activity"] for r in rows) / len(rows)
    assert acc >= (1 + 2 * m) / 3 if bar == "third" else acc > m
    for r in rows:
        p = r["probability"]
        assert len(p) == 5 and abs(sum(p) - 1) <= 1e-6 and all(0 <= x <= 1 for x in p)
        assert r["prediction"] == max(range(5), key=lambda i: p[i])
        assert 1 <= r["prediction"] <= 4


def test_tree_feature_importance(spark, small_dir):
    rows = model_jobs.tree_feature_importance(spark, small_dir).collect()
    assert len(rows) == 8 and abs(sum(r["importance"] for r in rows) - 1) <= 1e-9
    assert all(0 <= r["importance"] <= 1 for r in rows)


def test_predict_activity_labels_every_unlabelled_reading_once(spark, small_dir):
    rows = model_jobs.predict_activity(spark, small_dir).collect()
    ids = [r["reading_id"] for r in rows]
    assert len(ids) == len(set(ids)) and all(1 <= r["prediction"] <= 4 for r in rows)
    from tagwatch.plans import common
    from tagwatch.schema import FEATURES
    rr = common.room_readings(spark, small_dir).where(F.col("activity").isNull())
    for f in FEATURES:
        rr = rr.where(F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double")))
    assert set(ids) == {r["reading_id"] for r in rr.select("reading_id").collect()}


@pytest.fixture(scope="module")
def holdout(spark, small_dir):
    return {r["model"]: r for r in model_jobs.holdout_evaluation(spark, small_dir).collect()}


def test_holdout_evaluation_laws(spark, small_dir, holdout, test_rows):
    assert set(holdout) == {"lr", "mlp", "dtree"}
    m = _majority_share(list(test_rows.values()))
    for name, r in holdout.items():
        assert r["test_examples"] == len(test_rows)
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["f1"] <= 1
        assert r["accuracy"] >= (1 + 2 * m) / 3 if name != "mlp" else r["accuracy"] > m


def test_class_report_agrees_with_holdout(spark, small_dir, holdout):
    rows = model_jobs.holdout_class_report(spark, small_dir).collect()
    for name in ("lr", "dtree"):
        mine = [r for r in rows if r["model"] == name]
        assert sorted(r["activity"] for r in mine) == [1, 2, 3, 4]
        n = sum(r["true_rows"] for r in mine)
        assert n == holdout[name]["test_examples"]
        f1 = sum(r["true_rows"] * (r["f1"] or 0.0) for r in mine) / n
        # The tree is deterministic; refitting logistic regression may differ in the last bits.
        assert math.isclose(f1, holdout[name]["f1"], rel_tol=1e-6)


def test_rejects_unknown_arguments_before_work(spark, small_dir):
    with pytest.raises(ValueError):
        model_jobs.holdout_evaluation(spark, small_dir, dataset="-s3")
    with pytest.raises(ValueError):
        model_jobs.cross_validation(spark, small_dir, scaling="global")
    with pytest.raises(ValueError):
        model_jobs.holdout_evaluation(spark, "/no/such/folder", scaling="global")


def test_fit_sample_is_bounded_and_the_same_for_any_partitioning(spark):
    rows = spark.range(5000).withColumnRenamed("id", "reading_id")
    first = evaluation.fit_sample(rows, 700)
    assert first.count() == 700 and first.rdd.getNumPartitions() == 1
    assert first.collect() == evaluation.fit_sample(rows.repartition(7), 700).collect()


def test_trial_holdout_tests_whole_trials(spark, small_dir):
    from tagwatch.plans import split_jobs

    split = split_jobs.trial_holdout_split(spark, small_dir).where("room = 1")
    n_test = split.where("split = 'test'").count()
    rows = model_jobs.trial_holdout_evaluation(spark, small_dir).collect()
    if n_test == 0:
        assert rows == []
        return
    assert {r["model"] for r in rows} == {"lr", "mlp", "dtree"}
    assert all(r["test_examples"] == n_test and 0 <= r["accuracy"] <= 1 and 0 <= r["f1"] <= 1 for r in rows)
