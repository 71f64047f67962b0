"""Metrics from confusion tables, on rows built here, against hand-computed
values and Spark ML's evaluator."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tagwatch.operators import metrics

TRUE = [1, 1, 1, 2, 2, 3, 3, 3, 3, 4]
PRED = [1, 1, 3, 1, 2, 3, 3, 3, 3, 1]


def _scored(spark):
    return spark.createDataFrame([(1, t, p) for t, p in zip(TRUE, PRED)], "room int, activity int, prediction int")


def test_accuracy_and_weighted_f1_worked_example(spark):
    row = metrics.scores(metrics.confusion(_scored(spark), ["room"]), ["room"]).collect()[0]
    assert row["examples"] == 10 and row["correct"] == 7
    assert math.isclose(row["accuracy"], 0.7)
    assert math.isclose(row["f1"], 208 / 315, rel_tol=1e-12)


def test_weighted_f1_matches_spark_evaluator(spark):
    df = _scored(spark).select(F.col("activity").cast("double").alias("label"),
                               F.col("prediction").cast("double").alias("prediction"))
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    mine = metrics.scores(metrics.confusion(_scored(spark), ["room"]), ["room"]).collect()[0]["f1"]
    assert math.isclose(ev.evaluate(df), mine, rel_tol=1e-12)


def test_per_class_rows_and_null_rules(spark):
    # Class 4 is never predicted right and class 2 is predicted once correctly.
    rows = {r["activity"]: r for r in metrics.per_class(metrics.confusion(_scored(spark), ["room"]), ["room"]).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1]["true_rows"], rows[1]["predicted_rows"], rows[1]["correct"]) == (3, 4, 2)
    assert math.isclose(rows[1]["f1"], 4 / 7)
    assert math.isclose(rows[2]["f1"], 2 / 3)
    assert math.isclose(rows[3]["f1"], 8 / 9)
    assert rows[4]["f1"] == 0.0 and rows[4]["precision"] is None and rows[4]["recall"] == 0.0


def test_per_class_includes_empty_classes(spark):
    df = spark.createDataFrame([(1, 3, 3), (1, 3, 3)], "room int, activity int, prediction int")
    rows = {r["activity"]: r for r in metrics.per_class(metrics.confusion(df, ["room"]), ["room"]).collect()}
    assert rows[1]["true_rows"] == 0 and rows[1]["f1"] is None and rows[1]["recall"] is None
    assert rows[3]["f1"] == 1.0


def test_majority_baseline_breaks_ties_to_smaller_code(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (1, 3), (1, 1)], "room int, activity int")
    row = metrics.majority_baseline(df, ["room"]).collect()[0]
    assert row["majority_activity"] == 2
    assert math.isclose(row["accuracy"], 0.4)
    assert math.isclose(row["f1"], 0.4 * 2 * 2 / 7)


def test_mean_scores_are_unweighted(spark):
    per = spark.createDataFrame([(1, 0, 1.0, 1.0), (1, 1, 0.0, 0.0)], "room int, fold int, accuracy double, f1 double")
    row = metrics.mean_scores(per, ["room"]).collect()[0]
    assert row["folds"] == 2 and row["accuracy"] == 0.5
