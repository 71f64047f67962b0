"""Jobs that score a fixed stand-in rule, exercising the metric tables on
held-out examples without training a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators import metrics
from tagwatch.operators.splits import with_fold, with_holdout
from tagwatch.plans import common


def _scored_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = with_holdout(common.examples(spark, tables_dir), ["reading_id"])
    return ex.where(F.col("split") == "test").withColumn("prediction", metrics.stand_in_prediction())


def _test_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion(_scored_test_rows(spark, tables_dir), ["room"])


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test examples per room, true activity and predicted activity."""
    return _test_confusion(spark, tables_dir)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """room, examples, correct, accuracy on the holdout test rows."""
    return metrics.scores(_test_confusion(spark, tables_dir), ["room"]).select(
        "room", "examples", "correct", "accuracy"
    )


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """room, examples, f1 weighted by true class frequency."""
    return metrics.scores(_test_confusion(spark, tables_dir), ["room"]).select("room", "examples", "f1")


def per_class_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of each activity per room."""
    return metrics.per_class(_test_confusion(spark, tables_dir), ["room"])


def mean_fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain means over the ten folds of per-fold accuracy and weighted F1."""
    ex = with_fold(common.examples(spark, tables_dir), ["reading_id"]).withColumn(
        "prediction", metrics.stand_in_prediction()
    )
    per_fold = metrics.scores(metrics.confusion(ex, ["room", "fold"]), ["room", "fold"])
    return metrics.mean_scores(per_fold, ["room"])


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of always predicting a room's most frequent activity."""
    return metrics.majority_baseline(common.examples(spark, tables_dir), ["room"])
