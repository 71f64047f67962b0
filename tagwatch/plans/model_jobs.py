"""Jobs that train the classifiers and report their scores.

``fitting`` chooses the classifiers and how many rows they learn from; see
``tagwatch.plans.training``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators import models
from tagwatch.operators.recognition import fit_room_trees
from tagwatch.plans import common, training
from tagwatch.plans.requests import resolve_requests
from tagwatch.schema import FEATURES
from tagwatch.session import new_output_dir, work_dir
from tagwatch.sources import readings as R
from tagwatch.sources.tables import read_table


def _holdout_predictions(spark: SparkSession, tables_dir: str, estimator) -> DataFrame:
    work_dir(spark)
    _, preds, data = training.holdout_predictions(spark, common.examples(spark, tables_dir), estimator, room=1)
    try:
        return preds.checkpoint(eager=True)
    finally:
        data.unpersist()


def fit_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room 1 test predictions of unregularised multinomial logistic regression."""
    return _holdout_predictions(spark, tables_dir, models.logistic_regression())


def fit_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room 1 test predictions of the 8-50-30-8-6-5 feed-forward network."""
    return _holdout_predictions(spark, tables_dir, models.mlp())


def fit_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room 1 test predictions of a depth-5 Gini tree."""
    return _holdout_predictions(spark, tables_dir, models.decision_tree())


def predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model's predictions for the room 1 test rows: model, reading_id,
    activity, probability, prediction.

    The three models are fitted side by side on one persisted dataset and
    the predictions are checkpointed before the dataset is released.
    """
    return training.holdout_models(spark, common.examples(spark, tables_dir), models.estimators(), room=1)


def tree_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity-decrease share of each feature in the room 1 decision tree."""
    model, _, data = training.holdout_predictions(
        spark, common.examples(spark, tables_dir), models.decision_tree(), room=1
    )
    data.unpersist()
    imp = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(FEATURES, imp)], "feature string, importance double")


def predict_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label unlabelled readings with a tree trained on each room's examples.

    Features are scaled by each room's ranges over its examples.  The
    predicted labels are stored as a table.  The room readings feed the
    ranges, both rooms' training sets and the unlabelled targets, so they
    are persisted once and released after the table is written.
    """
    rr = common.room_readings(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trees = fit_room_trees(R.examples(rr))
        unlabelled = rr.where(F.col("activity").isNull() & _features_ok())
        return common.stored(trees.recognise(unlabelled, ["reading_id", "room"]).where("prediction is not null"), "predicted_activity")
    finally:
        rr.unpersist()


def _features_ok():
    cond = F.col("antenna_id").isNotNull()
    for f in FEATURES:
        if f != "antenna_id":
            cond = cond & R.is_finite(F.col(f))
    return cond


def compare_models(spark: SparkSession, tables_dir: str, **fitting) -> DataFrame:
    """Three models per room on one holdout pair (training-range scaling)."""
    return training.compare_models(spark, common.examples(spark, tables_dir), **fitting)


def holdout_evaluation(spark: SparkSession, tables_dir: str, dataset: str = "-s1",
                       scaling: str = "per_split", **fitting) -> DataFrame:
    """The holdout run: model, test_examples, accuracy, f1."""
    training.check_run(dataset, scaling)
    return training.holdout_evaluation(spark, common.examples(spark, tables_dir), dataset, scaling, **fitting)


def cross_validation(spark: SparkSession, tables_dir: str, dataset: str = "-s1",
                     scaling: str = "per_split", **fitting) -> DataFrame:
    """The 10-fold run: model, folds, mean accuracy, mean f1."""
    training.check_run(dataset, scaling)
    return training.cross_validation(spark, common.examples(spark, tables_dir), dataset, scaling, **fitting)


def fold_scores(spark: SparkSession, tables_dir: str, dataset: str = "-s1",
                scaling: str = "per_split", **fitting) -> DataFrame:
    """Per-fold scores of the 10-fold run."""
    training.check_run(dataset, scaling)
    return training.fold_scores(spark, common.examples(spark, tables_dir), dataset, scaling, **fitting)


def holdout_class_report(spark: SparkSession, tables_dir: str, dataset: str = "-s1",
                         scaling: str = "per_split", **fitting) -> DataFrame:
    """Per-class precision, recall and F1 of each model in the holdout run."""
    training.check_run(dataset, scaling)
    return training.holdout_class_report(spark, common.examples(spark, tables_dir), dataset, scaling, **fitting)


def balanced_holdout_evaluation(spark: SparkSession, tables_dir: str, dataset: str = "-s2b", **fitting) -> DataFrame:
    """Holdout on rebalanced room 2, with the share of leaked test rows."""
    training.check_dataset(dataset)
    return training.balanced_holdout_evaluation(spark, common.examples(spark, tables_dir), dataset, **fitting)


def trial_grouped_cross_validation(spark: SparkSession, tables_dir: str, **fitting) -> DataFrame:
    """Cross-validation on room 1 with whole trials held out."""
    return training.trial_grouped_cross_validation(spark, common.examples(spark, tables_dir), **fitting)


def trial_holdout_evaluation(spark: SparkSession, tables_dir: str, **fitting) -> DataFrame:
    """Holdout on room 1 with whole trials held out, scaled by training ranges."""
    return training.trial_holdout_evaluation(spark, common.examples(spark, tables_dir), **fitting)


def tune_decision_tree(spark: SparkSession, tables_dir: str, depths: tuple[int, ...] = (3, 5, 10),
                       model_dir: str | None = None) -> DataFrame:
    """Scores of room 1 trees of several depths on trials held out, and which depth is chosen.

    The chosen tree, fitted on all room 1 examples, is saved with its scaling
    ranges in the new folder ``model_dir``, by default one in the work folder.
    """
    model_dir = model_dir or new_output_dir(spark, "tuned_tree")
    return training.tune_decision_tree(common.examples(spark, tables_dir), depths, model_dir)


def evaluation_grid(spark: SparkSession, tables_dir: str, **fitting) -> DataFrame:
    """All four datasets with both methods: 24 rows of scores, stored as one table."""
    grid = training.evaluation_grid(spark, common.examples(spark, tables_dir), **fitting)
    stored = common.stored(grid, "evaluation_grid")
    stored.rows_read = grid.rows_read
    return stored


def resolve_eval_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's arguments checked and resolved to a dataset and method."""
    return resolve_requests(read_table(spark, tables_dir, "eval_requests"))


def run_eval_requests(spark: SparkSession, tables_dir: str, **fitting) -> DataFrame:
    """Scores of every valid request, from one run per distinct (dataset, method).

    Invalid requests are rejected before any training; the distinct valid
    pairs (at most eight) reach the driver to plan the runs, and the scores
    are joined back to the requests and stored as a table.
    """
    resolved = resolve_requests(read_table(spark, tables_dir, "eval_requests"))
    valid = resolved.where(F.col("valid"))
    combos = sorted((r["dataset"], r["method"]) for r in valid.select("dataset", "method").distinct().collect())
    if not combos:
        empty = "request_id bigint, dataset string, method string, model string, accuracy double, f1 double"
        return spark.createDataFrame([], empty)
    grid = training.evaluation_grid(spark, common.examples(spark, tables_dir), combos, **fitting)
    out = valid.select("request_id", "dataset", "method").join(grid, ["dataset", "method"], "inner")
    return common.stored(out.select("request_id", "dataset", "method", "model", "accuracy", "f1"), "request_scores")
