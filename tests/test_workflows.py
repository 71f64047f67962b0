"""Evaluation jobs agree with each other.  One small tree keeps them quick; its fits are repeatable."""

from __future__ import annotations

import pytest

from tagwatch.operators import models
from tagwatch.plans import common, model_jobs, split_jobs, training
from tagwatch.schema import DATASETS


@pytest.fixture(scope="module")
def tree(spark):
    return {"dtree": models.decision_tree(max_depth=1)}


@pytest.fixture(scope="module")
def grid(spark, small_dir, tree):
    return model_jobs.evaluation_grid(spark, small_dir, estimators=tree)


def _scores(rows):
    return {(r["dataset"], r["method"]): (r["accuracy"], r["f1"]) for r in rows}


def test_grid_equals_single_runs_and_counts_their_rows(spark, small_dir, tree, grid):
    scores = _scores(grid.collect())
    assert set(scores) == {(d, m) for d in DATASETS for m in ("-ho", "-cv")}
    for dataset, method, job in (("-s2b", "-ho", model_jobs.holdout_evaluation), ("-s1", "-cv", model_jobs.cross_validation)):
        single = job(spark, small_dir, dataset, estimators=tree)
        assert [(r["accuracy"], r["f1"]) for r in single.collect()] == [pytest.approx(scores[dataset, method])]
        rows = training.dataset_rows(common.examples(spark, small_dir), dataset).count()
        assert single.rows_read == {dataset: rows} and grid.rows_read[f"{dataset} {method}"] == rows


def test_every_valid_request_gets_its_runs_scores(spark, small_dir, tree, grid):
    found = model_jobs.run_eval_requests(spark, small_dir, estimators=tree).collect()
    valid = {r["request_id"]: (r["dataset"], r["method"]) for r in model_jobs.resolve_eval_requests(spark, small_dir).where("valid").collect()}
    assert {r["request_id"]: (r["dataset"], r["method"]) for r in found} == valid and len(found) == len(valid) > 0
    scores = _scores(grid.collect())
    assert all((r["accuracy"], r["f1"]) == pytest.approx(scores[r["dataset"], r["method"]]) for r in found)


def test_fold_scores_average_to_the_cross_validation(spark, small_dir, tree, grid):
    folds = model_jobs.fold_scores(spark, small_dir, estimators=tree).collect()
    assert sorted(r["fold"] for r in folds) == list(range(10))
    assert sum(r["test_examples"] for r in folds) == grid.rows_read["-s1 -cv"]
    means = tuple(sum(r[m] for r in folds) / 10 for m in ("accuracy", "f1"))
    assert means == pytest.approx(_scores(grid.collect())["-s1", "-cv"])


def test_balanced_holdout_reports_leaked_copies(spark, small_dir, tree):
    row = model_jobs.balanced_holdout_evaluation(spark, small_dir, estimators=tree).first()
    rows = training.with_parts(training.dataset_rows(common.examples(spark, small_dir), "-s2b"), ["reading_id", "copy"]).collect()
    train = {r["reading_id"] for r in rows if r["_ho"] == 0}
    test = [r["reading_id"] for r in rows if r["_ho"] == 1]
    assert row["test_examples"] == len(test)
    assert row["leaked_share"] == pytest.approx(sum(i in train for i in test) / len(test))


def test_grouped_cross_validation_tests_every_example_once(spark, small_dir, tree):
    row = model_jobs.trial_grouped_cross_validation(spark, small_dir, estimators=tree).first()
    folds = split_jobs.trial_kfold_assign(spark, small_dir).where("room = 1")
    assert row["folds"] == folds.select("fold").distinct().count() and row["test_examples"] == folds.count()


def test_predict_covers_the_test_rows_with_every_model(spark, small_dir):
    rows = model_jobs.predict(spark, small_dir).collect()
    test = {r["reading_id"] for r in split_jobs.holdout_split(spark, small_dir).where("room = 1 and split = 'test'").collect()}
    for name in models.MODEL_NAMES:
        own = [r for r in rows if r["model"] == name]
        assert len(own) == len(test) and {r["reading_id"] for r in own} == test
        assert all(r["prediction"] == max(range(5), key=r["probability"].__getitem__) for r in own)
        assert sum(r["prediction"] == r["activity"] for r in own) > 0.5 * len(own)


def test_compared_models_beat_the_majority_class(spark, small_dir):
    scores = model_jobs.compare_models(spark, small_dir).collect()
    for room in (1, 2):
        tested = split_jobs.holdout_split(spark, small_dir).where(f"room = {room} and split = 'test'")
        counts = [r["count"] for r in tested.groupBy("activity").count().collect()]
        own = {r["model"]: r for r in scores if r["room"] == room}
        assert set(own) == set(models.MODEL_NAMES) and {r["test_examples"] for r in own.values()} == {sum(counts)}
        assert all(own[m]["accuracy"] > max(counts) / sum(counts) for m in ("lr", "dtree"))
