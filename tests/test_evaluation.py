"""The evaluation engine with a fast model: folds, means and reports agree."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tagwatch.operators import models
from tagwatch.plans import common, split_jobs, training
from tagwatch.plans import evaluation as E
from tagwatch.schema import FEATURES


@pytest.fixture(scope="module")
def cv_confusion(spark, small_dir):
    ex = common.examples(spark, small_dir)
    run = training.make_run("-s1", training.prepare(training.dataset_rows(ex, "-s1"), ["reading_id"]), "-cv",
                            "per_split")
    n_rows = run.data.count()
    try:
        conf = E.score_runs(spark, [run], estimators={"dtree": models.decision_tree()})
    finally:
        run.data.unpersist()
    return conf, n_rows


def test_every_example_is_tested_once(cv_confusion):
    conf, n_rows = cv_confusion
    assert conf.agg(F.sum("examples")).first()[0] == n_rows
    assert conf.select("round").distinct().count() == 10


def test_means_are_plain_averages_of_fold_scores(cv_confusion):
    conf, _ = cv_confusion
    per = E.run_scores(conf).collect()
    mean = E.mean_run_scores(conf).collect()[0]
    assert mean["folds"] == len(per)
    assert math.isclose(mean["accuracy"], sum(r["accuracy"] for r in per) / len(per))
    assert math.isclose(mean["f1"], sum(r["f1"] for r in per) / len(per))
    assert all(0 <= r["accuracy"] <= 1 and 0 <= r["f1"] <= 1 for r in per)


def test_rebalanced_dataset_has_n_rows_per_class(spark, small_dir):
    rows = training.dataset_rows(common.examples(spark, small_dir), "-s2b", n_rows=500)
    counts = {r["activity"]: r["count"] for r in rows.groupBy("activity").count().collect()}
    assert set(counts.values()) == {500}


def test_engine_sampler_split_covers_every_example_once(spark, small_dir):
    out = split_jobs.random_sampler_split(spark, small_dir)
    rows = out.collect()
    ids = [r["reading_id"] for r in rows]
    assert len(ids) == len(set(ids)) == common.examples(spark, small_dir).count()
    assert {r["split"] for r in rows} <= {"train", "test"} and {r["fold"] for r in rows} <= set(range(10))


def _layout(df):
    """(partition, reading_id) of every row, in storage order."""
    return [tuple(r) for r in df.select(F.spark_partition_id(), "reading_id").collect()]


def test_models_are_fitted_on_the_same_rows_whichever_plan_made_them(spark, small_dir):
    ex = common.examples(spark, small_dir)
    direct = training.prepare(training.dataset_rows(ex, "-s1"), ["reading_id"])
    base = E.persist(ex.select("reading_id", "room", *FEATURES, "activity").repartition(3))
    via_base = training.prepare(training.dataset_rows(base, "-s1"), ["reading_id"])
    try:
        assert _layout(E.fit_sample(direct)) == _layout(E.fit_sample(via_base))
    finally:
        for df in (direct, base, via_base):
            df.unpersist()


def _made_up_run(spark, rows: int, **columns):
    """A run over rows made up for the test, a fifth of them in part 1."""
    data = spark.range(rows).select(
        F.col("id").alias("reading_id"), *[(F.col("id") % (i + 3)).cast("double").alias(f) for i, f in enumerate(FEATURES)],
        (F.col("id") % 4 + 1).cast("int").alias("activity"), (F.col("id") % 5 == 0).cast("int").alias("_part"))
    return E.Run("run", data.withColumns(columns), E.holdout_rounds())


def test_all_models_of_a_round_share_one_pass_over_its_test_rows(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        reads.add(1)
        return x

    run = _made_up_run(spark, 400, acc_frontal=counted("acc_frontal"))
    E.score_runs(spark, [run], {str(depth): models.decision_tree(depth) for depth in range(1, 6)})
    assert reads.value <= 3 * 400


@pytest.mark.parametrize("same_key", [False, True])
def test_few_candidates_give_the_same_fit_sample(spark, same_key):
    run = _made_up_run(spark, 5000, **({"reading_id": F.col("reading_id") * 0 + 1} if same_key else {}))
    run.stats = E.part_statistics(run.data)
    candidates = E._fit_candidates(run, 100)
    sample = [E.fit_sample(rows.where("_part = 0"), 100).select("reading_id").collect() for rows in (run.data, candidates)]
    assert sample[0] == sample[1] and len(sample[1]) == 100
    assert same_key or candidates.count() < 500
