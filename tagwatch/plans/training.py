"""The project's evaluation workflows: datasets, holdout, cross-validation.

A dataset is one room's examples, as recorded (``-s1``, ``-s2``) or
rebalanced to N rows per class (``-s1b``, ``-s2b``).  Holdout sends a row to
the test side when u(1, key) >= 0.8; cross-validation puts it in fold
floor(u(1, key) * 10).  The key is reading_id, or (reading_id, copy) for a
rebalanced dataset, whose copies of one example may land on both sides.

Workflows take ``estimators`` (name to Spark ML estimator, by default the three
classifiers), ``fit_rows`` and ``parallelism`` as ``evaluation.score_runs`` does.
The table that each returns says in its attribute ``rows_read`` how many rows
every run evaluated.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators import metrics, models
from tagwatch.functions.keyhash import unit_hash
from tagwatch.functions.lines import with_parsed_line
from tagwatch.operators.balance import rebalance
from tagwatch.operators.recognition import fit_room_trees
from tagwatch.plans import evaluation as E
from tagwatch.schema import DATASETS, FEATURES, METHODS
from tagwatch.session import work_dir
from tagwatch.sources.files import read_landed_lines

log = logging.getLogger(__name__)

BALANCED_ROWS = 3500
DATASET_COLUMNS = ["reading_id", "copy", "room", *FEATURES, "activity"]


def check_dataset(dataset: str) -> None:
    if dataset not in DATASETS:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {', '.join(DATASETS)}")


def check_run(dataset: str, scaling: str) -> None:
    """Reject an unknown dataset or scaling; jobs call this before they read any table."""
    check_dataset(dataset)
    E.check_scaling(scaling)


def check_method(method: str) -> None:
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; expected one of {', '.join(METHODS)}")


def dataset_rows(examples: DataFrame, dataset: str, n_rows: int = BALANCED_ROWS) -> DataFrame:
    """Labelled rows of one dataset: reading_id, copy, room, the features, activity."""
    check_dataset(dataset)
    room, balanced = DATASETS[dataset]
    ex = examples.where(F.col("room") == room).select("reading_id", "room", *FEATURES, "activity")
    if balanced:
        return rebalance(ex, n_rows).select(*DATASET_COLUMNS)
    return ex.withColumn("copy", F.lit(1)).select(*DATASET_COLUMNS)


def split_key(dataset: str) -> list[str]:
    return ["reading_id", "copy"] if DATASETS[dataset][1] else ["reading_id"]


HOLDOUT, FOLD = "_ho", "_fold"


def with_parts(rows: DataFrame, key: list[str], k: int = 10) -> DataFrame:
    """Add both part columns from one hash: ``_ho`` (0 train, 1 test) and ``_fold``."""
    u = unit_hash(1, *key)
    return rows.withColumn("_u", u).select(
        *rows.columns,
        F.when(F.col("_u") < F.lit(0.8), F.lit(0)).otherwise(F.lit(1)).alias(HOLDOUT),
        F.floor(F.col("_u") * F.lit(k)).cast("int").alias(FOLD),
    )


def prepare(rows: DataFrame, key: list[str]) -> DataFrame:
    """Persist a dataset once, with its holdout side and fold (hashed from ``key``), for all runs over it.

    Each partition is in order of folds, so that reading one fold skips the batches of the others.
    """
    return E.persist(with_parts(rows, key).sortWithinPartitions(FOLD))


def make_run(name: str, data: DataFrame, method: str, scaling: str) -> E.Run:
    """An evaluation run of a prepared dataset for one method ('-ho' or '-cv')."""
    check_method(method)
    E.check_scaling(scaling)
    if method == "-ho":
        return E.Run(name, data, E.holdout_rounds(), scaling, HOLDOUT)
    return E.Run(name, data, E.fold_rounds(), scaling, FOLD)


def _release(runs: list[E.Run]) -> None:
    for r in runs:
        r.data.unpersist()


def evaluate(spark: SparkSession, runs: list[E.Run], **fitting) -> DataFrame:
    """Confusion cells of all runs; releases the persisted run data afterwards."""
    try:
        confusion = E.score_runs(spark, runs, **fitting)
    finally:
        _release(runs)
    confusion.rows_read = {run.name: sum(part["n"] for part in run.stats.values()) for run in runs}
    for name, rows in confusion.rows_read.items():
        log.info("%s: %d rows read", name, rows)
    return confusion


def _report(scores: DataFrame, confusion: DataFrame) -> DataFrame:
    """``scores`` with the numbers of rows behind them."""
    scores.rows_read = confusion.rows_read
    return scores


def _single_run(examples: DataFrame, dataset: str, method: str, scaling: str) -> E.Run:
    check_dataset(dataset)
    E.check_scaling(scaling)
    data = prepare(dataset_rows(examples, dataset), split_key(dataset))
    return make_run(dataset, data, method, scaling)


def holdout_evaluation(spark: SparkSession, examples: DataFrame, dataset: str = "-s1",
                       scaling: str = "per_split", **fitting) -> DataFrame:
    """model, test_examples, accuracy, f1 of the three models on an 80/20 holdout."""
    run = _single_run(examples, dataset, "-ho", scaling)
    conf = evaluate(spark, [run], **fitting)
    return _report(E.run_scores(conf).select("model", "test_examples", "accuracy", "f1"), conf)


def holdout_class_report(spark: SparkSession, examples: DataFrame, dataset: str = "-s1",
                         scaling: str = "per_split", **fitting) -> DataFrame:
    """Per model and activity 1 to 4: true and predicted rows, precision, recall, f1."""
    run = _single_run(examples, dataset, "-ho", scaling)
    conf = evaluate(spark, [run], **fitting)
    return _report(metrics.per_class(conf, ["model"]), conf)


def cross_validation_confusion(spark: SparkSession, examples: DataFrame, dataset: str, scaling: str, **fitting) -> DataFrame:
    return evaluate(spark, [_single_run(examples, dataset, "-cv", scaling)], **fitting)


def cross_validation(spark: SparkSession, examples: DataFrame, dataset: str = "-s1",
                     scaling: str = "per_split", **fitting) -> DataFrame:
    """model, folds, accuracy, f1: plain means over the non-empty folds."""
    conf = cross_validation_confusion(spark, examples, dataset, scaling, **fitting)
    return _report(E.mean_run_scores(conf).select("model", "folds", "accuracy", "f1"), conf)


def fold_scores(spark: SparkSession, examples: DataFrame, dataset: str = "-s1",
                scaling: str = "per_split", **fitting) -> DataFrame:
    """model, fold, test_examples, accuracy, f1 for every non-empty fold."""
    conf = cross_validation_confusion(spark, examples, dataset, scaling, **fitting)
    return _report(E.run_scores(conf).select("model", F.col("round").alias("fold"), "test_examples", "accuracy", "f1"), conf)


def balanced_holdout_evaluation(spark: SparkSession, examples: DataFrame, dataset: str = "-s2b",
                                scaling: str = "per_split", **fitting) -> DataFrame:
    """Holdout on a rebalanced room, split on (reading_id, copy), with the share of
    test rows whose example also has a copy in training."""
    run = _single_run(examples, dataset, "-ho", scaling)
    train_ids = run.data.where(F.col(HOLDOUT) == 0).select("reading_id").distinct()
    test = run.data.where(F.col(HOLDOUT) == 1)
    leak = test.join(train_ids, "reading_id", "left_semi").count()
    n_test = test.count()
    conf = evaluate(spark, [run], **fitting)
    share = float(leak) / n_test if n_test else None
    return _report(E.run_scores(conf).select(
        "model", "test_examples", "accuracy", "f1", F.lit(share).cast("double").alias("leaked_share")
    ), conf)


def trial_grouped_cross_validation(spark: SparkSession, examples: DataFrame, dataset: str = "-s1",
                                   scaling: str = "train", **fitting) -> DataFrame:
    """Cross-validation with folds of whole trials, fold = floor(u(1, trial_id) * 10)."""
    check_dataset(dataset)
    E.check_scaling(scaling)
    room = DATASETS[dataset][0]
    rows = examples.where(F.col("room") == room).select("trial_id", "reading_id", "room", *FEATURES, "activity")
    run = make_run(dataset, prepare(rows, ["trial_id"]), "-cv", scaling)
    conf = evaluate(spark, [run], **fitting)
    return _report(E.mean_run_scores(conf).select("model", "folds", "test_examples", "accuracy", "f1"), conf)


def tune_decision_tree(examples: DataFrame, depths: tuple[int, ...], model_dir: str) -> DataFrame:
    """Choose a room 1 tree's depth by cross-validation over whole trials, then save the chosen tree.

    max_depth, folds, accuracy, f1, chosen: the highest f1, of equal ones the
    smallest depth.  Candidates are scored as in ``trial_grouped_cross_validation``;
    the chosen tree is fitted on all examples.
    """
    spark = examples.sparkSession
    rows = examples.where(F.col("room") == 1).select("trial_id", "reading_id", "room", *FEATURES, "activity")
    data = prepare(rows, ["trial_id"])
    try:
        run = make_run("depth", data, "-cv", "train")
        confusion = E.score_runs(spark, [run], {str(depth): models.decision_tree(depth) for depth in depths})
        scores = E.mean_run_scores(confusion).select(F.col("model").cast("int").alias("max_depth"), "folds", "accuracy", "f1").collect()
        chosen = min(scores, key=lambda row: (-row["f1"], row["max_depth"]), default=None)
        if chosen:
            fit_room_trees(data, models.decision_tree(chosen["max_depth"])).save(model_dir)
            log.info("tree of depth %d saved in %s", chosen["max_depth"], model_dir)
        return spark.createDataFrame([(*row, row == chosen) for row in scores], "max_depth int, folds int, accuracy double, f1 double, chosen boolean")
    finally:
        data.unpersist()


def evaluate_trial_folder(spark: SparkSession, folder: str, scaling: str = "per_split", **fitting) -> DataFrame:
    """The whole evaluation on a folder of headerless trial files, of any names.

    model, examples (valid lines), bad_lines (all others), test_examples,
    accuracy, f1.  About a fifth of the examples are tested, chosen by a hash
    of file name and line number.  A folder without valid lines gives no rows.
    """
    E.check_scaling(scaling)
    parsed = with_parsed_line(read_landed_lines(spark, folder))
    number = F.xxhash64("file_name", "line_no").alias("reading_id")
    lines = E.persist(parsed.select(number, "file_name", "line_no", "reason", *FEATURES, "activity"))
    try:
        rows, examples = lines.agg(F.count(F.lit(1)), F.count(F.when(F.col("reason").isNull(), 1))).first()
        log.info("%s: %d rows read, %d of them examples", folder, rows, examples)
        data = prepare(lines.where(F.col("reason").isNull()).drop("reason"), ["file_name", "line_no"])
    finally:
        lines.unpersist()
    conf = evaluate(spark, [make_run(folder, data, "-ho", scaling)], **fitting)
    counts = F.lit(examples).cast("bigint").alias("examples"), F.lit(rows - examples).cast("bigint").alias("bad_lines")
    return _report(E.run_scores(conf).select("model", *counts, "test_examples", "accuracy", "f1"), conf)


def trial_holdout_evaluation(spark: SparkSession, examples: DataFrame, dataset: str = "-s1",
                             scaling: str = "train", **fitting) -> DataFrame:
    """Holdout with whole trials held out: a trial is tested when u(1, trial_id) >= 0.8.

    model, test_examples, accuracy, f1.  Only recorded datasets have trials
    to split; a rebalanced dataset is rejected.
    """
    check_dataset(dataset)
    E.check_scaling(scaling)
    room, balanced = DATASETS[dataset]
    if balanced:
        raise ValueError("a split by trial needs a recorded dataset (-s1 or -s2)")
    rows = examples.where(F.col("room") == room).select("trial_id", "reading_id", "room", *FEATURES, "activity")
    run = make_run(dataset, prepare(rows, ["trial_id"]), "-ho", scaling)
    conf = evaluate(spark, [run], **fitting)
    return _report(E.run_scores(conf).select("model", "test_examples", "accuracy", "f1"), conf)


def evaluation_grid(spark: SparkSession, examples: DataFrame, combos: list[tuple[str, str]] | None = None,
                    scaling: str = "per_split", **fitting) -> DataFrame:
    """Every (dataset, method) with the three models: dataset, method, model, accuracy, f1.

    The examples are persisted once and every dataset derives from them; all
    fits of all runs share one thread pool.
    """
    combos = combos or [(d, m) for d in DATASETS for m in METHODS]
    for d, m in combos:
        check_dataset(d)
        check_method(m)
    E.check_scaling(scaling)
    base = E.persist(examples.select("reading_id", "room", *FEATURES, "activity"))
    try:
        prepared = {d: prepare(dataset_rows(base, d), split_key(d))
                    for d in dict.fromkeys(d for d, _ in combos)}
        runs = [make_run(f"{d} {m}", prepared[d], m, scaling) for d, m in combos]
    finally:
        base.unpersist()
    conf = evaluate(spark, runs, **fitting)
    means = E.mean_run_scores(conf)
    parts = F.split(F.col("run"), " ")
    grid = means.select(parts.getItem(0).alias("dataset"), parts.getItem(1).alias("method"), "model", "accuracy", "f1")
    return _report(grid, conf)


def holdout_predictions(spark: SparkSession, examples: DataFrame, estimator, room: int = 1):
    """Fit one model on a room's training rows (training-range scaling) and
    predict its test rows: reading_id, activity, probability, prediction."""
    rows = examples.where(F.col("room") == room).select("reading_id", *FEATURES, "activity")
    data = prepare(rows, ["reading_id"])
    rng = E.combined_range(E.part_statistics(data, HOLDOUT), [0])
    if rng is None:
        data.unpersist()
        raise ValueError(f"room {room} has no training rows")
    keep = ["reading_id", "activity"]
    train = models.model_input(E.scale_with(E.fit_sample(data.where(F.col(HOLDOUT) == 0)), rng, keep), keep).persist()
    test = models.model_input(E.scale_with(data.where(F.col(HOLDOUT) == 1), rng, keep), keep)
    model = estimator.fit(train)
    train.unpersist()
    return model, models.predictions(model, test, ["reading_id", "activity"]), data


def holdout_models(spark: SparkSession, examples: DataFrame, estimators: dict, room: int = 1) -> DataFrame:
    """Fit each estimator on a room's training rows (training-range scaling)
    and predict its test rows: model, reading_id, activity, probability, prediction."""
    work_dir(spark)
    rows = examples.where(F.col("room") == room).select("reading_id", *FEATURES, "activity")
    data = prepare(rows, ["reading_id"])
    try:
        rng = E.combined_range(E.part_statistics(data, HOLDOUT), [0])
        if rng is None:
            raise ValueError(f"room {room} has no training rows")
        keep = ["reading_id", "activity"]
        train = models.model_input(E.scale_with(E.fit_sample(data.where(F.col(HOLDOUT) == 0)), rng, keep), keep).persist()
        test = models.model_input(E.scale_with(data.where(F.col(HOLDOUT) == 1), rng, keep), keep)
        with ThreadPoolExecutor(max_workers=len(estimators)) as pool:
            fitted = dict(zip(estimators, pool.map(lambda e: e.fit(train), estimators.values())))
        train.unpersist()
        out = None
        for name, model in fitted.items():
            part = models.predictions(model, test, keep).select(F.lit(name).alias("model"), "*")
            out = part if out is None else out.unionByName(part)
        return out.checkpoint(eager=True)
    finally:
        data.unpersist()


def compare_models(spark: SparkSession, examples: DataFrame, scaling: str = "train", **fitting) -> DataFrame:
    """Per room 1 and 2: room, model, test_examples, accuracy, f1 on the holdout split."""
    base = E.persist(examples.select("reading_id", "room", *FEATURES, "activity"))
    try:
        runs = [
            make_run(str(room), prepare(dataset_rows(base, d), ["reading_id"]), "-ho", scaling)
            for room, d in ((1, "-s1"), (2, "-s2"))
        ]
    finally:
        base.unpersist()
    conf = evaluate(spark, runs, **fitting)
    return _report(E.run_scores(conf).select(
        F.col("run").cast("int").alias("room"), "model", "test_examples", "accuracy", "f1"
    ), conf)
