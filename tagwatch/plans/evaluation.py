"""Training and scoring classifiers over holdout splits and folds.

A *run* is a dataset with a part column (holdout side or fold) and a list
of rounds; each round trains on some parts and tests on another.  Runs over
the same rows (holdout and cross-validation of one dataset) share one
persisted frame that carries both columns.  The
engine

1. aggregates per-part feature minima, maxima and counts in one pass over
   the persisted dataset (a handful of rows reach the driver),
2. derives each round's scaling ranges from those part statistics, so no
   round's plan builds on another round's plan,
3. takes in one pass the few rows that any round's classifiers learn from,
4. fits every (round, model) pair from a bounded thread pool, because each
   Spark ML fit is a sequence of small jobs that leaves most cores idle,
5. scores all models of a round in one pass over its test rows into confusion
   tables of at most 25 cells, from which accuracy, weighted F1 and per-class
   scores all follow.

Scaling is either ``per_split`` (each side by its own ranges, the project's
historic behaviour) or ``train`` (the test side by the training ranges).
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.operators import metrics, models
from tagwatch.operators.features import range_aggregates, scaled_value
from tagwatch.schema import FEATURES, SCALINGS

log = logging.getLogger(__name__)

#: A classifier is fitted on at most so many of its training rows.
FIT_ROWS = 4_000

CONFUSION_SCHEMA = "run string, model string, round int, activity int, prediction int, examples bigint"


@dataclass
class Round:
    round: int
    train_parts: list[int]
    test_parts: list[int]


@dataclass
class Run:
    """One evaluation: rows with FEATURES, activity and a part column; rounds over the parts."""

    name: str
    data: DataFrame
    rounds: list[Round]
    scaling: str = "per_split"
    part_col: str = "_part"
    stats: dict = field(default_factory=dict)


def check_scaling(scaling: str) -> None:
    if scaling not in SCALINGS:
        raise ValueError(f"unknown scaling {scaling!r}; expected one of {', '.join(SCALINGS)}")


def holdout_rounds() -> list[Round]:
    """Part 0 is the training side, part 1 the test side."""
    return [Round(0, [0], [1])]


def fold_rounds(k: int = 10) -> list[Round]:
    return [Round(t, [p for p in range(k) if p != t], [t]) for t in range(k)]


def part_statistics(data: DataFrame, part_col: str = "_part") -> dict:
    """Per part: row count and feature minima and maxima (one small aggregation)."""
    rows = data.groupBy(F.col(part_col).alias("_p")).agg(F.count(F.lit(1)).alias("n"), *range_aggregates()).collect()
    return {r["_p"]: r.asDict() for r in rows}


def combined_range(stats: dict, parts: list[int]) -> dict | None:
    present = [stats[p] for p in parts if p in stats and stats[p]["n"] > 0]
    if not present:
        return None
    return {
        f: (min(s["min_" + f] for s in present), max(s["max_" + f] for s in present)) for f in FEATURES
    }


def scale_with(df: DataFrame, rng: dict, keep: list[str]) -> DataFrame:
    """Min-max scale the features with fixed ranges (literals in the plan)."""
    cols = [
        scaled_value(F.col(f).cast("double"), F.lit(float(rng[f][0])), F.lit(float(rng[f][1]))).alias(f)
        for f in FEATURES
    ]
    return df.select(*keep, *cols)


def _fit_order(rows: DataFrame) -> list[Column]:
    key = [c for c in ("reading_id", "copy") if c in rows.columns]
    return [F.xxhash64(*key), *map(F.col, key)]


def fit_sample(train: DataFrame, most: int = FIT_ROWS) -> DataFrame:
    """At most ``most`` training rows, chosen by a hash of their key.

    They form one partition in hash order: every one of a network's hundreds of
    iterations is a pass over them, whose cost on so few rows is Spark's own,
    and the same rows in the same order give the same model in every workflow.
    """
    return train.orderBy(*_fit_order(train)).limit(most).coalesce(1)


def _fit_candidates(run: Run, fit_rows: int) -> DataFrame:
    """Rows among which every round finds its ``fit_sample``: those whose hash is low.

    About twice as many as the smallest training side needs are taken.  Should
    they not suffice, because many rows share a key, it is all rows.
    """
    sizes = [sum(run.stats[p]["n"] for p in rnd.train_parts if p in run.stats) for rnd in run.rounds]
    fewest = min(sizes, default=0)
    if fewest <= 2 * fit_rows:
        return run.data
    bound = 2 * fit_rows * 2**64 // fewest - 2**63
    low = run.data.where(_fit_order(run.data)[0] < F.lit(bound)).repartition(1).persist()
    found = {row[run.part_col]: row["count"] for row in low.groupBy(run.part_col).count().collect()}
    if all(sum(found.get(p, 0) for p in rnd.train_parts) >= fit_rows for rnd in run.rounds):
        return low
    low.unpersist()
    return run.data


def _round_sides(run: Run, rnd: Round, candidates: DataFrame, fit_rows: int):
    train_rng = combined_range(run.stats, rnd.train_parts)
    test_rng = combined_range(run.stats, rnd.test_parts)
    if test_rng is None:
        return None
    if train_rng is None:
        raise ValueError(f"{run.name}: round {rnd.round} has test rows but no training rows")
    train = candidates.where(F.col(run.part_col).isin(*rnd.train_parts))
    test = run.data.where(F.col(run.part_col).isin(*rnd.test_parts))
    test_scale = test_rng if run.scaling == "per_split" else train_rng
    return (
        models.model_input(scale_with(fit_sample(train, fit_rows), train_rng, ["activity"]), []).persist(),
        models.model_input(scale_with(test, test_scale, ["activity"]), []),
    )


def _confuse(run_name: str, rnd: int, fitted: dict, test: DataFrame) -> list[tuple]:
    """Confusion cells of all models of a round, from one pass over its test rows."""
    scored, cells = test, []
    for i, model in enumerate(fitted.values()):
        scored = model.transform(scored).select(*scored.columns, F.col("prediction").alias(f"_prediction_{i}"))
        cells.append(F.struct(F.lit(list(fitted)[i]).alias("model"), F.col(f"_prediction_{i}").alias("prediction")))
    scored = scored.select(F.col("label").alias("activity"), F.inline(F.array(*cells)))
    conf = metrics.confusion(scored, ["model"])
    return [(run_name, r["model"], rnd, r["activity"], r["prediction"], r["examples"]) for r in conf.collect()]


def default_parallelism(spark: SparkSession) -> int:
    """Fits at a time: each is a chain of short jobs, so two keep one core busy."""
    return max(2, min(8, 2 * spark.sparkContext.defaultParallelism))


def score_runs(spark: SparkSession, runs: list[Run], estimators: dict | None = None,
               parallelism: int | None = None, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Confusion cells of every (run, model, round); the data of each run must be persisted.

    Each model is fitted on at most ``fit_rows`` training rows; scaling ranges
    and test rows are complete.
    """
    estimators = estimators or models.estimators()
    rounds, kept = [], []
    for run in runs:
        check_scaling(run.scaling)
        run.stats = part_statistics(run.data, run.part_col)
        candidates = _fit_candidates(run, fit_rows)
        if candidates is not run.data:
            kept.append(candidates)
        for rnd in run.rounds:
            sides = _round_sides(run, rnd, candidates, fit_rows)
            if sides is not None:
                rounds.append((run.name, rnd.round, *sides))
                kept.append(sides[0])
    workers = parallelism or default_parallelism(spark)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        fits = [{name: pool.submit(est.copy().fit, train) for name, est in estimators.items()} for _, _, train, _ in rounds]
        scored = [
            pool.submit(_confuse, name, rnd, {model: fit.result() for model, fit in fitting.items()}, test)
            for (name, rnd, _, test), fitting in zip(rounds, fits)
        ]
        cells = [cell for cells in scored for cell in cells.result()]
    for rows in kept:
        rows.unpersist()
    return spark.createDataFrame(cells, CONFUSION_SCHEMA)


def persist(df: DataFrame) -> DataFrame:
    """Keep a dataset for the passes of an evaluation.

    The frame is materialized before it is returned, so its input is read once
    and can be released right away.  Memory-and-disk storage spills instead of
    failing, and a lost block is recomputed from the plan.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def run_scores(confusion: DataFrame) -> DataFrame:
    """Per (run, model, round): test examples, accuracy and weighted f1."""
    return metrics.scores(confusion, ["run", "model", "round"]).withColumnRenamed("examples", "test_examples")


def mean_run_scores(confusion: DataFrame) -> DataFrame:
    """Per (run, model): number of scored rounds and plain means of accuracy and f1."""
    per = run_scores(confusion)
    return per.groupBy("run", "model").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.sum("test_examples").cast("bigint").alias("test_examples"),
        F.avg("accuracy").alias("accuracy"),
        F.avg("f1").alias("f1"),
    )

