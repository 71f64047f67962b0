"""Classification metrics from a confusion table.

Every metric here derives from one table of counts per (group, activity,
prediction), so a scored set is read once for accuracy, weighted F1 and the
per-class report alike.  The confusion table has at most 25 cells per group,
so all later steps are on tiny data.

Weighted F1 is the F1 of each class weighted by its share of true rows:
``sum over classes with t_c > 0 of (t_c / n) * 2 tp_c / (t_c + p_c)``;
a class never predicted adds 0.  It is not the macro average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.schema import ACTIVITIES


def stand_in_prediction() -> Column:
    """A fixed rule used in place of a model to exercise the metrics."""
    return (
        F.when(F.col("acc_vertical") < 0.4, F.lit(3))
        .when(F.col("acc_vertical") >= 0.9, F.lit(4))
        .when(F.col("acc_frontal") >= 0.72, F.lit(2))
        .otherwise(F.lit(1))
    )


def confusion(scored: DataFrame, keys: list[str], label: str = "activity", prediction: str = "prediction") -> DataFrame:
    """Rows per (keys, activity, prediction); empty cells are absent."""
    return scored.groupBy(*keys, F.col(label).cast("int").alias("activity"),
                          F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("examples")
    )


def class_counts(conf: DataFrame, keys: list[str]) -> DataFrame:
    """t_c, p_c and tp_c per (keys, class) for every class that is true or predicted."""
    t = conf.groupBy(*keys, F.col("activity").alias("cls")).agg(F.sum("examples").alias("t"))
    p = conf.groupBy(*keys, F.col("prediction").alias("cls")).agg(F.sum("examples").alias("p"))
    tp = (
        conf.where(F.col("activity") == F.col("prediction"))
        .groupBy(*keys, F.col("activity").alias("cls"))
        .agg(F.sum("examples").alias("tp"))
    )
    out = t.join(p, [*keys, "cls"], "full_outer").join(tp, [*keys, "cls"], "left")
    return out.select(
        *keys,
        "cls",
        F.coalesce("t", F.lit(0)).cast("bigint").alias("t"),
        F.coalesce("p", F.lit(0)).cast("bigint").alias("p"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
    )


def scores(conf: DataFrame, keys: list[str]) -> DataFrame:
    """examples, correct, accuracy and weighted f1 per group of ``keys``."""
    cc = class_counts(conf, keys)
    totals = conf.groupBy(*keys).agg(F.sum("examples").cast("bigint").alias("examples"))
    term = F.when(
        F.col("t") > 0,
        F.col("t").cast("double") * F.lit(2.0) * F.col("tp") / (F.col("t") + F.col("p")),
    ).otherwise(F.lit(0.0))
    per = cc.groupBy(*keys).agg(F.sum("tp").cast("bigint").alias("correct"), F.sum(term).alias("_f1_num"))
    joined = totals.join(per, keys, "inner")
    return joined.select(
        *keys,
        "examples",
        "correct",
        (F.col("correct") / F.col("examples")).alias("accuracy"),
        (F.col("_f1_num") / F.col("examples")).alias("f1"),
    )


def per_class(conf: DataFrame, keys: list[str], classes: list[int] | None = None) -> DataFrame:
    """Precision, recall and F1 of each class 1 to 4 per group, also for empty classes.

    Predictions of other classes (such as the unused class 0) count in no row.
    """
    classes = classes or ACTIVITIES
    cc = class_counts(conf, keys)
    grid = conf.select(*keys).distinct().withColumn("cls", F.explode(F.array(*[F.lit(c) for c in classes])))
    full = grid.join(cc, [*keys, "cls"], "left").select(
        *keys,
        F.col("cls").alias("activity"),
        F.coalesce("t", F.lit(0)).cast("bigint").alias("true_rows"),
        F.coalesce("p", F.lit(0)).cast("bigint").alias("predicted_rows"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("correct"),
    )
    t, p, tp = F.col("true_rows"), F.col("predicted_rows"), F.col("correct")
    return full.select(
        "*",
        F.when(p > 0, tp / p).alias("precision"),
        F.when(t > 0, tp / t).alias("recall"),
        F.when((t + p) > 0, F.lit(2.0) * tp / (t + p)).alias("f1"),
    )


def majority_baseline(examples: DataFrame, keys: list[str]) -> DataFrame:
    """Score of always predicting a group's most frequent activity (ties: smaller code)."""
    counts = examples.groupBy(*keys, "activity").agg(F.count(F.lit(1)).alias("m"))
    best = counts.groupBy(*keys).agg(
        F.min_by(F.struct("activity", "m"), F.struct((-F.col("m")).alias("neg"), F.col("activity"))).alias("top"),
        F.sum("m").alias("examples"),
    )
    m = F.col("top.m").cast("double")
    n = F.col("examples").cast("double")
    return best.select(
        *keys,
        F.col("top.activity").alias("majority_activity"),
        F.col("examples").cast("bigint").alias("examples"),
        (m / n).alias("accuracy"),
        ((m / n) * F.lit(2.0) * m / (m + n)).alias("f1"),
    )


def mean_scores(per_fold: DataFrame, keys: list[str]) -> DataFrame:
    """Plain (unweighted) means of per-fold accuracy and f1."""
    return per_fold.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("accuracy").alias("accuracy"),
        F.avg("f1").alias("f1"),
    )
