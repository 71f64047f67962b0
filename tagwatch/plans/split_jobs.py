"""Jobs that split examples into training and test sides, folds and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.functions.keyhash import unit_hash
from tagwatch.operators import splits
from tagwatch.plans import common
from tagwatch.plans.evaluation import persist
from tagwatch.schema import ACTIVITIES, FEATURES, ROOMS
from tagwatch.session import work_dir


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """reading_id, room, activity, u, split: about 80/20, by reading_id, seed 1."""
    ex = splits.with_holdout(common.examples(spark, tables_dir), ["reading_id"])
    return ex.select("reading_id", "room", "activity", "u", "split")


def kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """reading_id, room, activity, fold: ten folds by reading_id, seed 1."""
    ex = splits.with_fold(common.examples(spark, tables_dir), ["reading_id"])
    return ex.select("reading_id", "room", "activity", "fold")


def kfold_train_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every round's training set: all examples whose fold is not the round."""
    ex = splits.with_fold(common.examples(spark, tables_dir), ["reading_id"])
    return splits.training_rounds(ex).select("round", "reading_id", "room", "fold", "activity")


def trial_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 80/20 by trial: all readings of a trial fall on one side."""
    ex = splits.with_holdout(common.examples(spark, tables_dir), ["trial_id"])
    return ex.select("reading_id", "trial_id", "room", "activity", "split")


def trial_kfold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten folds of whole trials."""
    ex = splits.with_fold(common.examples(spark, tables_dir), ["trial_id"])
    return ex.select("reading_id", "trial_id", "room", "activity", "fold")


def fold_class_coverage(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Examples per room, fold and activity, zero cells included (80 rows)."""
    ex = splits.with_fold(common.examples(spark, tables_dir), ["reading_id"], k=k)
    counts = ex.groupBy("room", "fold", "activity").agg(F.count(F.lit(1)).alias("examples"))
    grid = spark.createDataFrame(
        [(r, f, a) for r in ROOMS for f in range(k) for a in ACTIVITIES], "room int, fold int, activity int"
    )
    return grid.join(counts, ["room", "fold", "activity"], "left").select(
        "room", "fold", "activity", F.coalesce("examples", F.lit(0)).cast("bigint").alias("examples")
    )


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test examples with an identical (features, activity) twin in training,
    for a split by reading and a split by trial.

    Each example appears once per kind of split.  Per distinct measurement, one
    partially aggregated pass counts the test rows and notes whether training
    has it too, so a measurement that repeats very often is no hot key.
    """
    measurement = ["room", *FEATURES, "activity"]
    kinds = F.array(
        F.struct(F.lit("reading").alias("split_by"), (unit_hash(1, "reading_id") < 0.8).alias("is_train")),
        F.struct(F.lit("trial").alias("split_by"), (unit_hash(1, "trial_id") < 0.8).alias("is_train")),
    )
    both = common.examples(spark, tables_dir).select(*measurement, F.inline(kinds))
    tests = F.count(F.when(~F.col("is_train"), 1)).alias("tests")
    distinct = both.groupBy("split_by", *measurement).agg(tests, F.bool_or("is_train").alias("in_training"))
    out = distinct.groupBy("room", "split_by").agg(
        F.sum("tests").alias("test_examples"),
        F.sum(F.when(F.col("in_training"), F.col("tests")).otherwise(0)).alias("leaked_examples"),
    )
    return out.withColumn("leaked_share", F.try_divide("leaked_examples", "test_examples"))


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = 12) -> DataFrame:
    """A partition-independent pseudo-random order of each room's examples."""
    ex = common.examples(spark, tables_dir).select("reading_id", "room")
    return splits.seeded_order(ex, ["room"], "reading_id", seed).select("reading_id", "room", "sort_key", "position")


def random_sampler_split(spark: SparkSession, tables_dir: str, seed: int = 1, k: int = 10) -> DataFrame:
    """Holdout side and fold from Spark's own seeded sampler, per room.

    Spark's sampler draws per partition, so membership depends on how the
    examples are partitioned; the examples are persisted first so that all
    splits of one room see the same partitions, and the result is
    checkpointed before they are released.
    """
    ex = common.examples(spark, tables_dir).select("reading_id", "room", "activity")
    ex = persist(ex.repartition("reading_id").sortWithinPartitions("reading_id"))
    out = None
    for room in ROOMS:
        r = ex.where(F.col("room") == room)
        train, test = splits.random_split(r, [0.8, 0.2], seed)
        sides = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
        folds = splits.random_split(r, [1.0 / k] * k, seed)
        labelled = None
        for i, f in enumerate(folds):
            part = f.select("reading_id", F.lit(i).alias("fold"))
            labelled = part if labelled is None else labelled.unionByName(part)
        both = sides.join(labelled, "reading_id", "inner")
        out = both if out is None else out.unionByName(both)
    work_dir(spark)
    try:
        return out.select("reading_id", "room", "activity", "split", "fold").checkpoint(eager=True)
    finally:
        ex.unpersist()
