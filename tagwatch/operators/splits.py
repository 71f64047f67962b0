"""Reproducible holdout splits, folds and shuffles.

All splits hash a key (``tagwatch.functions.keyhash``), so a row's side or
fold depends only on its key and the seed, never on partitioning or row
order, and needs no shuffle at all.  ``random_split`` keeps Spark's own
seeded sampler for callers who want the engine's behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.functions.keyhash import key_hash, unit_hash
from tagwatch.operators.ranking import rank_by_hash


def with_holdout(df: DataFrame, key_cols: list[str], seed: int = 1, train_share: float = 0.8) -> DataFrame:
    """Add ``u`` and ``split`` ('train' when u < train_share, else 'test')."""
    u = unit_hash(seed, *key_cols)
    return df.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    )


def with_fold(df: DataFrame, key_cols: list[str], seed: int = 1, k: int = 10) -> DataFrame:
    """Add ``fold`` = floor(u * k), an integer 0 to k - 1."""
    return df.withColumn("fold", F.floor(unit_hash(seed, *key_cols) * F.lit(k)).cast("int"))


def training_rounds(df: DataFrame, k: int = 10) -> DataFrame:
    """One row per (round, row of its training set): every fold but the held-out one.

    Each row is repeated for the k - 1 rounds that train on it, with a
    generated array, so no union of k frames and no shuffle is needed.
    """
    rounds = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda r: r != F.col("fold"))
    return df.withColumn("round", F.explode(rounds)).withColumn("round", F.col("round").cast("int"))


def seeded_order(df: DataFrame, group: list[str], key: str, seed: int = 12) -> DataFrame:
    """Add ``sort_key`` = h(seed, key) and ``position``, the 1-based rank in ``group``
    ordered by sort_key then key.  The order does not depend on partitioning."""
    keyed = df.withColumn("sort_key", key_hash(seed, key))
    return rank_by_hash(keyed, group, "sort_key", [key], out="position")


def random_split(df: DataFrame, weights: list[float], seed: int = 1) -> list[DataFrame]:
    """Spark's seeded sampler split.  Membership depends on partitioning,
    so sort within partitions by a key first to make it stable for a fixed
    partitioning."""
    return df.randomSplit(weights, seed)
