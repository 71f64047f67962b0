"""Intermediate tables in the shared work folder, and joins that keep or drop rows by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.session import new_output_dir

#: Up to so many 8-byte keys are sent to every executor; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    What follows starts from the stored rows, whatever executors are lost.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_key(df: DataFrame, key: str | Column, keys: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the one column of distinct ``keys`` (or is not, if ``keep`` is false).

    A null key matches rows without one.  A counted small key set is sent to
    the executors, so that long texts stay where they are; a larger one is joined.
    """
    keys = sized(keys.toDF("wanted_key"), "keys")
    key = df[key] if isinstance(key, str) else key
    return df.join(keys, key.eqNullSafe(keys["wanted_key"]), "left_semi" if keep else "left_anti")


def sized(df: DataFrame, name: str, most: int = BROADCAST_KEYS) -> DataFrame:
    """A stored summary table that a join sends whole to the executors if it has at most so many rows."""
    df = stored(df, name)
    return F.broadcast(df) if df.count() <= most else df
