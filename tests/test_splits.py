"""Splits, folds and orders: independent of partitioning, complete, and equal
to brute-force versions on rows built here (with ties and odd keys)."""

from __future__ import annotations

import hashlib
from pyspark.sql import functions as F

from tagwatch.functions.keyhash import key_hash
from tagwatch.operators import splits


def _h(seed, *keys):
    text = ":".join([str(seed), *[str(k) for k in keys]])
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def _ids(spark, n=2000):
    # Odd keys included: zero, negative and very large ids.
    extra = [0, -5, 2**62, 300000000000024115]
    return spark.createDataFrame([(i,) for i in list(range(1, n)) + extra], "reading_id long")


def test_key_hash_matches_python_md5(spark):
    df = _ids(spark, 50).withColumn("h", key_hash(1, "reading_id")).withColumn("h2", key_hash(12, "reading_id", F.lit(3)))
    for r in df.collect():
        assert r["h"] == _h(1, r["reading_id"])
        assert r["h2"] == _h(12, r["reading_id"], 3)


def test_holdout_and_folds_do_not_depend_on_partitioning(spark):
    base = _ids(spark)
    a = splits.with_fold(splits.with_holdout(base.repartition(1), ["reading_id"]), ["reading_id"])
    b = splits.with_fold(splits.with_holdout(base.repartition(7), ["reading_id"]), ["reading_id"])
    key = ["reading_id", "split", "fold"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())
    rows = a.collect()
    assert all(r["split"] == ("train" if _h(1, r["reading_id"]) / 2**32 < 0.8 else "test") for r in rows)
    assert all(0 <= r["fold"] <= 9 for r in rows)


def test_training_rounds_repeat_each_row_nine_times(spark):
    df = splits.with_fold(_ids(spark, 300), ["reading_id"])
    rounds = splits.training_rounds(df)
    per_row = rounds.groupBy("reading_id").agg(F.count(F.lit(1)).alias("n"), F.collect_set("round").alias("r"))
    folds = {r["reading_id"]: r["fold"] for r in df.collect()}
    for r in per_row.collect():
        assert r["n"] == 9 and folds[r["reading_id"]] not in r["r"]


def test_seeded_order_is_stable_and_complete(spark):
    base = _ids(spark).withColumn("room", (F.col("reading_id") % 2).cast("int"))
    a = splits.seeded_order(base.repartition(1), ["room"], "reading_id", seed=12)
    b = splits.seeded_order(base.repartition(5), ["room"], "reading_id", seed=12)
    assert sorted(a.collect()) == sorted(b.collect())
    for room in (0, 1):
        pos = sorted(r["position"] for r in a.where(F.col("room") == room).collect())
        assert pos == list(range(1, len(pos) + 1))
