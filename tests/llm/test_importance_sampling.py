from __future__ import annotations

from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F
from tables import ODD, documents, prose

from tagwatch.llm import importance_sampling


def test_sample_has_its_size_and_resembles_the_target(spark):
    rows = [(i, prose(i, 30) if i % 4 else " ".join(["alpha", "beta", "gamma"][(i + j) % 3] for j in range(30))) for i in range(2000)]
    target = spark.createDataFrame([(i,) for i in range(0, 400, 4)], "id long")
    found = importance_sampling.resample(documents(spark, rows), target, 0.2).collect()
    chosen = [r.doc_id for r in found if r.selected]
    assert len(found) == 2000 and len(chosen) == 400
    assert sum(i % 4 == 0 for i in chosen) > 0.95 * len(chosen)
    assert min(r.sample_key for r in found if r.selected) >= max(r.sample_key for r in found if not r.selected)


@pytest.mark.parametrize("held", [importance_sampling.HELD_BUCKETS, 10, 1])
def test_importance_is_the_ratio_of_plain_counts(spark, held):
    texts = {i: " ".join(["ka", "lo", "mi", "ne"][(i * j + j // 3) % 4] for j in range(5 + i % 20)) for i in range(40)} | {40: "same " * 30, 41: "", 42: None, 43: "One one ONE"}
    runs = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        runs[i] = [*words, *zip(words, words[1:])]
    every = Counter(run for i in texts for run in runs[i])
    target = Counter(run for i in range(0, 44, 4) for run in runs[i])
    size = importance_sampling.LEAST_BUCKETS

    def ratio(run):
        prior = (every[run] + 1) * size / (every.total() + size)
        return log((target[run] + prior) / (target.total() + size)) - log((every[run] + prior) / (every.total() + size))

    ids = spark.createDataFrame([(i,) for i in range(0, 44, 4)], "id long")
    found = importance_sampling.resample(documents(spark, list(texts.items())), ids, 0.5, held_buckets=held).collect()
    assert {r.doc_id: r.log_importance for r in found} == pytest.approx({i: sum(map(ratio, runs[i])) for i in texts}, abs=1e-9)


def test_models_grow_with_the_target():
    found = [importance_sampling.bucket_count(size) for size in (0, 10**6, 10**9, 10**12)]
    assert found == [2**13, 2**13, 31_622, 10**6]


def test_largest_keys_are_selected_whatever_the_ties(spark):
    keys = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 7).cast("double").alias("sample_key"), F.col("id").alias("row"))
    for wanted in (0, 1, 714, 2500, 4999, 5000):
        chosen = [(r.sample_key, r.doc_id) for r in importance_sampling.select_largest(keys, wanted).where("selected").collect()]
        assert sorted(chosen, reverse=True) == sorted(((i % 7, i) for i in range(5000)), reverse=True)[:wanted]


def test_odd_rows(spark):
    none = spark.createDataFrame([], "id long")
    found = importance_sampling.resample(documents(spark, ODD), none, 0.5).collect()
    assert len(found) == len(ODD) and sum(r.selected for r in found) == len(ODD) // 2
    assert all(r.log_importance == 0 for r in found)
    assert importance_sampling.resample(documents(spark, []), none, 0.5).count() == 0
