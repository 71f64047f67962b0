"""Choosing documents like a target text by importance resampling.

Two generative models of hashed word runs, one of the target and one of all
text, give each document an importance: how much likelier the target model
makes it.  The models grow with the target and are kept as a table.  Gumbel noise on the log-importance turns the largest values into a
sample without replacement, with probabilities in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.llm.source_mixing import uniform
from tagwatch.llm.storage import by_key, stored
from tagwatch.llm.text_hashing import release_memory, run_hashes, word_hashes

LEAST_BUCKETS = 1 << 13
#: Every task holds the ratios of at most so many buckets; texts are joined with the ratios of the others.
HELD_BUCKETS = 1 << 23
#: A task adds so many runs at a time to its counts.
COUNTED_RUNS = 1 << 21


def resample(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 1, held_buckets: int = HELD_BUCKETS) -> DataFrame:
    """Every document with whether it is in a sample of ``share`` of all rows that resembles the target.

    ``target_ids`` has one column, the doc_id of the documents to resemble.
    Returns one row per row of ``docs``: doc_id, log_importance, sample_key,
    selected.  The largest keys are selected, exactly round(share * rows) of
    them; equal keys by larger doc_id.  A text without words, and every text if
    there is no target, has log-importance 0.  Repeated rows are rows of their
    own with equal keys.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    ratios, buckets, frequent = fit_ratios(docs, by_key(docs, "doc_id", target_ids.distinct()), held_buckets)
    noise = -F.log(-F.log(uniform(seed, "doc_id") + F.lit(2.0**-54)))
    scored = _importances(docs, ratios, buckets, frequent)
    scored = stored(scored.select("doc_id", "log_importance", (F.col("log_importance") + noise).alias("sample_key"), "row"), "importances")
    return select_largest(scored, round(share * scored.count())).drop("row")


def select_largest(scored: DataFrame, wanted: int) -> DataFrame:
    """``scored`` with ``selected``: whether a row is among the ``wanted`` largest by (sample_key, doc_id, row).

    Quantiles bracket the last selected key; only the rows between them are sorted.
    """
    rows = scored.count()
    if not 0 < wanted < rows:
        return scored.withColumn("selected", F.lit(wanted > 0))
    cut = 1 - wanted / rows
    low, high = scored.approxQuantile("sample_key", [max(cut - 0.002, 0.0), min(cut + 0.002, 1.0)], 0.001)
    between = scored.where(F.col("sample_key").between(low, high))
    missing = wanted - scored.where(F.col("sample_key") > high).count()
    order = F.struct("sample_key", F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "row")
    last = between.select(order.alias("place")).orderBy(F.desc("place")).offset(missing - 1).limit(1).first()["place"]
    return scored.withColumn("selected", order >= F.struct(*(F.lit(x).alias(n) for n, x in last.asDict().items())))


def bucket_count(target_bytes: int) -> int:
    """Buckets of the models: the square root of the target's size, or ``LEAST_BUCKETS`` for a small one.

    So a larger target tells more runs apart and still sees each bucket more often.
    """
    return max(LEAST_BUCKETS, isqrt(target_bytes))


def fit_ratios(docs: DataFrame, target: DataFrame, held_buckets: int = HELD_BUCKETS) -> tuple[DataFrame, int, int]:
    """How much likelier the target model makes each bucket of runs: (table of bucket, n, ratio; buckets; frequent).

    A model gives a bucket its share of the runs, smoothed by one observation
    per bucket dealt out as in all text.  At most ``held_buckets`` buckets
    occur ``frequent`` times or more.
    """
    size = target.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = bucket_count(size)
    wanted = count_runs(target, buckets).withColumnRenamed("n", "wanted")
    counts = stored(count_runs(docs, buckets).join(wanted, "bucket", "left").fillna(0, ["wanted"]), "run-counts")
    every, found = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("wanted"), F.lit(0))).first()
    prior = (F.col("n") + 1) * (buckets / (every + buckets))
    ratio = F.log((F.col("wanted") + prior) / (found + buckets)) - F.log((F.col("n") + prior) / (every + buckets))
    frequent = 0 if buckets <= held_buckets else every // held_buckets + 1
    return counts.select("bucket", "n", (ratio if found else F.lit(0.0)).alias("ratio")), buckets, frequent


def count_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """How often each bucket of hashed one- and two-word runs occurs in all texts: bucket, n."""
    return docs.select("text").mapInArrow(_count(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def _importances(docs: DataFrame, ratios: DataFrame, buckets: int, frequent: int) -> DataFrame:
    """Each text's sum of ratios: doc_id, log_importance, row.

    Tasks hold the ratios of frequent buckets.  The other buckets of a text are
    joined with theirs; none of them is frequent enough to burden one task.
    """
    held = ratios.where(F.col("n") >= frequent).select("bucket", "ratio").orderBy("bucket").toArrow()
    score = _score(buckets, held["bucket"].to_numpy(), held["ratio"].to_numpy())
    scored = docs.mapInArrow(score, "doc_id long, log_importance double, others array<long>").withColumn("row", F.monotonically_increasing_id())
    if not frequent:
        return scored.drop("others")
    scored = stored(scored, "frequent-importances")
    others = scored.select("row", F.explode("others").alias("bucket")).join(ratios, "bucket").groupBy("row").agg(F.sum("ratio").alias("other"))
    return scored.join(others, "row", "left").withColumn("log_importance", F.col("log_importance") + F.coalesce("other", F.lit(0.0)))


def _buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: its first text's number, the buckets of all words and word pairs, and each one's text in the block."""
    for first, words, offsets in word_hashes(texts.cast(pa.binary()).to_pylist()):
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        pairs, inside = run_hashes(words, 2), text[1:] == text[:-1]
        hashes = np.concatenate([words, pairs[inside]])
        yield first, (hashes % np.uint64(buckets)).astype(np.int64), np.concatenate([text, text[1:][inside]])


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, blocks, size = np.zeros(buckets, np.int64), [], 0
        for batch in batches:
            for _, found, _ in _buckets(batch["text"], buckets):
                blocks.append(found)
                size += len(found)
                if size >= COUNTED_RUNS:
                    counts += np.bincount(np.concatenate(blocks), minlength=buckets)
                    blocks, size = [], 0
        if blocks:
            counts += np.bincount(np.concatenate(blocks), minlength=buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])
        release_memory()

    return run


def _score(buckets: int, held: np.ndarray, ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, others = np.zeros(len(batch)), [None] * len(batch)
            for first, found, text in _buckets(batch["text"], buckets):
                if not len(found):
                    continue
                place = np.minimum(np.searchsorted(held, found), max(len(held) - 1, 0))
                known = held[place] == found if len(held) else np.zeros(len(found), bool)
                sums = np.bincount(text[known], ratios[place[known]])
                scores[first : first + len(sums)] = sums
                if not known.all():
                    rest, owner = found[~known], text[~known]
                    order = np.argsort(owner, kind="stable")
                    owners, starts = np.unique(owner[order], return_index=True)
                    for i, part in zip(owners.tolist(), np.split(rest[order], starts[1:])):
                        others[first + i] = part
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(scores), pa.array(others, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "log_importance", "others"])
        release_memory()

    return run
