"""Ranking all documents for every item of a query set by the words they share.

The items' terms form an Aho-Corasick automaton, which finds all of them in one
scan of a text, so no index of the documents is needed.  Each term is guarded by
a space on both sides: it is only found as a whole word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.llm.plain_words import blocks, texts_of
from tagwatch.llm.storage import stored

#: Pairs of an item and one of its terms sent to the executors at a time; more are searched in further passes.
TERMS = 500_000
#: Scores of documents for items that a task holds at a time.
SCORES = 1_000_000


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10, terms_at_once: int = TERMS) -> DataFrame:
    """The ``most`` documents with the highest scores above 0 for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Terms are runs of
    letters and digits, in lower case.  Each of an item's distinct terms adds
    weight * (10^9 tf div (1000 tf + 8 size)) to the score of a document that
    holds it tf times; size is 10 + 90 * its terms div the mean number of terms,
    and rarer terms weigh more (``_weights``).

    Returns item_id, rank (from 1), doc_id, score; equal scores by ascending
    doc_id.  Rows that repeat an item_id are one item with the terms of all.  Null
    text has no terms; items without an id are left out, and documents without
    one count in the statistics but are not ranked.  Other columns are ignored.
    """
    pairs = stored(items.where("item_id is not null").select("item_id", "text").mapInArrow(_terms, "item_id long, term binary").distinct(), "item-terms")
    passes = max(1, -(-pairs.count() // terms_at_once))
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    ranked = None
    for number in range(passes):
        query = _Query(sorted((row["item_id"], bytes(row["term"])) for row in pairs.where(part == number).toLocalIterator()))
        best = docs.select("doc_id", "text").mapInArrow(_best(query, _weights(query, docs), most), "item_id long, doc_id long, score long")
        ranked = best if ranked is None else ranked.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


class _Query:
    """The distinct terms of some items, numbered, and which items have each: ``holders[starts[t]:starts[t + 1]]``."""

    def __init__(self, pairs: list[tuple[int, bytes]]):
        self.item_ids = sorted({item for item, _ in pairs})
        self.terms = sorted({term for _, term in pairs})
        item_number = {item: i for i, item in enumerate(self.item_ids)}
        term_number = {term: i for i, term in enumerate(self.terms)}
        holding = np.array([(term_number[term], item_number[item]) for item, term in pairs], np.int64).reshape(-1, 2)
        holding = holding[np.argsort(holding[:, 0], kind="stable")]
        self.holders = holding[:, 1]
        self.starts = np.searchsorted(holding[:, 0], np.arange(len(self.terms) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        """Finds the number of every term in bytes read as Latin-1, one character for each byte."""
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found


def _count(automaton: ahocorasick.Automaton, text: bytes) -> tuple[int, Counter]:
    """Number of terms in a text, and how often each of the query's terms occurs."""
    length, found = 0, Counter()
    for block in blocks(text):
        length += len(block.split())
        if len(automaton):
            found.update(map(itemgetter(1), automaton.iter(f" {block.decode('latin-1')} ")))
    return length, found


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in texts_of(batches):
        for item_id, text in zip(batch["item_id"].to_pylist(), texts):
            terms = sorted(set(text.split()))
            yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(terms), pa.int64()), pa.array(terms, pa.binary())], ["item_id", "term"])


def _weights(query: _Query, docs: DataFrame) -> tuple[np.ndarray, int, int]:
    """Weight of each term, number of documents with a term, and their number of terms.

    A term in df of N documents weighs floor(1000 * ln((2 N + 2) / (2 df + 1))).
    All documents are counted; each task adds up its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, holding, documents, terms = query.automaton(), Counter(), 0, 0
        for _, texts in texts_of(batches):
            for text in texts:
                length, found = _count(automaton, text)
                documents, terms = documents + (length > 0), terms + length
                holding.update(found.keys())
        columns = [None, *holding], [documents, *holding.values()], [terms, *([0] * len(holding))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "documents", "terms"])

    counted = docs.select("text").mapInArrow(count, "term long, documents long, terms long")
    rows = counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()
    documents, terms = next(((row["documents"], row["terms"]) for row in rows if row["term"] is None), (0, 0))
    holding = np.zeros(len(query.terms), np.int64)
    for row in rows:
        if row["term"] is not None:
            holding[row["term"]] = row["documents"]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()]
    return np.array(weights, np.int64), documents, terms


def _best(query: _Query, statistics: tuple[np.ndarray, int, int], most: int):
    """Each task's highest-scoring documents for every item."""
    weights, all_documents, all_terms = statistics
    item_ids = np.array(query.item_ids, np.int64)
    group = max(1, SCORES // max(1, len(item_ids)))

    def scores(found: list[tuple[int, Counter]]) -> np.ndarray:
        """Score of every document of a group for every item."""
        sums = np.zeros((len(found), len(item_ids)), np.int64)
        for row, (length, counts) in enumerate(found):
            if counts:
                size = 10 + 90 * length * all_documents // all_terms
                terms, often = np.fromiter(counts.keys(), np.int64, len(counts)), np.fromiter(counts.values(), np.int64, len(counts))
                gain = weights[terms] * (1_000_000_000 * often // (1000 * often + 8 * size))
                holders = query.starts[terms + 1] - query.starts[terms]
                place = np.arange(holders.sum()) + np.repeat(query.starts[terms] - np.cumsum(holders) + holders, holders)
                np.add.at(sums[row], query.holders[place], np.repeat(gain, holders))
        return sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = query.automaton()
        best = np.zeros((3, 0), np.int64)
        least = np.zeros(len(item_ids), np.int64)
        for batch, texts in texts_of(batches):
            doc_ids = batch["doc_id"].to_pylist()
            kept = [(doc_id, text) for doc_id, text in zip(doc_ids, texts) if doc_id is not None]
            for begin in range(0, len(kept), group):
                part = kept[begin : begin + group]
                score = scores([_count(automaton, text) for _, text in part])
                row, item = np.nonzero((score > 0) & (score >= least))
                best = np.concatenate([best, [item, -score[row, item], np.array([doc_id for doc_id, _ in part], np.int64)[row]]], 1)
                best = best[:, np.lexsort(best[::-1])]
                first = np.searchsorted(best[0], np.arange(len(item_ids) + 1))
                place = np.arange(best.shape[1]) - first[best[0]]
                last = best[:, place == most - 1]
                least[last[0]] = -last[1]
                best = best[:, place < most]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (item_ids[best[0]], best[2], -best[1])], ["item_id", "doc_id", "score"])

    return run
