"""Toxicity from document labels by multiple-instance learning.

Only whole documents are labelled, but a few sentences make them toxic.  Each
sentence with a cue gets a probability; a document is toxic unless all of these
are clean (noisy-or).  Training on document labels alone teaches the sentence
scores, which then say where a document offends.

Length alone is no evidence: a sentence without a cue adds nothing, sentences
with the same cues count once, and those more likely clean than toxic do not add
up, so that clean texts joined together stay clean.  Toxic labels that no cue explains are
put down to a chance per document, which only training knows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.llm.storage import stored
from tagwatch.llm.text_hashing import small_batches

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
PREFIXES = (3, 4, 5)


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence with a cue: ``bias`` and the weights of its words and of their beginnings (``xyz*``)."""

    bias: float
    weights: dict[str, float]


def cues(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000, max_cues: int = 3000, seed: int = 1) -> SentenceModel:
    """Learn sentence scores from ``labels`` (doc_id, toxic) of documents (doc_id, text).

    At most ``max_documents`` labelled documents are used, chosen by a hash of
    doc_id; rows with a null in either column are not.  Cues are the up to
    ``max_cues`` words and beginnings most clearly in excess in toxic documents.
    Without any toxic document the model finds every sentence clean.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_documents)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-documents")
    rate = sample.agg(F.avg("toxic")).first()[0]
    if not rate:
        return SentenceModel(-20.0, {})
    found = sample.mapInArrow(_count_cues, "cue string, documents long, toxic long").groupBy("cue").agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
    excess = (F.col("toxic") - rate * F.col("documents")) / F.sqrt(rate * (1 - rate) * F.col("documents") + 1)
    found = stored(found.where("toxic >= 3").select("cue", excess.alias("excess")), "cues")
    # So many standard deviations are more than the largest of that many chance excesses.
    by_chance = math.sqrt(2 * math.log(max(found.count(), 2)))
    known = [row["cue"] for row in found.where(F.col("excess") > by_chance).orderBy(F.desc("excess"), "cue").limit(max_cues).collect()]
    values = _climb(sample.mapInArrow(_find_cues(known), "toxic int, cues array<array<int>>").toArrow(), len(known))
    return SentenceModel(float(values[-1]), {cue: float(value) for cue, value in zip(known, values) if abs(value) > 0.01})


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and toxic ones, each cue occurs."""
    for batch in small_batches(batches):
        seen, hits = Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            found = {cue for word in set(WORD.findall((text or "").lower())) for cue in cues(word)}
            seen.update(found)
            if toxic:
                hits.update(found)
        columns = [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64()), pa.array([hits[cue] for cue in seen], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["cue", "documents", "toxic"])


def _find_cues(known: list[str]):
    """Per document the different sets of known cues that its sentences have."""
    number = {cue: i for i, cue in enumerate(known)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for text in batch["text"].to_pylist():
                sentences = (sorted(number[cue] for word in set(WORD.findall(s)) for cue in cues(word) if cue in number) for s in SENTENCE.findall((text or "").lower()))
                found.append(sorted({tuple(s) for s in sentences if s}))
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.list_(pa.list_(pa.int32())))], ["toxic", "cues"])

    return run


def _climb(documents: pa.Table, n_cues: int, steps: int = 300) -> np.ndarray:
    """Weights of the cues, then the bias: Adam climbs the likelihood of the labels under noisy-or.

    The last of ``values`` is the log-odds that a document is toxic for a reason without a cue.
    """
    toxic = documents["toxic"].to_numpy()
    sentences = documents["cues"].combine_chunks()
    document_of = np.repeat(np.arange(len(sentences)), sentences.value_lengths().to_numpy())
    sentences = sentences.flatten()
    sentence_of = np.repeat(np.arange(len(sentences)), sentences.value_lengths().to_numpy())
    cue_of = sentences.flatten().to_numpy()
    values = np.zeros(n_cues + 2)
    values[-2:] = -6.0
    momentum, scale = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        bias, leak = values[-2:]
        odds = bias + np.bincount(sentence_of, values[cue_of], len(sentences))
        clean = np.bincount(document_of, np.logaddexp(0, odds), len(toxic)) + np.logaddexp(0, leak)
        slope = np.where(toxic == 1, -1 / np.expm1(np.clip(clean, 1e-6, 50)), 1.0)
        of_sentence = slope[document_of] / (1 + np.exp(-odds))
        of_leak = slope.sum() / (1 + np.exp(-leak))
        gradient = np.append(np.bincount(cue_of, of_sentence[sentence_of], n_cues), [of_sentence.sum(), of_leak]) / len(toxic)
        gradient[:-2] += 1e-5 * np.sign(values[:-2])
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        values -= 0.1 * momentum / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return values[:-1]


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score every whole text: doc_id, score, predicted, offending.

    ``score`` is the probability that some sentence is toxic and ``predicted``
    is 1 from 0.5 on.  ``offending`` lists the toxic sentences of a toxic
    document: start and length in characters, and score.  An empty or null text, like
    any other without cues, scores 0.  Repeated rows are
    scored alike; other columns are ignored.
    """
    schema = "doc_id long, score double, predicted int, offending array<struct<start: int, length: int, score: double>>"
    return docs.select("doc_id", "text").mapInArrow(_score(model), schema)


def _lower(text: str) -> str:
    """Lower case with every character at its old place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


class _Weights(dict):
    """Weight of each word met so far."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.cues = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 100_000:
            self.clear()
        self[word] = weight = sum(self.cues.get(cue, 0.0) for cue in cues(word))
        return weight


def drop_toxic(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """The rows of ``docs`` that ``score`` does not predict to be toxic, with unchanged columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_odds = _sentence_odds(model)
        for batch in small_batches(batches):
            yield batch.filter(pa.array([_noisy_or(log_odds(_lower(text or ""))) < 0.5 for text in batch["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _sentence_odds(model: SentenceModel):
    """A function from a lower-case text to the log-odds of its sentences, minus infinity for those without a cue."""
    weight = _Weights(model.weights).__getitem__

    def run(text: str) -> list[float]:
        # Added up in order, the same weights always have the same sum.
        found = (sorted(filter(None, map(weight, set(WORD.findall(s))))) for s in SENTENCE.findall(text))
        return [model.bias + sum(weights) if weights else -math.inf for weights in found]

    return run


def _noisy_or(odds: list[float]) -> float:
    """The probability that some sentence is toxic, from those that are likelier toxic than clean, or else the worst.

    Equal log-odds, as of equal cues, count once.
    """
    odds = sorted(o for o in set(odds) if o >= 0) or [max(odds, default=-math.inf)]
    return -math.expm1(-float(np.logaddexp(0, odds).sum()))


def _score(model: SentenceModel):
    names = ["doc_id", "score", "predicted", "offending"]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_odds = _sentence_odds(model)
        for batch in small_batches(batches):
            scores, places = [], []
            for text in batch["text"].to_pylist():
                text = _lower(text or "")
                odds = log_odds(text)
                total = _noisy_or(odds)
                scores.append(total)
                places.append(_offending(text, odds) if total >= 0.5 else [])
            predicted = [int(s >= 0.5) for s in scores]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(scores, pa.float64()), pa.array(predicted, pa.int32()), pa.array(places, spans)], names)

    return run


def _offending(text: str, odds: list[float]) -> list[dict]:
    found = zip(SENTENCE.finditer(text), odds)
    return [{"start": m.start(), "length": m.end() - m.start(), "score": 1 / (1 + math.exp(-o))} for m, o in found if o >= 0]
