from __future__ import annotations

import random

from tables import ODD, documents, prose

from tagwatch.llm import toxicity

#: Made-up insults.
BAD = ["zurk", "blorgface", "vexwit"]


def corpus(seed: int, n: int) -> tuple[list[tuple[int, str]], dict[int, int]]:
    choose, rows, labels = random.Random(seed), [], {}
    for i in range(n):
        sentences = [prose(seed * n + 20 * i + s, 8) for s in range(6)]
        labels[i] = int(choose.random() < 0.3)
        if labels[i]:
            sentences[choose.randrange(6)] = f"you are a {choose.choice(BAD)} and {prose(i, 3)}"
        rows.append((i, ". ".join(sentences)))
    return rows, labels


def test_learns_sentences_from_document_labels(spark):
    rows, labels = corpus(1, 600)
    docs = documents(spark, rows)
    model = toxicity.train(docs.where("doc_id < 400"), spark.createDataFrame(list(labels.items()), "doc_id long, toxic int"))
    unseen = toxicity.score(docs.where("doc_id >= 400"), model).collect()
    assert sum(r.predicted == labels[r.doc_id] for r in unseen) >= 0.97 * len(unseen)
    texts = dict(rows)
    spans = [texts[r.doc_id][s.start : s.start + s.length] for r in unseen if r.predicted and labels[r.doc_id] for s in r.offending]
    assert sum(any(word in s for word in BAD) for s in spans) >= 0.95 * len(spans) > 0
    clean = toxicity.drop_toxic(docs, model)
    assert clean.schema == docs.schema
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in toxicity.score(docs, model).where("predicted = 0").collect()}


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(None, 1), (1, None), (99, 1)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(found) == len(ODD) and all(0 <= r.score < 0.5 and r.predicted == 0 for r in found)
    assert toxicity.score(documents(spark, []), toxicity.SentenceModel(-6.0, {})).count() == 0


def test_length_alone_is_not_toxic(spark):
    """One clean document in twenty is labelled toxic, so that no cue explains those labels."""
    rows, labels = corpus(2, 600)
    labels = {i: 1 if i % 20 == 0 else toxic for i, toxic in labels.items()}
    model = toxicity.train(documents(spark, rows), spark.createDataFrame(list(labels.items()), "doc_id long, toxic int"))
    long_text = ". ".join(prose(i, 8) for i in range(100_000))
    docs = documents(spark, [(1, long_text), (2, f"{long_text}. you are a {BAD[0]}")])
    assert {r.doc_id: r.predicted for r in toxicity.score(docs, model).collect()} == {1: 0, 2: 1}
    assert [r.doc_id for r in toxicity.drop_toxic(docs, model).collect()] == [1]


def test_joined_clean_texts_with_weak_cues_stay_clean(spark):
    weak = toxicity.SentenceModel(-3.0, {"zurk": 6.0, **{f"maybe{i}": 1.0 + i / 1000 for i in range(500)}})
    sentences = [f"{prose(i, 6)} maybe{i}" for i in range(500)]
    docs = documents(spark, [(i, s) for i, s in enumerate(sentences)] + [(1000, ". ".join(sentences)), (1001, ". ".join([*sentences, "zurk"]))])
    assert [r.doc_id for r in toxicity.score(docs, weak).where("predicted = 1").collect()] == [1001]
