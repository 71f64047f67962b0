"""Rankings against a plain computation of every score.  All texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

from tables import ODD, documents, prose

from tagwatch.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def _plainly(docs, items, most):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in counted:
            size = 10 + 90 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * size)) for t in set(_terms(text)) if counts[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def test_ranking_equals_a_plain_computation(spark):
    docs = [(i, prose(i % 50, 5 + i % 50).replace("ka", "KÉ-") * (1 + i % 3)) for i in range(200)] + [(300, "so so so"), *ODD[:7]]
    items = [(i, prose(i, 8) + " So") for i in range(12)] + [(20, None), (21, "..."), (22, "so, SO"), (23, "unseen")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    for at_once in (1000, 30):
        found = rank_documents(documents(spark, docs).repartition(5), table, most=10, terms_at_once=at_once)
        assert sorted(map(tuple, found.collect())) == _plainly(docs, items, 10)


def test_odd_rows_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "twice"), (1, "no"), (None, "twice")], "item_id long, text string")
    found = rank_documents(documents(spark, ODD), items).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(1, 1, 4), (1, 2, 4)]
    assert rank_documents(documents(spark, []), items).count() == 0
    assert rank_documents(documents(spark, ODD), items.limit(0)).count() == 0
