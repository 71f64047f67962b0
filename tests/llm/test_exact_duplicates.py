from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from tables import ODD, documents, prose

from tagwatch.llm import exact_duplicates


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    ids = {text: [d for d in found if d is not None] for text, found in groups.items()}
    return sorted(((d, max(ids[t or ""], default=None), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for d, t in rows), key=str)


def test_groups_match_a_plain_grouping(spark):
    rows = ODD + [(100 + i, prose(i % 40, 5)) for i in range(300)]
    found = exact_duplicates.find_repeats(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == _expected(rows)
    assert sum(r.kept for r in found) == len({text or "" for _, text in rows})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_repeats_keeps_one_row_of_each_text(spark):
    docs = documents(spark, ODD + [(100 + i, prose(i % 40, 5)) for i in range(300)])
    left = exact_duplicates.without_repeats(docs)
    assert left.schema == docs.schema
    texts = [r.text or "" for r in left.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {r.text or "" for r in docs.collect()}


def test_empty_table(spark):
    docs = documents(spark, [])
    assert exact_duplicates.find_repeats(docs).count() == 0 == exact_duplicates.without_repeats(docs).count()


def test_hash_is_minimal_and_perfect():
    digests = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(5000)]
    numbers, levels = exact_duplicates.build_hash(digests[:4000])
    assert sorted(numbers.tolist()) == list(range(4000))
    assert np.array_equal(exact_duplicates.apply_hash(digests[:4000], levels), numbers)
    assert exact_duplicates.apply_hash(digests[4000:], levels).max() < 4000


def test_missing_and_empty_text_of_one_document_are_repeats(spark):
    docs = documents(spark, [(1, None), (1, ""), (1, ""), (2, "kept")])
    found = exact_duplicates.without_repeats(docs)
    assert found.schema == docs.schema and sorted((r.doc_id, r.text or "") for r in found.collect()) == [(1, ""), (2, "kept")]
