"""Passages against a search for every window at every word.  All texts are made up."""

from __future__ import annotations

import random
import re

from tables import ODD, documents, prose

from tagwatch.llm import plain_words
from tagwatch.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _plainly(docs, items, window):
    out = []
    for doc_id, text in docs:
        words, hits = _words(text), {}
        for item_id, item in items:
            item = _words(item)
            size = min(window, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for at in range(len(words)):
                if tuple(words[at : at + size]) in windows:
                    hits.setdefault(item_id, set()).update(range(at, at + size))
        out.append((doc_id, len(words), len(set().union(*hits.values())), {i: h for i, h in hits.items()}))
    return out


def _found(df):
    rows = []
    for r in df.collect():
        hits = {}
        for p in r.passages:
            hits.setdefault(p.item_id, set()).update(range(p.first_word, p.first_word + p.words))
        rows.append((r.doc_id, r.n_words, r.n_hit, hits))
    return rows


def _order(rows):
    return sorted(rows, key=repr)


def test_passages_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(4)
    items = [(i, prose(i, n)) for i, n in enumerate([30, 30, 11, 10, 9, 2, 1, 45])]
    items += [(20, items[0][1].upper() + " !"), (21, " ".join(["so"] * 25)), (22, "-- ?"), (None, prose(99, 12)), (23, None), (24, "")]
    docs = []
    for i in range(60):
        parts = [prose(100 + i, rng.randrange(30))]
        for _ in range(rng.randrange(4)):
            words = (rng.choice(items)[1] or "").split()
            at = rng.randrange(max(len(words), 1))
            parts += [", ".join(words[at : at + rng.randrange(40)]), prose(rng.random(), rng.randrange(3))]
        docs.append((i, "\n".join(parts)))
    docs += [(61, "So " * 40), (62, "日本 " + items[2][1]), (62, "日本 " + items[2][1])] + ODD[:7]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, words int").repartition(3)
    for at_once in (1000, 40):
        assert _order(_found(find_passages(documents(spark, docs), table, windows_at_once=at_once))) == _order(_plainly(docs, items, 10))


def test_blocks_of_a_text_hold_every_run_of_words(monkeypatch):
    monkeypatch.setattr(plain_words, "BLOCK_BYTES", 20)
    text = (prose(1, 50) + " " + "x" * 90 + " " + prose(2, 9)).encode()
    runs = {(first + at, tuple(words[at : at + 4])) for first, words in plain_words.word_blocks(text, 3) for at in range(len(words) - 3)}
    assert runs == {(at, tuple(text.split()[at : at + 4])) for at in range(57)}


def test_odd_rows_and_empty_tables(spark):
    items = spark.createDataFrame([(1, prose(7, 60_000)[5000:5500]), (2, "twice")], "item_id long, text string")
    found = find_passages(documents(spark, ODD), items).collect()
    assert len(found) == len(ODD) and sorted((r.doc_id, r.n_hit > 60) for r in found if r.n_hit) == [(4, False), (4, False), (7, True)]
    assert find_passages(documents(spark, []), items).count() == 0
    assert {r.n_hit for r in find_passages(documents(spark, ODD), items.limit(0)).collect()} == {0}
