from __future__ import annotations

import random
import re

import pytest
from tables import ODD, WORDS, documents, prose

from tagwatch.llm import near_duplicates
from tagwatch.llm.components import connected_components


def shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def classes(rows: list[tuple], n: int, percent: int) -> list[tuple]:
    sets = [shingles(text, n) for _, text in rows]
    links = [[j for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= percent * len(a | b)] for i, a in enumerate(sets)]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        reached, ahead = {i}, [i]
        while ahead:
            new = set(links[ahead.pop()]) - reached
            reached |= new
            ahead += new
        out.append((doc_id, len(sets[i]), len(links[i]), min((rows[j][0] for j in reached if rows[j][0] is not None), default=None)))
    return sorted(out, key=str)


def edited_copies(seed: int) -> list[tuple[int, str]]:
    """Copies with a few words changed, many texts that share a passage, and short texts."""
    choose = random.Random(seed)
    texts = []
    for family in range(12):
        words = prose(1000 * seed + family, choose.choice([6, 30, 120])).split()
        for _ in range(choose.randrange(1, 12)):
            changed = list(words)
            for _ in range(choose.randrange(4)):
                changed[choose.randrange(len(changed))] = choose.choice(WORDS)
            texts.append(choose.choice([" ", "\n", "  "]).join(changed))
    passage = prose(seed, 50)
    texts += [passage + " " + prose(seed * 77 + i, 10 + i) for i in range(20)]
    texts += [prose(i, choose.randrange(1, 4)).title() for i in range(20)]
    choose.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("group_sets", [4096, 3])
def test_links_match_comparing_all_pairs(spark, monkeypatch, words, percent, group_sets):
    monkeypatch.setattr(near_duplicates, "GROUP_SETS", group_sets)
    rows = ODD + edited_copies(words)
    found = near_duplicates.link_documents(documents(spark, rows), words, percent).collect()
    assert sorted(map(tuple, found), key=str) == classes(rows, words, percent)


def test_one_document_of_each_class_stays(spark):
    rows = edited_copies(9)
    docs = documents(spark, rows)
    left = near_duplicates.one_of_each_class(docs)
    assert left.schema == docs.schema
    assert sorted(r.doc_id for r in left.collect()) == sorted({root for *_, root in classes(rows, 5, 80)})


def test_empty_table(spark):
    docs = documents(spark, [])
    assert near_duplicates.link_documents(docs).count() == 0 == near_duplicates.one_of_each_class(docs).count()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 560)}
