"""Small tables for the corpus tests.  All texts are made up."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ti") for b in ("bel", "dor", "fin", "gam", "hul", "jas", "ket")]

#: Columns whose names the operators use for themselves, besides those of documents.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row int, digest string, kept boolean, copy int, place int, part int, wanted_key int"


def prose(seed: int, words: int) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) for _ in range(words))


def document(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    return (doc_id, text, "en", source, len(text or ""), 1, "x", False, 2, 3, 4, 5)


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame([document(*row) for row in rows], DOCUMENTS)


#: Missing and blank texts, missing ids, a repeated row, a repeated id and a very long text.
ODD = [(1, None), (2, ""), (3, " \n\t"), (None, "no id"), (None, None), (4, "twice"), (4, "twice"), (5, "one id"), (5, "two texts"), (6, "é日\U0001f600 " * 3), (7, prose(7, 60_000)), (8, "x" * 300_000)]
