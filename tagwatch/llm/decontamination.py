"""Finding passages of benchmark items in documents.

A passage to find, an item's *window*, is a run of its words.  A text can only
hold a window if it holds the window's rarest shingle (a pair of neighbouring
words), so documents are joined with the windows on that one shingle.  Its place
says where the window would begin; a window that would stick out of the text is
ruled out, and the others are compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.llm.plain_words import texts_of, word_blocks
from tagwatch.llm.storage import stored
from tagwatch.llm.text_hashing import BATCH_ROWS

#: Windows sent to the executors at a time; more are searched in further passes over the documents.
WINDOWS = 200_000
PASSAGES = "array<struct<item_id: long, first_word: long, words: long>>"

Shingle = tuple[bytes, ...]


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, windows_at_once: int = WINDOWS) -> DataFrame:
    """Where each document repeats ``window`` or more consecutive words of an item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Words are runs of
    letters and digits, in lower case.  An item of fewer words is one window;
    one without words is in no document.  Returns one row per document,
    repeated rows too: doc_id, n_words, n_hit (words inside passages), passages
    (item_id, first_word from 0, words), by item_id and place; those of one item
    that overlap or touch are one.  Null text has no words, a null item_id is an
    id like others.  Other columns are ignored.
    """
    windows = stored(items.select("item_id", "text").mapInArrow(_item_windows(window), "item_id long, place long, words binary"), "item-windows")
    passes = max(1, -(-windows.count() // windows_at_once))
    part = F.pmod(F.xxhash64("item_id", "place"), F.lit(passes))
    rows = docs.select("doc_id", "text", F.array().cast(PASSAGES).alias("passages"))
    for number in range(passes):
        found: dict[bytes, set[int | None]] = defaultdict(set)
        for row in windows.where(part == number).select("item_id", "words").toLocalIterator():
            found[bytes(row["words"])].add(row["item_id"])
        more = number < passes - 1
        searched = rows.mapInArrow(_search(_by_rarest_shingle(found, docs), more), f"doc_id long, n_words long, passages {PASSAGES}" + ", text string" * more)
        rows = stored(searched, "searched-documents") if more else searched
    return rows.select("doc_id", "n_words", _covered("passages").alias("n_hit"), "passages")


def _covered(passages: str):
    """How many words lie in at least one of some passages."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
    in_order = F.array_sort(F.transform(passages, lambda p: F.struct(p["first_word"].alias("first"), (p["first_word"] + p["words"]).alias("end"))))

    def add(so_far, p):
        end = F.greatest(so_far["end"], p["end"])
        return F.struct(end.alias("end"), (so_far["words"] + end - F.greatest(so_far["end"], p["first"])).alias("words"))

    return F.aggregate(in_order, start, add, lambda last: last["words"])


def _item_windows(window: int):
    """Every window of every item, its words joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in texts_of(batches):
            for item_id, text in zip(batch["item_id"].to_pylist(), texts):
                words = text.split()
                count = max(len(words) - window, 0) + 1 if words else 0
                for begin in range(0, count, BATCH_ROWS):
                    places = range(begin, min(begin + BATCH_ROWS, count))
                    found = [b" ".join(words[at : at + window]) for at in places]
                    columns = [pa.array([item_id] * len(found), pa.int64()), pa.array(places, pa.int64()), pa.array(found, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["item_id", "place", "words"])

    return run


def _shingles(words: list[bytes]) -> Iterator[Shingle]:
    return zip(words, words[1:])


def _by_rarest_shingle(windows: dict[bytes, set], docs: DataFrame) -> dict[Shingle, list]:
    """Windows under their rarest shingle: its place in the window, number of words, words and items.

    Rarity is counted over all documents.  A window of one word is its own shingle.
    """
    wanted = {shingle for window in windows for shingle in _shingles(window.split())}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[Shingle] = Counter()
        for _, texts in texts_of(batches):
            for text in texts:
                for _, words in word_blocks(text, 1):
                    counts.update(filter(wanted.__contains__, _shingles(words)))
        yield pa.RecordBatch.from_arrays([pa.array([b" ".join(s) for s in counts], pa.binary()), pa.array(counts.values(), pa.int64())], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(count, "shingle binary, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = {tuple(bytes(row["shingle"]).split()): row["n"] for row in counts.collect()}
    rarest = defaultdict(list)
    for window, items in windows.items():
        words = window.split()
        at = min(range(max(len(words) - 1, 1)), key=lambda at: often.get(tuple(words[at : at + 2]), 0))
        rarest[tuple(words[at : at + 2])].append((at, len(words), window, items))
    return dict(rarest)


def _search(windows: dict[Shingle, list], keep_text: bool):
    """Count each document's words and add the windows' occurrences to its passages."""
    longest = max((length for found in windows.values() for _, length, _, _ in found), default=1)
    single = any(len(shingle) == 1 for shingle in windows)

    def occurrences(text: bytes) -> tuple[int, dict]:
        n_words, found = 0, defaultdict(set)
        for first, words in word_blocks(text, longest - 1):
            n_words = first + len(words)
            places = [(at, shingle) for at, shingle in enumerate(_shingles(words)) if shingle in windows]
            if single:
                places += [(at, (word,)) for at, word in enumerate(words) if (word,) in windows]
            for place, shingle in places:
                for at, length, window, items in windows[shingle]:
                    start = place - at
                    if 0 <= start <= len(words) - length and b" ".join(words[start : start + length]) == window:
                        for item in items:
                            found[item].add((first + start, first + start + length))
        return n_words, found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in texts_of(batches):
            counts, passages = [], []
            for text, earlier in zip(texts, batch["passages"].to_pylist()):
                n_words, found = occurrences(text)
                for p in earlier:
                    found[p["item_id"]].add((p["first_word"], p["first_word"] + p["words"]))
                counts.append(n_words)
                in_order = sorted(found, key=lambda item: (item is not None, item))
                passages.append([(item, first, end - first) for item in in_order for first, end in _joined(found[item])])
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(passages, batch.schema.field("passages").type)]
            yield pa.RecordBatch.from_arrays(columns + [batch["text"]] * keep_text, ["doc_id", "n_words", "passages"] + ["text"] * keep_text)

    return run


def _joined(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans with those that overlap or touch made one, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out
