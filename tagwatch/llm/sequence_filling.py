"""Packing documents into as few fixed-length sequences as possible, by minimum bin slack.

Which documents share a sequence depends only on how many pieces there are of
each length, and that is a small table for any corpus.  The plan fills one
sequence after another: of all combinations with the longest piece left, a
bitset of reachable sums finds the fullest, and it is repeated for as long as
the pieces last.  The pieces then look up their places in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.llm.storage import stored
from tagwatch.llm.text_hashing import small_batches
from tagwatch.llm.tokens import default_vocabulary, token_ids


def fill_sequences(docs: DataFrame, length: int = 2048, end: int = 0, vocabulary: str | None = None, with_ids: bool = False) -> DataFrame:
    """The place of every piece of every document in sequences of ``length`` tokens.

    A document is its text's token ids and the id ``end``; ``<|endoftext|>`` in
    a text is the vocabulary's token of that name.  Only documents longer than
    a sequence are cut, so that all pieces but the first are full.
    Returns one row per piece: doc_id, piece, start (the document's ids before
    it), length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    sequence_id, offset, and with ``with_ids`` the ids in that form.  A null text
    is empty; repeated rows are packed again each time.  Other columns are ignored.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_cut(length, end, vocabulary or default_vocabulary(), with_ids), schema), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, length)

    # A length may be that of very many pieces, so they are numbered in parts.
    parts = 16 + sum(counts.values()) // 50_000
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))
    pieces = pieces.withColumn("part", part)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("size"))
    sizes = sizes.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")
    columns = [f.split()[0] for f in schema.split(", ")]
    return ranked.select(*columns, "rank").mapInArrow(_place(plan), schema + ", sequence_id long, offset long")


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    Rows (length, first, copies, sequence, offset), ordered by length and first:
    from the piece numbered ``first`` on, each ``copies`` pieces of the length
    stand side by side at ``offset``, in ``sequence`` and those that follow it.
    """
    left = {size: n for size, n in sorted(counts.items(), reverse=True) if n}
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        chosen = fullest(left, capacity)
        times = min(left[size] // copies for size, copies in chosen.items())
        offset = 0
        for size, copies in chosen.items():
            rows.append((size, used[size], copies, sequence, offset))
            offset += size * copies
            used[size] += copies * times
            left[size] -= copies * times
            if not left[size]:
                del left[size]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def fullest(left: dict[int, int], capacity: int) -> dict[int, int]:
    """Of the combinations with the longest piece, the one with the largest sum up to ``capacity``.

    ``left`` maps lengths, longest first, to numbers of pieces.  Bit s of
    ``reached`` says that some pieces sum to s.
    """
    longest = next(iter(left))
    reached, within, steps = 1 << longest, (1 << (capacity + 1)) - 1, []
    for size, n in left.items():
        n, copies = min(n - (size == longest), (capacity - longest) // size), 1
        while n > 0:
            copies = min(copies, n)
            steps.append((size, copies, reached))
            reached |= (reached << (size * copies)) & within
            n, copies = n - copies, 2 * copies
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, {longest: 1}
    for size, copies, before in reversed(steps):
        if not before >> total & 1:
            total -= size * copies
            chosen[size] = chosen.get(size, 0) + copies
    return chosen


def _cut(length: int, end: int, vocabulary: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), token_ids(batch["text"], vocabulary, end, marks=True)):
                first = (len(ids) - 1) % length + 1
                for piece, start in enumerate([0, *range(first, len(ids), length)]):
                    part = ids[start : start + length if piece else first].tobytes()
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part), part)[: 5 + with_ids])
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names[: 5 + with_ids])

    return run


def _place(plan: np.ndarray):
    sizes, firsts, copies, sequences, offsets = plan.T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = sizes << 44 | firsts
        for batch in batches:
            size, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(keys, size << 44 | rank, "right") - 1
            turn = rank - firsts[at]
            places = [pa.array(sequences[at] + turn // copies[at]), pa.array(offsets[at] + turn % copies[at] * size)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *places], [*batch.schema.names[:-1], "sequence_id", "offset"])

    return run
