"""Packed token matrices for training, by best-fit decreasing.

Each task packs the documents it reads in blocks of bounded size: the longest
piece first, each into the open sequence with the least room that still holds
it.  A segment tree over the room left finds that sequence.  No row is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tagwatch.llm.tokens import default_vocabulary, token_ids

SCHEMA = "sequence_id long, ids binary, cumulative_lengths array<int>, position_resets array<int>, doc_ids array<long>, starts array<long>"
BLOCK_TOKENS = 4_000_000


def pack_matrices(docs: DataFrame, width: int = 2048, end: int = 50256, vocabulary: str | None = None) -> DataFrame:
    """Matrix rows of ``width`` token ids that hold all documents.

    A document is its text's ids and the id ``end``; longer ones are split, and
    ``starts`` says where in its document each segment begins, so that nothing
    is lost.  Per row: sequence_id, ids (``width`` little-endian 16-bit numbers,
    filled up with ``end``), cumulative_lengths (0 and the end of each segment),
    position_resets (where position ids begin again at 0: at each segment and at
    the filling), doc_ids and starts of the segments.  A null text is empty;
    repeated rows are packed again each time.  Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(width, end, vocabulary or default_vocabulary()), SCHEMA)


class RoomTree:
    """Open sequences by the room left in them."""

    def __init__(self, width: int) -> None:
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(width + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``, and its room."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: list[int], width: int) -> list[list[int]]:
    """The pieces (by number) of each sequence, none longer in sum than ``width``."""
    tree, sequences = RoomTree(width), []
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[piece]
        sequence, room = tree.take(length) or (len(sequences), width)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(piece)
        if room > length:
            tree.put(sequence, room - length)
    return sequences


def _pack(width: int, end: int, vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), token_ids(batch["text"], vocabulary, end)):
                ids = ids.astype(np.uint16)
                pieces += [(doc_id, start, ids[start : start + width]) for start in range(0, len(ids), width)]
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    packed = _rows(pieces, width, end, number)
                    yield packed
                    number, pieces, held = number + len(packed), [], 0
        if pieces:
            yield _rows(pieces, width, end, number)

    return run


def _rows(pieces: list[tuple[int | None, int, np.ndarray]], width: int, end: int, number: int) -> pa.RecordBatch:
    sequences = best_fit_decreasing([len(ids) for _, _, ids in pieces], width)
    matrix = np.full((len(sequences), width), end, np.uint16)
    lengths, resets, docs, starts = [], [], [], []
    for row, sequence in zip(matrix, sequences):
        ends = np.cumsum([0, *(len(pieces[p][2]) for p in sequence)]).tolist()
        row[: ends[-1]] = np.concatenate([pieces[p][2] for p in sequence])
        lengths.append(ends)
        resets.append(ends if ends[-1] < width else ends[:-1])
        docs.append([pieces[p][0] for p in sequence])
        starts.append([pieces[p][1] for p in sequence])
    whole, part = pa.list_(pa.int64()), pa.list_(pa.int32())
    columns = [pa.array(range(number, number + len(sequences)), pa.int64()), pa.array([row.tobytes() for row in matrix], pa.binary())]
    columns += [pa.array(lengths, part), pa.array(resets, part), pa.array(docs, whole), pa.array(starts, whole)]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SCHEMA.split(", ")])
