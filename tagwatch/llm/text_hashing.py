"""Hashing the words of many texts at once with numpy.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z.  A word's hash is a polynomial over its bytes, read from
running sums over a whole block of texts, so no Python code runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows whose texts a worker holds as Python objects at a time.
BATCH_ROWS = 1000
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``BATCH_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, since Spark keeps a finished task's Python worker for later ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept between calls unless a text is very long."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        powers = np.cumprod(steps)
        if n > 4 * BLOCK_BYTES:
            return powers[:n]
        _powers[base] = powers
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def substring_hashes(data: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Hash of every substring of ``length`` bytes, or of those that begin at ``starts``."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    back = _powers_of(_BASE_INVERSE, len(data))
    if starts is None:
        return (sums[length:] - sums[:-length]) * back[: len(data) - length + 1] * np.uint64(0xD6E8FEB86659FD93)
    return (sums[starts + length] - sums[starts]) * back[starts] * np.uint64(0xD6E8FEB86659FD93)


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every word in a block of bytes."""
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~((lower == 32) | ((lower >= 9) & (lower <= 13)))
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data) + 1)[starts])


def _cut(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that end at white space, where it has any."""
    at = 0
    while len(text) - at > 2 * BLOCK_BYTES:
        end = max(text.rfind(c, at, at + BLOCK_BYTES) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c"))
        if end <= at:
            found = [p for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c") if (p := text.find(c, at + BLOCK_BYTES)) > 0]
            end = min(found, default=len(text))
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of the texts in blocks: (first text's index, hashes, offsets).

    Text ``first + i`` of a block owns ``hashes[offsets[i]:offsets[i + 1]]``.
    A missing text has no words.
    """
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or b""
        if len(text) > 2 * BLOCK_BYTES:
            if block:
                yield (first, *_hash_texts(block))
            hashes = np.concatenate([_hash_block(np.frombuffer(p, np.uint8))[1] for p in _cut(text)])
            yield i, hashes, np.array([0, len(hashes)])
            first, block, size = i + 1, [], 0
            continue
        block.append(text)
        size += len(text) + 1
        if size >= BLOCK_BYTES:
            yield (first, *_hash_texts(block))
            first, block, size = i + 1, [], 0
    if block:
        yield (first, *_hash_texts(block))


def _hash_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts, hashes = _hash_block(np.frombuffer(b"\n".join(texts) + b"\n", np.uint8))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends)])


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive words; shorter than ``words`` by n - 1."""
    count = max(len(words) - n + 1, 0)
    out = words[:count]
    for j in range(1, n):
        out = mix(out + np.uint64(j)) + words[j : j + count]
    return mix(out)


def shingle_sets(texts: list[bytes | None], n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-word runs as sorted hashes.

    A text of fewer than n words has its whole word sequence as its only run;
    a text without words has none.
    """
    for _, words, offsets in word_hashes(texts):
        runs = run_hashes(words, n)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a >= n:
                yield np.unique(runs[a : b - n + 1])
            else:
                yield run_hashes(words[a:b], b - a) if b > a else words[:0]
