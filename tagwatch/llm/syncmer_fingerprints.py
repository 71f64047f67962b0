"""Document fingerprints from closed syncmers.

A k-byte substring is a closed syncmer when the smallest hash among its inner
s-byte substrings is at its first or last place.  That depends on nothing
around it, so two texts choose the same anchors wherever they agree.  A
fingerprint keeps the anchors with the smallest hashes and their positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwatch.llm.text_hashing import BLOCK_BYTES, substring_hashes

#: Lengths of a k-mer and its inner substrings, for long and for short texts; the ranges overlap.
LONG, SHORT = (16, 8), (4, 2)
LONG_FROM, SHORT_TO = 64, 128
ANCHORS = 64


def fingerprint(text: str | Column) -> Column:
    """Up to 64 anchors of the whole text, 16 hexadecimal digits each: hash and byte position.

    Anchors are ordered by hash.  A text too short for an anchor has its own
    hash as the only one; an empty or null text has the fingerprint "".
    """
    text = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    return F.pandas_udf(_fingerprints, "string")(text.cast("binary"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of two texts, 0 to 1, that they have in common, from their fingerprints.

    Only anchors that occur in the same order in both texts count.  Equal
    fingerprints have likeness 1; a null fingerprint has 0 with any other.
    """
    return F.pandas_udf(_likeness, "double")(a, b)


def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([fingerprint_of(text) for text in texts], dtype=object)


def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness_of(x, y) for x, y in zip(a, b)], dtype=float)


def syncmers(data: np.ndarray, k: int, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the closed syncmers in some bytes."""
    inner = (substring_hashes(data, s) >> np.uint64(32)).astype(np.uint32)
    places = k - s + 1
    if len(inner) < places:
        return inner[:0], np.zeros(0, np.int64)
    # Doubling the span gives the least hash of ever more places, then of all in a k-mer.
    least, span = inner, 1
    while 2 * span <= places:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    count = len(inner) - places + 1
    least = np.minimum(least[:count], least[places - span :])
    at = np.flatnonzero((inner[:count] == least) | (inner[places - 1 :] == least))
    return (substring_hashes(data, k, at) >> np.uint64(32)).astype(np.uint32), at


def _numbered(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tell an anchor's repetitions apart, so that repetitive texts have as many anchors as others."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    turn = np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
    return hashes + turn.astype(np.uint32) * np.uint32(0x9E3779B1), at[order]


def fingerprint_of(text: bytes) -> str:
    if not text:
        return ""
    hashes, places = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for k, s in [LONG] * (len(text) >= LONG_FROM) + [SHORT] * (len(text) < SHORT_TO):
        # Long texts are read in overlapping blocks, so that every k-mer is in one.
        for begin in range(0, max(len(text) - k + 1, 0), BLOCK_BYTES):
            more, at = _numbered(*syncmers(np.frombuffer(text, np.uint8, min(BLOCK_BYTES + k - 1, len(text) - begin), begin), k, s))
            hashes, first = np.unique(np.concatenate([hashes, more]), return_index=True)
            hashes, places = hashes[:ANCHORS], np.concatenate([places, at + begin])[first[:ANCHORS]]
    if not len(hashes):
        hashes, places = (substring_hashes(np.frombuffer(text, np.uint8), len(text)) >> np.uint64(32)).astype(np.uint32), np.zeros(1, np.int64)
    return np.column_stack([hashes, places]).astype(">u4").tobytes().hex()


def likeness_of(a: str | None, b: str | None) -> float:
    if a == b:
        return float(a is not None)
    if not a or not b:
        return 0.0
    (x, at_x), (y, at_y) = (np.frombuffer(bytes.fromhex(f), ">u4").reshape(-1, 2).T for f in (a, b))
    both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    # Of both texts' anchors, the smallest hashes are a fair sample; larger ones may be cut off in one.
    sample = np.union1d(x, y)[:ANCHORS]
    known = both <= sample[-1]
    ends: list[int] = []
    for place in at_y[j[known]][np.argsort(at_x[i[known]], kind="stable")].tolist():
        k = int(np.searchsorted(ends, place)) if ends else 0
        ends[k : k + 1] = [place]
    shared = len(ends) / len(sample)
    return 2 * shared / (1 + shared)
