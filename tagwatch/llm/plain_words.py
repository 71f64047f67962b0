"""Texts as lower-case runs of letters and digits, read from their UTF-8 bytes.

A-Z become a-z; every other ASCII character than a digit or letter separates
words, and all characters beyond ASCII belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from tagwatch.llm.text_hashing import small_batches

#: Bytes of a text whose words exist as Python objects at a time.
BLOCK_BYTES = 1 << 20
_WORD_BYTES = [c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)]
PLAIN = bytes(_WORD_BYTES).lower()


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Small batches with their column ``text``, words in lower case and separated by spaces; null is empty."""
    for batch in small_batches(batches):
        yield batch, [(text or b"").translate(PLAIN) for text in batch["text"].cast(pa.binary()).to_pylist()]


def blocks(text: bytes, size: int = 0) -> Iterator[bytes]:
    """A text in pieces of about ``size`` bytes that end between words."""
    at, size = 0, size or BLOCK_BYTES
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def word_blocks(text: bytes, overlap: int = 0) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text in blocks, with the number of each block's first word.

    A block begins with the last ``overlap`` words of the one before.
    """
    first, words = 0, []
    for block in blocks(text):
        kept = words[-overlap:] if overlap else []
        first += len(words) - len(kept)
        words = kept + block.split()
        yield first, words
