"""Token ids of texts, by a byte-level BPE vocabulary given as a rank file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

#: How this vocabulary splits text before merging; as the usual pattern, but without backtracking.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: The text of the one token that is not merged from bytes; its id follows theirs.
END_OF_TEXT = "<|endoftext|>"


def default_vocabulary() -> str:
    """The 50,256-entry byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(vocabulary: str) -> tiktoken.Encoding:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(texts: pa.Array, vocabulary: str, end: int, marks: bool = False):
    """Each text's ids followed by the id ``end``; a missing text has only that one.

    With ``marks``, ``END_OF_TEXT`` within a text is the token of that name, otherwise text like any other.
    """
    allowed = {END_OF_TEXT} if marks else set()
    for text in texts:
        ids = encoding(vocabulary).encode(text.as_py() or "", allowed_special=allowed, disallowed_special=())
        ids.append(end)
        yield np.array(ids, np.uint32)
