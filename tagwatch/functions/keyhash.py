"""A portable, partition-independent key hash.

``h(seed, k1, ...)`` is the first 8 hex digits of the MD5 of the text
``seed:k1:...`` (keys written as decimals), read as an unsigned 32-bit
number.  Unlike ``rand`` or ``randomSplit`` it gives every row the same value
however the data is partitioned or ordered, and other engines can recompute
it, so splits, folds and shuffles built on it are reproducible.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def key_hash(seed: int, *keys) -> Column:
    """h(seed, keys...) as a BIGINT in [0, 2^32)."""
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_hash(seed: int, *keys) -> Column:
    """u = h / 2^32, a number in [0, 1) that behaves like a seeded uniform draw."""
    return key_hash(seed, *keys) / F.lit(TWO_POW_32)
