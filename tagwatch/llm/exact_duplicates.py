"""Exact deduplication against a minimal perfect hash of the digests seen before.

The distinct digests of earlier documents are numbered without gaps by a
minimal perfect hash function, one small function per shard.  A digest's slot
holds the full digest and the document that stays.  Looking a text up computes
its slot and compares the digests byte by byte: equal ones are repeats, and the
texts not seen before are grouped among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.llm.storage import by_key, stored
from tagwatch.llm.text_hashing import mix

SHARD_DIGESTS = 50_000


def text_digest() -> Column:
    """SHA-256 of the whole text as bytes; a missing text counts as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def index_digests(groups: DataFrame) -> DataFrame:
    """Index of distinct digests; ``groups`` has (digest, keep_id, keep_row), the row that stays.

    Per digest the index has a row (shard, slot, digest, keep_id, keep_row), and
    per shard a row without a slot that holds its hash function in ``levels``.
    """
    shards = max(1, -(-groups.count() // SHARD_DIGESTS))
    sharded = groups.select(_shard(shards), "digest", "keep_id", "keep_row").repartition("shard").sortWithinPartitions("shard")
    index = sharded.mapInArrow(_number_digests, "shard int, slot long, digest binary, keep_id long, keep_row long, levels array<binary>")
    return stored(index.withColumn("shards", F.lit(shards)), "digest-index")


def look_up(groups: DataFrame, index: DataFrame) -> DataFrame:
    """``groups`` (distinct digest, ...) with ``known``: the indexed row of an equal digest, or null."""
    functions = index.where("slot is null")
    shards = functions.agg(F.max("shards")).first()[0] or 1
    asked = functions.select("shard", F.lit(None).cast("binary").alias("digest"), "levels")
    asked = asked.unionByName(groups.select(_shard(shards), "digest", F.lit(None).cast("array<binary>").alias("levels")))
    asked = asked.repartition("shard").sortWithinPartitions("shard", "digest")
    slots = asked.mapInArrow(_find_slots, "shard int, slot long, digest binary")
    held = index.where("slot is not null").select("shard", "slot", F.col("digest").alias("held"), F.struct("keep_id", "keep_row").alias("known"))
    found = slots.join(held, ["shard", "slot"]).where("digest = held").select("digest", "known")
    return groups.join(found, "digest", "left")


def find_repeats(docs: DataFrame) -> DataFrame:
    """Every document with the one of equal text that stays, the largest doc_id.

    The upper half of the doc_id range is indexed, since it holds the documents
    that stay; the lower half is looked up in it.  Returns one row per row of
    ``docs``: doc_id, keep_id, group_size, kept, text_sha256.  A null text is
    equal to an empty one.  A row without a doc_id stays only when no row of the
    same text has one; of rows that repeat both doc_id and text, one stays.
    Other columns are ignored.
    """
    digests = docs.select("doc_id", text_digest().alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = stored(digests, "digests")
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    later = F.coalesce(F.col("doc_id") > ((low or 0) + (high or 0)) // 2, F.lit(False))
    seen = stored(_groups(rows.where(later)), "seen-digests")
    new = look_up(_groups(rows.where(~later)), index_digests(seen))
    repeated = new.where("known is not null").select("digest", F.col("copies").alias("more"))
    seen = seen.join(repeated, "digest", "left").withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0))).drop("more")
    groups = seen.unionByName(new.where("known is null").drop("known"))
    return rows.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``find_repeats`` keeps, with unchanged columns."""
    found = find_repeats(docs).groupBy("doc_id", F.unhex("text_sha256").alias("digest"))
    found = stored(found.agg(F.max("kept").alias("kept"), F.count("*").alias("rows")), "repeats")
    key = F.struct(F.col("doc_id"), text_digest().alias("digest"))
    left = by_key(docs, key, found.where("not kept").select(F.struct("doc_id", "digest")), keep=False)
    if found.where("kept and rows > 1").isEmpty():
        return left
    return left.withColumn("same_text", text_digest()).dropDuplicates(["doc_id", "same_text"]).select(*docs.columns)


def _groups(rows: DataFrame) -> DataFrame:
    groups = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("copies"))
    return groups.select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.row").alias("keep_row"), "copies")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")


def _halves(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = np.frombuffer(b"".join(d[:16] for d in digests), np.uint64).reshape(-1, 2)
    return words[:, 0], words[:, 1]


def _place(a: np.ndarray, b: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mix(a + np.uint64(level)) ^ mix(b - np.uint64(level + 1))) % np.uint64(bits)


def build_hash(digests: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Number distinct digests 0 .. n-1; returns their numbers and the function's levels.

    A digest that has a level's bit to itself is numbered by the bits before
    it; the others go on to the next level.
    """
    a, b = _halves(digests)
    numbers, left, levels, before = np.zeros(len(a), np.int64), np.arange(len(a)), [], 0
    while len(left):
        bits = 8 * (len(left) // 4 + 1)
        place = _place(a[left], b[left], len(levels), bits)
        alone = np.bincount(place, minlength=bits) == 1
        levels.append(np.packbits(alone).tobytes())
        settled = alone[place]
        numbers[left[settled]] = before + np.cumsum(alone)[place[settled]] - 1
        before += int(alone.sum())
        left = left[~settled]
    return numbers, levels


def apply_hash(digests: list[bytes], levels: list[bytes]) -> np.ndarray:
    """Each digest's number, or -1 for one that surely was not numbered."""
    a, b = _halves(digests)
    numbers, left, before = np.full(len(a), -1, np.int64), np.arange(len(a)), 0
    for level, packed in enumerate(levels):
        alone = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        place = _place(a[left], b[left], level, len(alone))
        hit = alone[place]
        numbers[left[hit]] = before + np.cumsum(alone)[place[hit]] - 1
        before += int(alone.sum())
        left = left[~hit]
    return numbers


def _number_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each shard's digests; shards arrive one after another."""

    def close(shard: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        numbers, levels = build_hash(rows["digest"].to_pylist())
        n = len(numbers)
        columns = [pa.array([shard] * n, pa.int32()), pa.array(numbers), *(rows[c].combine_chunks() for c in names[2:5]), pa.nulls(n, pa.list_(pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, names)
        yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *(pa.nulls(1, c.type) for c in columns[1:5]), pa.array([levels], pa.list_(pa.binary()))], names)

    names = ["shard", "slot", "digest", "keep_id", "keep_row", "levels"]
    current, parts = None, []
    for batch in batches:
        shards = batch["shard"].to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for a, b in zip(starts, starts[1:]):
            if a == b:
                continue
            if parts and shards[a] != current:
                yield from close(current, parts)
                parts = []
            current = int(shards[a])
            parts.append(batch.slice(a, b - a))
    if parts:
        yield from close(current, parts)


def _find_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots of the asked digests; each shard's hash function comes before its digests."""
    current, levels = None, []
    for batch in batches:
        shards = batch["shard"].to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for a, b in zip(starts, starts[1:]):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            if shards[a] != current:
                current, levels = int(shards[a]), []
            if not part["digest"][0].is_valid:
                levels, part = part["levels"][0].as_py(), part.slice(1)
            if len(part) and levels:
                slots = apply_hash(part["digest"].to_pylist(), levels)
                found = pa.RecordBatch.from_arrays([part["shard"], pa.array(slots), part["digest"]], ["shard", "slot", "digest"])
                yield found.filter(pa.array(slots >= 0))
