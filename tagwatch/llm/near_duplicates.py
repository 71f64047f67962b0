"""Exact similarity join of documents over their word shingles, by a token-group matrix.

Similar shingle sets are put together in small groups, and the matrix says
which groups hold each shingle.  A set can only be similar to a member of a
group that holds enough of its shingles, so only such groups are opened, and
every set is compared with all their members.  No linked pair is missed.

Most documents never reach the matrix: when more of a document's shingles occur
in no other document than the similarity threshold lets a partner lack, it has
no partner.  That test counts a hashed share of all shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.llm.components import connected_components
from tagwatch.llm.storage import by_key, stored
from tagwatch.llm.text_hashing import release_memory, shingle_sets, small_batches

#: A group is full at so many sets or shingles: what one task can hold and index.
GROUP_SETS = 4096
GROUP_TOKENS = 1 << 20


def link_documents(docs: DataFrame, words: int = 5, min_percent: int = 80) -> DataFrame:
    """Every document with its class of linked documents.

    Two documents link when their sets of distinct ``words``-word shingles have
    100 * intersection >= min_percent * union.  Words are separated by white
    space and A-Z count as a-z; a text with fewer words is one shingle.

    Returns one row per row of ``docs``: doc_id, n_shingles, n_links (how many
    other rows it links with directly), component_id (the smallest doc_id that
    links lead to).  A null, empty or blank text has no shingles and links with
    nothing.  Repeated rows link with each other.  Rows without a doc_id take
    part; their component_id is null if no linked row has one.  Other columns
    of ``docs`` are ignored.
    """
    # Beyond the missing shingles allowed, the share leaves room to tell documents apart.
    share = min(1.0, 1.5 * (100 - min_percent) / 100 + 0.05)
    docs = docs.select("doc_id", "text")
    rows = stored(docs.mapInArrow(_sampled_sets(words, share), "doc_id long, n_shingles long, set_id binary, sample array<long>"), "shingle-samples")
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.max("n_shingles").alias("size"))
    sets = stored(sets, "shingle-sets")

    allowed = F.col("size") - F.ceil(F.col("size") * min_percent / 100)
    candidates = stored(_without_lone_sets(rows, sets, allowed), "candidate-sets")
    texts = by_key(docs, "doc_id", candidates.select("first_doc").distinct())
    full = texts.mapInArrow(_full_sets(words), "set_id binary, tokens array<long>")
    full = full.join(candidates.select("set_id", "copies", "size"), "set_id").dropDuplicates(["set_id"])
    full = stored(full, "candidate-shingles")

    links = stored(_group_links(full, min_percent), "set-links")
    roots = connected_components(links.where("set_id != linked").select("set_id", "linked"))
    counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    labelled = sets.select("set_id", "first_doc", "copies").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = labelled.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    labelled = labelled.join(smallest, "root").join(counts, "set_id", "left")
    labelled = labelled.select("set_id", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (
        rows.select("doc_id", "n_shingles", "set_id")
        .join(labelled, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    )


def one_of_each_class(docs: DataFrame, words: int = 5, min_percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the smallest doc_id stays.

    Columns are unchanged.  Documents without words and rows without a doc_id
    all stay.  Rows that share a doc_id go only if all of them should.
    """
    linked = link_documents(docs, words, min_percent)
    repeats = linked.where("doc_id is not null").groupBy("doc_id").agg(F.every(F.coalesce(F.col("doc_id") > F.col("component_id"), F.lit(False))).alias("drop"))
    return by_key(docs, "doc_id", repeats.where("drop").select("doc_id"), keep=False)


def _set_id(tokens: np.ndarray) -> bytes:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _binary(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.binary()).to_pylist()


def _sampled_sets(words: int, share: float):
    limit = np.uint64(min(int(share * 2.0**64), 2**64 - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, sizes, samples = [], [], []
            for tokens in shingle_sets(_binary(batch["text"]), words):
                ids.append(_set_id(tokens))
                sizes.append(len(tokens))
                samples.append(tokens[: np.searchsorted(tokens, limit, "right")])
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), _lists(samples)], ["doc_id", "n_shingles", "set_id", "sample"])

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [tokens for tokens in shingle_sets(_binary(batch["text"]), words) if len(tokens)]
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(t) for t in sets], pa.binary()), _lists(sets)], ["set_id", "tokens"])

    return run


def _without_lone_sets(rows: DataFrame, sets: DataFrame, allowed: Column) -> DataFrame:
    """Sets of which at most ``allowed`` sampled shingles occur in no other set."""
    owner = F.xxhash64("set_id").alias("owner")
    tokens = rows.select(owner, F.explode("sample").alias("token"))
    spread = tokens.groupBy("token").agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
    lone = spread.where("owner = last").groupBy("owner").agg(F.count("*").alias("lone"))
    return sets.select("*", owner).join(lone, "owner", "left").where(F.coalesce("lone", F.lit(0)) <= allowed).drop("owner", "lone")


def _group_links(full: DataFrame, min_percent: int) -> DataFrame:
    """Links between sets: set_id, linked (a linked set of each linked cluster), n_links (linked rows)."""
    # Similar sets mostly share their smallest hashes, so sorting by these puts them side by side.
    likeness = [*(F.try_element_at("tokens", F.lit(i)) for i in (1, 2, 3)), F.col("set_id")]
    similar_first = full.repartitionByRange(*likeness).sortWithinPartitions(*likeness)
    placed = similar_first.select("set_id", "copies", "size", "tokens").mapInArrow(_fill_levels, "part int, level double, set_id binary, copies long, size long, tokens array<long>")
    placed = stored(placed, "sorted-shingles")
    levels = placed.groupBy("part").agg(F.max("level").alias("height"))
    below = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("part", F.coalesce(F.sum("height").over(below), F.lit(0.0)).alias("below"))
    grouped = placed.join(F.broadcast(levels), "part").withColumn("group", F.floor(F.col("below") + F.col("level"))).drop("part", "level", "below")

    matrix = grouped.select("group", F.explode("tokens").alias("token")).distinct()
    same_groups = F.xxhash64(F.min("group"), F.max("group"), F.bit_xor(F.xxhash64("group"))).alias("spread")
    spread = matrix.groupBy("token").agg(F.count("*").alias("groups"), same_groups).where("groups > 1")
    shared = grouped.select("group", "set_id", "size", F.explode("tokens").alias("token")).join(spread, "token")
    shared = shared.groupBy("set_id").agg(F.first("group").alias("own"), F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("groups", "spread", "token"))).alias("shared"))
    # Of any so many shingles, a similar set holds at least one; the rarest point to the fewest groups.
    needed = (F.floor(F.col("size") * (100 - min_percent) / 100) + 1 - (F.col("size") - F.size("shared"))).cast("int")
    probes = shared.where(needed > 0).select("set_id", "own", F.explode(F.slice("shared", F.lit(1), needed)).alias("probe"))
    # Shingles that are in the same groups point to the same ones, so one of them is enough.
    probes = probes.groupBy("set_id", "own", "probe.groups", "probe.spread").agg(F.min("probe.token").alias("token"))
    opened = probes.select("set_id", "own", "token").join(matrix, "token").where("group != own").select("group", "set_id").distinct()

    members = grouped.select("group", F.lit(0).alias("visitor"), "set_id", "copies", "size", "tokens")
    visitors = opened.join(grouped.drop("group"), "set_id").select("group", F.lit(1).alias("visitor"), "set_id", "copies", "size", "tokens")
    together = members.unionByName(visitors).repartition("group").sortWithinPartitions("group", "visitor", "set_id")
    return together.mapInArrow(_compare(min_percent), "set_id binary, linked binary, n_links long")


def _fill_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many groups the sets of a partition fill up to each set, as a running sum."""
    part, level = TaskContext.get().partitionId(), 0.0
    for batch in batches:
        levels = level + np.cumsum(np.maximum(1 / GROUP_SETS, batch["size"].to_numpy() / GROUP_TOKENS))
        level = levels[-1] if len(levels) else level
        yield pa.RecordBatch.from_arrays([pa.array([part] * len(batch), pa.int32()), pa.array(levels), *batch.columns], ["part", "level", *batch.schema.names])
    release_memory()


class _Group:
    """The members of one group with an index from shingle to members.

    Near copies share most of their shingles.  For a shingle that more than half
    of the members have, the index lists those without it, so that comparing
    copies costs about as much as they differ.
    """

    def __init__(self) -> None:
        self.ids: list[bytes] = []
        self.copies: list[int] = []
        self.tokens: list[np.ndarray] = []

    def close(self) -> None:
        # Sorting in place and small numbers keep few copies of a full group's shingles in memory.
        sizes = np.array([len(t) for t in self.tokens])
        tokens = np.concatenate(self.tokens)
        self.owners = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[np.argsort(tokens)]
        tokens.sort()
        first = np.append(True, tokens[1:] != tokens[:-1])
        self.union, self.owners_from = tokens[first], np.append(np.flatnonzero(first), len(tokens))
        held = np.diff(self.owners_from)
        self.frequent = held > len(sizes) / 2
        self.row = np.cumsum(self.frequent, dtype=np.int32) - 1
        without = np.ones((np.count_nonzero(self.frequent), len(sizes)), bool)
        without[np.repeat(self.row[self.frequent], held[self.frequent]), self.owners[np.repeat(self.frequent, held)]] = False
        self.lacking = np.nonzero(without)[1].astype(np.int32)
        self.lacking_from = np.append(0, np.cumsum(np.count_nonzero(without, axis=1)))
        self.sizes, self.weights = sizes, np.array(self.copies)

    def _listed(self, members: np.ndarray, start: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many of the lists ``at`` name each member."""
        begin, count = start[at], start[at + 1] - start[at]
        places = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.bincount(members[places], minlength=len(self.sizes))

    def similar(self, tokens: np.ndarray, min_percent: int) -> np.ndarray:
        """Members whose similarity with the set reaches the threshold."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        at = at[self.union[at] == tokens]
        if 100 * len(at) < min_percent * len(tokens):
            return np.zeros(0, np.int64)
        frequent = self.row[at[self.frequent[at]]]
        common = self._listed(self.owners, self.owners_from, at[~self.frequent[at]])
        common += len(frequent) - self._listed(self.lacking, self.lacking_from, frequent)
        return np.flatnonzero(100 * common >= min_percent * (self.sizes + len(tokens) - common))


def _compare(min_percent: int):
    """Compare each group's members with one another and with the visiting sets that follow them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group, root = None, _Group(), None
        found: list[tuple[bytes, bytes, int]] = []

        def close() -> np.ndarray:
            group.close()
            root = np.arange(len(group.ids))
            for i, tokens in enumerate(group.tokens):
                near = group.similar(tokens, min_percent)
                joined = np.bincount(root[near], minlength=len(root)) > 0
                root[joined[root]] = np.argmax(joined)
                found.append((group.ids[i], group.ids[i], int(group.weights[near].sum() - group.weights[i])))
            found.extend((group.ids[i], group.ids[r], 0) for i, r in enumerate(root.tolist()) if i != r)
            return root

        for batch in batches:
            values, offsets = batch["tokens"].values.to_numpy(), batch["tokens"].offsets.to_numpy()
            for i, (number, visitor, set_id, copies) in enumerate(zip(*(batch[c].to_pylist() for c in ("group", "visitor", "set_id", "copies")))):
                if number != current:
                    if current is not None and root is None:
                        close()
                    current, group, root = number, _Group(), None
                tokens = values[offsets[i] : offsets[i + 1]]
                if not visitor:
                    group.ids.append(set_id)
                    group.copies.append(copies)
                    group.tokens.append(tokens.copy())
                    continue
                if root is None:
                    root = close()
                near = group.similar(tokens, min_percent)
                for j, top in enumerate(np.flatnonzero(np.bincount(root[near])).tolist()):
                    found.append((set_id, group.ids[top], int(group.weights[near].sum()) if j == 0 else 0))
            if found:
                yield _links(found)
                found.clear()
        if current is not None and root is None:
            close()
        if found:
            yield _links(found)
        release_memory()

    return run


def _links(found: list[tuple[bytes, bytes, int]]) -> pa.RecordBatch:
    ids, linked, counts = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(linked, pa.binary()), pa.array(counts, pa.int64())], ["set_id", "linked", "n_links"])
