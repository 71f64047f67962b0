"""Clustering vectors around centroids, with exact whole-number arithmetic.

Each vector finds its nearest centroid by the threshold algorithm: every
dimension has a list of the centroids sorted by that component, walked outward
from the vector's own value.  A centroid met in any list is measured exactly.
Those not yet met are at least as far away in every dimension as the places
reached, so the walk ends once these add up to more than the best distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.llm.storage import stored

#: Vectors measured at a time.
BATCH_ROWS = 500
#: Components are rounded down to multiples of 1 / SCALE.
SCALE = 256
#: Largest whole-number component for which no squared distance or sum overflows.
LARGEST = 1 << 26


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64, seed: int = 2) -> DataFrame:
    """The cluster of every vector after some rounds of moving centroids to their vectors' means.

    ``vectors`` has vec_id and embedding.  Only vectors of exactly so many
    finite components are clustered; each component x counts as
    floor(256 * x).  Centroids start as the vectors with the smallest SHA-256
    of ``seed:vec_id``, fewer if there are fewer vectors; of equally near ones
    the smaller number wins, and a centroid without vectors stays where it is.

    Returns one row per clustered vector, repeated rows too: vec_id, cluster,
    distance (squared), cluster_inertia and inertia (distance summed over the
    cluster and over all), centroid.  Components beyond 2^18 raise an error.
    Other columns are ignored.
    """
    points = stored(vectors.select("vec_id", _point(components).alias("point")).where("point is not null"), "points")
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), "vec_id"), 256)
    first = points.orderBy(order, "point").limit(clusters).select("point").collect()
    centroids = np.array([row["point"] for row in first], np.int64).reshape(-1, components)
    for _ in range(rounds):
        centroids = _moved(centroids, points)
    assigned = stored(points.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), "clusters")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    total = sum(row["inertia"] for row in inertia)
    summary = [(row["cluster"], row["inertia"], total, centroids[row["cluster"]].tolist()) for row in inertia]
    summary = vectors.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _point(components: int) -> Column:
    """The embedding in whole numbers, or null if it cannot be clustered."""
    usable = (F.size("embedding") == components) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    too_large = F.raise_error(F.lit(f"components beyond {LARGEST // SCALE} cannot be clustered exactly")).cast("long")

    def whole(x: Column) -> Column:
        x = x.cast("double") * SCALE
        return F.when(F.abs(x) <= LARGEST, F.floor(x)).otherwise(too_large)

    return F.when(usable, F.transform("embedding", whole))


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; of equally near ones the smaller number."""
    count, dimensions = len(centroids), np.arange(centroids.shape[1])
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, 0)
    above = np.stack([np.searchsorted(values[:, d], points[:, d]) for d in dimensions], 1)
    below = above - 1
    far = np.iinfo(np.int64).max
    best, winner = np.full(len(points), far), np.full(len(points), count)
    met = np.zeros((len(points), count), bool)
    walking = np.arange(len(points))
    while len(walking):
        own, low, high = points[walking], below[walking], above[walking]
        down = np.where(low >= 0, own - values[low, dimensions], far)
        up = np.where(high < count, values[np.minimum(high, count - 1), dimensions] - own, far)
        lower = down <= up
        reached = order[np.where(lower, low, np.minimum(high, count - 1)), dimensions]
        below[walking], above[walking] = low - lower, high + ~lower

        new = np.zeros((len(walking), count), bool)
        np.put_along_axis(new, reached, True, 1)
        new &= ~met[walking]
        met[walking] |= new
        rows, numbers = np.nonzero(new)
        distances = np.full(new.shape, far)
        distances[rows, numbers] = ((own[rows] - centroids[numbers]) ** 2).sum(1)
        number = distances.argmin(1)
        distance = distances[np.arange(len(walking)), number]
        better = (distance < best[walking]) | ((distance == best[walking]) & (number < winner[walking]))
        best[walking[better]], winner[walking[better]] = distance[better], number[better]

        frontier = (np.minimum(down, up) ** 2).sum(1)
        walking = walking[(frontier <= best[walking]) & ~met[walking].all(1)]
    return winner, best


def _points_of(batches: Iterator[pa.RecordBatch], components: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            yield part, part["point"].flatten().to_numpy().reshape(-1, components)


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, points in _points_of(batches, centroids.shape[1]):
            number, distance = nearest(points, centroids)
            yield pa.RecordBatch.from_arrays([part["vec_id"].cast(pa.int64()), pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def _moved(centroids: np.ndarray, points: DataFrame) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays.

    Every task sums its own vectors, so that only sums are shuffled.
    """
    clusters, components = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, rows = np.zeros((clusters, components), np.int64), np.zeros(clusters, np.int64)
        for _, part in _points_of(batches, components):
            number, _ = nearest(part, centroids)
            np.add.at(sums, number, part)
            rows += np.bincount(number, minlength=clusters)
        used = np.flatnonzero(rows)
        columns = np.repeat(used, components), np.tile(np.arange(components), len(used)), sums[used].ravel(), np.repeat(rows[used], components)
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["cluster", "component", "total", "rows"])

    sums = points.mapInArrow(add_up, "cluster long, component long, total long, rows long").groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
    moved = centroids.copy()
    for row in sums.collect():
        moved[row["cluster"], row["component"]] = row["total"] // row["rows"]
    return moved
