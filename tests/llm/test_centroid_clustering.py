from __future__ import annotations

import hashlib
import math

import numpy as np

from tagwatch.llm.centroid_clustering import cluster_vectors, nearest

VECTORS = "vec_id long, embedding array<float>, cluster int, point int"


def _plainly(rows, clusters, rounds):
    points = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows]
    centroids = [p for _, p in sorted(points, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]
    for step in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids)) for _, p in points]
        if step == rounds:
            break
        for n in range(len(centroids)):
            own = [p for (_, p), (_, m) in zip(points, found) if m == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, n, d, sum(e for e, m in found if m == n), sum(e for e, _ in found), centroids[n]) for (i, _), (d, n) in zip(points, found))


def test_clusters_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=4) * (i % 3)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], VECTORS).repartition(7)
    for clusters, rounds in ((6, 3), (600, 1)):
        found = cluster_vectors(df, clusters, rounds, components=4).collect()
        assert sorted(map(tuple, found)) == _plainly(rows, clusters, rounds)


def test_nearest_centroid_with_ties_and_repeated_centroids():
    rng = np.random.default_rng(6)
    points, centroids = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (20, 3))
    number, distance = nearest(points, centroids)
    every = ((points[:, None] - centroids) ** 2).sum(2)
    assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_odd_rows(spark):
    rows = [(1, None), (2, []), (3, [1.0]), (4, [1.0, None]), (5, [1.0, math.nan]), (6, [-math.inf, 1.0]), (7, [1.0, 2.0]), (7, [1.0, 2.0]), (None, [-0.001, 0.0])]
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], VECTORS)
    found = cluster_vectors(df, components=2).collect()
    assert sorted(str(r.vec_id) for r in found) == ["7", "7", "None"] and all(r.distance == r.inertia == 0 for r in found)
    assert {tuple(r.centroid) for r in found} == {(256, 512), (-1, 0)}
    assert cluster_vectors(df.limit(0)).count() == 0
