"""Clusters against plain k-means in Python, on vectors made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ferryman.llm import vector_cells

SCHEMA = "vec_id bigint, vector array<float>, cluster string, cells string"


def plain_clusters(rows, clusters, rounds, dimensions):
    """(vec_id, cluster, squared distance) of every usable row, and the centroids."""
    kept = [(i, tuple(math.floor(64 * x) for x in v)) for i, v in rows
            if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: digest(r[0]))[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v), []).append(v)
        centroids = [tuple(sum(x) // len(members[c]) for x in zip(*members[c], strict=True)) if c in members else old
                     for c, old in enumerate(centroids)]
    return sorted((i, nearest(v), apart(v, centroids[nearest(v)])) for i, v in kept), centroids


def test_clusters_equal_plain_k_means(spark):
    rng = random.Random(3)
    for dimensions, clusters in ((8, 5), (7, 16)):
        middles = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(6)]
        vectors = [[float(np.float32(m + rng.gauss(0, 0.3))) for m in rng.choice(middles)] for _ in range(600)]
        vectors += [vectors[0]] * 300 + [[1000.0] + [0.0] * (dimensions - 1), [0.0] * dimensions]
        vectors += [None, [], [1.0], [None] * dimensions, [math.nan] * dimensions, [math.inf] * dimensions]
        rows = list(enumerate(vectors))
        df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(4)
        got, centroids = vector_cells.cluster_vectors(spark, df, clusters=clusters, rounds=3, dimensions=dimensions)
        expected, middle = plain_clusters(rows, clusters, 3, dimensions)
        assert sorted(map(tuple, got.collect())) == expected
        assert centroids.tolist() == [list(c) for c in middle]


def test_few_vectors_and_none(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_cells.cluster_vectors(spark, empty)[0].collect() == []
    two = spark.createDataFrame([(1, [0.5] * 64, None, None), (1, [0.25] * 64, None, None), (None, [3e38] * 64, None, None)], SCHEMA)
    got, centroids = vector_cells.cluster_vectors(spark, two)
    assert len(centroids) == 3 and [r.distance for r in got.collect()] == [0, 0, 0]


def test_intervals_spare_most_comparisons():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-200, 200, (16, 64))
    vectors = (centroids[rng.integers(0, 16, 4000)] + rng.integers(-20, 20, (4000, 64))).astype(np.int32)
    edges = np.quantile(vectors, np.linspace(0, 1, vector_cells.CELLS + 1), axis=0).T.astype(np.int64)
    found, compared = vector_cells.nearest(vector_cells.packed_cells(vectors, edges), vectors, centroids,
                                           vector_cells.distance_tables(centroids, edges))
    assert (found == ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert compared < 400
