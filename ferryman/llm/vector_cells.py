"""K-means over vectors of integers, steered by small approximations of the vectors (a VA-file).

Every dimension is cut into 16 cells that hold about equally many values, and a vector is stored as
its cells, four bits a dimension. For the centroids of a round, tables say how far any vector of a
cell can be from each centroid at least and at most. Summed over the dimensions they give an interval
of the distance to every centroid. Where one interval lies below all others the nearest centroid is
known; only where intervals overlap is the vector itself compared. Moving a centroid and reporting a
distance need the vectors of a cluster themselves, with one centroid each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.llm.text import landed
from ferryman.sources.tables import read_table

CELLS = 16
SCALE = 64
CLUSTERS, ROUNDS, DIMENSIONS = 16, 3, 64
# Components are held within this bound, so that every squared distance fits 64 bits.
LARGEST = 1 << 27


def _integers(column: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors of a list column as rows of integers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int32)


def _rows(column: pa.Array, dtype: type) -> np.ndarray:
    """The rows of a column of equally long binaries."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def cell_edges(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The edges of the cells, (dimensions, CELLS + 1): the least value, inner edges, the greatest.

    Every batch of vectors names its quantiles; their means are the inner edges. One row per edge
    reaches the driver.
    """
    def quantiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                edges = np.quantile(_integers(batch["vector"], dimensions), np.linspace(0, 1, CELLS + 1), axis=0)
                yield pa.RecordBatch.from_pydict({"edges": pa.array([edges.T.ravel()])})

    found = (vectors.select("vector").mapInArrow(quantiles, "edges array<double>")
             .select(F.posexplode("edges").alias("at", "edge")).groupBy("at")
             .agg(F.min("edge"), F.avg("edge"), F.max("edge")).collect())
    edges = np.zeros((dimensions * (CELLS + 1), 3))
    for at, *values in found:
        edges[at] = values
    least, mean, most = (edges[:, i].reshape(dimensions, -1) for i in range(3))
    return np.concatenate([least[:, :1], np.ceil(mean[:, 1:-1]), most[:, -1:]], axis=1).astype(np.int64)


def packed_cells(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The cells of every vector, two dimensions a byte. Cell ``i`` of a dimension holds the values
    from edge ``i`` up to, but without, edge ``i + 1``; the last one includes the greatest value."""
    cells = np.stack([np.searchsorted(e[1:-1], v, "right") for e, v in zip(edges, vectors.T, strict=True)], axis=1)
    if cells.shape[1] % 2:
        cells = np.pad(cells, ((0, 0), (0, 1)))
    return (cells[:, ::2] * CELLS + cells[:, 1::2]).astype(np.uint8)


def distance_tables(centroids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest share of the squared distance by byte of ``packed_cells``, its value and centroid."""
    below, above = edges[:, :-1, None], edges[:, 1:, None]
    at = centroids.T[:, None, :]
    outside = np.maximum(np.maximum(below - at, at - above), 0)
    tables = outside ** 2, np.maximum(np.abs(at - below), np.abs(at - above)) ** 2
    if len(edges) % 2:
        tables = tuple(np.concatenate([t, np.zeros_like(t[:1])]) for t in tables)
    least, most = ((t[::2, :, None] + t[1::2, None]).reshape(len(t) // 2, CELLS * CELLS, len(centroids)) for t in tables)
    return least, most


def nearest(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray,
            tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, int]:
    """The nearest centroid of every vector, the smaller number on ties, and how many vectors were compared."""
    low, high = (sum(table[i][cells[:, i]] for i in range(cells.shape[1])) for table in tables)
    possible = low <= high.min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    full = vectors[open_rows].astype(np.int64)
    # The square of the vector itself is the same for all centroids.
    found[open_rows] = ((centroids ** 2).sum(axis=1) - 2 * full @ centroids.T).argmin(axis=1)
    return found, len(open_rows)


def cluster_vectors(spark: SparkSession, vectors: DataFrame, *, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """Assigns ``vectors`` (vec_id, vector) to centroids and returns them with the centroids.

    Components become ``floor(64 * x)``. Vectors of another length than ``dimensions``, and vectors that
    are null or hold a null or non-finite component, are left out. The first centroids are the vectors
    whose ids come first by SHA-256. A round assigns every vector to its nearest centroid, the smaller
    number on ties, and moves each centroid that has vectors to the floor of their mean; after the last
    round they are assigned once more. Returns one row per vector: vec_id, cluster and distance (squared).

    Repeated ids are vectors of their own. With fewer vectors than ``clusters`` there are fewer
    centroids; without any, the result is empty. Components beyond two million in size count as that.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select("vec_id", "vector").where((F.size("vector") == dimensions) & F.forall("vector", finite))
    edges = cell_edges(usable, dimensions)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _integers(batch["vector"], dimensions)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([r.tobytes() for r in packed_cells(rows, edges)], pa.binary()),
                 pa.array([r.tobytes() for r in rows], pa.binary())], ["vec_id", "cells", "vector"])

    stored = landed(spark, usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector").mapInArrow(
        describe, "vec_id bigint, cells binary, vector binary"), "vector-cells")
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = stored.select("vector", order.alias("order")).orderBy(F.asc_nulls_last("order"), "vector").limit(clusters)
    centroids = np.array([np.frombuffer(r.vector, np.int32) for r in first.collect()], np.int64).reshape(-1, dimensions)

    for _ in range(rounds if len(centroids) else 0):
        totals = stored.mapInArrow(_cluster_sums(centroids, edges), "cluster int, at int, total bigint")
        sums = np.zeros((len(centroids), dimensions + 1), object)
        for cluster, at, total in totals.groupBy("cluster", "at").agg(F.sum("total")).collect():
            sums[cluster, at] = total
        centroids = np.array([[int(x) // int(s[-1]) for x in s[:-1]] if s[-1] else c.tolist()
                              for s, c in zip(sums, centroids, strict=True)], np.int64)
    return stored.mapInArrow(_distances(centroids, edges), "vec_id bigint, cluster int, distance bigint"), centroids


def _cluster_sums(centroids: np.ndarray, edges: np.ndarray):
    """Per task, the sum of every component and, behind them, the number of vectors of each cluster."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = distance_tables(centroids, edges)
        sums = np.zeros((len(centroids), len(edges) + 1), np.int64)
        for batch in batches:
            vectors = _rows(batch["vector"], np.int32)
            found = nearest(_rows(batch["cells"], np.uint8), vectors, centroids, tables)[0]
            for cluster in np.unique(found):
                members = vectors[found == cluster]
                sums[cluster, :-1] += members.sum(axis=0, dtype=np.int64)
                sums[cluster, -1] += len(members)
        cluster, at = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"cluster": cluster.astype(np.int32), "at": at.astype(np.int32),
                                          "total": sums[cluster, at]})
    return add


def _distances(centroids: np.ndarray, edges: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = distance_tables(centroids, edges)
        for batch in batches:
            vectors = _rows(batch["vector"], np.int32)
            found = nearest(_rows(batch["cells"], np.uint8), vectors, centroids, tables)[0] if len(vectors) else []
            apart = vectors - centroids[found] if len(vectors) else np.zeros((0, 1), np.int64)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(found, pa.int32()),
                                              pa.array((apart ** 2).sum(axis=1), pa.int64())],
                                             ["vec_id", "cluster", "distance"])
    return assign


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings by cluster, with the squared distances summed over the cluster and over all, and
    a digest of the cluster's centroid."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    assigned, centroids = cluster_vectors(spark, vectors)
    assigned = landed(spark, assigned, "vector-clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    inertia = [int(inertia.get(c, 0)) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return assigned.select("*", of_cluster(inertia, "bigint").alias("cluster_inertia"),
                           F.lit(sum(inertia)).cast("bigint").alias("inertia"),
                           of_cluster(digests, "string").alias("centroid_sha256"))
