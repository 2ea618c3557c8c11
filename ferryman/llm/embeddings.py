"""Near-duplicate embeddings by quantised tile products.

Vectors are rounded to 8-bit integers, and blocks of them are multiplied. The length of what
rounding took from a vector bounds how far the product can be from the true cosine, so only pairs
that may reach the threshold are computed again in double precision. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.llm.components import connected_components
from ferryman.llm.text import landed
from ferryman.llm.tiles import paired_tiles, tile_groups
from ferryman.sources.tables import read_table

THRESHOLD = 0.98
ROWS_PER_TILE = 2048
_PAIRS_AT_ONCE = 1 << 16


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scales, and the length of the rounding error of unit vectors.

    The codes are held as floating-point numbers, whose products of integers are exact at these
    sizes and run on fast matrix routines.
    """
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    exact = np.float32 if unit.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    return codes.astype(exact), scale, error


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` whose cosine reaches ``threshold``."""
    norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    codes_a, scale_a, error_a = _quantised(a / norm_a[:, None])
    codes_b, scale_b, error_b = _quantised(b / norm_b[:, None])
    near = (codes_a @ codes_b.T) * scale_a[:, None] * scale_b
    near += error_a[:, None] * (1 + error_b) + error_b + 1e-9
    i, j = np.nonzero(near >= threshold)
    kept = [np.zeros(0, bool)]
    for at in range(0, len(i), _PAIRS_AT_ONCE):
        x, y = i[at:at + _PAIRS_AT_ONCE], j[at:at + _PAIRS_AT_ONCE]
        kept.append(np.einsum("ij,ij->i", a[x], b[y]) / (norm_a[x] * norm_b[y]) >= threshold)
    kept = np.concatenate(kept)
    return i[kept], j[kept]


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that it reaches over the links ``i`` - ``j``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link_tiles(threshold: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tile_groups(batches, "kind"):
            table = table.sort_by("vec_id").combine_chunks()
            ids, copies, second = (table[c].to_numpy() for c in ("vec_id", "copies", "second"))
            values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
            vectors = values.reshape(len(ids), -1)
            one, two = (np.flatnonzero(~second), np.flatnonzero(second)) if second.any() else (np.arange(len(ids)),) * 2
            i, j = linked_pairs(vectors[one], vectors[two], threshold)
            i, j = one[i], two[j]
            if one is two:
                i, j = i[i < j], j[i < j]
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            some = np.flatnonzero(links)
            root = smallest_reachable(len(ids), i, j)
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})
    return link


def link_embeddings(spark: SparkSession, vectors: DataFrame, *, threshold: float = THRESHOLD,
                    rows_per_tile: int = ROWS_PER_TILE) -> DataFrame:
    """Links vectors with equal labels whose cosine in double precision reaches ``threshold``.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Returns one row per vector:
    vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable) and kept
    (the vector is its component's smallest). Vectors link with nothing if they or their label are
    null, if they are zero or hold null or non-finite values; vectors of different lengths do not link.
    Equal vectors are compared once and count as often as they stand in the table.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"),
                          F.xxhash64("label", F.size("embedding")).alias("kind"))
    distinct = landed(spark, rows.where("usable").groupBy("kind", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    found = landed(spark, paired_tiles(distinct, "kind", "vec_id", rows_per_tile)
                   .mapInArrow(_link_tiles(threshold), "vec_id bigint, links bigint, root bigint"), "vector-links")
    components = connected_components(spark, found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
               .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select(F.col("kind").alias("_kind"), F.col("embedding").alias("_embedding"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                       F.coalesce("component", "vec_id").alias("_component")))
    component = F.coalesce("_component", "vec_id")
    return (rows.join(classes, F.col("usable") & (F.col("kind") == F.col("_kind"))
                      & (F.col("embedding") == F.col("_embedding")), "left")
            .select("vec_id", F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_embeddings(spark, read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding"))
