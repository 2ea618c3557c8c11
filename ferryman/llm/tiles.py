"""Comparing all rows of a group in blocks, without a row per pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_tiles(rows: DataFrame, group: str, key: str, rows_per_tile: int) -> DataFrame:
    """Copies every row to each pair of tiles that its own tile takes part in.

    The rows of a ``group`` are dealt by ``key`` into tiles of about ``rows_per_tile``. Adds ``tile_a``
    <= ``tile_b``, the pair, and ``second``, which says that a row belongs to ``tile_b`` only. Sorted
    and partitioned by pair, so that a group of any size is spread over many tasks.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / rows_per_tile).cast("int").alias("_tiles"))
    own, other = F.col("_own"), F.col("_other")
    return (rows.join(sizes, group)
            .withColumn("_own", F.pmod(F.xxhash64(F.lit(3), key), F.col("_tiles")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
            .withColumns({"tile_a": F.least(own, other), "tile_b": F.greatest(own, other), "second": own > other})
            .drop("_own", "_other", "_tiles")
            .repartition(group, "tile_a", "tile_b").sortWithinPartitions(group, "tile_a", "tile_b"))


def tile_groups(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """The rows of one pair of tiles after another."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in (group, "tile_a", "tile_b")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(keys[:, begin])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)
