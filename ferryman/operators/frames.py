"""Small plan-building helpers for one-row statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Each input is a global aggregate (one row). They are stacked with ``unionByName``
    and folded by a final global aggregate, so no join is needed and every input keeps
    its own partial aggregation.
    """
    types = {}
    for f in frames:
        for field in f.schema.fields:
            if field.name in types:
                raise ValueError(f"column {field.name} appears in two inputs")
            types[field.name] = field.dataType
    parts = [
        f.select(*[F.col(c) if c in f.columns else F.lit(None).cast(t).alias(c)
                   for c, t in types.items()])
        for f in frames
    ]
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in types])
