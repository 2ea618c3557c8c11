"""Key-level helpers: survivor selection, key pairing, presence classes and the smallest
keys of a table.

``first_per_key`` picks one row per key with an aggregate over a struct whose leading
fields encode the order. Unlike a window it combines on the map side before the shuffle,
so a key holding a third of all rows collapses to one row per task before it is sent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One sort term: (column, "asc" | "desc"). Nulls always sort last.
SortTerm = tuple[str | Column, str]


def _sort_fields(df: DataFrame, order: Sequence[SortTerm]) -> list[Column]:
    fields = []
    for i, (c, direction) in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(col.isNull().alias(f"_n{i}"))
        if direction == "asc":
            fields.append(col.alias(f"_v{i}"))
        elif direction == "desc":
            # Descending on numbers and timestamps: ascending on the negated value.
            dtype = df.select(col).schema[0].dataType
            if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                fields.append((-F.unix_micros(col.cast("timestamp"))).alias(f"_v{i}"))
            elif isinstance(dtype, T.IntegralType):
                # Negated as a decimal, so the smallest 64-bit value cannot overflow.
                fields.append((-col.cast("decimal(20,0)")).alias(f"_v{i}"))
            elif isinstance(dtype, T.NumericType):
                fields.append((-col).alias(f"_v{i}"))
            else:
                raise TypeError(f"descending order needs a number or timestamp, got {dtype}")
        else:
            raise ValueError(f"unknown sort direction: {direction}")
    return fields


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[SortTerm]) -> DataFrame:
    """One row per distinct ``keys`` (null keys forming one group): the first row by
    ``order``, nulls last. Rows that tie on every term are interchangeable, so list
    enough terms to make the survivor unique when that matters."""
    payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*_sort_fields(df, order), F.struct(*payload).alias("_row")))
    picked = df.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload])


def presence(source_key: Column, target_key: Column) -> Column:
    """'both', 'source_only' or 'target_only' after a full outer join."""
    return (
        F.when(source_key.isNotNull() & target_key.isNotNull(), F.lit("both"))
        .when(source_key.isNotNull(), F.lit("source_only"))
        .otherwise(F.lit("target_only"))
    )


def pair_by_key(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Full outer join of two tables that are unique on ``key``, with a presence class.

    Both inputs must carry ``key`` plus disjoint value columns; the output has ``key``,
    ``presence`` and all value columns.
    """
    s = source.withColumn("_sk", F.col(key))
    t = target.withColumn("_tk", F.col(key)).withColumnRenamed(key, "_tkey")
    joined = s.join(t, s[key] == t["_tkey"], "full_outer")
    return joined.select(
        F.coalesce(F.col("_sk"), F.col("_tk")).alias(key),
        presence(F.col("_sk"), F.col("_tk")).alias("presence"),
        *[c for c in source.columns if c != key],
        *[c for c in target.columns if c != key],
    )


def smallest_distinct(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct non-null integers of ``column``, ascending.

    Each task keeps only its own ``n`` smallest distinct values, so the shuffle carries at
    most ``n`` values per task instead of every distinct value; the global answer is
    always among them.
    """
    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.array([], dtype=np.int64)
        for pdf in batches:
            values = pdf[column].dropna().to_numpy(dtype=np.int64)
            best = np.unique(np.concatenate([best, values]))[:n]
        yield pd.DataFrame({column: best})

    # Nulls go first: a column with nulls would reach Python as floating-point numbers.
    local = df.where(F.col(column).isNotNull()).select(F.col(column).cast("bigint").alias(column)) \
        .mapInPandas(smallest, f"{column} bigint")
    return local.distinct().orderBy(column).limit(n)
