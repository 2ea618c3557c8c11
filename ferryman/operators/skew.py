"""Joins that stay even when one key holds a large share of the rows.

A frequent-items sketch reads only the key column and names every key above a chosen share of the
rows. There can be no more than one over that share, whatever the size of the table. Rows of those
keys are dealt over all partitions and meet a copy of their partner in each; all other rows are joined
as usual. Unlike splitting at run time, this works on any input of the join, and in every kind of join
that keeps or drops rows of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of the rows above which a key is dealt over all partitions.
HOT_SHARE = 0.005


def frequent_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """All non-null keys that hold more than ``share`` of the rows, and possibly some others; at most
    ``1 / share`` in all."""
    found = df.select(F.col(key).alias("key")).where("key IS NOT NULL").freqItems(["key"], share).first()
    return sorted(found["key_freqItems"] or []) if found else []


def spread_join(large: DataFrame, small: DataFrame, large_key: str, small_key: str, how: str, spread_by: str,
                share: float = HOT_SHARE, slices: int | None = None) -> DataFrame:
    """``large`` joined to ``small`` on equal keys, with frequent keys of ``large`` dealt over all partitions.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. ``spread_by`` is a column of ``large`` that tells
    its rows apart, so that a repeated task deals them alike. ``small`` has few rows for each key; those
    of frequent keys are copied to every slice. Null keys meet nothing, and are dealt like frequent ones.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"rows of the small side would repeat in a join of kind {how}")
    slices = slices or int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = frequent_keys(large, large_key, share)
    is_hot = lambda c: c.isin(*hot) if hot else F.lit(False)
    key: Column = F.col(large_key)
    dealt = large.withColumn("_slice", F.when(key.isNull() | is_hot(key), F.pmod(F.xxhash64(F.lit(7), spread_by), slices))
                             .otherwise(0).cast("int"))
    last = F.when(is_hot(F.col(small_key)), slices - 1).otherwise(0)
    copies = small.withColumn("_copy", F.explode(F.sequence(F.lit(0), last)))
    return dealt.join(copies, (F.col(large_key) == F.col(small_key)) & (F.col("_slice") == F.col("_copy")), how) \
        .drop("_slice", "_copy")
