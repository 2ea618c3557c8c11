"""The difference between the landed target and the table a correct migration gives, as changes that
can be applied.

``expected`` is unique by order_id. The target may hold an order several times, so its rows are compared
one by one and then counted per order; both steps use the same partitioning by order_id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryman.operators.migrate import WIDE_COLUMNS

VALUE_COLUMNS = [c for c in WIDE_COLUMNS if c != "order_id"]


def order_agreement(expected: DataFrame, target: DataFrame) -> DataFrame:
    """Per order of the target: its target_rows, whether the source has it (in_source), and whether
    every row equals the expected one in all columns (exact). Null equals null and NaN equals NaN."""
    right = expected.select(F.col("order_id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in VALUE_COLUMNS])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VALUE_COLUMNS])
    compared = target.select(*WIDE_COLUMNS).join(right, F.col("order_id") == F.col("_id"), "left")
    return compared.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("target_rows"), F.bool_and(F.col("_id").isNotNull()).alias("in_source"),
        F.bool_and(F.col("_id").isNotNull() & same).alias("exact"))


def target_changes(expected: DataFrame, target: DataFrame) -> DataFrame:
    """Every order to insert, update or delete so that the target equals ``expected``.

    One row per order: action, target_rows (rows it has now) and the expected values, null for a delete.
    An order that the target holds more than once is an update even if its rows are right.
    """
    found = order_agreement(expected, target).withColumnRenamed("order_id", "_target_id")
    joined = expected.join(found, F.col("order_id") == F.col("_target_id"), "full_outer")
    action = (F.when(F.col("_target_id").isNull(), "insert").when(F.col("order_id").isNull(), "delete")
              .when((F.col("target_rows") > 1) | ~F.col("exact"), "update"))
    return joined.withColumn("action", action).where(F.col("action").isNotNull()).select(
        F.coalesce("order_id", "_target_id").alias("order_id"), "action",
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"), *VALUE_COLUMNS)


def repaired_target(target: DataFrame, changes: DataFrame) -> DataFrame:
    """``target`` after ``changes``: rows of the listed orders go, inserted and updated orders come."""
    untouched = target.select(*WIDE_COLUMNS).join(changes.select("order_id"), "order_id", "left_anti")
    return untouched.select(*WIDE_COLUMNS).unionByName(changes.where("action <> 'delete'").select(*WIDE_COLUMNS))
