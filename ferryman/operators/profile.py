"""Profiles of the migrated tables: sizes, distinct counts, revenue, value frequencies and
missing values. Each profile is one aggregate per table, so every table is scanned once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferryman.functions.columns import is_blank, normalize_status, parse_key
from ferryman.operators.reconcile import MONEY, money_sum

# Relative standard deviation of the HyperLogLog++ sketches; 1 % keeps estimates well
# inside a 5 % error bound while the sketch stays a few kilobytes per task.
APPROX_RSD = 0.01


def dataset_profile(wide: DataFrame) -> DataFrame:
    """Rows, distinct customers, revenue and orders per normalized status."""
    status = F.col("normalized_status")
    return wide.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        money_sum("order_amount").alias("total_revenue"),
        F.count_if(status == "completed").alias("completed_orders"),
        F.count_if(status == "pending").alias("pending_orders"),
        F.count_if(status == "cancelled").alias("cancelled_orders"),
        F.count_if(status.isNull()).alias("unmapped_orders"),
    )


def value_counts(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Frequency of each non-null value of ``column``, most frequent first, ties by value."""
    counts = (df.select(column).where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))
    return counts.orderBy(F.desc(count_name), F.asc(column))


def status_value_counts(orders: DataFrame) -> DataFrame:
    """Frequency of each non-null normalized status, most frequent first."""
    return value_counts(orders.select(normalize_status("order_status").alias("normalized_status")),
                        "normalized_status")


def revenue_by_country(wide: DataFrame) -> DataFrame:
    """Orders, distinct customers and revenue per cleaned country (null is one group)."""
    return wide.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum("order_amount").alias("revenue"),
    )


def approx_distinct_customers(orders: DataFrame, target: DataFrame,
                              rsd: float = APPROX_RSD) -> DataFrame:
    """Sketch-based distinct customer counts of the source orders and the target."""
    s = orders.agg(F.approx_count_distinct("customer_ref", rsd).cast("double").alias("estimate")) \
        .select(F.lit("shop_orders").alias("table_name"), "estimate")
    t = target.agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimate")) \
        .select(F.lit("target_customer_orders").alias("table_name"), "estimate")
    return s.unionByName(t)


def approx_duplicate_keys(raw_customers: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Parsed key rows (exact) against a sketch of distinct keys."""
    key = parse_key("customer_id")
    stats = raw_customers.select(key.alias("k")).where(F.col("k").isNotNull()).agg(
        F.count(F.lit(1)).alias("parsed_rows"),
        F.approx_count_distinct("k", rsd).cast("double").alias("estimate_distinct"))
    return stats.withColumn("estimate_duplicates",
                            F.col("parsed_rows") - F.col("estimate_distinct"))


def migration_row_counts(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of each table the migration writes: distinct parsed customer keys (all
    unparseable keys as one), and one row per order for both order tables."""
    c = raw_customers.select(parse_key("customer_id").alias("k")).agg(
        (F.count_distinct("k") + F.max(F.col("k").isNull().cast("int"))).alias("n"))
    o = orders.agg(F.count(F.lit(1)).alias("n"))
    return (c.select(F.lit("migrated_customers").alias("table_name"),
                     F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows"))
            .unionByName(o.select(F.lit("migrated_orders").alias("table_name"),
                                  F.col("n").alias("rows")))
            .unionByName(o.select(F.lit("customer_order_360").alias("table_name"),
                                  F.col("n").alias("rows"))))


def null_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, null_count, blank_count) for every column, from
    one aggregate over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(F.col(f.name))
        aggs.append(F.count_if(missing).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(F.col(f.name))).alias(f"_b{i}"))
    stats = df.agg(*aggs)
    rows = [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                 F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("null_count"),
                 (F.col(f"_b{i}") if isinstance(f.dataType, T.StringType)
                  else F.lit(None).cast("bigint")).alias("blank_count"))
        for i, f in enumerate(fields)
    ]
    return stats.select(F.inline(F.array(*rows)))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """null_profile_of for several tables, unioned."""
    parts = [null_profile_of(df, name) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


__all__ = [
    "MONEY",
    "approx_distinct_customers",
    "approx_duplicate_keys",
    "dataset_profile",
    "migration_row_counts",
    "null_profile",
    "null_profile_of",
    "revenue_by_country",
    "status_value_counts",
    "value_counts",
]
