"""One profile per customer from migrated customers and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryman.operators.reconcile import MONEY, money_sum

STATUSES = ("completed", "pending", "cancelled")
PROFILE_COLUMNS = ["customer_id", "full_name", "email", "country", "signup_ts", "orders", *(f"{s}_orders" for s in STATUSES),
                   "revenue", "first_order_at", "last_order_at", "last_order_id"]


def customer_profiles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Attributes, order counts, revenue and first and latest order of every customer on either side.

    ``customers`` is unique by customer_id; rows without one are left out. The latest order has the
    greatest created_at, one without a time coming before all others, then the greatest order_id.
    """
    latest = F.max(F.struct("created_at", "order_id"))
    totals = orders.where("customer_id IS NOT NULL").groupBy(F.col("customer_id").alias("_ref")).agg(
        F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col("normalized_status") == s).alias(f"{s}_orders") for s in STATUSES],
        money_sum("order_amount").alias("revenue"), F.min("created_at").alias("first_order_at"), latest.alias("latest"))
    joined = customers.where("customer_id IS NOT NULL").join(totals, F.col("customer_id") == F.col("_ref"), "full_outer")
    counts = ["orders", *(f"{s}_orders" for s in STATUSES)]
    return joined.select(
        F.coalesce("customer_id", "_ref").alias("customer_id"), "full_name", "email", "country", "signup_ts",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"), "first_order_at",
        F.col("latest.created_at").alias("last_order_at"), F.col("latest.order_id").alias("last_order_id"))
