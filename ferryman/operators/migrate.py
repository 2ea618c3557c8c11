"""Migration operators: clean the customer export and the order table and join them into
the order-level wide table.

All steps are lazy DataFrame transformations. Only ``first_per_key`` shuffles on the
customer side, and the join is left to Catalyst: a broadcast when the customer side is
small by its statistics (adaptive execution re-checks the actual size), else a sort-merge
join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryman.functions.columns import (
    COUNTRY_MAP,
    STATUS_MAP,
    clean_country,
    lower_trim,
    normalize_status,
    parse_iso_timestamp,
    parse_key,
    title_case,
)
from ferryman.operators.keys import first_per_key
from ferryman.operators.skew import spread_join

CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "country", "signup_ts"]
ORDER_COLUMNS = [
    "order_id", "customer_id", "product_name", "order_amount", "order_status",
    "created_at", "normalized_status",
]
WIDE_COLUMNS = [
    "customer_id", "full_name", "email", "country", "signup_ts", "order_id",
    "product_name", "order_amount", "order_status", "normalized_status", "created_at",
]

# Survivor order among export rows of one customer: the latest signup, then the
# smallest cleaned name, email and country; nulls last throughout.
CUSTOMER_SURVIVOR_ORDER = [
    ("signup_ts", "desc"), ("full_name", "asc"), ("email", "asc"), ("country", "asc"),
]


def clean_customer_rows(raw: DataFrame, country_map: Mapping[str, str] = COUNTRY_MAP) -> DataFrame:
    """Row-by-row cleaning of the export (every column text); repeats are kept."""
    return raw.select(
        parse_key("customer_id").alias("customer_id"),
        title_case("full_name").alias("full_name"),
        lower_trim("email").alias("email"),
        clean_country("country", country_map).alias("country"),
        parse_iso_timestamp("signup_ts").alias("signup_ts"),
    )


def migrate_customers(raw: DataFrame, country_map: Mapping[str, str] = COUNTRY_MAP) -> DataFrame:
    """One cleaned row per parsed customer key; unparseable keys share the null key."""
    return first_per_key(clean_customer_rows(raw, country_map), ["customer_id"], CUSTOMER_SURVIVOR_ORDER)


def migrate_orders(orders: DataFrame, status_map: Mapping[str, str] = STATUS_MAP) -> DataFrame:
    """Cleaned orders, one per source row, with the normalized status; no deduplication."""
    return orders.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_ref").cast("bigint").alias("customer_id"),
        title_case("product_name").alias("product_name"),
        F.col("order_amount").cast("double").alias("order_amount"),
        F.col("order_status"),
        parse_iso_timestamp("created_at").alias("created_at"),
        normalize_status("order_status", status_map).alias("normalized_status"),
    )


def enrich_orders(migrated_orders: DataFrame, migrated_customers: DataFrame) -> DataFrame:
    """Left join of orders to unique customers: orphan orders keep null customer fields
    and customers without orders drop out."""
    customers = migrated_customers.where(F.col("customer_id").isNotNull())
    return migrated_orders.join(customers, "customer_id", "left").select(*WIDE_COLUMNS)


def customer_order_360(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """The order-level wide table from the raw export and the source order table.

    The customers come straight from the aggregate that selects survivors, where Spark doesn't split
    skewed partitions by itself; so orders of frequent customers are dealt out before the join.
    """
    customers = migrate_customers(raw_customers).where(F.col("customer_id").isNotNull()) \
        .withColumnRenamed("customer_id", "_customer")
    return spread_join(migrate_orders(orders), customers, "customer_id", "_customer", "left", "order_id") \
        .select(*WIDE_COLUMNS)
