"""Quarantine operators: rows that cannot be migrated faithfully, kept with a reason
instead of silently becoming nulls, and the typed scan used by validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryman.functions.columns import (
    is_blank,
    key_problem,
    null_tokens,
    parse_iso_timestamp,
    parse_key,
)

CUSTOMER_RAW_COLUMNS = ["customer_id", "full_name", "email", "country", "signup_ts"]


def customer_key_quarantine(raw_customers: DataFrame) -> DataFrame:
    """Export rows whose key is not a 64-bit integer: 'missing' or 'not_integer'."""
    reason = key_problem("customer_id")
    return raw_customers.select(*CUSTOMER_RAW_COLUMNS, reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def bad_time_texts(df: DataFrame, table: str, key: F.Column, column: str) -> DataFrame:
    text = F.col(column)
    bad = text.isNotNull() & ~is_blank(text) & parse_iso_timestamp(text).isNull()
    return df.where(bad).select(
        F.lit(table).alias("source_table"), key.cast("string").alias("record_key"),
        F.lit(column).alias("column_name"), text.alias("raw_value"))


def bad_timestamp_quarantine(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Present, non-blank time texts that are not ISO dates or date-times of a real
    instant, from the export's signup_ts and the orders' created_at."""
    return bad_time_texts(raw_customers, "crm_customers", F.col("customer_id"), "signup_ts") \
        .unionByName(bad_time_texts(orders, "shop_orders", F.col("order_id"), "created_at"))


def customers_typed_scan(raw_customers: DataFrame) -> DataFrame:
    """The export as validation reads it: typed key, missing-value tokens as null, other
    text verbatim (signup_ts stays text)."""
    return raw_customers.select(
        parse_key("customer_id").alias("customer_id"),
        *[null_tokens(c).alias(c) for c in ["full_name", "email", "country", "signup_ts"]],
    )
