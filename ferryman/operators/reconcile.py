"""Reconciliation of the target against its sources: key presence, duplicates, per-key
totals, mapping audits and cell-level mismatches.

Aggregations come before joins wherever possible, so each join sees at most one row per
key per side, and repeated keys are collapsed by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryman.functions.columns import (
    canonical_value,
    clean_country,
    normalize_status,
    parse_iso_timestamp,
    parse_key,
)
from ferryman.operators.frames import merge_one_row
from ferryman.operators.keys import first_per_key, presence
from ferryman.operators.migrate import WIDE_COLUMNS, customer_order_360
from ferryman.operators.skew import spread_join

MONEY = "decimal(38,2)"


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum of the non-null amounts, in cents; 0 when there are none."""
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(col.cast("decimal(38,6)"))
    return F.coalesce(F.round(total, 2), F.lit(0)).cast(MONEY)


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


# ----- orders by key ---------------------------------------------------------------------

def _dealt_ids(df: DataFrame) -> DataFrame:
    """The order ids of a table, dealt to all shuffle partitions.

    Compressed ids take a few bytes each. Partitions merged by size at run time would
    hold so many of them that counting takes gigabytes in one task; a given number of partitions stays.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select("order_id").repartition(parts, "order_id")


def key_reconciliation(orders: DataFrame, target: DataFrame) -> DataFrame:
    """Every order id of either side with its presence class and row counts."""
    s = _dealt_ids(orders).groupBy("order_id").agg(F.count(F.lit(1)).alias("source_rows"))
    t = (_dealt_ids(target).groupBy(F.col("order_id").alias("_tid"))
         .agg(F.count(F.lit(1)).alias("target_rows")))
    joined = s.join(t, s["order_id"] == t["_tid"], "full_outer")
    return joined.select(
        F.coalesce("order_id", "_tid").alias("order_id"),
        presence(F.col("order_id"), F.col("_tid")).alias("presence"),
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    )


def _presence_tally(source_keys: DataFrame, target_keys: DataFrame, prefix: str) -> DataFrame:
    s = source_keys.select(F.col("k").alias("_s")).distinct()
    t = target_keys.select(F.col("k").alias("_t")).distinct()
    joined = s.join(t, s["_s"] == t["_t"], "full_outer")
    return joined.agg(
        F.count_if(F.col("_s").isNotNull() & F.col("_t").isNotNull()).alias(prefix + "both"),
        F.count_if(F.col("_t").isNull()).alias(prefix + "source_only"),
        F.count_if(F.col("_s").isNull()).alias(prefix + "target_only"),
    )


def presence_counts(raw_customers: DataFrame, orders: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct orders and customers present on both sides or on one side only."""
    order_tally = _presence_tally(orders.select(F.col("order_id").alias("k")),
                                  target.select(F.col("order_id").alias("k")), "o_")
    customer_tally = _presence_tally(
        raw_customers.select(parse_key("customer_id").alias("k")).where(F.col("k").isNotNull()),
        target.select(F.col("customer_id").alias("k")).where(F.col("k").isNotNull()), "c_")
    stats = merge_one_row(order_tally, customer_tally)
    rows = []
    for entity, prefix in (("order", "o_"), ("customer", "c_")):
        for p in ("both", "source_only", "target_only"):
            rows.append(F.struct(F.lit(entity).alias("entity"), F.lit(p).alias("presence"),
                                 F.col(prefix + p).cast("bigint").alias("keys")))
    return stats.select(F.inline(F.array(*rows)))


def duplicate_target_orders(target: DataFrame) -> DataFrame:
    """Orders loaded more than once, with the number of copies and distinct versions.

    Repeated ids are found first from the id column alone; only their rows are then
    compared in full, so whole rows are never shuffled for the common single-copy case.
    """
    repeated = (target.groupBy(F.col("order_id").alias("_rid"))
                .agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1))
    candidates = target.join(repeated, target["order_id"] == repeated["_rid"], "left_semi")
    versions = candidates.groupBy(*WIDE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_order = versions.groupBy("order_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_order.where(F.col("copies") > 1).select("order_id", "copies", "versions")


def duplicate_source_customers(raw_customers: DataFrame) -> DataFrame:
    """Parsed customer keys exported more than once, with copies and distinct raw versions."""
    keyed = raw_customers.select(parse_key("customer_id").alias("customer_id"),
                                 "full_name", "email", "country", "signup_ts") \
        .where(F.col("customer_id").isNotNull())
    versions = keyed.groupBy("customer_id", "full_name", "email", "country", "signup_ts") \
        .agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy("customer_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("copies") > 1).select("customer_id", "copies", "versions")


def customer_reconciliation(orders: DataFrame, target: DataFrame) -> DataFrame:
    """Customers whose order count or revenue differs between source and target."""
    s = orders.groupBy(F.col("customer_ref").alias("_sk")).agg(
        F.count(F.lit(1)).alias("source_orders"), money_sum("order_amount").alias("source_revenue"))
    t = target.where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("_tk")) \
        .agg(F.count(F.lit(1)).alias("target_rows"),
             money_sum("order_amount").alias("target_revenue"))
    joined = s.join(t, s["_sk"] == t["_tk"], "full_outer")
    zero = F.lit(0).cast(MONEY)
    out = joined.select(
        F.coalesce("_sk", "_tk").alias("customer_id"),
        F.coalesce("source_orders", F.lit(0)).cast("bigint").alias("source_orders"),
        F.coalesce("source_revenue", zero).alias("source_revenue"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce("target_revenue", zero).alias("target_revenue"),
    )
    return out.where((F.col("source_orders") != F.col("target_rows"))
                     | (F.col("source_revenue") != F.col("target_revenue")))


def revenue_reconciliation(orders: DataFrame, target: DataFrame) -> DataFrame:
    """Order counts and revenue per normalized status, source against target."""
    s = orders.groupBy(normalize_status("order_status").alias("_ss")).agg(
        F.count(F.lit(1)).alias("source_orders"), money_sum("order_amount").alias("source_revenue"))
    t = target.groupBy(F.col("normalized_status").alias("_ts")).agg(
        F.count(F.lit(1)).alias("target_rows"), money_sum("order_amount").alias("target_revenue"))
    joined = s.join(t, s["_ss"].eqNullSafe(t["_ts"]), "full_outer")
    zero = F.lit(0).cast(MONEY)
    in_source = F.col("source_orders").isNotNull()
    out = joined.select(
        F.when(in_source, F.col("_ss")).otherwise(F.col("_ts")).alias("normalized_status"),
        F.coalesce("source_orders", F.lit(0)).cast("bigint").alias("source_orders"),
        F.coalesce("source_revenue", zero).alias("source_revenue"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce("target_revenue", zero).alias("target_revenue"),
    )
    return out.withColumn("difference",
                          (F.col("target_revenue") - F.col("source_revenue")).cast(MONEY))


# ----- mapping audits --------------------------------------------------------------------

def status_vocabulary(orders: DataFrame) -> DataFrame:
    """Every raw status with its canonical text, migrated value and frequency."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("order_status", canonical_value("order_status").alias("canonical"),
                         normalize_status("order_status").alias("normalized_status"), "rows")


def status_mapping_audit(orders: DataFrame, target: DataFrame) -> DataFrame:
    """Source raw status against target normalized status, with the expected mapping."""
    s = orders.select(F.col("order_id").alias("_sid"), "order_status")
    t = target.select("order_id", "normalized_status")
    joined = t.join(s, t["order_id"] == s["_sid"], "inner")
    counts = joined.groupBy("order_status", "normalized_status").agg(
        F.count(F.lit(1)).alias("rows"))
    expected = normalize_status("order_status")
    return counts.select("order_status", "normalized_status", expected.alias("expected"),
                         F.col("normalized_status").eqNullSafe(expected).alias("agrees"), "rows")


def country_mapping_audit(raw_customers: DataFrame, target: DataFrame) -> DataFrame:
    """Raw exported country against target country per customer, with the expected
    recoding."""
    keyed = raw_customers.select(
        parse_key("customer_id").alias("customer_key"),
        F.col("country").alias("source_country"),
        parse_iso_timestamp("signup_ts").alias("_signup"),
    ).where(F.col("customer_key").isNotNull())
    source = first_per_key(keyed, ["customer_key"],
                           [("_signup", "desc"), ("source_country", "asc")]).drop("_signup")
    tgt = target.select(F.col("customer_id").alias("_tk"),
                        F.col("country").alias("target_country")).distinct()
    joined = source.join(tgt, source["customer_key"] == tgt["_tk"], "inner")
    counts = joined.groupBy("source_country", "target_country").agg(
        F.count(F.lit(1)).alias("customers"))
    expected = clean_country("source_country")
    return counts.select("source_country", "target_country", expected.alias("expected"),
                         F.col("target_country").eqNullSafe(expected).alias("agrees"),
                         "customers")


# ----- cell-level comparison ------------------------------------------------------------

COMPARED_COLUMNS = ["customer_id", "full_name", "email", "country", "signup_ts",
                    "product_name", "order_amount", "order_status", "normalized_status",
                    "created_at"]


def column_mismatches(raw_customers: DataFrame, orders: DataFrame,
                      target: DataFrame) -> DataFrame:
    """One row per target cell that differs from a correct migration of the sources, for
    orders in the source and exactly once in the target."""
    expected = customer_order_360(raw_customers, orders)
    single = target.groupBy(F.col("order_id").alias("_oid")).agg(
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
    tgt = target.join(single, target["order_id"] == single["_oid"], "left_semi")
    e = expected.select("order_id", *[F.col(c).alias("e_" + c) for c in COMPARED_COLUMNS])
    t = tgt.select(F.col("order_id").alias("_tid"),
                   *[F.col(c).alias("t_" + c) for c in COMPARED_COLUMNS])
    joined = e.join(t, e["order_id"] == t["_tid"], "inner")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col("e_" + c).cast("string").alias("expected_value"),
                 F.col("t_" + c).cast("string").alias("target_value"),
                 null_safe_differs(F.col("e_" + c), F.col("t_" + c)).alias("_differs"))
        for c in COMPARED_COLUMNS
    ])
    exploded = joined.select("order_id", F.inline(cells))
    return exploded.where("_differs").drop("_differs")


# ----- customers against orders -------------------------------------------------------

def orphan_orders(orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Source orders whose customer is not in the export."""
    keys = raw_customers.select(parse_key("customer_id").alias("_k")).where(
        F.col("_k").isNotNull()).distinct()
    return spread_join(orders.select("order_id", "customer_ref"), keys, "customer_ref", "_k", "left_anti", "order_id")


def customers_without_orders(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Exported customers that no source order references, with their export row count."""
    keyed = raw_customers.select(parse_key("customer_id").alias("customer_id")) \
        .where(F.col("customer_id").isNotNull())
    per_key = keyed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    # Distinct references first: a customer with a third of all orders becomes one row
    # per task before the shuffle.
    refs = orders.select(F.col("customer_ref").alias("_ref")).distinct()
    return per_key.join(refs, per_key["customer_id"] == refs["_ref"], "left_anti")

