"""Sketch estimates and the typed scan against exact Python computations."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from ferryman.functions.columns import MISSING_TOKENS
from ferryman.plans import migration, validation


def _key(text):
    if text is None:
        return None
    t = text.strip(" ")
    return int(t) if re.fullmatch(r"[+-]?\d+", t) and -2**63 <= int(t) < 2**63 else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_within_five_percent(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    orders = pq.read_table(f"{tables}/shop_orders.parquet").column("customer_ref").to_pylist()
    target = pq.read_table(f"{tables}/target_customer_orders.parquet").column(
        "customer_id").to_pylist()
    exact = {"shop_orders": len({v for v in orders if v is not None}),
             "target_customer_orders": len({v for v in target if v is not None})}
    for r in validation.approx_distinct_customers(spark, tables).collect():
        assert abs(r.estimate - exact[r.table_name]) <= 0.05 * exact[r.table_name]
    keys = [_key(v) for v in pq.read_table(f"{tables}/crm_customers.parquet")
            .column("customer_id").to_pylist()]
    parsed = [k for k in keys if k is not None]
    r = migration.approx_duplicate_keys(spark, tables).collect()[0]
    assert r.parsed_rows == len(parsed)
    assert abs(r.estimate_distinct - len(set(parsed))) <= 0.05 * len(set(parsed))
    assert r.estimate_duplicates == r.parsed_rows - r.estimate_distinct


def test_typed_scan_matches_python(spark, data_root):
    tables = f"{data_root}/odd"
    rows = pq.read_table(f"{tables}/crm_customers.parquet").to_pylist()
    tokens = set(MISSING_TOKENS)
    want = sorted(((_key(r["customer_id"]),) + tuple(
        None if r[c] in tokens else r[c] for c in ("full_name", "email", "country", "signup_ts"))
        for r in rows), key=str)
    got = sorted((tuple(r) for r in migration.customers_typed_scan(spark, tables).collect()),
                 key=str)
    assert got == want


def test_order_ids_are_counted_in_all_partitions(spark):
    from ferryman.operators.reconcile import key_reconciliation

    orders = spark.range(100).withColumnRenamed("id", "order_id")
    target = spark.range(50, 120).withColumnRenamed("id", "order_id").union(orders.where("order_id = 60"))
    found = key_reconciliation(orders, target)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = {r.order_id: (r.presence, r.source_rows, r.target_rows) for r in found.collect()}
    assert len(rows) == 120 and rows[0] == ("source_only", 1, 0) and rows[60] == ("both", 1, 2)
    assert rows[119] == ("target_only", 0, 1)
