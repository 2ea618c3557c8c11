"""Each migration rule on small made-up tables, seen to pass and to fail."""

from __future__ import annotations

import datetime as dt

from ferryman.operators import checks

WIDE = ("customer_id bigint, full_name string, email string, country string, "
        "signup_ts timestamp, order_id bigint, product_name string, order_amount double, "
        "order_status string, normalized_status string, created_at timestamp")
T0 = dt.datetime(2024, 1, 1)


def _target(spark, rows):
    full = [(c, n, e, "USA", T0, o, "P", 1.0, "DONE", "completed", T0) for c, n, e, o in rows]
    return spark.createDataFrame(full, WIDE)


def test_row_count(spark):
    three = spark.range(3)
    assert checks.check_row_count(three, spark.range(3)).collect()[0].passed
    r = checks.check_row_count(three, spark.range(4)).collect()[0]
    assert (r.passed, r.source_count, r.target_count) == (False, 3, 4)


def test_entity_count(spark):
    source = spark.createDataFrame([("1",), ("2",)], "customer_id string")
    ok = _target(spark, [(1, "a", "x", 10), (2, "b", "y", 11), (2, "b", "y", 12)])
    assert checks.check_entity_count(source, ok).collect()[0].passed
    bad = _target(spark, [(1, "a", "x", 10)])
    assert not checks.check_entity_count(source, bad).collect()[0].passed


def test_no_duplicates(spark):
    consistent = _target(spark, [(1, "a", "x", 10), (1, "a", "x", 11), (2, "b", None, 12),
                                 (2, "b", None, 13)])
    r = checks.check_no_duplicates(consistent).collect()[0]
    assert (r.passed, r.duplicate_count, r.columns) == (True, 0, ["customer_id"])
    conflicting = _target(spark, [(1, "a", "x", 10), (1, "a", "z", 11), (2, "b", "y", 12)])
    r = checks.check_no_duplicates(conflicting).collect()[0]
    assert (r.passed, r.duplicate_count) == (False, 1)


def test_not_null(spark):
    ok = _target(spark, [(1, "a", "", 10)])
    r = checks.check_not_null(ok).collect()[0]
    assert r.passed and r.null_counts == {"customer_id": 0, "order_id": 0, "email": 0}
    bad = _target(spark, [(1, "a", None, 10), (2, "b", None, 11)])
    r = checks.check_not_null(bad).collect()[0]
    assert not r.passed and r.null_counts["email"] == 2


def test_not_null_counts_nan_for_doubles(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    r = checks.check_not_null(df, ["x"], "x_not_null").collect()[0]
    assert r.null_counts == {"x": 2}


def test_suite_passes_on_clean_tables(spark):
    source = spark.createDataFrame([("1",), ("2",)], "customer_id string")
    orders = spark.range(3)
    target = _target(spark, [(1, "a", "x", 10), (2, "b", "y", 11), (2, "b", "y", 12)])
    rules = {r.name: r.passed for r in checks.rule_suite(source, orders, target).collect()}
    assert rules == {"customer_count_match": True, "order_count_match": True,
                     "no_duplicate_customer_ids": True, "critical_fields_not_null": True}
