"""Joins in which one key holds a large share of the rows."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import functions as F

from ferryman.operators import migrate, reconcile
from ferryman.operators.skew import frequent_keys, spread_join


@pytest.fixture
def shuffled_joins(spark):
    """Neither broadcasts nor run-time splitting, so the plan alone decides where rows go."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def hot_orders(spark, n=40_000):
    """Made-up orders: 30 % belong to one customer, 10 % to none."""
    ref = "CASE WHEN id % 10 < 3 THEN 1 WHEN id % 10 = 3 THEN NULL ELSE 2 + id % 997 END"
    return spark.range(n).selectExpr(
        "id AS order_id", f"{ref} AS customer_ref", "'lamp' AS product_name", "1.0D AS order_amount",
        "'DONE' AS order_status", "'2024-01-01' AS created_at")


def customers(spark):
    return spark.range(1, 900).selectExpr("cast(id AS string) AS customer_id", "'ann lee' AS full_name", "'a@x.com' AS email",
                                          "'uk' AS country", "'2024-01-01' AS signup_ts")


def test_frequent_keys_are_found(spark):
    keys = frequent_keys(hot_orders(spark), "customer_ref", 0.05)
    assert 1 in keys and len(keys) <= 20
    assert frequent_keys(spark.createDataFrame([], "k bigint"), "k") == []


def test_no_partition_gets_the_hot_customer(spark, shuffled_joins):
    wide = migrate.customer_order_360(customers(spark), hot_orders(spark))
    rows = [r["count"] for r in wide.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 40_000 and max(rows) < 2 * median(rows)
    assert wide.where("full_name = 'Ann Lee'").count() == hot_orders(spark).where("customer_ref < 900").count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_results_equal_a_plain_join(spark, how):
    orders = hot_orders(spark, 3000).select("order_id", "customer_ref")
    small = spark.range(900).selectExpr("id AS k").union(spark.range(1, 3).selectExpr("id AS k"))
    plain = orders.join(small, F.col("customer_ref") == F.col("k"), how)
    got = spread_join(orders, small, "customer_ref", "k", how, "order_id")
    assert got.columns == plain.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))


def test_orders_without_customers(spark, shuffled_joins):
    got = reconcile.orphan_orders(hot_orders(spark), customers(spark))
    assert got.count() == hot_orders(spark).where("customer_ref >= 900 OR customer_ref IS NULL").count()
