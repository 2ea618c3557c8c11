"""Migration results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferryman.operators.migrate import customer_order_360, migrate_customers


def test_partitioning_does_not_change_results(spark, data_root):
    tables = f"{data_root}/odd"
    customers = spark.read.parquet(f"{tables}/crm_customers.parquet")
    orders = spark.read.parquet(f"{tables}/shop_orders.parquet")
    a = customer_order_360(customers, orders).collect()
    shuffled_customers = customers.repartition(7).orderBy(F.rand(3))
    shuffled_orders = orders.repartition(5, "customer_ref")
    b = customer_order_360(shuffled_customers, shuffled_orders).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_same_key_written_twice_keeps_later_signup(spark):
    # Made-up export rows: one customer exported twice with different padding.
    rows = [("7", "ann", "A@X.COM ", "usa", "2024-01-01 00:00:00"),
            (" 7 ", "ann", "new@x.com", "usa", "2024-02-01 00:00:00"),
            ("x", "bad key", None, None, None)]
    df = spark.createDataFrame(rows, "customer_id string, full_name string, email string, "
                                     "country string, signup_ts string")
    got = {r.customer_id: r.email for r in migrate_customers(df).collect()}
    assert got == {7: "new@x.com", None: None}
