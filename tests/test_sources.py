"""CSV and JSON sinks read back what they wrote."""

from __future__ import annotations

from ferryman.sources.files import read_csv_raw, read_csv_typed, read_json, write_csv, write_json


def test_csv_round_trip_keeps_padding_and_empty(spark, tmp_path):
    # Made-up export rows with padding, an empty field and a null.
    rows = [(" 7 ", " Mary  Jane\t", ""), ("n/a", None, "NA")]
    df = spark.createDataFrame(rows, "customer_id string, full_name string, email string")
    path = str(tmp_path / "export")
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv_raw(spark, path).collect())
    assert back == sorted([(" 7 ", " Mary  Jane\t", ""), ("n/a", None, "NA")])
    typed = read_csv_typed(spark, path, "customer_id bigint, full_name string, email string")
    assert sorted((tuple(r) for r in typed.collect()), key=str) == sorted(
        [(7, " Mary  Jane\t", None), (None, None, None)], key=str)


def test_json_round_trip_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None)], "a bigint, b string")
    path = str(tmp_path / "report")
    write_json(df, path)
    assert [tuple(r) for r in read_json(spark, path, "a bigint, b string").collect()] == [(1, None)]


def test_read_json_if_present(spark, tmp_path):
    from ferryman.sources.files import read_json_if_present

    assert read_json_if_present(spark, str(tmp_path / "nothing"), "a bigint") is None
    path = str(tmp_path / "some")
    write_json(spark.createDataFrame([(1,)], "a bigint"), path)
    assert [r.a for r in read_json_if_present(spark, path, "a bigint").collect()] == [1]


def test_sqlite_table_is_read_whole_in_ranges(spark, tmp_path):
    import sqlite3

    from ferryman.sources.sql_table import read_sqlite_table

    path = str(tmp_path / "shop.db")
    with sqlite3.connect(path) as database:
        database.execute("CREATE TABLE orders (order_id INTEGER, order_status TEXT)")
        database.executemany("INSERT INTO orders VALUES (?, ?)", [(None, "lost"), *((i * i, "DONE") for i in range(200))])
    df = read_sqlite_table(spark, path, "orders", "order_id", "order_id bigint, order_status string", num_partitions=5)
    assert df.rdd.getNumPartitions() == 5
    assert sorted(r.order_id for r in df.where("order_id IS NOT NULL").collect()) == [i * i for i in range(200)]
    assert df.count() == 201


def test_orders_without_a_key_are_quarantined(spark, tmp_path):
    from ferryman.plans.migration import extract_orders

    rows = spark.createDataFrame([(1, 2, " lamp ", "1.5"), (None, 3, "x", None), (4, None, "y", "much")],
                                 "order_id bigint, customer_ref bigint, product_name string, order_amount string")
    source = rows.selectExpr("*", "'DONE' AS order_status", "'soon' AS created_at")
    assert [tuple(r) for r in extract_orders(source, str(tmp_path)).collect()] == [(1, 2, " lamp ", 1.5, "DONE", "soon")]
    rejects = spark.read.parquet(f"{tmp_path}/rejects").collect()
    assert sorted((r.product_name, r.order_amount, r.missing_key) for r in rejects) == [("x", None, "order_id"), ("y", "much", "customer_ref")]
