"""Maps, policies and layouts of a migration, and customer exports in CSV."""

from __future__ import annotations

import csv
import json

import pytest

from ferryman.operators.policy import with_reasons
from ferryman.plans import migration
from ferryman.plans.settings import Settings
from ferryman.sources.layout import read_clustered, write_clustered

# Made-up export rows with what CSV finds hard.
EXPORT = [["1", ' ann "the" lee ', "a,b@x.com", "U.S.A.", "2024-01-01"], ["2", "two\nlines\r\nhere", "back\\slash\\", " usa", ""],
          ["3", "", "", "", "2024-01-02T10:00"], ["4", '"', ",", "\\", None]]


def test_csv_exports_are_read_as_written(spark, tmp_path):
    from ferryman.sources.files import read_csv_raw
    for part in (0, 1):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(["customer_id", "full_name", "email", "country", "signup_ts"])
            writer.writerows(EXPORT[part::2])
    got = read_csv_raw(spark, str(tmp_path), null_text="").replace("", None).orderBy("customer_id").collect()
    assert [[v or "" for v in r] for r in got] == [[v or "" for v in r] for r in EXPORT]


def test_maps_are_settings(spark, tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps({"status_map": {"ON_HOLD": "waiting"}, "country_map": {"u.s.a.": "USA"}}))
    settings = Settings.from_file(str(path))
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([["customer_id", "full_name", "email", "country", "signup_ts"], *EXPORT])
    orders = spark.createDataFrame([(1, 1, "lamp", 1.0, "ON_HOLD", None), (2, 2, None, None, "DONE", None)], migration.ORDER_TABLE_SCHEMA)
    rows = migration.migrate_csv_export(spark, str(tmp_path / "export.csv"), orders, str(tmp_path / "out"), settings)
    assert {(r.order_id, r.normalized_status, r.country) for r in rows.collect()} == {(1, "waiting", "USA"), (2, None, "usa")}
    path.write_text('{"threshold": 1}')
    with pytest.raises(ValueError, match="unknown settings: threshold"):
        Settings.from_file(str(path))


def test_policies_hold_back_only_what_they_forbid(spark):
    customers = spark.createDataFrame([("1", "a"), (" 1 ", "a"), ("2", "b"), ("x", None), ("x", None)], "customer_id string, email string")
    wide = spark.createDataFrame([(10, 1, None), (11, 2, "b"), (12, 3, None), (13, 2, " "), (14, None, "c")],
                                 "order_id bigint, customer_id bigint, email string")
    reasons = lambda *allowed: {r.order_id: r.reason for r in with_reasons(wide, customers, *allowed).collect()}
    assert reasons() == {10: "duplicate_customer_id", 11: None, 12: "missing_email", 13: "missing_email", 14: None}
    assert reasons(True, False) == {10: "duplicate_customer_id", 11: None, 12: None, 13: None, 14: None}
    assert reasons(False, True) == {10: "missing_email", 11: None, 12: "missing_email", 13: "missing_email", 14: None}
    assert set(reasons(True, True).values()) == {None}


def test_clustered_tables_join_without_a_shuffle(spark, tmp_path):
    for name in ("a", "b"):
        write_clustered(spark.range(500).selectExpr("id % 90 AS k", f"id AS {name}"), str(tmp_path / name), "k", 4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("a", "b"):
            # As in a later session, which knows only the files.
            table = [t.name for t in spark.catalog.listTables() if spark.table(t.name).columns[-1] == name][0]
            spark.sql(f"DROP TABLE {table}")
        a, b = (read_clustered(spark, str(tmp_path / name)) for name in ("a", "b"))
        joined = a.join(b.groupBy("k").count(), "k")
        assert joined.count() == 500
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
