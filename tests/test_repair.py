"""Changes that repair the target, tables published in one step, and the accuracy of judges."""

from __future__ import annotations

import math

import pytest

from ferryman.operators import judge, repair
from ferryman.operators.migrate import WIDE_COLUMNS
from ferryman.plans import validation
from ferryman.plans.migration import wide_table
from ferryman.sources.published import publish, published_mark, read_published


def rows_of(df):
    return sorted(map(str, df.select(*WIDE_COLUMNS).collect()))


def test_applied_changes_give_the_expected_table_and_leave_nothing(spark, data_root):
    tables = f"{data_root}/odd"
    expected = wide_table(spark, tables)
    target = spark.read.parquet(f"{tables}/target_customer_orders.parquet")
    changes = repair.target_changes(expected, target)
    assert {r.action for r in changes.select("action").distinct().collect()} == {"insert", "update", "delete"}
    repaired = repair.repaired_target(target, changes)
    assert rows_of(repaired) == rows_of(expected)
    assert repair.target_changes(expected, repaired).count() == 0


def wide(spark, rows):
    """Made-up wide-table rows: (order_id, order_amount, email)."""
    filled = [{"order_id": i, "order_amount": a, "email": e} for i, a, e in rows]
    schema = spark.createDataFrame([], ", ".join(
        f"{c} {'bigint' if c.endswith('_id') else 'double' if c == 'order_amount' else 'string'}" for c in WIDE_COLUMNS)).schema
    return spark.createDataFrame([{c: r.get(c) for c in WIDE_COLUMNS} for r in filled], schema)


def test_each_kind_of_change(spark):
    expected = wide(spark, [(1, 1.0, "a"), (2, math.nan, None), (3, 3.0, "c"), (4, 4.0, "d"), (5, 5.0, None)])
    target = wide(spark, [(2, math.nan, None), (3, 3.0, "c"), (3, 3.0, "c"), (4, 4.0, "x"), (5, 5.0, ""), (6, 6.0, "f"), (6, 6.0, "f")])
    got = {r.order_id: (r.action, r.target_rows, r.email) for r in repair.target_changes(expected, target).collect()}
    assert got == {1: ("insert", 0, "a"), 3: ("update", 2, "c"), 4: ("update", 1, "d"), 5: ("update", 1, None),
                   6: ("delete", 2, None)}


def test_judges_are_held_against_exact_rows(spark):
    expected = wide(spark, [(1, 1.0, "a"), (2, 2.0, None), (3, 3.0, "c")])
    target = wide(spark, [(1, 1.0, "a"), (1, 1.0, "a"), (2, 2.0, None), (2, 2.5, None), (9, 1.0, None)])
    verdicts = spark.createDataFrame(
        [("m", 1, True, 0.5), ("m", 1, True, 1.0), ("m", 2, True, 0.9), ("m", 9, False, 0.1), ("n", 3, False, 0.2)],
        "model string, order_id bigint, equivalent boolean, confidence double")
    got = {tuple(r) for r in judge.judge_accuracy(verdicts, repair.order_agreement(expected, target)).collect()}
    assert got == {("m", True, True, 2, 0.75), ("m", True, False, 1, 0.9), ("m", False, False, 1, 0.1), ("n", False, False, 1, 0.2)}


def test_accuracy_counts_every_verdict(spark, small_tables):
    got = validation.judge_accuracy(spark, small_tables).collect()
    assert sum(r.replies for r in got) == validation.reply_verdicts(spark, small_tables).count()
    assert {r.exact_match for r in got} == {True, False}


def test_published_tables_change_in_one_step(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_published(spark, path) is None and published_mark(spark, path) is None
    publish(spark.range(3), path, 7)
    assert read_published(spark, path).count() == 3 and published_mark(spark, path) == 7
    failing = spark.range(5).selectExpr("if(id = 4, raise_error('stopped midway'), id) AS id")
    with pytest.raises(Exception, match="stopped midway"):
        publish(failing, path)
    assert read_published(spark, path).count() == 3
    publish(read_published(spark, path).where("id > 0"), path)
    assert [r.id for r in read_published(spark, path).orderBy("id").collect()] == [1, 2]
    assert published_mark(spark, path) is None


def test_causes_of_wrong_cells(spark):
    from ferryman.operators.defects import cell_cause
    # Made-up cells: column, expected, found, cause.
    cells = [("email", "a@x", None, "lost"), ("email", None, "", "added"), ("full_name", "Ann Lee", "ANN\u00a0 lee", "case_or_space"),
             ("full_name", "Ann Lee", "eeL nnA", "reversed"), ("full_name", "Ann Lee", "nn L", "cut"), ("full_name", "Ann", "", "cut"),
             ("full_name", "Ann", "Bob", "other"), ("created_at", "2024-01-01 10:00:00", "2024-01-01 15:45:00", "time_zone"),
             ("created_at", "2024-01-01 10:00:00", "2024-01-02 00:15:00", "other"), ("created_at", "2024-01-01", "2024-01-01 00:01:00", "other"),
             ("order_amount", "10.0", "1.0", "other"), ("order_amount", "10.0", "0.0", "other")]
    df = spark.createDataFrame(cells, "column_name string, e string, t string, cause string")
    got = df.select("cause", cell_cause(df.column_name, df.e, df.t).alias("found")).collect()
    assert [r.found for r in got] == [r.cause for r in got]


def test_defects_add_up(spark, data_root):
    tables = f"{data_root}/odd"
    causes = validation.migration_defect_causes(spark, tables).collect()
    per_column = {}
    for r in causes:
        per_column[r.column_name] = per_column.get(r.column_name, 0) + r.orders
    cells = {r.column_name: r["count"] for r in validation.column_mismatches(spark, tables).groupBy("column_name").count().collect()}
    whole = validation.key_reconciliation(spark, tables).where("presence <> 'both' OR target_rows > 1").count()
    assert per_column == cells | {None: whole}
