"""Why the landed target differs from a correct migration: every difference with its kind of defect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_COLUMNS = ("signup_ts", "created_at")
TEXT_COLUMNS = ("full_name", "email", "country", "product_name", "order_status", "normalized_status")
DEFECT_SCHEMA = "order_id bigint, column_name string, cause string"
QUARTER_HOUR, FOURTEEN_HOURS = 15 * 60 * 1_000_000, 14 * 3600 * 1_000_000


def _bare(c: Column) -> Column:
    """Lower-cased and without any Unicode white space."""
    return F.regexp_replace(F.lower(c), r"(?U)[\s\x{1C}-\x{1F}]+", "")


def cell_cause(column: Column, expected: Column, target: Column) -> Column:
    """The first kind of defect that explains a wrong cell; values are given as text."""
    text, time = column.isin(*TEXT_COLUMNS), column.isin(*TIME_COLUMNS)
    micros = lambda c: F.unix_micros(c.try_cast("timestamp"))
    apart = F.abs(micros(F.when(time, target)) - micros(F.when(time, expected)))
    return (F.when(target.isNull(), "lost").when(expected.isNull(), "added")
            .when(text & (_bare(target) == _bare(expected)), "case_or_space")
            .when(text & (target == F.reverse(expected)), "reversed")
            .when(text & F.contains(expected, target), "cut")
            .when(time & (apart <= FOURTEEN_HOURS) & (apart % QUARTER_HOUR == 0), "time_zone")
            .otherwise("other"))


def migration_defects(presence: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Every defect with its order, column and cause; the column is null for whole orders.

    ``presence`` has presence and target_rows per order, ``mismatches`` the wrong cells of orders that
    stand on both sides once.
    """
    whole = (F.when(F.col("presence") == "source_only", "missing").when(F.col("presence") == "target_only", "unexpected")
             .when(F.col("target_rows") > 1, "repeated"))
    orders = presence.select("order_id", F.lit(None).cast("string").alias("column_name"), whole.alias("cause")) \
        .where("cause IS NOT NULL")
    cells = mismatches.select("order_id", "column_name", cell_cause(
        F.col("column_name"), F.col("expected_value"), F.col("target_value")).alias("cause"))
    return orders.unionByName(cells)


def defect_causes(defects: DataFrame) -> DataFrame:
    """How many orders each defect concerns, and the first of them."""
    return defects.groupBy("column_name", "cause").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_id").alias("first_order_id"))
