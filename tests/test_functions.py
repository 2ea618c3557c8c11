"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ferryman.functions.columns import (
    canonical_value,
    clean_country,
    key_problem,
    normalize_status,
    null_tokens,
    parse_iso_timestamp,
    parse_key,
    recode,
    title_case,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_key(spark):
    assert _one(spark, [" 7 ", "x", "1.9", "", None, "+5", "99999999999999999999"],
                parse_key) == [7, None, None, None, None, 5, None]


def test_key_problem(spark):
    assert _one(spark, [None, "", "   ", "n/a", "1.9", " 7 "], key_problem) == [
        "missing", "missing", "missing", "not_integer", "not_integer", None]


def test_title_case(spark):
    assert _one(spark, [" o'neil mary-jane McKAY ", "ßne x", "a  b\t", ""], title_case) == [
        "O'neil Mary-jane Mckay", "SSne X", "A  B\t", ""]


def test_country_and_status(spark):
    assert _one(spark, [" France", " usa", "UAE ", None], clean_country) == [
        "france", "USA", "UAE", None]
    assert _one(spark, ["done", "ON_HOLD", None, "DONE", " DONE"], normalize_status) == [
        None, None, None, "completed", None]
    assert _one(spark, ["done", "ON_HOLD", None],
                lambda c: recode(c, {"DONE": "completed"}, "default", "unknown")) == [
        "unknown", "unknown", "unknown"]


def test_canonical_value(spark):
    assert _one(spark, [" Pending__Approval ", "canceled", "not done", "DONE"],
                canonical_value) == ["pending", "cancelled", "not done", "completed"]


def test_parse_iso_timestamp(spark):
    got = _one(spark, ["2024-01-01", "2024-01-01T10:00:00", "2024-02-30 08:00:00",
                       "yesterday", "31/12/2023 10:00", " 2024-01-01", "2024-01-01 10:00:00.5"],
               lambda c: F.date_format(parse_iso_timestamp(c), "yyyy-MM-dd HH:mm:ss.S"))
    assert got == ["2024-01-01 00:00:00.0", "2024-01-01 10:00:00.0", None, None, None, None,
                   "2024-01-01 10:00:00.5"]


def test_parse_iso_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, ["2024-03-10 02:30:00"],
                   lambda c: F.unix_seconds(parse_iso_timestamp(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1710037800]


def test_null_tokens(spark):
    assert _one(spark, ["NA", " NA", "n/a", "", "x", None], null_tokens) == [
        None, " NA", None, None, "x", None]


def test_long_fractions_are_cut_to_microseconds(spark):
    from ferryman.functions.columns import parse_iso_timestamp

    df = spark.createDataFrame([("2024-01-02 03:04:05.123456789012",)], "t string")
    assert df.select(parse_iso_timestamp("t").cast("string")).first()[0] == "2024-01-02 03:04:05.123456"
