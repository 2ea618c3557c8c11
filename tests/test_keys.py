"""Key helpers against brute-force answers on small made-up rows."""

from __future__ import annotations

import random

from ferryman.operators.keys import first_per_key, smallest_distinct


def test_smallest_distinct_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.randint(-50, 50) for _ in range(400)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "k bigint").repartition(7)
    want = sorted({v for v in values if v is not None})[:5]
    assert [r.k for r in smallest_distinct(df, "k", 5).collect()] == want
    assert [r.k for r in smallest_distinct(df.limit(0), "k", 5).collect()] == []


def test_first_per_key_orders_with_nulls_last(spark):
    rows = [(1, 5, "b"), (1, None, "a"), (1, 5, "a"), (2, None, "z"), (None, 1, "q"),
            (None, 2, "r")]
    df = spark.createDataFrame(rows, "k bigint, t bigint, name string")
    got = {r.k: (r.t, r.name) for r in
           first_per_key(df, ["k"], [("t", "desc"), ("name", "asc")]).collect()}
    assert got == {1: (5, "a"), 2: (None, "z"), None: (2, "r")}


def test_first_per_key_descending_on_extreme_integers(spark):
    rows = [(1, -2**63), (1, 2**63 - 1), (2, -2**63)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {r.k: r.v for r in first_per_key(df, ["k"], [("v", "desc")]).collect()}
    assert got == {1: 2**63 - 1, 2: -2**63}


def test_value_counts_orders_by_count_then_value(spark):
    from ferryman.operators.profile import value_counts

    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,), (None,)],
                               "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("a", 2), ("b", 2), ("c", 1)]


def test_smallest_distinct_keeps_large_keys_beside_nulls(spark):
    from ferryman.operators.keys import smallest_distinct

    rows = spark.createDataFrame([(2 ** 60 + 1,), (None,), (2 ** 60 + 3,)], "k bigint").coalesce(1)
    assert [r.k for r in smallest_distinct(rows, "k", 5).collect()] == [2 ** 60 + 1, 2 ** 60 + 3]
