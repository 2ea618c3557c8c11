"""Migration rules. Each rule is a lazy one-row DataFrame with the shared rule schema, so
rules can be unioned into one table of results.

Rule schema: ``name, passed, source_count, target_count, duplicate_count, columns,
null_counts``; the detail columns a rule does not use are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferryman.operators.frames import merge_one_row

RULE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("passed", T.BooleanType(), True),
    T.StructField("source_count", T.LongType(), True),
    T.StructField("target_count", T.LongType(), True),
    T.StructField("duplicate_count", T.LongType(), True),
    T.StructField("columns", T.ArrayType(T.StringType()), True),
    T.StructField("null_counts", T.MapType(T.StringType(), T.LongType()), True),
])

COUNT_RULE_COLUMNS = ["name", "passed", "source_count", "target_count"]
DUPLICATE_RULE_COLUMNS = ["name", "passed", "duplicate_count", "columns"]
NULL_RULE_COLUMNS = ["name", "passed", "null_counts"]

CRITICAL_FIELDS = ["customer_id", "order_id", "email"]
CUSTOMER_ATTRIBUTES = ["full_name", "email", "country", "signup_ts"]


def rule_struct(name: str, passed: Column, source_count: Column | None = None,
                target_count: Column | None = None, duplicate_count: Column | None = None,
                columns: Sequence[str] | None = None,
                null_counts: Column | None = None) -> Column:
    """A typed rule result as one struct column."""
    def typed(c, field):
        t = RULE_SCHEMA[field].dataType
        return (F.lit(None).cast(t) if c is None else c.cast(t)).alias(field)
    cols_value = None if columns is None else F.array(*[F.lit(c) for c in columns])
    return F.struct(
        F.lit(name).alias("name"),
        typed(passed, "passed"),
        typed(source_count, "source_count"),
        typed(target_count, "target_count"),
        typed(duplicate_count, "duplicate_count"),
        typed(cols_value, "columns"),
        typed(null_counts, "null_counts"),
    )


def _rules_from_stats(stats: DataFrame, rules: Sequence[Column]) -> DataFrame:
    return stats.select(F.inline(F.array(*rules)))


# ----- statistics: one pass per table -------------------------------------------------

def row_count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def null_counts(df: DataFrame, columns: Sequence[str], prefix: str = "nulls_") -> DataFrame:
    """Null count per column in one aggregate; NaN counts as null for float columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for c in columns:
        missing = F.col(c).isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(prefix + c))
    return df.agg(*aggs)


def key_attribute_profile(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Distinct non-null keys, and how many distinct attribute rows exceed one per key
    (null keys form one group). The first aggregate collapses repeats on the map side,
    so a key holding most rows costs one row per task."""
    distinct_rows = df.select(key, *attributes).distinct()
    per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    return per_key.agg(
        F.count(key).alias("distinct_keys"),
        F.coalesce(F.sum(F.col("_versions") - 1), F.lit(0)).alias("duplicate_count"),
    )


# ----- single rules -------------------------------------------------------------------

def check_row_count(source: DataFrame, target: DataFrame,
                    name: str = "order_count_match") -> DataFrame:
    """Passes when both tables hold the same number of rows."""
    stats = merge_one_row(row_count(source, "s"), row_count(target, "t"))
    rule = rule_struct(name, F.col("s") == F.col("t"), F.col("s"), F.col("t"))
    return _rules_from_stats(stats, [rule]).select(*COUNT_RULE_COLUMNS)


def check_entity_count(source: DataFrame, target: DataFrame, key: str = "customer_id",
                       name: str = "customer_count_match") -> DataFrame:
    """Source rows (all of them) against distinct non-null target keys."""
    stats = merge_one_row(row_count(source, "s"),
                          target.agg(F.count_distinct(key).alias("t")))
    rule = rule_struct(name, F.col("s") == F.col("t"), F.col("s"), F.col("t"))
    return _rules_from_stats(stats, [rule]).select(*COUNT_RULE_COLUMNS)


def check_no_duplicates(target: DataFrame, key: str = "customer_id",
                        attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
                        name: str = "no_duplicate_customer_ids") -> DataFrame:
    """Each key carries one set of attributes: distinct (key, attributes) rows minus
    distinct keys, nulls equal to nulls."""
    stats = key_attribute_profile(target, key, attributes)
    rule = rule_struct(name, F.col("duplicate_count") == 0,
                       duplicate_count=F.col("duplicate_count"), columns=[key])
    return _rules_from_stats(stats, [rule]).select(*DUPLICATE_RULE_COLUMNS)


def _null_map(columns: Sequence[str], prefix: str = "nulls_") -> Column:
    items = []
    for c in columns:
        items.extend([F.lit(c), F.col(prefix + c)])
    return F.create_map(*items)


def _all_zero(columns: Sequence[str], prefix: str = "nulls_") -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(prefix + c) == 0)
    return cond


def check_not_null(target: DataFrame, columns: Sequence[str] = CRITICAL_FIELDS,
                   name: str = "critical_fields_not_null") -> DataFrame:
    """Null (or NaN) count per column; passes when every count is 0."""
    stats = null_counts(target, columns)
    rule = rule_struct(name, _all_zero(columns), null_counts=_null_map(columns))
    return _rules_from_stats(stats, [rule]).select(*NULL_RULE_COLUMNS)


# ----- the suite: every table scanned once ---------------------------------------------

def target_profile(target: DataFrame, key: str = "customer_id",
                   attributes: Sequence[str] = CUSTOMER_ATTRIBUTES,
                   critical: Sequence[str] = CRITICAL_FIELDS) -> DataFrame:
    """Everything the rules need from the target in one scan: rows, null counts of the
    critical fields, distinct non-null keys and the duplicate count.

    The first aggregate groups by key and attributes (collapsing repeats on the map side)
    and carries row and null counts along; the second groups by key alone.
    """
    group_cols = [key, *attributes]
    carried = [c for c in critical if c not in group_cols]
    first = target.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias("_nulls_" + c) for c in carried])
    grouped_nulls = {c: F.when(F.col(c).isNull(), F.col("_rows")).otherwise(F.lit(0))
                     for c in critical if c in group_cols}
    second = first.groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum("_rows").alias("_rows"),
        *[F.sum("_nulls_" + c).alias("_nulls_" + c) for c in carried],
        *[F.sum(expr).alias("_nulls_" + c) for c, expr in grouped_nulls.items()])
    return second.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("target_rows"),
        F.count(key).alias("distinct_keys"),
        F.coalesce(F.sum(F.col("_versions") - 1), F.lit(0)).alias("duplicate_count"),
        *[F.coalesce(F.sum("_nulls_" + c), F.lit(0)).alias("nulls_" + c) for c in critical])


def rule_suite(raw_customers: DataFrame, orders: DataFrame, target: DataFrame) -> DataFrame:
    """The four migration rules as four typed rows, reading every table once.

    customer_count_match: export rows against distinct target customers.
    order_count_match: source orders against target rows.
    no_duplicate_customer_ids: one attribute set per target customer.
    critical_fields_not_null: customer_id, order_id and email never null in the target.
    """
    stats = merge_one_row(
        row_count(raw_customers, "customer_rows"),
        row_count(orders, "order_rows"),
        target_profile(target),
    )
    rules = [
        rule_struct("customer_count_match", F.col("customer_rows") == F.col("distinct_keys"),
                    F.col("customer_rows"), F.col("distinct_keys")),
        rule_struct("order_count_match", F.col("order_rows") == F.col("target_rows"),
                    F.col("order_rows"), F.col("target_rows")),
        rule_struct("no_duplicate_customer_ids", F.col("duplicate_count") == 0,
                    duplicate_count=F.col("duplicate_count"), columns=["customer_id"]),
        rule_struct("critical_fields_not_null", _all_zero(CRITICAL_FIELDS),
                    null_counts=_null_map(CRITICAL_FIELDS)),
    ]
    return _rules_from_stats(stats, rules)
