"""Data policies of a migration: orders that would break them are held back, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryman.functions.columns import is_blank, parse_key
from ferryman.operators.skew import spread_join


def with_reasons(wide: DataFrame, raw_customers: DataFrame, allow_null_customer_email: bool = False,
                 allow_duplicate_customer_id: bool = False) -> DataFrame:
    """``wide`` with the ``reason`` why a row is held back, else null.

    'duplicate_customer_id': the export has several rows for the order's customer, equal ones included, so
    the row would depend on which one was kept. Else 'missing_email': no email, or a blank one, which
    covers orders of unknown customers. An allowed breach gives no reason.
    """
    reason = F.lit(None).cast("string")
    if not allow_null_customer_email:
        reason = F.when(F.col("email").isNull() | is_blank("email"), "missing_email")
    if allow_duplicate_customer_id:
        return wide.withColumn("reason", reason)
    repeated = (raw_customers.select(parse_key("customer_id").alias("_repeated")).where("_repeated IS NOT NULL")
                .groupBy("_repeated").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").drop("_copies"))
    joined = spread_join(wide, repeated, "customer_id", "_repeated", "left", "order_id")
    return joined.select(*wide.columns, F.when(F.col("_repeated").isNotNull(), "duplicate_customer_id")
                         .otherwise(reason).alias("reason"))
