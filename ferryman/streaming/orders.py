"""Keeping the migrated orders current from the stream of order events.

Events arrive late, twice and in any order, so an order follows its latest event by event time, then
by offset. The greatest of several events doesn't depend on how they are grouped: each micro-batch is
reduced to one change per order and written to a change log, and the same reduction over the log gives
the current state. The log is merged into the order table when that is refreshed, which costs one pass
over the table however many micro-batches went before. A replayed micro-batch overwrites its own
changes, and a change that is merged twice changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferryman.functions.columns import title_case
from ferryman.sources.files import read_batches, write_json
from ferryman.sources.published import publish, published_mark, read_published
from ferryman.streaming.events import decode_events, failed_events

# What an event sets on its order.
EVENT_VALUES = ["customer_id", "product_name", "order_amount", "order_status", "normalized_status"]
CHANGE_SCHEMA = ("order_id bigint, event_time timestamp, last_offset bigint, customer_id bigint, product_name string, "
                 "order_amount double, order_status string, normalized_status string")
CURRENT_COLUMNS = ["order_id", *EVENT_VALUES, "created_at", "last_offset"]


def order_changes(decoded: DataFrame) -> DataFrame:
    """What each successful event with an integral order id sets on its order."""
    return decoded.where(F.col("succeeded") & F.col("order_id").isNotNull()).select(
        "order_id", "event_time", F.col("msg_offset").alias("last_offset"), "customer_id",
        title_case("product_name").alias("product_name"), F.col("amount").alias("order_amount"),
        F.col("status").alias("order_status"), "normalized_status")


def latest_changes(changes: DataFrame) -> DataFrame:
    """One change per order: that of the greatest event time, null being the oldest, then of the
    greatest offset. Combined on the map side, so an order with very many events stays cheap."""
    latest = F.max(F.struct("event_time", "last_offset", F.struct(*EVENT_VALUES).alias("values")))
    return changes.groupBy("order_id").agg(latest.alias("latest")).select(
        "order_id", "latest.event_time", "latest.last_offset", "latest.values.*")


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``orders`` (CURRENT_COLUMNS and event_time) after ``changes``; unknown orders are added.

    An order changes only if its change is later than the event it shows already.
    """
    new = F.col("new")
    joined = orders.join(latest_changes(changes).select(F.col("order_id").alias("new_id"), F.struct("*").alias("new")),
                         F.col("order_id") == F.col("new_id"), "full_outer")
    # An order without events has no offset; any event is later than that.
    later = F.struct(new["event_time"], new["last_offset"]) > F.struct("event_time", "last_offset")
    wins = F.col("new_id").isNotNull() & (F.col("last_offset").isNull() | later)
    pick = lambda c: F.when(wins, new[c]).otherwise(F.col(c)).alias(c)
    return joined.select(F.coalesce("order_id", "new_id").alias("order_id"), *[pick(c) for c in EVENT_VALUES],
                         "created_at", pick("last_offset"), pick("event_time"))


def _log_changes(out_dir: str):
    """foreachBatch body: the micro-batch's changes and failures, in folders named by the batch."""
    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_events(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            latest_changes(order_changes(decoded)).write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")
            write_json(failed_events(decoded), f"{out_dir}/failures/batch={batch_id}")
        finally:
            decoded.unpersist()
    return process


def start_order_sync(messages: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Log the order changes of a stream of messages under ``out_dir``/changes, and messages that can't
    be processed, with their reason, under ``out_dir``/failures."""
    writer = (messages.writeStream.foreachBatch(_log_changes(out_dir))
              .option("checkpointLocation", f"{out_dir}/_checkpoints/orders"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def refresh_orders(spark: SparkSession, migrated_orders: DataFrame, out_dir: str) -> DataFrame:
    """Merge the changes logged since the last refresh into the published table ``out_dir``/orders.

    The table starts from ``migrated_orders``; later refreshes start from the table itself and read
    only newer micro-batches.
    """
    table = f"{out_dir}/orders"
    current, merged = read_published(spark, table), published_mark(spark, table)
    if current is None:
        current = migrated_orders.withColumns({"last_offset": F.lit(None).cast("bigint"),
                                               "event_time": F.lit(None).cast("timestamp")})
    changes = read_batches(spark, f"{out_dir}/changes", CHANGE_SCHEMA)
    newer = changes.where(F.col("batch") > F.lit(-1 if merged is None else merged))
    last = newer.agg(F.max("batch")).first()[0]
    if last is None and merged is not None:
        return current
    return publish(apply_changes(current, newer.where(F.col("batch") <= F.lit(last))), table, last)
