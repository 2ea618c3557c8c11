"""Order-event jobs over a folder of tables, taking ``(spark, tables_dir)``.

The streaming jobs read ``order_events`` as a file stream, run to the end of the
available input (``availableNow``) with their checkpoints in the shared work folder, and
return the final content of their sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferryman.operators.migrate import migrate_orders
from ferryman.sources.tables import EVENTS, ORDERS, read_table, run_dir
from ferryman.streaming import events, history, orders, revenue


# Files that a micro-batch takes at most; the rest follow in later batches.
FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The pattern makes the reader accept a single file as well as a folder of part files.
    return events.read_event_stream(spark, f"{tables_dir.rstrip('/')}/{EVENTS}.parque[t]",
                                    max_files_per_trigger=FILES_PER_BATCH)


def run_event_jobs(spark: SparkSession, tables_dir: str) -> str:
    """Process every available order event; returns the output folder."""
    out_dir = run_dir(spark, "order_event_stream")
    queries = events.start_event_jobs(_stream(spark, tables_dir), out_dir, available_now=True)
    for q in queries.values():
        q.awaitTermination()
    return out_dir


def order_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful events as appended to the events sink."""
    out_dir = run_event_jobs(spark, tables_dir)
    processed = events.read_output(spark, out_dir, "events", events.PROCESSED_SCHEMA)
    return processed.drop("event")


def stream_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = run_event_jobs(spark, tables_dir)
    return events.read_output(spark, out_dir, "metrics", events.METRICS_SCHEMA)


def stream_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = run_event_jobs(spark, tables_dir)
    return events.read_output(spark, out_dir, "failures", events.FAILURE_SCHEMA)


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = run_event_jobs(spark, tables_dir)
    return events.read_output(spark, out_dir, "status_counts", events.STATUS_COUNTS_SCHEMA)


def stream_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = run_dir(spark, "stream_dedup_events")
    events.start_dedup_job(_stream(spark, tables_dir), out_dir).awaitTermination()
    return events.read_distinct_events(spark, out_dir)


def sync_orders_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The migrated orders, each showing its latest event."""
    out_dir = run_dir(spark, "sync_orders")
    orders.start_order_sync(_stream(spark, tables_dir), out_dir).awaitTermination()
    migrated = migrate_orders(read_table(spark, tables_dir, ORDERS))
    return orders.refresh_orders(spark, migrated, out_dir).select(*orders.CURRENT_COLUMNS)


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods that each order spent in each status."""
    out_dir = run_dir(spark, "order_status_history")
    history.start_status_log(_stream(spark, tables_dir), out_dir).awaitTermination()
    return history.refresh_history(spark, out_dir)


def hourly_event_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and revenue per hour and status, late events counted in their own hour."""
    out_dir = run_dir(spark, "hourly_event_revenue")
    revenue.start_hourly_revenue(_stream(spark, tables_dir), out_dir).awaitTermination()
    return revenue.read_hourly_revenue(spark, out_dir)


def decode_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch replay: every message decoded into typed fields."""
    decoded = events.decode_events(read_table(spark, tables_dir, EVENTS))
    return decoded.select("msg_offset", "broker_ts", "is_json", "is_object", "status_kind",
                          "order_id", "customer_id", "product_name", "amount", "status",
                          "event_ts", "event_time")


def late_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful messages stored more than an hour after their event time."""
    return events.late_events(events.decode_events(read_table(spark, tables_dir, EVENTS)))


def event_order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = events.decode_events(read_table(spark, tables_dir, EVENTS))
    return events.event_order_reconciliation(decoded, read_table(spark, tables_dir, ORDERS))


def publish_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every source order as a message to a text sink; returns the messages."""
    messages = events.publish_order_events(read_table(spark, tables_dir, ORDERS))
    out = f"{run_dir(spark, 'publish_order_events')}/messages"
    messages.write.mode("overwrite").parquet(out)
    landed = spark.read.parquet(out)
    events.write_messages(landed, path=f"{out}_topic")
    return landed
