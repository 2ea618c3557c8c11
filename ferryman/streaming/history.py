"""The status history of orders, kept current from the stream of order events.

Each micro-batch appends its events to a log. A refresh rebuilds the periods of the orders that have new
events from all events of those orders, so a late event takes its place by its own time and may split,
join or lengthen periods that were written before. The history changes in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferryman.sources.files import read_batches
from ferryman.sources.published import publish, published_mark, read_published
from ferryman.streaming.events import decode_events

EVENT_LOG_SCHEMA = "order_id bigint, event_time timestamp, msg_offset bigint, normalized_status string, digest string"
HISTORY_COLUMNS = ["order_id", "period", "normalized_status", "valid_from", "valid_to", "events"]


def status_events(decoded: DataFrame) -> DataFrame:
    """Successful events that name an order and a time, with the digest of their message."""
    return decoded.where("succeeded AND order_id IS NOT NULL AND event_time IS NOT NULL").select(
        "order_id", "event_time", "msg_offset", "normalized_status", F.sha2("value", 256).alias("digest"))


def status_periods(events: DataFrame) -> DataFrame:
    """Runs of neighbouring events with the same status, per order by event time and then offset.

    Copies of a message count once, at their smallest offset. A period lasts until the next one begins.
    """
    once = events.groupBy("order_id", "digest").agg(F.min(F.struct("msg_offset", "event_time", "normalized_status")).alias("e")) \
        .select("order_id", "e.*")
    by_time = Window.partitionBy("order_id").orderBy("event_time", "msg_offset")
    begins = F.lag("normalized_status").over(by_time).isNull() | (F.lag("normalized_status").over(by_time) != F.col("normalized_status"))
    numbered = once.withColumn("begins", begins.cast("bigint")).withColumn(
        "period", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    periods = numbered.groupBy("order_id", "period", "normalized_status").agg(
        F.min("event_time").alias("valid_from"), F.count(F.lit(1)).alias("events"))
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("period"))
    return periods.withColumn("valid_to", following).select(*HISTORY_COLUMNS)


def start_status_log(messages: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append the events of a stream of messages to the log ``out_dir``/status_events. A replayed
    micro-batch overwrites its own part."""
    def process(batch: DataFrame, batch_id: int) -> None:
        status_events(decode_events(batch)).write.mode("overwrite").parquet(f"{out_dir}/status_events/batch={batch_id}")

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_dir}/_checkpoints/status")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def refresh_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bring the published history ``out_dir``/history up to date with the log and return it."""
    table = f"{out_dir}/history"
    current, merged = read_published(spark, table), published_mark(spark, table)
    log = read_batches(spark, f"{out_dir}/status_events", EVENT_LOG_SCHEMA)
    last = log.agg(F.max("batch")).first()[0]
    if current is None or merged is None:
        return publish(status_periods(log), table, last)
    if last == merged:
        return current
    changed = log.where(F.col("batch") > merged).select("order_id").distinct()
    rebuilt = status_periods(log.join(changed, "order_id", "left_semi"))
    kept = current.join(changed, "order_id", "left_anti").select(*HISTORY_COLUMNS)
    return publish(kept.unionByName(rebuilt), table, last)
