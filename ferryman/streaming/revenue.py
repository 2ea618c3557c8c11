"""Order revenue per hour and status, kept current from the stream of order events.

Producer retries are dropped by the digest of the message, and events are added up per hour of their
own event time in the state of the stream. There is no watermark: however late an event arrives, it
changes its own hour. Each micro-batch writes the groups that it changed, with their new totals, so the
latest totals of a group are its current ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferryman.sources.files import read_batches
from ferryman.streaming.events import decode_events

REVENUE_SCHEMA = "hour_start timestamp, normalized_status string, events bigint, revenue double"


def hourly_revenue(decoded: DataFrame) -> DataFrame:
    """Number and revenue of successful events per hour (UTC) and status, byte-identical messages
    counted once. Events without a readable time share the null hour. Valid for batches and streams."""
    micros = F.unix_micros("event_time")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    once = (decoded.where("succeeded").select(F.sha2("value", 256).alias("digest"), hour.alias("hour_start"),
                                              "normalized_status", "amount").dropDuplicates(["digest"]))
    return once.groupBy("hour_start", "normalized_status").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))


def start_hourly_revenue(messages: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write the changed groups of every micro-batch under ``out_dir``/hours."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/hours/batch={batch_id}")

    writer = (hourly_revenue(decode_events(messages)).writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", f"{out_dir}/_checkpoints/hours"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals of every hour and status."""
    written = read_batches(spark, f"{out_dir}/hours", REVENUE_SCHEMA)
    latest = F.max(F.struct("batch", "events", "revenue"))
    return written.groupBy("hour_start", "normalized_status").agg(latest.alias("now")).select(
        "hour_start", "normalized_status", "now.events", "now.revenue")
