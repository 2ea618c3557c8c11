"""Order-event processing with Structured Streaming.

Messages carry UTF-8 JSON with an open schema. ``decode_events`` is a stateless
projection that serves both batch replay and streams. The running jobs keep their offsets
and state in a checkpoint, so a restart neither loses nor repeats events:

* successes are appended as JSON lines (every input field plus ``normalized_status`` and
  ``processed_at``) to a file sink,
* failures go to their own file sink with the raw text and a reason,
* running counters and per-status counts are stateful aggregates whose current value is
  overwritten as a one-row (or one-row-per-status) snapshot after every micro-batch,
* producer retries can be dropped by a stateful aggregation keyed by message digest.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ferryman.functions.columns import STATUS_MAP, iso_utc_text, let, parse_iso_timestamp, recode
from ferryman.functions.json import (
    INTEGER_KINDS,
    allow_duplicate_keys,
    json_kind,
    parse_json_strict,
)
from ferryman.sources.files import read_json_if_present

UNKNOWN_STATUS = "unknown"
EVENT_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
EVENT_FIELDS = ["order_id", "customer_id", "product_name", "amount", "status", "event_ts"]
_FIELDS_AS_VARIANTS = "struct<" + ",".join(f"`{n}`:variant" for n in EVENT_FIELDS) + ">"
NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
ADDED_FIELDS = ("normalized_status", "processed_at")


def _decoded_fields(value: Column) -> Column:
    """Struct of every decoded field of one message, with each intermediate (the parsed
    value, its kind, the object's known fields and their kinds) bound once."""

    def from_schemas(v: Column, obj: Column, f: Column, kinds: Column) -> Column:
        is_object = obj.isNotNull()
        status_schema = kinds["status"]
        reason = (
            F.when(value.isNull(), F.lit("null_message"))
            .when(v.isNull(), F.lit("malformed_json"))
            .when(~is_object, F.lit("not_an_object"))
            .when(status_schema.isNull(), F.lit("missing_status"))
            .when(status_schema.startswith("ARRAY") | status_schema.startswith("OBJECT"),
                  F.lit("invalid_status"))
        )

        def typed(name: str, schemas: tuple[str, ...], dtype: str) -> Column:
            return F.when(kinds[name].isin(*schemas), F.try_variant_get(f[name], "$", dtype))

        def number(name: str) -> Column:
            kind = kinds[name]
            is_number = kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL")
            return F.when(is_number, F.try_variant_get(f[name], "$", "double"))

        return F.struct(
            v.isNotNull().alias("is_json"),
            is_object.alias("is_object"),
            F.when(is_object, F.coalesce(_kind_of_schema(status_schema), F.lit("missing")))
            .alias("status_kind"),
            typed("order_id", INTEGER_KINDS, "bigint").alias("order_id"),
            typed("customer_id", INTEGER_KINDS, "bigint").alias("customer_id"),
            typed("product_name", ("STRING",), "string").alias("product_name"),
            number("amount").alias("amount"),
            typed("status", ("STRING",), "string").alias("status"),
            typed("event_ts", ("STRING",), "string").alias("event_ts"),
            reason.alias("reason"),
            obj.alias("_event"),
        )

    def with_object(v: Column) -> Column:
        obj = F.when(json_kind(v) == "object", v)
        return let(obj, lambda o: let(
            F.try_variant_get(o, "$", _FIELDS_AS_VARIANTS),
            lambda f: let(F.struct(*[F.schema_of_variant(f[n]).alias(n) for n in EVENT_FIELDS]),
                          lambda kinds: from_schemas(v, o, f, kinds))))

    return let(parse_json_strict(value), with_object)


def decode_events(messages: DataFrame) -> DataFrame:
    """Typed view of raw messages (msg_offset, broker_ts, value).

    Adds is_json, is_object, status_kind ('missing' or the JSON kind of status), the
    typed event fields, event_time, succeeded, failure reason, normalized_status and the
    parsed object (``_event`` variant) for sinks that keep every field.

    All decoded fields come out of one generator (``inline`` of a one-element array), so
    filters on them stay above it and every message is parsed exactly once, however the
    result is filtered.
    """
    allow_duplicate_keys(messages.sparkSession)
    decoded = messages.select(
        "msg_offset", "broker_ts", "value",
        F.inline(F.array(_decoded_fields(F.col("value")))))
    return decoded.select(
        "*",
        parse_iso_timestamp("event_ts").alias("event_time"),
        F.col("reason").isNull().alias("succeeded"),
        recode(F.col("status"), STATUS_MAP, on_miss="default", default=UNKNOWN_STATUS)
        .alias("normalized_status"),
    )


def _kind_of_schema(schema: Column) -> Column:
    """JSON kind from a variant schema string; null for null."""
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def enriched_event(event: Column, normalized_status: Column, processed_at: Column) -> Column:
    """The event object with normalized_status and processed_at added or overwritten, as a
    VARIANT object (written by the JSON sink as a nested object)."""
    fields = F.try_variant_get(event, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: ~k.isin(*ADDED_FIELDS))
    added = F.create_map(
        F.lit("normalized_status"), normalized_status.cast("variant"),
        F.lit("processed_at"), iso_utc_text(processed_at).cast("variant"))
    return F.to_variant_object(F.map_concat(kept, added))


def processed_events(decoded: DataFrame, clock: Column | None = None) -> DataFrame:
    """Successful events with processed_at (one clock value per micro-batch by default)
    and the enriched JSON line."""
    processed_at = clock if clock is not None else F.current_timestamp()
    ok = decoded.where("succeeded").withColumn("processed_at", processed_at)
    return ok.select(
        "msg_offset", *EVENT_FIELDS, "normalized_status", "processed_at",
        enriched_event(F.col("_event"), F.col("normalized_status"),
                       F.col("processed_at")).alias("event"))


def failed_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("succeeded")).select(
        "msg_offset", F.col("value").alias("raw_value"), "reason")


def event_metrics(decoded: DataFrame, clock: Column | None = None) -> DataFrame:
    """Running counters as one global aggregate: valid for batch and as a complete-mode
    streaming aggregate (the clock is projected into a column first)."""
    processed_at = clock if clock is not None else F.current_timestamp()
    stamped = decoded.select("succeeded", processed_at.alias("_at"))
    return stamped.agg(
        F.count(F.lit(1)).alias("events_processed"),
        F.count_if("succeeded").alias("success_count"),
        F.count_if(~F.col("succeeded")).alias("failure_count"),
        F.max(F.when(F.col("succeeded"), F.col("_at"))).alias("last_processed_at"),
    )


def status_counts(decoded: DataFrame) -> DataFrame:
    """Successful events per normalized status."""
    return decoded.where("succeeded").groupBy("normalized_status").agg(
        F.count(F.lit(1)).alias("events"))


# ----- retry deduplication ------------------------------------------------------------

def drop_repeated_messages(messages: DataFrame) -> DataFrame:
    """Batch form of retry removal: the smallest-offset message of every distinct value
    (messages with a null value are kept). One aggregate per SHA-256 digest, combined on
    the map side, so a message repeated many times costs one row per task."""
    first = (messages.where(F.col("value").isNotNull())
             .groupBy(F.sha2(F.col("value"), 256).alias("_digest"))
             .agg(F.min(F.struct("msg_offset", "value")).alias("_first")))
    kept = first.select("_first.msg_offset", "_first.value")
    nulls = messages.where(F.col("value").isNull()).select("msg_offset", "value")
    return kept.unionByName(nulls)


# ----- running jobs ---------------------------------------------------------------------

def read_event_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages (msg_offset, broker_ts, value) from Parquet files arriving in a folder."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka_events(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Messages from one Kafka topic (needs the Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("offset").alias("msg_offset"), F.col("timestamp").alias("broker_ts"),
                      F.col("value").cast("string").alias("value"))


def _cumulative_metrics(batch_counts: DataFrame, previous: DataFrame | None) -> DataFrame:
    parts = batch_counts if previous is None else batch_counts.unionByName(previous)
    return parts.agg(
        F.coalesce(F.sum("events_processed"), F.lit(0)).cast("bigint").alias("events_processed"),
        F.coalesce(F.sum("success_count"), F.lit(0)).cast("bigint").alias("success_count"),
        F.coalesce(F.sum("failure_count"), F.lit(0)).cast("bigint").alias("failure_count"),
        F.max("last_processed_at").alias("last_processed_at"))


def _cumulative_status(batch_counts: DataFrame, previous: DataFrame | None) -> DataFrame:
    parts = batch_counts if previous is None else batch_counts.unionByName(previous)
    return parts.groupBy("normalized_status").agg(F.sum("events").cast("bigint").alias("events"))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def _previous_log(spark: SparkSession, path: str, batch_id: int,
                  schema: T.StructType) -> DataFrame | None:
    """The counters after the batch before ``batch_id``; only the first batch has none."""
    previous = read_json_if_present(spark, f"{path}/batch={batch_id - 1}", schema)
    if previous is None and batch_id > 0:
        raise RuntimeError(f"the counters of batch {batch_id - 1} are missing from {path}")
    return previous


def _process_batch(out_dir: str):
    """foreachBatch body: decode the micro-batch once and write every output of it under
    a folder named by the batch id, so a replayed batch overwrites its own output and the
    run stays exactly-once. Counters are carried from the previous batch's log."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        decoded = decode_events(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tag = f"batch={batch_id}"
            _write(processed_events(decoded, clock), f"{out_dir}/events/{tag}")
            _write(failed_events(decoded), f"{out_dir}/failures/{tag}")
            metrics = _cumulative_metrics(
                event_metrics(decoded, clock),
                _previous_log(spark, f"{out_dir}/_log/metrics", batch_id, METRICS_SCHEMA))
            _write(metrics.coalesce(1), f"{out_dir}/_log/metrics/{tag}")
            statuses = _cumulative_status(
                status_counts(decoded),
                _previous_log(spark, f"{out_dir}/_log/status_counts", batch_id,
                              STATUS_COUNTS_SCHEMA))
            _write(statuses.coalesce(1), f"{out_dir}/_log/status_counts/{tag}")
            # Current snapshots, overwritten after every micro-batch.
            landed = spark.read.schema(METRICS_SCHEMA).json(f"{out_dir}/_log/metrics/{tag}")
            _write(landed, f"{out_dir}/metrics")
            landed = spark.read.schema(STATUS_COUNTS_SCHEMA).json(
                f"{out_dir}/_log/status_counts/{tag}")
            _write(landed, f"{out_dir}/status_counts")
        finally:
            decoded.unpersist()

    return process


def start_event_jobs(messages: DataFrame, out_dir: str, available_now: bool = True,
                     processing_time: str | None = None) -> dict[str, StreamingQuery]:
    """Start event processing over a streaming DataFrame of messages.

    One checkpointed query decodes every micro-batch once and writes under ``out_dir``:
    ``events`` (JSON lines of successes), ``failures`` (raw text and reason), ``metrics``
    (one-row snapshot of the running counters) and ``status_counts`` (snapshot), plus a
    per-batch log of the counters under ``_log``. Offsets are checkpointed under
    ``_checkpoints``; on restart the counters continue from the last batch's log.
    """
    writer = (messages.writeStream.foreachBatch(_process_batch(out_dir))
              .option("checkpointLocation", f"{out_dir}/_checkpoints/events"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return {"events": writer.start()}


def _dedup_batch(out_dir: str):
    """foreachBatch body of the dedup job. Each input row is one message digest updated in
    this micro-batch. It is written if its smallest offset came in this batch: the message is new, or
    an earlier copy of it arrived late. A replayed batch keeps its time, so it rewrites the same output."""

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first._batch") == F.col("last_batch"))
        _write(new.where("succeeded").select(
            F.col("first.msg_offset").alias("msg_offset"), "order_id", "normalized_status",
            F.col("_digest").alias("digest")), f"{out_dir}/dedup/batch={batch_id}")

    return process


def start_dedup_job(messages: DataFrame, out_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Successful events without producer retries, appended as JSON to ``out_dir``/dedup.

    Of messages with byte-identical values, the one with the smallest offset stays, however the
    messages fall into micro-batches: a copy that turns out to be earlier is written too, and
    ``read_distinct_events`` keeps the earlier one. The state is one row per distinct message digest
    (SHA-256) in Spark's state store: its smallest offset and the batch that brought it, the last
    batch that held a copy, and the decoded fields the output needs, which are the same for every
    copy of a message.
    """
    decoded = decode_events(messages.select("msg_offset", "broker_ts", "value"))
    per_digest = (decoded.withColumn("_digest", F.sha2(F.coalesce(F.col("value"), F.lit("")), 256))
                  .withColumn("_null", F.col("value").isNull())
                  .withColumn("_batch", F.current_timestamp())
                  .groupBy("_digest", "_null")
                  .agg(F.min(F.struct("msg_offset", "_batch")).alias("first"),
                       F.max("_batch").alias("last_batch"),
                       F.max("succeeded").alias("succeeded"),
                       F.max("order_id").alias("order_id"),
                       F.max("normalized_status").alias("normalized_status")))
    writer = (per_digest.writeStream.outputMode("update")
              .foreachBatch(_dedup_batch(out_dir))
              .option("checkpointLocation", f"{out_dir}/_checkpoints/dedup"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


PROCESSED_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("normalized_status", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("event", T.StringType()),
])
FAILURE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("reason", T.StringType()),
])
METRICS_SCHEMA = T.StructType([
    T.StructField("events_processed", T.LongType()),
    T.StructField("success_count", T.LongType()),
    T.StructField("failure_count", T.LongType()),
    T.StructField("last_processed_at", T.TimestampType()),
])
STATUS_COUNTS_SCHEMA = T.StructType([
    T.StructField("normalized_status", T.StringType()),
    T.StructField("events", T.LongType()),
])
DEDUP_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("normalized_status", T.StringType()),
])


def read_distinct_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The events that the dedup job kept: the earliest copy of each message."""
    written = read_output(spark, out_dir, "dedup", T.StructType([*DEDUP_SCHEMA.fields, T.StructField("digest", T.StringType())]))
    return written.groupBy("digest").agg(F.min(F.struct(*DEDUP_SCHEMA.fieldNames())).alias("first")).select("first.*")


def read_output(spark: SparkSession, out_dir: str, name: str,
                schema: T.StructType) -> DataFrame:
    """A sink written by the event jobs, read back with its declared schema (the batch
    folders of the event and failure sinks are not part of the rows)."""
    return spark.read.schema(schema).json(f"{out_dir}/{name}").select(*schema.fieldNames())


# ----- publishing and cross-checks -----------------------------------------------------

def publish_order_events(orders: DataFrame, clock: Column | None = None) -> DataFrame:
    """One order-event message per source order: value is a JSON object with exactly
    order_id, customer_id, product_name, amount, status and event_ts (publish time, ISO
    text in UTC without a zone); nulls are written as JSON null."""
    published_at = clock if clock is not None else F.current_timestamp()
    event_ts = iso_utc_text(published_at)
    payload = F.struct(
        F.col("order_id"), F.col("customer_ref").alias("customer_id"), F.col("product_name"),
        F.col("order_amount").alias("amount"), F.col("order_status").alias("status"),
        event_ts.alias("event_ts"))
    return orders.select("order_id",
                         F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def write_messages(messages: DataFrame, path: str | None = None,
                   kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Publish messages (a ``value`` column, no key) to a Kafka topic or a text sink."""
    if kafka_servers:
        (messages.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
    else:
        messages.select("value").write.mode("overwrite").text(path)


def event_order_reconciliation(decoded: DataFrame, orders: DataFrame) -> DataFrame:
    """Successful events with an integral order_id against the source order table."""
    ev = decoded.where(F.col("succeeded") & F.col("order_id").isNotNull()).select(
        "msg_offset", "order_id", F.col("status").alias("event_status"))
    src = orders.select(F.col("order_id").alias("_oid"),
                        F.col("order_status").alias("source_status"))
    joined = ev.join(src, ev["order_id"] == src["_oid"], "left")
    in_source = F.col("_oid").isNotNull()
    return joined.select(
        "msg_offset", "order_id", in_source.alias("in_source"), "source_status",
        "event_status",
        F.when(in_source, F.col("event_status").eqNullSafe(F.col("source_status")))
        .alias("status_agrees"))


def late_events(decoded: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Successful messages that reached the broker more than ``threshold_seconds`` after
    their own event time, with the delay; the input for choosing a stream watermark."""
    delay = F.unix_micros("broker_ts") - F.unix_micros("event_time")
    late = decoded.where(F.col("succeeded") & F.col("event_time").isNotNull()
                         & F.col("broker_ts").isNotNull())
    return late.select("msg_offset", "order_id", "event_time", "broker_ts",
                       (delay / F.lit(1_000_000)).alias("delay_seconds")) \
        .where(F.col("delay_seconds") > threshold_seconds)
