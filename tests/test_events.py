"""Event decoding, failure reasons, metrics and a stream that survives a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ferryman.streaming import events

# Messages below are made up for the test.
MESSAGES = [
    '{"order_id": 1, "status": "DONE", "amount": 5}',
    '{"order_id": 2, "status": null}',
    '{"order_id": 3, "status": 5}',
    '{}',
    '[1]',
    '{"status": []}',
    '{"order_id": 4, "status": "DONE"',
    None,
    '  {"order_id": 5, "status": "done", "props": {"a": [1]}}  ',
    '{"order_id": 1.0, "status": "FAILED", "status": "PENDING_APPROVAL"}',
    '',
    'null',
]


def _messages(spark, values, start=0):
    t0 = dt.datetime(2024, 6, 1)
    return spark.createDataFrame(
        [(start + i, t0 + dt.timedelta(seconds=start + i), v) for i, v in enumerate(values)],
        "msg_offset bigint, broker_ts timestamp, value string")


def test_decode_and_reasons(spark):
    got = {r.msg_offset: r for r in events.decode_events(_messages(spark, MESSAGES)).collect()}
    assert (got[0].succeeded, got[0].normalized_status, got[0].amount) == (True, "completed", 5.0)
    assert (got[1].succeeded, got[1].normalized_status, got[1].status_kind) == (True, "unknown", "null")
    assert (got[2].succeeded, got[2].normalized_status) == (True, "unknown")
    assert got[3].reason == "missing_status"
    assert got[4].reason == "not_an_object"
    assert got[5].reason == "invalid_status"
    assert got[6].reason == "malformed_json"
    assert got[7].reason == "null_message"
    assert (got[8].succeeded, got[8].normalized_status) == (True, "unknown")
    assert (got[9].order_id, got[9].normalized_status) == (None, "pending")
    assert got[10].reason == "malformed_json"
    assert got[11].reason == "not_an_object"


def test_enriched_line_keeps_every_field(spark):
    decoded = events.decode_events(_messages(spark, [MESSAGES[8]]))
    row = events.processed_events(decoded, F.lit(dt.datetime(2024, 1, 1))) \
        .select(F.to_json("event").alias("line")).collect()[0]
    assert '"props":{"a":[1]}' in row.line and '"normalized_status":"unknown"' in row.line


def test_metrics_add_up(spark):
    m = events.event_metrics(events.decode_events(_messages(spark, MESSAGES))).collect()[0]
    assert m.events_processed == len(MESSAGES)
    assert m.success_count + m.failure_count == m.events_processed
    assert m.success_count == 5


def test_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    src = tmp_path / "incoming"
    out = str(tmp_path / "out")
    first, second = MESSAGES[:6], MESSAGES[6:]
    _messages(spark, first).write.parquet(str(src / "part1"))
    stream = events.read_event_stream(spark, str(src / "*"))
    for q in events.start_event_jobs(stream, out).values():
        q.awaitTermination()
    _messages(spark, second, start=len(first)).write.parquet(str(src / "part2"))
    stream = events.read_event_stream(spark, str(src / "*"))
    for q in events.start_event_jobs(stream, out).values():
        q.awaitTermination()
    ok = events.read_output(spark, out, "events", events.PROCESSED_SCHEMA)
    bad = events.read_output(spark, out, "failures", events.FAILURE_SCHEMA)
    metrics = events.read_output(spark, out, "metrics", events.METRICS_SCHEMA).collect()[0]
    ok_offsets = [r.msg_offset for r in ok.collect()]
    bad_offsets = [r.msg_offset for r in bad.collect()]
    assert sorted(ok_offsets + bad_offsets) == list(range(len(MESSAGES)))
    assert metrics.events_processed == len(MESSAGES)
    assert metrics.success_count == len(ok_offsets)


def test_dedup_keeps_first_copy(spark, tmp_path):
    values = ['{"order_id": 1, "status": "DONE"}', '{"order_id": 2, "status": "DONE"}',
              '{"order_id": 1, "status": "DONE"}']
    batch = events.drop_repeated_messages(_messages(spark, values))
    assert sorted(r.msg_offset for r in batch.collect()) == [0, 1]
    src = tmp_path / "incoming"
    _messages(spark, values[:2]).write.parquet(str(src / "a"))
    out = str(tmp_path / "out")
    events.start_dedup_job(events.read_event_stream(spark, str(src / "*")), out).awaitTermination()
    _messages(spark, values[2:], start=2).write.parquet(str(src / "b"))
    events.start_dedup_job(events.read_event_stream(spark, str(src / "*")), out).awaitTermination()
    got = events.read_output(spark, out, "dedup", events.DEDUP_SCHEMA)
    assert sorted(r.msg_offset for r in got.collect()) == [0, 1]


def _python_decode(value):
    """Expected decoding with Python's json module (NaN and Infinity are not JSON)."""
    import json

    def reject(_):
        raise ValueError("not JSON")

    if value is None:
        return ("null_message", None, None, None, None)
    try:
        obj = json.loads(value, parse_constant=reject)
    except ValueError:
        return ("malformed_json", None, None, None, None)
    if not isinstance(obj, dict):
        return ("not_an_object", None, None, None, None)
    if "status" not in obj:
        reason = "missing_status"
    elif isinstance(obj["status"], (list, dict)):
        reason = "invalid_status"
    else:
        reason = None

    def integral(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None

    def text(v):
        return v if isinstance(v, str) else None

    status = text(obj.get("status"))
    return (reason, integral(obj.get("order_id")), integral(obj.get("customer_id")), status,
            text(obj.get("product_name")))


def test_decode_matches_python_json(spark, data_root):
    import pyarrow.parquet as pq

    for scale in ("odd", "sf0.01"):
        path = f"{data_root}/{scale}/order_events.parquet"
        table = pq.read_table(path).to_pydict()
        want = {o: _python_decode(v) for o, v in zip(table["msg_offset"], table["value"])}
        decoded = events.decode_events(spark.read.parquet(path))
        got = {r.msg_offset: (r.reason, r.order_id, r.customer_id, r.status, r.product_name)
               for r in decoded.select("msg_offset", "reason", "order_id", "customer_id",
                                       "status", "product_name").collect()}
        bad = [(o, want[o], got[o]) for o in want if want[o] != got[o]]
        assert not bad, bad[:5]


def test_published_messages_decode_back(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/odd/shop_orders.parquet")
    messages = events.publish_order_events(orders).select(
        F.col("order_id").alias("msg_offset"), F.lit(None).cast("timestamp").alias("broker_ts"),
        "value")
    decoded = events.decode_events(messages).select(
        "msg_offset", "succeeded", "reason", "event_time",
        *[F.col(c).alias("d_" + c) for c in
          ("order_id", "customer_id", "product_name", "amount", "status")])
    joined = decoded.join(orders, decoded.msg_offset == orders.order_id)
    rows = joined.collect()
    assert len(rows) == orders.count()
    for r in rows:
        assert r.succeeded and r.reason is None and r.event_time is not None
        assert (r.d_order_id, r.d_customer_id, r.d_product_name, r.d_status) == (
            r.order_id, r.customer_ref, r.product_name, r.order_status)
        assert r.d_amount == r.order_amount or (r.d_amount is None and r.order_amount is None)


def test_late_events_against_python(spark, data_root):
    import datetime as dt
    import json

    import pyarrow.parquet as pq

    from ferryman.plans import events as event_jobs

    tables = f"{data_root}/odd"
    want = set()
    for row in pq.read_table(f"{tables}/order_events.parquet").to_pylist():
        try:
            obj = json.loads(row["value"]) if row["value"] is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict) or "status" not in obj or isinstance(obj["status"], (list, dict)):
            continue
        ts = obj.get("event_ts")
        if not isinstance(ts, str) or row["broker_ts"] is None:
            continue
        try:
            event_time = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
        if (row["broker_ts"] - event_time).total_seconds() > 3600:
            want.add(row["msg_offset"])
    got = {r.msg_offset for r in event_jobs.late_order_events(spark, tables).collect()}
    assert got == want and got


def test_stream_equals_batch(spark, data_root, tmp_path):
    from ferryman.plans import events as event_jobs

    tables = f"{data_root}/sf0.001"
    streamed = event_jobs.order_event_stream(spark, tables)
    batch = events.decode_events(spark.read.parquet(f"{tables}/order_events.parquet")) \
        .where("succeeded")
    cols = ["msg_offset", "order_id", "customer_id", "product_name", "amount", "status",
            "event_ts", "normalized_status"]
    assert sorted(map(tuple, streamed.select(cols).collect()), key=str) == \
        sorted(map(tuple, batch.select(cols).collect()), key=str)


def test_stream_dedup_keeps_smallest_offset_within_a_batch(spark, tmp_path):
    values = ['{"order_id": 9, "status": "DONE"}', '{"order_id": 8, "status": "FAILED"}',
              '{"order_id": 9, "status": "DONE"}', 'not json', 'not json']
    src = tmp_path / "incoming"
    _messages(spark, values).repartition(3).write.parquet(str(src / "a"))
    out = str(tmp_path / "out")
    events.start_dedup_job(events.read_event_stream(spark, str(src / "*")), out).awaitTermination()
    got = sorted(tuple(r) for r in events.read_output(spark, out, "dedup", events.DEDUP_SCHEMA)
                 .collect())
    assert got == [(0, 9, "completed"), (1, 8, "cancelled")]


def test_streams_read_one_file_and_many_alike(spark, small_tables, tmp_path):
    from ferryman.plans import events as event_jobs

    table = spark.read.parquet(f"{small_tables}/order_events.parquet")
    table.repartition(4).write.parquet(str(tmp_path / "order_events.parquet"))
    for job in (event_jobs.stream_status_counts, event_jobs.stream_dedup_events):
        one, many = (sorted(map(str, job(spark, d).collect())) for d in (small_tables, str(tmp_path)))
        assert one and one == many


def test_stream_dedup_keeps_new_messages_with_lower_offsets(spark, tmp_path):
    src, out = tmp_path / "in", str(tmp_path / "out")
    # Messages made up for this test; the second file holds a lower offset and a retry.
    for name, rows in (("a", [(100, '{"status": "DONE", "order_id": 1}')]),
                       ("b", [(5, '{"status": "DONE", "order_id": 2}'), (101, '{"status": "DONE", "order_id": 1}')])):
        spark.createDataFrame(rows, "msg_offset bigint, value string").selectExpr(
            "msg_offset", "cast(null as timestamp) AS broker_ts", "value").coalesce(1).write.parquet(str(src / name))
        events.start_dedup_job(events.read_event_stream(spark, str(src / "*")), out).awaitTermination()
    got = events.read_output(spark, out, "dedup", events.DEDUP_SCHEMA)
    assert sorted(r.msg_offset for r in got.collect()) == [5, 100]


def test_stream_dedup_keeps_the_smallest_offset_over_all_batches(spark, tmp_path):
    src, out = tmp_path / "in", str(tmp_path / "out")
    # Messages made up for this test: the earliest copy comes in the second of three files.
    for name, offset in (("a", 100), ("b", 5), ("c", 50)):
        spark.createDataFrame([(offset, '{"status": "DONE", "order_id": 1}')], "msg_offset bigint, value string").selectExpr(
            "msg_offset", "cast(null as timestamp) AS broker_ts", "value").coalesce(1).write.parquet(str(src / name))
        events.start_dedup_job(events.read_event_stream(spark, str(src / "*")), out).awaitTermination()
    assert [tuple(r) for r in events.read_distinct_events(spark, out).collect()] == [(5, 1, "completed")]
