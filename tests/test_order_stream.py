"""Orders and revenue kept current from a stream, whatever the order and grouping of its events."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from ferryman.streaming import history, orders, revenue
from ferryman.streaming.events import read_event_stream

T0 = dt.datetime(2024, 6, 1)
STATUS = {"DONE": "completed", "PENDING_APPROVAL": "pending", "FAILED": "cancelled"}
BASE = [(i, 10 + i, f"Base {i}", float(i), "DONE", T0, "completed") for i in range(12)]
BASE_SCHEMA = ("order_id bigint, customer_id bigint, product_name string, order_amount double, order_status string, "
               "created_at timestamp, normalized_status string")


def made_up_events(seed: int, n: int = 120) -> list[tuple]:
    """Messages made up for the test: late, repeated and unreadable ones, in the order of their offsets."""
    rng = random.Random(seed)
    values = []
    for _ in range(n):
        event = {"order_id": rng.choice([*range(18), "x", None]), "customer_id": rng.choice([7, None]),
                 "product_name": rng.choice(["red SHOE", None]), "amount": rng.choice([1.5, 2.25, None]),
                 "status": rng.choice(["DONE", "FAILED", "odd", None]),
                 "event_ts": rng.choice([None, "soon", *[(T0 + dt.timedelta(minutes=40 * h)).isoformat() for h in range(5)]])}
        values.append(rng.choice(values) if values and rng.random() < 0.2 else
                      rng.choice(["{", None, "[1]"]) if rng.random() < 0.05 else json.dumps(event))
    return [(i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]


def readable(messages):
    for offset, _, value in messages:
        event = json.loads(value) if value not in (None, "{", "[1]") else None
        if event:
            when = event["event_ts"]
            yield offset, value, event, dt.datetime.fromisoformat(when) if when not in (None, "soon") else None


def expected_orders(messages):
    latest = {}
    for offset, _, event, when in readable(messages):
        if isinstance(event["order_id"], int):
            moment = (when is not None, when or T0, offset)
            latest[event["order_id"]] = max(latest.get(event["order_id"], ((False, T0, -1), None)), (moment, event),
                                            key=lambda x: x[0])
    rows = {r[0]: (r[0], r[1], r[2], r[3], r[4], r[6], r[5], None) for r in BASE}
    for key, (moment, e) in latest.items():
        name = e["product_name"] and "Red Shoe"
        rows[key] = (key, e["customer_id"], name, e["amount"], e["status"], STATUS.get(e["status"], "unknown"),
                     rows[key][6] if key in rows else None, moment[2])
    return sorted(rows.values())


def expected_hours(messages):
    seen, hours = set(), {}
    for _, value, event, when in readable(messages):
        if value not in seen:
            seen.add(value)
            key = when and when.replace(minute=0, second=0), STATUS.get(event["status"], "unknown")
            n, total = hours.get(key, (0, 0.0))
            hours[key] = n + 1, total + (event["amount"] or 0)
    return {(*k, *v) for k, v in hours.items()}


def expected_periods(messages):
    seen, events = set(), {}
    for offset, value, event, when in readable(messages):
        if value not in seen and isinstance(event["order_id"], int) and when:
            events.setdefault(event["order_id"], []).append((when, offset, STATUS.get(event["status"], "unknown")))
        seen.add(value)
    rows = []
    for order, mine in events.items():
        periods = []
        for when, _, status in sorted(mine):
            if periods and periods[-1][0] == status:
                periods[-1][2] += 1
            else:
                periods.append([status, when, 1])
        ends = [p[1] for p in periods[1:]] + [None]
        rows += [(order, i + 1, s, when, end, n) for i, ((s, when, n), end) in enumerate(zip(periods, ends))]
    return sorted(rows, key=str)


def feed(spark, folder, messages, parts):
    """The messages in as many files as ``parts`` says, dealt at random."""
    rng = random.Random(parts)
    dealt = [[] for _ in range(parts)]
    for m in messages:
        rng.choice(dealt).append(m)
    for i, rows in enumerate(dealt):
        spark.createDataFrame(rows, "msg_offset bigint, broker_ts timestamp, value string").coalesce(1) \
            .write.parquet(f"{folder}/{parts}-{i}")


@pytest.mark.parametrize("parts", [1, 4])
def test_latest_event_wins_in_any_grouping_and_after_restarts(spark, tmp_path, parts):
    messages, out = made_up_events(parts), str(tmp_path / "out")
    base = spark.createDataFrame(BASE, BASE_SCHEMA)
    for stop in (60, 120):
        # The second half comes after a restart and holds older events too.
        feed(spark, tmp_path / f"in-{stop}", messages[stop - 60:stop], parts)
        stream = read_event_stream(spark, str(tmp_path / "in-*/*"), max_files_per_trigger=2)
        orders.start_order_sync(stream, out).awaitTermination()
        current = orders.refresh_orders(spark, base, out)
        assert sorted(map(tuple, current.select(*orders.CURRENT_COLUMNS).collect())) == expected_orders(messages[:stop])
    again = orders.refresh_orders(spark, base, out)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, current.collect()), key=str)
    failed = spark.read.json(f"{out}/failures")
    assert failed.count() == len(messages) - len(list(readable(messages)))


def test_a_repeated_change_changes_nothing(spark):
    from ferryman.streaming.events import decode_events
    messages = spark.createDataFrame(made_up_events(3), "msg_offset bigint, broker_ts timestamp, value string")
    changes = orders.order_changes(decode_events(messages))
    start = spark.createDataFrame([], f"{orders.CHANGE_SCHEMA}, created_at timestamp")
    once = orders.apply_changes(start, changes)
    twice = orders.apply_changes(once, changes.limit(50).unionByName(changes))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_late_events_count_in_their_own_hour(spark, tmp_path):
    messages, out = made_up_events(9), str(tmp_path / "out")
    for stop in (60, 120):
        feed(spark, tmp_path / f"in-{stop}", messages[stop - 60:stop], 2)
        stream = read_event_stream(spark, str(tmp_path / "in-*/*"), max_files_per_trigger=1)
        revenue.start_hourly_revenue(stream, out).awaitTermination()
        assert {tuple(r) for r in revenue.read_hourly_revenue(spark, out).collect()} == expected_hours(messages[:stop])


def test_nothing_written_yet(spark, tmp_path):
    assert revenue.read_hourly_revenue(spark, str(tmp_path / "none")).collect() == []
    base = spark.createDataFrame(BASE, BASE_SCHEMA)
    assert orders.refresh_orders(spark, base, str(tmp_path / "none")).count() == len(BASE)


def test_late_events_correct_the_history(spark, tmp_path):
    messages, out = made_up_events(12, 300), str(tmp_path / "out")
    for stop in (150, 300):
        feed(spark, tmp_path / f"in-{stop}", messages[stop - 150:stop], 3)
        stream = read_event_stream(spark, str(tmp_path / "in-*/*"), max_files_per_trigger=2)
        history.start_status_log(stream, out).awaitTermination()
        got = history.refresh_history(spark, out)
        assert sorted(map(tuple, got.collect()), key=str) == expected_periods(messages[:stop])
    assert history.refresh_history(spark, str(tmp_path / "none")).count() == 0
