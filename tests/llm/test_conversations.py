"""Conversation repair against a search over all edits, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from ferryman.llm.conversations import repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, place string"
FORWARD = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Cheapest (cost, edits, lines) by trying all edits in order of cost and letters."""
    seen, marks = set(), []
    for role, text in turns:
        solid = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        marks.append("b" if not solid else "d" if (role, text) in seen else "t" if solid[-1] not in ".!?" else "-")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, lines, marks
        if (at, last) in done:
            continue
        done.add((at, last))
        full = {"u": "user", "a": "assistant"}[FORWARD[last]]
        heapq.heappush(heap, (cost + 5, edits + "I", at, FORWARD[last], (*lines, f"{full}:")))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, lines))
            if marks[at] in "t-":
                fault = 5 * (marks[at] == "t")
                heapq.heappush(heap, (cost + 1 + fault, edits + "R", at + 1, FORWARD[last], (*lines, f"{full}:{text}")))
                if role[:1] == FORWARD[last] or role[:1] == "s" and last == "" and not lines:
                    heapq.heappush(heap, (cost + fault, edits + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))


def expected_rows(rows):
    found = {}
    for conv in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        turns = [(r[2] or "", r[3] or "") for r in mine]
        cost, edits, lines, marks = plain_repair(turns)
        numbers = [r[1] for r in mine if r[1] is not None]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        found[conv] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, marks.count("b"),
                       marks.count("d"), marks.count("t"), sum(p not in ("su", "ua", "au") for p in pairs), cost, edits,
                       hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


def made_up(conversations, longest, seed):
    rng = random.Random(seed)
    rows = []
    for conv in conversations:
        turn = 0
        for i in range(rng.randrange(1, longest)):
            turn += rng.choice([1, 1, 1, 2, 3])
            role = rng.choice(["system", "user", "assistant", "tool", None]) if rng.random() < 0.3 else ("user", "assistant")[i % 2]
            text = rng.choice(["Yes.", "No!", f"Said {rng.randrange(99)}.", f"Cut {rng.randrange(9)}", " \n", None, f"{i} ok?\t"])
            rows.append((conv, turn, role, text, "clash", "clash"))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows


def report(spark, rows, partitions=3):
    df = repair_report(repair_conversations(spark, spark.createDataFrame(rows, SCHEMA).repartition(partitions)))
    got = df.collect()
    assert len({r.conv_id for r in got}) == len(got)
    return {r.conv_id: tuple(r)[1:] for r in got}


def test_repairs_equal_a_search_over_all_edits(spark):
    rows = made_up([None, *range(400)], 12, 1)
    rows += [(1000, None, "user", "First?", None, None), (1000, 5, "assistant", "Then.", None, None)]
    rows += [(1001, None, "user", "Only?", None, None)]
    assert report(spark, rows) == expected_rows(rows)


def test_long_conversations_span_runs(spark):
    rows = made_up(range(3), 900, 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        assert report(spark, rows) == expected_rows(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_turns(spark):
    assert repair_report(repair_conversations(spark, spark.createDataFrame([], SCHEMA))).collect() == []
