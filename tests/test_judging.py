"""Judging runs that break off, clients inside the process, and reports with the judge switched on."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from ferryman.operators import judge
from ferryman.operators.answers import request_parts, send_prompts
from ferryman.plans import judging, validation
from ferryman.sources.tables import read_table


def test_a_broken_off_run_sends_only_what_is_left(spark, tmp_path):
    sent, stop = tmp_path / "sent", tmp_path / "stop"
    sent.mkdir()
    stop.touch()

    def client_factory():
        def client(prompt):
            if os.path.exists(stop) and prompt == "p20":
                raise RuntimeError("the task is lost")
            with open(sent / prompt, "a") as file:
                file.write("x")
            return 200, "{}", None
        return client

    prompts = spark.range(40).selectExpr("id AS order_id", "concat('p', id) AS prompt")
    prompts = prompts.union(prompts.where("order_id = 3"))
    run = lambda: send_prompts(prompts, client_factory, "made-up", str(tmp_path / "answers"), parts=2).collect()
    with pytest.raises(Exception, match="the task is lost"):
        run()
    assert 0 < len(os.listdir(sent)) < 40
    stop.unlink()
    rows = run()
    assert sorted(r.order_id for r in rows) == sorted([*range(40), 3])
    assert all((sent / f"p{i}").read_text() == "x" * (1 + (i == 3)) for i in range(40))
    assert run() == rows and (sent / "p0").read_text() == "x"


def test_offline_client_agrees_with_the_offline_rule(spark, data_root):
    tables = f"{data_root}/odd"
    rows = judging.judge_records_offline(spark, tables).collect()
    assert len(rows) == read_table(spark, tables, "target_customer_orders").count()
    lowest = {}
    for r in rows:
        assert r.error is None and r.equivalent == (r.confidence >= 0.7)
        lowest[r.order_id] = min(lowest.get(r.order_id, 1.0), r.confidence)
    assert lowest == {r.order_id: r.confidence for r in validation.overlap_verdicts(spark, tables).collect()}


def test_resumed_judging_answers_every_order_once(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    customers, orders, target, recorded = (read_table(spark, tables, n) for n in (
        "crm_customers", "shop_orders", "target_customer_orders", "judge_replies"))
    resume = lambda replies, out: judging.resume(replies, customers, orders, target, judge.OverlapJudgeClient, "offline", out)
    first = {r.order_id: r for r in resume(recorded, str(tmp_path / "a")).collect()}
    assert len(first) == target.select("order_id").distinct().count()
    usable = {r.order_id for r in judge.classify_replies(recorded).where("usable").collect()}
    offline = {r.order_id: r for r in validation.overlap_verdicts(spark, tables).collect()}
    asked = {r.order_id: r["count"] for r in recorded.groupBy("order_id").count().collect()}
    for i, r in first.items():
        assert r.sent == (i not in usable) and r.requests == asked.get(i, 0) + r.sent
        if r.sent:
            assert (r.equivalent, r.confidence) == (offline[i].equivalent, offline[i].confidence)
    from ferryman.sources.published import read_published
    again = resume(read_published(spark, str(tmp_path / "a/all_replies")), str(tmp_path / "b")).collect()
    assert not any(r.sent for r in again)
    assert {r.order_id: (r.equivalent, r.confidence, r.requests) for r in again} == \
        {i: (r.equivalent, r.confidence, r.requests) for i, r in first.items()}


def test_report_with_the_judge_on(spark, data_root):
    tables = f"{data_root}/odd"
    row = validation.validate_with_judge(spark, tables).collect()[0]
    plain = validation.validation_report(spark, tables).collect()[0]
    same = [c for c in plain.asDict() if not c.startswith("llm") and c != "validation_agent"]
    assert [row[c] for c in same] == [plain[c] for c in same]
    target = {r.order_id for r in read_table(spark, tables, "target_customer_orders").collect()}
    latest = [r for r in validation.latest_reply_per_order(spark, tables).collect() if r.order_id in target]
    by_model = {r.order_id: r.reply_id for r in latest if r.usable}
    verdicts = {r.reply_id: r.equivalent for r in validation.reply_verdicts(spark, tables).collect()}
    offline = {r.order_id: r.equivalent for r in validation.overlap_verdicts(spark, tables).collect()}
    assert row.llm_records_checked == len(target) and row.llm_fallbacks == len(target) - len(by_model)
    assert row.llm_records_equivalent == sum(verdicts[by_model[i]] if i in by_model else offline[i] for i in target)
    assert row.validation_agent == "mixed"


def moved_columns(df):
    """The columns that each shuffle of a query moves."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return re.findall(r"\(\d+\) Exchange\nInput[^:]*: (.*)", text.getvalue())


def test_offline_verdicts_move_no_records(spark, data_root):
    customers, orders, target = (read_table(spark, f"{data_root}/odd", n) for n in (
        "crm_customers", "shop_orders", "target_customer_orders"))
    some = target.where("order_id % 3 = 0").select("order_id")
    found = judge.offline_verdicts_for(customers, orders, target, some)
    assert not any(c in moved for moved in moved_columns(found) for c in ("source_record", "target_record", "product_name"))
    pairs = judge.pairs_for_orders(customers, orders, target, some)
    assert sorted(found.collect()) == sorted(judge.overlap_verdicts(pairs).collect())


def test_prompts_are_sent_from_where_they_are_built(spark, data_root, tmp_path):
    customers, orders, target = (read_table(spark, f"{data_root}/odd", n) for n in (
        "crm_customers", "shop_orders", "target_customer_orders"))
    pairs = judge.record_pairs(customers, orders, judging.placed(target))
    replies = send_prompts(judge.judge_prompts(pairs), judge.OverlapJudgeClient, "made-up", str(tmp_path), placed=True)
    moved = moved_columns(replies)
    assert moved and not any("prompt" in columns for columns in moved)


def test_requests_are_dealt_to_as_many_tasks_as_a_shuffle_has(spark, tmp_path):
    prompts = spark.range(400).selectExpr("id AS order_id", "'made-up' AS prompt")
    replies = send_prompts(prompts, lambda: lambda prompt: (200, "{}", None), "made-up", str(tmp_path))
    assert replies.count() == 400
    assert len(os.listdir(tmp_path)) == request_parts(spark) == 8 > spark.sparkContext.defaultParallelism


def test_a_fast_client_fills_few_files(spark, tmp_path):
    prompts = spark.range(3000).selectExpr("id AS order_id", "'made-up' AS prompt")
    replies = send_prompts(prompts, lambda: lambda prompt: (200, "{}", None), "made-up", str(tmp_path), parts=1)
    assert replies.count() == 3000
    assert len(os.listdir(tmp_path / "part-0-of-1")) < 10
