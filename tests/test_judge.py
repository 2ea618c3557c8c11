"""Reply parsing, typed verdicts, the offline overlap rule and the fallback."""

from __future__ import annotations

from ferryman.operators import judge
from ferryman.operators.answers import send_prompts

REPLY_COLUMNS = ("reply_id bigint, order_id bigint, model string, requested_at timestamp, "
                 "http_status int, reply string, error string")


def _replies(spark, rows):
    import datetime as dt
    t0 = dt.datetime(2024, 7, 1)
    data = [(i, oid, "m", t0 + dt.timedelta(minutes=i), status, reply, error)
            for i, (oid, status, reply, error) in enumerate(rows)]
    return spark.createDataFrame(data, REPLY_COLUMNS)


def test_extract_reply_json(spark):
    # Replies below are made up for the test: bare, fenced, chatty and broken.
    obj = '{"equivalent": true, "confidence": 0.9}'
    rows = [(1, 200, obj, None), (2, 200, "```json\n" + obj + "\n```", None),
            (3, 200, "Sure! " + obj + " Hope this helps.", None), (4, 200, obj + " trailing", None),
            (5, 200, "[1]", None), (6, 200, "no json here", None), (7, 200, None, None),
            (8, 200, '{"a": 1, "a": 2}', None), (9, 200, '{"x": 1', None)]
    got = {r.order_id: (r.json_text, r.is_object)
           for r in judge.extract_reply_json(_replies(spark, rows)).collect()}
    assert got[1] == (obj, True)
    assert got[2] == (obj, True)
    assert got[3] == (obj, True)
    assert got[4] == (obj, True)
    assert got[5] == ("[1]", False)
    assert got[6] == (None, None)
    assert got[7] == (None, None)
    assert got[8] == ('{"a": 1, "a": 2}', True)
    assert got[9] == (None, None)


def test_classify_and_verdicts(spark):
    rows = [(1, 200, "{}", None),
            (2, 200, '{"equivalent": "false", "confidence": "0.5"}', None),
            (3, 200, "prose only", None),
            (4, 200, "[1]", None),
            (5, 200, '{"confidence": "high"}', None),
            (6, 200, '{"confidence": null}', None),
            (7, None, None, "ConnectionRefusedError: refused"),
            (8, 500, "oops", None),
            (9, 200, '{"equivalent": 1, "confidence": 1.23456}', None),
            (10, 200, '{"equivalent": [true]}', None)]
    got = {r.order_id: r for r in judge.classify_replies(_replies(spark, rows)).collect()}
    assert (got[1].cause, got[1].equivalent, got[1].confidence) == ("usable", False, 0.0)
    assert (got[2].cause, got[2].equivalent, got[2].confidence) == ("usable", False, 0.5)
    assert got[3].cause == "unparseable"
    assert got[4].cause == "not_object"
    assert got[5].cause == "conversion"
    assert got[6].cause == "conversion"
    assert got[7].cause == "client_error"
    assert got[8].cause == "http_error"
    assert (got[9].equivalent, got[9].confidence) == (True, 1.2346)
    assert got[10].cause == "conversion"


def test_overlap_confidence_levels(spark):
    df = spark.createDataFrame([(k,) for k in (0, 2, 3, 5, 6, 7)], "k int")
    got = [r[0] for r in df.select(judge.overlap_confidence(df.k)).collect()]
    assert got == [0.55, 0.67, 0.73, 0.85, 0.91, 0.95]


def test_fallback_for_unusable_replies(spark):
    replies = _replies(spark, [(1, 200, '{"equivalent": true, "confidence": 0.8}', None),
                               (2, None, None, "timeout"), (3, 200, "[1]", None)])
    offline = spark.createDataFrame([(2, 5, True, 0.85, "offline-fallback", "offline-fallback",
                                      "local")],
                                    "order_id bigint, terms_shared int, equivalent boolean, "
                                    "confidence double, model string, mode string, provider string")
    got = {r.order_id: r for r in judge.judge_with_fallback(replies, offline).collect()}
    assert (got[1].mode, got[1].used_fallback, got[1].confidence) == ("ollama", False, 0.8)
    assert (got[2].mode, got[2].used_fallback, got[2].confidence) == ("offline-fallback", True, 0.85)
    assert (got[3].equivalent, got[3].confidence, got[3].provider) == (False, 0.0, "local")
    assert "client error" in got[2].reason


def test_judge_records_with_in_process_client(spark, tmp_path):
    # A fake judge for the test: answers by order id, including broken replies and errors.
    def client_factory():
        def client(prompt):
            if '"order_id":1,' in prompt:
                return 200, '{"equivalent": true, "confidence": 0.9, "reason": "same"}', None
            if '"order_id":2,' in prompt:
                return 200, "```json\n{\"equivalent\": false}\n```", None
            if '"order_id":3,' in prompt:
                return 500, None, "HTTP 500: boom"
            return None, None, "ConnectionRefusedError: refused"
        return client

    pairs = spark.createDataFrame(
        [(i, '{"order":{"order_id":%d,"x":1}}' % i, "{}") for i in (1, 2, 3, 4)],
        "order_id bigint, source_record string, target_record string")
    replies = send_prompts(judge.judge_prompts(pairs), client_factory, "fake-model", str(tmp_path))
    got = {r.order_id: r for r in replies.collect()}
    assert got[1].http_status == 200 and got[4].error.startswith("ConnectionRefused")
    with_ids = replies.withColumn("reply_id", replies.order_id)
    causes = {r.order_id: r.cause for r in judge.classify_replies(with_ids).collect()}
    assert causes == {1: "usable", 2: "usable", 3: "http_error", 4: "client_error"}


def test_every_pair_is_sent_after_failures(spark, tmp_path):
    def client_factory():
        calls = []

        def client(prompt):
            calls.append(prompt)
            return (None, None, "refused") if len(calls) <= 10 else (200, "{}", None)
        return client

    prompts = spark.range(30).coalesce(1).selectExpr("id AS order_id", "'p' AS prompt")
    replies = send_prompts(prompts, client_factory, "fake-model", str(tmp_path), parts=1).collect()
    assert len(replies) == 30
    assert sum(r.http_status == 200 for r in replies) == 20


def test_http_client_reports_every_failure():
    client = judge.HttpJudgeClient("http://127.0.0.1:9", timeout_seconds=1.0)
    errors = [client("prompt")[2] for _ in range(8)]
    assert all("refused" in error.lower() for error in errors)


# Replies made up for this test: (reply, JSON text, cause, equivalent, confidence).
REPLIES = [
    ('{"equivalent": true, "confidence": 0.9}', '{"equivalent": true, "confidence": 0.9}', "usable", True, 0.9),
    ('```json\n{"equivalent": false}\n```', '{"equivalent": false}', "usable", False, 0.0),
    ('```JSON\n{"equivalent": 1}\n```', '{"equivalent": 1}', "usable", True, 0.0),
    ('Sure: {"equivalent": "TRUE"} - done', '{"equivalent": "TRUE"}', "usable", True, 0.0),
    ("{}", "{}", "usable", False, 0.0),
    ('{"confidence": true}', '{"confidence": true}', "usable", False, 1.0),
    ('{"confidence": " 0.25 "}', '{"confidence": " 0.25 "}', "usable", False, 0.25),
    ('{"confidence": "1e-1"}', '{"confidence": "1e-1"}', "usable", False, 0.1),
    ('{"confidence": "0.9d"}', '{"confidence": "0.9d"}', "conversion", None, None),
    ('{"confidence": "0x1p3"}', '{"confidence": "0x1p3"}', "conversion", None, None),
    ('{"confidence": "high"}', '{"confidence": "high"}', "conversion", None, None),
    ('{"confidence": null}', '{"confidence": null}', "conversion", None, None),
    ('{"equivalent": "maybe"}', '{"equivalent": "maybe"}', "conversion", None, None),
    ('{"equivalent": []}', '{"equivalent": []}', "conversion", None, None),
    ("[1]", "[1]", "not_object", None, None),
    ('{"equivalent": tr', None, "unparseable", None, None),
    ("They are the same.", None, "unparseable", None, None),
    ("", None, "unparseable", None, None),
]


def test_reply_rules(spark):
    rows = [(i, i, "m", 200, reply, None) for i, (reply, *_) in enumerate(REPLIES)]
    df = spark.createDataFrame(rows, "reply_id bigint, order_id bigint, model string, http_status int, "
                                     "reply string, error string")
    got = {r.reply_id: r for r in judge.classify_replies(df).collect()}
    for i, (reply, text, cause, equivalent, confidence) in enumerate(REPLIES):
        r = got[i]
        assert (r.json_text, r.cause, r.equivalent, r.confidence) == (text, cause, equivalent, confidence), reply
