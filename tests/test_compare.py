"""Key-aligned fuzzy comparisons against a plain-Python computation over whole tables."""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import pyarrow.parquet as pq
import pytest

from ferryman.plans import validation

SYNONYMS = {"done": "completed", "pending approval": "pending", "failed": "cancelled",
            "canceled": "cancelled"}


def canonical(v):
    if v is None:
        return None
    text = " ".join(re.split(r"[\s_]+", v.lower())).strip()
    return SYNONYMS.get(text, text)


def score(s, t):
    s, t = canonical(s), canonical(t)
    if s is None and t is None:
        return 1.0
    if s is None or t is None:
        return 0.0
    return SequenceMatcher(None, s, t).ratio()


def expected_by_order(data_dir, source_col, target_col):
    src = pq.read_table(f"{data_dir}/shop_orders.parquet").to_pylist()
    tgt = pq.read_table(f"{data_dir}/target_customer_orders.parquet").to_pylist()
    s = {r["order_id"]: r[source_col] for r in src}
    t = {}
    for r in tgt:
        v = r[target_col]
        cur = t.get(r["order_id"], "\0missing")
        if cur == "\0missing" or (v is not None and (cur is None or v < cur)):
            t[r["order_id"]] = v
    out = {}
    for k in set(s) | set(t):
        if k in s and k in t:
            raw = score(s[k], t[k])
            out[k] = ("both", s[k], t[k], round(raw, 4), raw >= 0.72)
        elif k in s:
            out[k] = ("source_only", s[k], None, None, False)
        else:
            out[k] = ("target_only", None, t[k], None, False)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,source_col,target_col", [
    ("compare_statuses", "order_status", "normalized_status"),
    ("fuzzy_compare", "product_name", "product_name"),
])
def test_order_comparisons(spark, data_root, scale, job, source_col, target_col):
    data_dir = f"{data_root}/{scale}"
    want = expected_by_order(data_dir, source_col, target_col)
    got = {r.order_id: (r.presence, r.source_value, r.target_value, r.score, r.passed)
           for r in getattr(validation, job)(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want
           if got[k][:3] != want[k][:3] or got[k][4] != want[k][4]
           or (want[k][3] is None) != (got[k][3] is None)
           or (want[k][3] is not None and abs(got[k][3] - want[k][3]) > 1e-4)]
    assert not bad, bad[:5]


def _iso(text):
    import datetime as dt

    if text is None or not re.fullmatch(
            r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?", text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("T", " "))
    except ValueError:
        return None


def _key(text):
    if text is None:
        return None
    t = text.strip(" ")
    return int(t) if re.fullmatch(r"[+-]?\d+", t) else None


def expected_by_customer(data_dir, column):
    crm = pq.read_table(f"{data_dir}/crm_customers.parquet").to_pylist()
    tgt = pq.read_table(f"{data_dir}/target_customer_orders.parquet").to_pylist()
    best = {}
    for r in crm:
        k = _key(r["customer_id"])
        if k is None:
            continue
        ts = _iso(r["signup_ts"])
        rank = (ts is None, -(ts.timestamp()) if ts else 0, r[column] is None, r[column] or "")
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r[column])
    source = {k: v for k, (_, v) in best.items()}
    target = {}
    for r in tgt:
        k, v = r["customer_id"], r[column]
        if k is None:
            continue
        cur = target.get(k, "\0missing")
        if cur == "\0missing" or (v is not None and (cur is None or v < cur)):
            target[k] = v
    out = {}
    for k in set(source) | set(target):
        if k in source and k in target:
            raw = score(source[k], target[k])
            out[k] = ("both", source[k], target[k], round(raw, 4), raw >= 0.72)
        elif k in source:
            out[k] = ("source_only", source[k], None, None, False)
        else:
            out[k] = ("target_only", None, target[k], None, False)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,column", [("compare_names", "full_name"),
                                        ("compare_emails", "email")])
def test_customer_comparisons(spark, data_root, scale, job, column):
    data_dir = f"{data_root}/{scale}"
    want = expected_by_customer(data_dir, column)
    got = {r.customer_id: (r.presence, r.source_value, r.target_value, r.score, r.passed)
           for r in getattr(validation, job)(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want
           if got[k][:3] != want[k][:3] or got[k][4] != want[k][4]
           or (want[k][3] is None) != (got[k][3] is None)
           or (want[k][3] is not None and abs(got[k][3] - want[k][3]) > 1e-4)]
    assert not bad, bad[:5]
