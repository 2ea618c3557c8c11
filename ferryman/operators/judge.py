"""Record-equivalence judging: prompts, model calls, reply parsing, typed verdicts, the
offline term-overlap rule and the fallback between them.

The judge compares a source record (``{customer, order}``) with the migrated target row.
Model calls are side effects (``operators.answers``), so the raw replies are written once as a table;
every verdict and summary is then derived from that table.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryman.functions.columns import let, parse_iso_timestamp, parse_key
from ferryman.functions.json import (
    allow_duplicate_keys,
    field,
    json_kind,
    parse_json_strict,
)
from ferryman.operators.keys import first_per_key, smallest_distinct
from ferryman.operators.migrate import WIDE_COLUMNS
from ferryman.operators.skew import spread_join

# Terms of the offline overlap rule: status words and record vocabulary.
OVERLAP_TERMS = ("completed", "pending", "cancelled", "customer", "order", "email", "amount",
                 "status")

OFFLINE_MODEL = "offline-fallback"
OFFLINE_PROVIDER = "local"
MODEL_MODE = "ollama"
MODEL_PROVIDER = "ollama-local"
NO_REASON = "No reason given by the judge."

# Casts also read type suffixes, hexadecimal numbers and names such as 'infinity'.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

_WS = r"(?U)[\s\x{1C}-\x{1F}]"


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def unfence(reply: Column) -> Column:
    """Reply text without surrounding white space and, when it starts with three backticks,
    without the Markdown fence: all leading and trailing backticks, the first 'json' and
    the first 'JSON' followed by a line break."""
    def strip_fence(c: Column) -> Column:
        bare = F.regexp_replace(c, r"^`+|`+$", "")
        bare = F.regexp_replace(bare, r"^(?s)(.*?)json\n", "$1")
        bare = F.regexp_replace(bare, r"^(?s)(.*?)JSON\n", "$1")
        return F.when(c.startswith("```"), _strip_ws(bare)).otherwise(c)
    return let(_strip_ws(reply), strip_fence)


def json_text_of(reply: Column) -> Column:
    """The JSON text inside a reply: the whole cleaned reply when it parses, else the
    span from its first '{' to its last '}' when that parses, else null."""
    def pick(c: Column) -> Column:
        span = F.regexp_extract(c, r"(?s)(\{.*\})", 1)
        return let(span, lambda s: F.when(parse_json_strict(c).isNotNull(), c)
                   .when((s != "") & parse_json_strict(s).isNotNull(), s))
    return let(unfence(reply), pick)


def with_json_text(df: DataFrame, reply: str = "reply", out: str = "json_text") -> DataFrame:
    return df.withColumn(out, json_text_of(F.col(reply)))


def extract_reply_json(replies: DataFrame) -> DataFrame:
    """reply_id, order_id, json_text and whether it is a JSON object."""
    allow_duplicate_keys(replies.sparkSession)
    with_text = with_json_text(replies.select("reply_id", "order_id", "reply"))
    parsed = with_text.withColumn("_v", parse_json_strict(F.col("json_text")))
    return parsed.select("reply_id", "order_id", "json_text",
                         F.when(F.col("json_text").isNotNull(), json_kind(F.col("_v")) == "object")
                         .alias("is_object"))


def _equivalent(f: Column, kind: Column) -> Column:
    """The 'equivalent' field (variant ``f`` of JSON kind ``kind``) as a boolean, or null
    when it does not convert."""
    text = F.lower(F.trim(F.try_variant_get(f, "$", "string")))
    return (
        F.when(kind.isNull() | (kind == "null"), F.lit(False))
        .when(kind == "boolean", F.try_variant_get(f, "$", "boolean"))
        .when(kind == "number", F.try_variant_get(f, "$", "double") != 0)
        .when((kind == "string") & (text == "true"), F.lit(True))
        .when((kind == "string") & (text == "false"), F.lit(False))
    )


def _confidence(f: Column, kind: Column) -> Column:
    """The 'confidence' field as an unrounded double (not clamped), or null when it does
    not convert."""
    return (
        F.when(kind.isNull(), F.lit(0.0))
        .when(kind == "number", F.try_variant_get(f, "$", "double"))
        .when(kind == "boolean", F.try_variant_get(f, "$", "boolean").cast("double"))
        .when(kind == "string", let(F.trim(F.try_variant_get(f, "$", "string")), lambda text: F.when(
            text.rlike(PLAIN_NUMBER), text.try_cast("double"))))
    )


def _reply_fields(v: Column) -> Column:
    """Struct of is_object, equivalent and confidence (unrounded; null when a field does
    not convert) and reason, from the parsed reply."""
    eq = let(field(v, "equivalent"), lambda f: let(json_kind(f), lambda k: _equivalent(f, k)))
    conf = let(field(v, "confidence"), lambda f: let(json_kind(f), lambda k: _confidence(f, k)))
    return F.struct(
        (json_kind(v) == "object").alias("is_object"),
        eq.alias("equivalent"),
        conf.alias("confidence"),
        F.try_variant_get(field(v, "reason"), "$", "string").alias("reason"),
    )


def classify_replies(replies: DataFrame) -> DataFrame:
    """Every reply with its usability, failure cause and model verdict fields.

    Added columns: json_text, cause ('client_error', 'http_error', 'unparseable',
    'not_object', 'conversion' or 'usable'), usable, equivalent, confidence, reason
    (the model's verdict fields are null unless usable).
    """
    allow_duplicate_keys(replies.sparkSession)
    # json_text and the parsed fields come out of one generator: filters on the result
    # (such as usable) stay above it, so every reply is parsed once.
    parsed = let(json_text_of(F.col("reply")), lambda text: F.struct(
        text.alias("json_text"),
        let(parse_json_strict(text), _reply_fields).alias("_r")))
    staged = replies.select("*", F.inline(F.array(parsed)))
    r = F.col("_r")
    converts = r["equivalent"].isNotNull() & r["confidence"].isNotNull()
    cause = (
        F.when(F.col("error").isNotNull() & F.col("http_status").isNull(), F.lit("client_error"))
        .when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_error"))
        .when(F.col("json_text").isNull(), F.lit("unparseable"))
        .when(~r["is_object"], F.lit("not_object"))
        .when(~converts, F.lit("conversion"))
        .otherwise(F.lit("usable"))
    )
    staged = staged.withColumn("cause", cause)
    staged = staged.withColumn("usable", (F.col("cause") == "usable") & F.col("error").isNull())
    usable = F.col("usable")
    return staged.select(
        *replies.columns, "json_text", "cause", "usable",
        F.when(usable, r["equivalent"]).alias("equivalent"),
        F.when(usable, F.round(r["confidence"], 4)).alias("confidence"),
        F.when(usable, F.coalesce(r["reason"], F.lit(NO_REASON))).alias("reason"),
    )


def reply_verdicts(replies: DataFrame) -> DataFrame:
    """Typed verdicts of the usable replies only."""
    c = classify_replies(replies).where(F.col("usable"))
    return c.select("reply_id", "order_id", "equivalent", "confidence", "reason", "model",
                    F.lit(MODEL_MODE).alias("mode"), F.lit(MODEL_PROVIDER).alias("provider"))


def judge_accuracy(verdicts: DataFrame, agreement: DataFrame) -> DataFrame:
    """Verdicts of each model against the truth, with their number and mean confidence.

    ``agreement`` says per target order whether all of its rows are ``exact``; an order that it
    lacks is no match. A model's missed defects are its rows with equivalent and not exact_match, its
    false alarms those the other way round. ``replies`` counts every verdict, retries included.
    """
    exact = agreement.where("exact").select(F.col("order_id").alias("_exact_id"))
    judged = verdicts.join(exact, F.col("order_id") == F.col("_exact_id"), "left")
    return judged.groupBy("model", "equivalent", F.col("_exact_id").isNotNull().alias("exact_match")).agg(
        F.count(F.lit(1)).alias("replies"), F.avg("confidence").alias("mean_confidence"))


# ----- record pairs ---------------------------------------------------------------------

def source_customer_records(raw_customers: DataFrame) -> DataFrame:
    """One raw export row per parsed key: latest parseable signup, nulls last, then the
    smallest raw full_name. Columns: customer_key and the five raw columns."""
    keyed = raw_customers.select(
        parse_key("customer_id").alias("customer_key"),
        "customer_id", "full_name", "email", "country", "signup_ts",
        parse_iso_timestamp("signup_ts").alias("_signup"),
    ).where(F.col("customer_key").isNotNull())
    survivors = first_per_key(keyed, ["customer_key"],
                              [("_signup", "desc"), ("full_name", "asc"), ("email", "asc"),
                               ("country", "asc"), ("signup_ts", "asc"), ("customer_id", "asc")])
    return survivors.drop("_signup")


def record_pairs(raw_customers: DataFrame, orders: DataFrame, target: DataFrame) -> DataFrame:
    """One row per target row: order_id, source_record (JSON of {customer, order}, null
    when the order is not in the source) and target_record (JSON of the target row)."""
    customers = source_customer_records(raw_customers).select(
        "customer_key",
        F.struct("customer_id", "full_name", "email", "country", "signup_ts").alias("customer"))
    src_orders = orders.select(
        F.col("order_id").alias("_src_order_id"), F.col("customer_ref").alias("_ref"),
        F.struct("order_id", "customer_ref", "product_name", "order_amount", "order_status",
                 "created_at").alias("order"))
    source = spread_join(src_orders, customers, "_ref", "customer_key", "left", "_src_order_id")
    source = source.select(
        "_src_order_id",
        F.to_json(F.struct("customer", "order"), {"ignoreNullFields": "false"})
        .alias("source_record"))
    tgt = target.select(
        F.col("order_id").alias("_tgt_order_id"),
        F.to_json(F.struct(*WIDE_COLUMNS), {"ignoreNullFields": "false"}).alias("target_record"))
    joined = tgt.join(source, tgt["_tgt_order_id"] == source["_src_order_id"], "left")
    return joined.select(F.col("_tgt_order_id").alias("order_id"), "source_record",
                         "target_record")


def terms_shared(source_text: Column, target_text: Column,
                 terms: Sequence[str] = OVERLAP_TERMS) -> Column:
    """How many terms occur in both lower-cased texts."""
    s, t = F.lower(source_text), F.lower(target_text)
    total = F.lit(0)
    for term in terms:
        total = total + (s.contains(term) & t.contains(term)).cast("int")
    return total


def _terms_in(record: Column) -> Column:
    """For each term of the offline rule, whether it occurs in the lower-cased JSON of a record."""
    text = F.lower(F.to_json(record, {"ignoreNullFields": "false"}))
    return F.array(*[text.contains(term) for term in OVERLAP_TERMS])


def overlap_confidence(k: Column) -> Column:
    return F.round(F.least(F.lit(0.95), F.lit(0.55) + F.lit(0.06) * k), 4)


def overlap_verdicts(pairs: DataFrame, terms: Sequence[str] = OVERLAP_TERMS) -> DataFrame:
    """Offline verdict per distinct target order: the term-overlap rule, keeping the
    lowest confidence when an order's target rows differ. An order missing from the
    source scores 0 terms and confidence 0.0. The rule mostly sees column names, so a
    high confidence says little about the values."""
    k = F.when(F.col("source_record").isNotNull(),
               terms_shared(F.col("source_record"), F.col("target_record"), terms))
    return _lowest_verdicts(pairs.select("order_id", k.alias("k")))


def _lowest_verdicts(per_row: DataFrame) -> DataFrame:
    """The verdict of each order from the numbers ``k`` of terms that its rows share with the source."""
    # Confidence grows with k, so the lowest confidence is the one of the smallest k;
    # a missing source (null k) is the lowest of all.
    per_order = per_row.groupBy("order_id").agg(
        F.min(F.coalesce(F.col("k"), F.lit(-1))).alias("_k"))
    confidence = F.when(F.col("_k") < 0, F.lit(0.0)).otherwise(overlap_confidence(F.col("_k")))
    return per_order.select(
        "order_id",
        F.greatest(F.col("_k"), F.lit(0)).cast("int").alias("terms_shared"),
        (confidence >= 0.70).alias("equivalent"),
        confidence.alias("confidence"),
        F.lit(OFFLINE_MODEL).alias("model"),
        F.lit(OFFLINE_MODEL).alias("mode"),
        F.lit(OFFLINE_PROVIDER).alias("provider"),
    )


def customers_of(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Export rows whose parsed key some of ``orders`` reference, so that survivor
    selection for a few orders does not shuffle the whole export."""
    refs = orders.select(F.col("customer_ref").alias("_ref")).distinct()
    keyed = raw_customers.withColumn("_key", parse_key("customer_id"))
    return keyed.join(refs, keyed["_key"] == refs["_ref"], "left_semi").drop("_key")


def pairs_for_orders(raw_customers: DataFrame, orders: DataFrame, target: DataFrame,
                     order_ids: DataFrame) -> DataFrame:
    """record_pairs restricted to ``order_ids`` (one column, order_id): target, order
    and customer rows of other orders are dropped by semi-joins before any record is
    built."""
    ids = order_ids.select("order_id").distinct()
    some_orders = orders.join(ids, "order_id", "left_semi")
    return record_pairs(customers_of(raw_customers, some_orders), some_orders,
                        target.join(ids, "order_id", "left_semi"))


def offline_verdicts_for(raw_customers: DataFrame, orders: DataFrame, target: DataFrame,
                         order_ids: DataFrame) -> DataFrame:
    """overlap_verdicts of the orders in ``order_ids``.

    The terms are words, so none reaches from one record into the next: each record is searched where it
    is read, and only what was found is moved and joined.
    """
    ids = order_ids.select("order_id").distinct()
    some_orders = orders.join(ids, "order_id", "left_semi")
    customers = source_customer_records(customers_of(raw_customers, some_orders)).select("customer_key", _terms_in(F.struct(
        F.struct("customer_id", "full_name", "email", "country", "signup_ts").alias("customer"))).alias("_in_customer"))
    found = orders.select(F.col("order_id").alias("_src_order_id"), F.col("customer_ref").alias("_ref"), _terms_in(F.struct(
        F.struct("order_id", "customer_ref", "product_name", "order_amount", "order_status", "created_at").alias("order")))
        .alias("_in_order"))
    found = found.join(ids, F.col("_src_order_id") == ids["order_id"], "left_semi")
    source = spread_join(found, customers, "_ref", "customer_key", "left", "_src_order_id")
    no_customer = _terms_in(F.struct(F.lit(None).cast("string").alias("customer")))
    source = source.select("_src_order_id", F.zip_with("_in_order", F.coalesce("_in_customer", no_customer),
                                                       lambda a, b: a | b).alias("_in_source"))
    rows = target.select("order_id", _terms_in(F.struct(*WIDE_COLUMNS)).alias("_in_target")).join(ids, "order_id", "left_semi")
    joined = rows.join(source, F.col("order_id") == F.col("_src_order_id"), "left")
    both = F.zip_with("_in_source", "_in_target", lambda a, b: a & b)
    return _lowest_verdicts(joined.select("order_id", F.when(
        F.col("_in_source").isNotNull(), F.size(F.filter(both, lambda shared: shared))).alias("k")))


def verdicts_for_all(raw_customers: DataFrame, orders: DataFrame, target: DataFrame,
                     replies: DataFrame) -> DataFrame:
    """A verdict for every distinct target order, tagged with the source order and customer: the model's
    if the order's latest reply is usable, else the offline one. Replies for other orders are ignored."""
    latest = F.max(F.struct("requested_at", "reply_id", "usable", "equivalent", "confidence", "model"))
    by_model = classify_replies(replies).groupBy("order_id").agg(latest.alias("l")).where("l.usable").select(
        "order_id", "l.equivalent", "l.confidence", "l.model", F.lit(MODEL_MODE).alias("mode"),
        F.lit(MODEL_PROVIDER).alias("provider"))
    ids = target.select("order_id").distinct()
    offline = offline_verdicts_for(raw_customers, orders, target, ids.join(by_model, "order_id", "left_anti"))
    verdicts = by_model.join(ids, "order_id", "left_semi").unionByName(offline.drop("terms_shared"))
    refs = orders.select(F.col("order_id").alias("_oid"), "customer_ref")
    return verdicts.join(refs, F.col("order_id") == F.col("_oid"), "left").select(
        F.col("order_id").alias("source_order_id"), F.col("customer_ref").alias("source_customer_id"),
        "equivalent", "confidence", "model", "mode", "provider")


def fallback_order_ids(replies: DataFrame) -> DataFrame:
    """Orders with at least one reply that is not usable: the only orders whose offline
    verdict a fallback can need."""
    return classify_replies(replies).where(~F.col("usable")).select("order_id")


def judge_with_fallback(replies: DataFrame, offline: DataFrame) -> DataFrame:
    """A verdict for every reply: the model's when usable, else the offline verdict of
    its order (or a not-equivalent verdict when the order is not in the target)."""
    c = classify_replies(replies)
    off = offline.select(F.col("order_id").alias("_oid"),
                         F.col("equivalent").alias("_oeq"),
                         F.col("confidence").alias("_oconf"))
    joined = c.join(off, c["order_id"] == off["_oid"], "left")
    cause_text = (
        F.when(F.col("cause") == "client_error", F.concat(F.lit("client error: "), F.col("error")))
        .when(F.col("cause") == "http_error",
              F.concat(F.lit("HTTP error "), F.coalesce(F.col("http_status").cast("string"),
                                                         F.lit("without status")),
                       F.coalesce(F.concat(F.lit(": "), F.col("error")), F.lit(""))))
        .when(F.col("cause") == "unparseable", F.lit("reply holds no parseable JSON"))
        .when(F.col("cause") == "not_object", F.lit("reply JSON is not an object"))
        .when(F.col("cause") == "conversion", F.lit("reply fields do not convert"))
        .otherwise(F.concat(F.lit("client error: "), F.col("error")))
    )
    fb = ~F.col("usable")
    return joined.select(
        "reply_id", "order_id",
        F.when(fb, F.coalesce(F.col("_oeq"), F.lit(False))).otherwise(F.col("equivalent"))
        .alias("equivalent"),
        F.when(fb, F.coalesce(F.col("_oconf"), F.lit(0.0))).otherwise(F.col("confidence"))
        .alias("confidence"),
        F.when(fb, F.concat(cause_text, F.lit("; offline overlap verdict used.")))
        .otherwise(F.col("reason")).alias("reason"),
        F.when(fb, F.lit(OFFLINE_MODEL)).otherwise(F.col("model")).alias("model"),
        F.when(fb, F.lit(OFFLINE_MODEL)).otherwise(F.lit(MODEL_MODE)).alias("mode"),
        F.when(fb, F.lit(OFFLINE_PROVIDER)).otherwise(F.lit(MODEL_PROVIDER)).alias("provider"),
        fb.alias("used_fallback"),
    )


def latest_reply_per_order(replies: DataFrame) -> DataFrame:
    """Latest request per order (greatest requested_at, then reply_id) and the number of
    attempts. One aggregate; repeats of a hot order combine on the map side."""
    c = classify_replies(replies)
    latest = F.max(F.struct("requested_at", "reply_id", "usable"))
    agg = c.groupBy("order_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("attempts"))
    return agg.select("order_id", F.col("_l.reply_id").alias("reply_id"),
                      F.col("_l.requested_at").alias("requested_at"), "attempts",
                      F.col("_l.usable").alias("usable"))


def verdict_counts(replies: DataFrame, offline: DataFrame) -> DataFrame:
    """Records checked and found equivalent per judging mode, after collapsing retries."""
    latest = latest_reply_per_order(replies).select(F.col("reply_id").alias("_rid"))
    verdicts = judge_with_fallback(replies, offline)
    chosen = verdicts.join(latest, verdicts["reply_id"] == latest["_rid"], "left_semi")
    return chosen.groupBy("mode").agg(
        F.count(F.lit(1)).alias("records_checked"),
        F.count_if("equivalent").alias("records_equivalent"),
    ).select("mode", "records_checked", "records_equivalent",
             F.round(F.col("records_equivalent") / F.col("records_checked"), 4)
             .alias("equivalent_rate"))


def reply_failure_causes(replies: DataFrame) -> DataFrame:
    return classify_replies(replies).groupBy("model", "cause").agg(
        F.count(F.lit(1)).alias("replies"))


def judge_sample(raw_customers: DataFrame, orders: DataFrame, target: DataFrame,
                 n: int = 3) -> DataFrame:
    """Offline verdicts of the ``n`` smallest target order ids, tagged with the source
    order and customer. The sample is taken (a top-k) before any record is built."""
    sample = smallest_distinct(target, "order_id", n)
    sampled_target = target.join(sample, "order_id", "left_semi")
    sampled_orders = orders.join(sample, "order_id", "left_semi")
    verdicts = overlap_verdicts(record_pairs(customers_of(raw_customers, sampled_orders),
                                             sampled_orders, sampled_target))
    refs = sampled_orders.select(F.col("order_id").alias("_oid"), "customer_ref")
    joined = verdicts.join(refs, verdicts["order_id"] == refs["_oid"], "left")
    return joined.select(
        F.col("order_id").alias("source_order_id"),
        F.col("customer_ref").alias("source_customer_id"),
        "equivalent", "confidence", "model", "mode", "provider",
    )


# ----- prompts and model calls -------------------------------------------------------------

PROMPT_TEMPLATE = (
    "You check a table migration. Decide whether the migrated target record carries the "
    "same information as the source record, allowing for the migration's intended changes: "
    "trimmed and re-cased text, recoded status and country values, renamed columns and "
    "text timestamps parsed into timestamps.\n\n"
    "Source record (JSON):\n%s\n\n"
    "Target record (JSON):\n%s\n\n"
    "Answer with one JSON object and nothing else, with the keys \"equivalent\" (true or "
    "false), \"confidence\" (a number from 0 to 1) and \"reason\" (one short sentence)."
)


def judge_prompts(pairs: DataFrame) -> DataFrame:
    """One prompt per record pair."""
    return pairs.select(
        "order_id", "source_record", "target_record",
        F.format_string(PROMPT_TEMPLATE, F.coalesce(F.col("source_record"), F.lit("null")),
                        F.col("target_record")).alias("prompt"))


class HttpJudgeClient:
    """Calls a model server's generate endpoint; one instance per task.

    Every prompt is sent, whatever became of the ones before it.
    """

    def __init__(self, base_url: str = "http://localhost:11434", model: str = "llama3",
                 timeout_seconds: float = 120.0):
        self.base_url = base_url.rstrip("/")
        self.model = model
        self.timeout_seconds = timeout_seconds

    def __call__(self, prompt: str) -> tuple[int | None, str | None, str | None]:
        body = json.dumps({"model": self.model, "prompt": prompt, "stream": False,
                           "format": "json", "options": {"temperature": 0}}).encode("utf-8")
        request = urllib.request.Request(f"{self.base_url}/api/generate", data=body,
                                         headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
                payload = json.loads(response.read().decode("utf-8"))
                return response.status, str(payload.get("response", "{}")), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTP {exc.code}: {exc.reason}"
        except Exception as exc:  # every client failure becomes a recorded error
            return None, None, f"{type(exc).__name__}: {exc}"


class OverlapJudgeClient:
    """Answers a prompt inside the process by the offline term-overlap rule, in the form of a model's reply."""

    def __call__(self, prompt: str) -> tuple[int | None, str | None, str | None]:
        before, between, after = PROMPT_TEMPLATE.split("%s")
        source, target = prompt[len(before):-len(after)].split(between)
        shared = sum(term in source.lower() and term in target.lower() for term in OVERLAP_TERMS)
        confidence = 0.0 if source == "null" else round(min(0.95, 0.55 + 0.06 * shared), 4)
        reason = "No source record." if source == "null" else f"The records share {shared} of {len(OVERLAP_TERMS)} terms."
        return 200, json.dumps({"equivalent": confidence >= 0.70, "confidence": confidence, "reason": reason}), None


def least_alike_pairs(pairs: DataFrame) -> DataFrame:
    """One pair per order: of several target rows, the one that shares the fewest terms with its source."""
    shared = F.coalesce(terms_shared(F.col("source_record"), F.col("target_record")), F.lit(-1))
    least = F.min(F.struct(shared.alias("shared"), "target_record", "source_record"))
    return pairs.groupBy("order_id").agg(least.alias("least")).select("order_id", "least.source_record", "least.target_record")
