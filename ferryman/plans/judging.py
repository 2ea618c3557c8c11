"""Judging jobs that send record pairs: to a live model, or to a client inside the process."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.operators import judge
from ferryman.operators.answers import Client, request_parts, send_prompts
from ferryman.plans.settings import Settings
from ferryman.sources.files import write_parquet
from ferryman.sources.published import publish
from ferryman.sources.tables import CUSTOMERS, ORDERS, REPLIES, TARGET, read_table, run_dir

REPLY_COLUMNS = ["reply_id", "order_id", "model", "requested_at", "http_status", "reply", "error"]


def placed(target: DataFrame) -> DataFrame:
    """The target rows where their requests will be sent from, so that the far longer prompts are never moved."""
    return target.repartition(request_parts(target.sparkSession), "order_id")


def landed_replies(pairs: DataFrame, client_factory: Callable[[], Client], model: str, out_dir: str,
                   first_id: int = 0) -> DataFrame:
    """Send every pair once and write the raw replies as a table; what is derived from it never calls the
    judge again. The pairs are those of a ``placed`` target. Answers are also kept one by one under ``out_dir``/answers, for tasks that are repeated."""
    replies = send_prompts(judge.judge_prompts(pairs), client_factory, model, f"{out_dir}/answers", placed=True)
    write_parquet(replies.withColumn("reply_id", F.monotonically_increasing_id() + first_id), f"{out_dir}/replies")
    return pairs.sparkSession.read.parquet(f"{out_dir}/replies")


def _tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in (CUSTOMERS, ORDERS, TARGET)]


def _all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, orders, target = _tables(spark, tables_dir)
    return judge.record_pairs(customers, orders, placed(target))


def judge_records(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """The raw replies of the model server to every record pair."""
    settings = settings or Settings()
    return landed_replies(_all_pairs(spark, tables_dir), settings.client_factory(),
                          settings.judge_model, run_dir(spark, "judge_records"))


def judge_records_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record pair judged inside the process, with the verdict read back from the raw reply."""
    replies = landed_replies(_all_pairs(spark, tables_dir), judge.OverlapJudgeClient,
                             judge.OFFLINE_MODEL, run_dir(spark, "judge_records_offline"))
    return judge.classify_replies(replies).select("order_id", "reply", "error", "equivalent", "confidence")


def resume(recorded: DataFrame, raw_customers: DataFrame, orders: DataFrame, target: DataFrame,
           client_factory: Callable[[], Client], model: str, out_dir: str) -> DataFrame:
    """Finish a judging run from its ``recorded`` replies.

    Target orders without a usable reply are sent once each, by their least alike pair. Old and new
    replies become one table under ``out_dir``/all_replies, from which a further run can start. Returns
    one row per target order: its latest usable verdict, whether this run sent it, and its requests so far.
    """
    last = recorded.agg(F.coalesce(F.max("reply_id"), F.lit(-1))).first()[0]
    ids = target.select("order_id").distinct()
    answered = judge.classify_replies(recorded).where("usable").select("order_id")
    write_parquet(ids.join(answered, "order_id", "left_anti"), f"{out_dir}/unanswered")
    unanswered = target.sparkSession.read.parquet(f"{out_dir}/unanswered")
    pairs = judge.least_alike_pairs(judge.pairs_for_orders(raw_customers, orders, placed(target), unanswered))
    fresh = landed_replies(pairs, client_factory, model, out_dir, last + 1)
    replies = publish(recorded.select(*REPLY_COLUMNS).unionByName(fresh.select(*REPLY_COLUMNS)), f"{out_dir}/all_replies")
    latest = F.max(F.when(F.col("usable"), F.struct("requested_at", "reply_id", "equivalent", "confidence")))
    per_order = judge.classify_replies(replies).groupBy("order_id").agg(
        latest.alias("latest"), (F.max("reply_id") > last).alias("sent"), F.count(F.lit(1)).alias("requests"))
    return ids.join(per_order, "order_id", "left").select(
        "order_id", "latest.equivalent", "latest.confidence", "sent", "requests")


def resume_judging(spark: SparkSession, tables_dir: str, client_factory: Callable[[], Client] = judge.OverlapJudgeClient,
                   model: str = judge.OFFLINE_MODEL) -> DataFrame:
    """Finish the judging run that ``judge_replies`` records, with a client inside the process by default."""
    return resume(read_table(spark, tables_dir, REPLIES), *_tables(spark, tables_dir), client_factory, model,
                  run_dir(spark, "resume_judging"))
