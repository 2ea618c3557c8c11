"""Readers for the migration's tables stored as Parquet, one dataset per table."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CUSTOMERS = "crm_customers"
ORDERS = "shop_orders"
TARGET = "target_customer_orders"
EVENTS = "order_events"
REPLIES = "judge_replies"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of ``tables_dir``; column pruning and filters reach the Parquet scan.

    The tables hold UTC instants, so the session time zone is set to UTC: timestamps in a
    job's output then print, cast to text and compare as UTC whatever zone the session
    started with.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(tables_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables, stream checkpoints and sinks.

    It is the session's ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder).
    Only a local session that names none gets a new local folder, registered as its
    checkpoint folder; a cluster session without one is an error, since executors could
    not share a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ferryman-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"
