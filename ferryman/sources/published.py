"""Tables that change in one step.

A published table is a folder with a log. New content is written to a folder of its own, and only
when that is complete does a row in the log name it. Readers follow the latest row, so a run that
dies midway leaves the earlier table in place, and a rerun replaces it. Earlier contents stay on
disk until their owner removes them. One writer at a time may publish to a path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.sources.files import read_json_if_present

LOG_SCHEMA = "version bigint, folder string, mark bigint"


def _latest(spark: SparkSession, path: str):
    log = read_json_if_present(spark, f"{path}/published", LOG_SCHEMA)
    rows = log.orderBy(F.desc("version"), "folder").limit(1).collect() if log is not None else []
    return rows[0] if rows else None


def publish(df: DataFrame, path: str, mark: int | None = None) -> DataFrame:
    """Make ``df`` the content of the published table at ``path`` and return it as written.

    ``df`` may be derived from the table itself. ``mark`` is a number kept with the content, such
    as the last batch of a stream that went into it.
    """
    spark = df.sparkSession
    before = _latest(spark, path)
    version = before["version"] + 1 if before else 0
    folder = f"content/{version}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{folder}")
    row = spark.createDataFrame([(version, folder, mark)], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").json(f"{path}/published")
    return spark.read.schema(df.schema).parquet(f"{path}/{folder}")


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The current content of the published table at ``path``, or None before the first."""
    latest = _latest(spark, path)
    return spark.read.parquet(f"{path}/{latest['folder']}") if latest else None


def published_mark(spark: SparkSession, path: str) -> int | None:
    """The mark kept with the current content; None if it has none or nothing was published."""
    latest = _latest(spark, path)
    return latest["mark"] if latest else None
