"""File scans and sinks: header CSV exports, Parquet and JSON datasets.

All reads and writes are distributed; nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferryman.functions.columns import MISSING_TOKENS

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Written for null fields, so that an empty string and a null stay different.
NULL_TEXT = "\\N"


def read_csv_raw(spark: SparkSession, path: str, null_text: str = NULL_TEXT) -> DataFrame:
    """A header CSV with every column as text, padding kept. Empty fields stay empty
    strings rather than becoming null. Quoted fields may hold commas, doubled quotes and line
    breaks; a file is therefore read by one task, so large exports should come as many files.
    In files whose lines end with CR LF, such line breaks inside fields are read as LF."""
    return (spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "")
            .option("nullValue", null_text)
            .option("inferSchema", False)
            .csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   missing_tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """A header CSV bound to ``schema``: text columns keep their text except exact
    missing-value tokens, which become null; other columns are cast with ``try_cast``
    (a value that does not convert becomes null)."""
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    raw = read_csv_raw(spark, path)
    cols = []
    for f in schema.fields:
        c = F.when(~F.col(f.name).isin(*missing_tokens), F.col(f.name))
        if not isinstance(f.dataType, T.StringType):
            c = F.trim(c).try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV dataset with a header, replacing earlier output; padding and empty strings
    survive the round trip."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_TEXT)
     .option("nullValue", NULL_TEXT)
     .csv(path))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet dataset replacing earlier output; optionally partitioned for pruning."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines dataset replacing earlier output; null fields are written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A JSON dataset read back with its declared schema (no inference)."""
    return spark.read.schema(schema).json(path)


def read_json_if_present(spark: SparkSession, path: str,
                         schema: T.StructType | str) -> DataFrame | None:
    """The JSON dataset at ``path`` with its declared schema, or None when nothing was
    written there."""
    return _if_present(lambda: spark.read.schema(schema).json(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream wrote as Parquet to the folders ``batch=N`` of ``path``, with the column batch;
    no rows before the first micro-batch."""
    schema = f"{schema}, batch bigint"
    written = _if_present(lambda: spark.read.schema(schema).parquet(path))
    return spark.createDataFrame([], schema) if written is None else written


def _if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        df = read()
        df.schema  # resolves the path now, so a missing folder is seen here
        return df
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing.getCondition() or missing):
            return None
        raise
