"""Column expressions and Python helpers that all text operators share.

A word is a maximal run of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.sources.tables import read_table, run_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = "[ \\t-\\r]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; null and blank texts have none."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return (F.when(F.length(trimmed) > 0, F.split(trimmed, WHITE_SPACE_RUN))
            .otherwise(F.array().cast("array<string>")))


def word_count(text: Column) -> Column:
    """The number of words of ``text`` as a bigint; null has 0."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("bigint")


def folded_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text`` with A-Z in lower case.

    ``bytes.split`` splits at exactly the six ASCII white-space characters.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def lasting(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returned first under ``name``, for the life of this Python process.

    Code that reaches a worker with its task has new module variables every time; ``sys`` stays.
    """
    held = vars(sys).setdefault("_ferryman_lasting", {})
    if name not in held:
        held[name] = make()
    return held[name]


def landed(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps read the files instead of repeating the work, and a lost executor costs
    only the tasks it was running.
    """
    path = run_dir(spark, job)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
