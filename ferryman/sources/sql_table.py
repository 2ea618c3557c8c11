"""Parallel scans of SQL tables, and binding rows to a declared schema.

``read_sqlite_table`` is a Python data source that splits a SQLite table into key ranges,
one Spark partition per range, read on the executors (the database file must be on storage
the executors can read). ``read_jdbc_table`` is the same scan for any JDBC database.
Both cover the whole table: the first range is open below, the last open above, and rows
with a null key are read by the first range.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SOURCE_NAME = "ferryman_sqlite"


class KeyRange(InputPartition):
    def __init__(self, index: int, low: int | None, high: int | None, with_nulls: bool):
        super().__init__(index)
        self.low, self.high, self.with_nulls = low, high, with_nulls


def key_ranges(lower: int, upper: int, parts: int) -> list[KeyRange]:
    """``parts`` contiguous ranges over [lower, upper]; the outer ones are open-ended."""
    parts = max(1, parts)
    step = max(1, -(-(upper - lower + 1) // parts))
    bounds = [lower + i * step for i in range(1, parts) if lower + i * step <= upper]
    edges = [None, *bounds, None]
    return [KeyRange(i, edges[i], edges[i + 1], i == 0) for i in range(len(edges) - 1)]


class _SqliteReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict[str, str]):
        self.schema = schema
        self.path = options["path"]
        self.table = options["table"]
        self.key = options["key"]
        self.lower = int(options["lowerBound"])
        self.upper = int(options["upperBound"])
        self.parts = int(options.get("numPartitions", "1"))

    def partitions(self) -> Sequence[InputPartition]:
        return key_ranges(self.lower, self.upper, self.parts)

    def read(self, partition: KeyRange) -> Iterator[tuple]:
        cols = ", ".join(f'"{f.name}"' for f in self.schema.fields)
        conds, args = [], []
        if partition.low is not None:
            conds.append(f'"{self.key}" >= ?')
            args.append(partition.low)
        if partition.high is not None:
            conds.append(f'"{self.key}" < ?')
            args.append(partition.high)
        where = " AND ".join(conds) or "1 = 1"
        if partition.with_nulls:
            where = f'({where}) OR "{self.key}" IS NULL'
        conn = sqlite3.connect(f"file:{self.path}?mode=ro", uri=True)
        try:
            cursor = conn.execute(f'SELECT {cols} FROM "{self.table}" WHERE {where}', args)
            while True:
                rows = cursor.fetchmany(10_000)
                if not rows:
                    break
                yield from rows
        finally:
            conn.close()


class SqliteTableSource(DataSource):
    """Options: path, table, key, lowerBound, upperBound, numPartitions; the schema is
    given with ``.schema(...)``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        raise ValueError("give the table schema with .schema(...)")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _SqliteReader(schema, self.options)


def sqlite_key_bounds(path: str, table: str, key: str) -> tuple[int, int]:
    """Smallest and largest key (metadata only; one row comes back)."""
    conn = sqlite3.connect(f"file:{path}?mode=ro", uri=True)
    try:
        low, high = conn.execute(f'SELECT MIN("{key}"), MAX("{key}") FROM "{table}"').fetchone()
    finally:
        conn.close()
    return (int(low) if low is not None else 0, int(high) if high is not None else 0)


def read_sqlite_table(spark: SparkSession, path: str, table: str, key: str,
                      schema: T.StructType | str, num_partitions: int | None = None) -> DataFrame:
    """Whole SQLite table, read in ``num_partitions`` key ranges on the executors. Every
    column is read as text or number as stored; bind it with ``bind_schema``."""
    spark.dataSource.register(SqliteTableSource)
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    low, high = sqlite_key_bounds(path, table, key)
    parts = num_partitions or spark.sparkContext.defaultParallelism
    return (spark.read.format(SOURCE_NAME).schema(schema)
            .option("path", path).option("table", table).option("key", key)
            .option("lowerBound", str(low)).option("upperBound", str(high))
            .option("numPartitions", str(parts)).load())


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, lower: int,
                    upper: int, num_partitions: int, properties: dict | None = None) -> DataFrame:
    """A JDBC table read in parallel key ranges."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def bind_schema(df: DataFrame, schema: T.StructType,
                required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Cast every column to its declared type (a value that does not convert becomes
    null) and split off rows whose required fields are null.

    Returns (bound, rejects); rejects keep the raw values as text plus ``missing_key``, the
    name of the first required field that is null.
    """
    typed = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
                      *[F.col(f.name).cast("string").alias(f"_raw_{f.name}")
                        for f in schema.fields])
    missing = F.lit(None).cast("string")
    for name in reversed(list(required)):
        missing = F.when(F.col(name).isNull(), F.lit(name)).otherwise(missing)
    typed = typed.withColumn("missing_key", missing)
    bound = typed.where(F.col("missing_key").isNull()).select(*[f.name for f in schema.fields])
    rejects = typed.where(F.col("missing_key").isNotNull()).select(
        *[F.col(f"_raw_{f.name}").alias(f.name) for f in schema.fields], "missing_key")
    return bound, rejects
