"""Tables laid out by a key, so that joins and groupings on it need no shuffle.

Such a table is bucketed: rows are dealt to a fixed number of files by the hash of the key and sorted
by it. Spark keeps the layout in its catalog, not in the files, so a small record beside the files lets
any later session register the table again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = "key string, buckets int, columns string"


def _table_name(path: str) -> str:
    return "clustered_" + hashlib.sha256(path.encode()).hexdigest()[:24]


def write_clustered(df: DataFrame, path: str, key: str, buckets: int | None = None) -> None:
    """Write ``df`` by ``key`` into ``buckets`` files, as many as the session has shuffle partitions by default.

    Tables are joined without a shuffle if they have the same number of buckets. ``path`` must be new.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt by the same hash first, so that a task writes one bucket and not a piece of each.
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", f"{path}/rows")
     .format("parquet").saveAsTable(_table_name(path)))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.createDataFrame([(key, buckets, columns)], RECORD_SCHEMA).coalesce(1).write.json(f"{path}/layout")


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` with its layout."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        key, buckets, columns = spark.read.schema(RECORD_SCHEMA).json(f"{path}/layout").first()
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}/rows'")
    return spark.table(name)
