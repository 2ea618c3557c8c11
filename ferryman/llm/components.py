"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.llm.text import landed


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Every round merges each node into the first of its neighbours and itself, in an order that
    changes from round to round, and keeps the edges between merged nodes. A good part of the
    nodes goes each time, so the rounds grow with the logarithm of the graph. Only the number of
    edges left reaches the driver. Edges with a null end are ignored.
    """
    edges = landed(spark, edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "graph-edges")
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        seed = len(merges)
        place = lambda c: F.struct((F.xxhash64(F.lit(seed), c) if seed else F.col(c)).alias("order"), F.col(c).alias("node"))
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        merge = landed(spark, ends.groupBy("a").agg(F.min(place("b")).alias("m"))
                       .select(F.col("a").alias("node"), F.least("m", place("a"))["node"].alias("into")), "graph-merges")
        merges.append(merge)
        edges = landed(spark, edges.join(merge.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
                       .join(merge.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
                       .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "graph-edges")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges[-1]
    for merge in reversed(merges[:-1]):
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"))
        found = merge.join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    found = landed(spark, found, "graph-merges")
    names = landed(spark, found.groupBy("into").agg(F.min("node").alias("component")), "graph-names")
    return found.join(names, "into").select("node", "component")
