"""Mixing the sources of a corpus to target weights.

Every document gets a hash-random key. The keys of a source are cut into equal ranges, so
the running word totals come from two small steps: totals of the ranges before a
document's own, and a window inside its range. No task ever sorts a whole source. A source
is then cut where the running total reaches its budget, after as many whole repeats
(epochs) as the budget holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferryman.llm.text import DOCUMENT_COLUMNS, landed, read_documents, word_count

KEY_RANGES = 1024
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
WEIGHT_CYCLE = (3.0, 1.0, 2.0)


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """``sources`` with a ``weight`` taken from ``cycle`` in code-point order, null last.

    ``sources`` has one row per source, which is what the one unpartitioned window sorts.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(order) - 1) % len(cycle)
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), place))


def source_targets(sources: DataFrame, share: float = BUDGET_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds the word ``target`` of every source.

    ``sources`` has one row per source with its ``source_size`` and ``weight``. The budget is
    ``share`` of all words. It is dealt by weight; a source stops at ``max_repeats`` times its
    size and its excess goes to the others by weight. In ascending order of size per weight
    the sources that stop come first, so running sums give the level that the rest share.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(limit / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(share))
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after))
    return (sources.withColumn("_level", level)
            .withColumn("_stops", F.col("_level") * F.col("weight") >= limit)
            .withColumn("_shared", F.max(F.when(~F.col("_stops"), F.col("_level"))).over(everything))
            .withColumn("target", F.when(F.col("_stops"), limit)
                        .otherwise(F.least(limit, F.col("_shared") * F.col("weight"))))
            .drop("_level", "_stops", "_shared"))


def mix_sources(spark: SparkSession, docs: DataFrame, *, cycle: tuple[float, ...] = WEIGHT_CYCLE,
                share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS,
                key_ranges: int = KEY_RANGES, seed: int = 17) -> DataFrame:
    """How many words the mix takes from each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one row
    per input row: doc_id, source, size (words), source_size, target (words wanted from the
    source), taken (words taken, repeats counted). Each source's ``taken`` adds up to its target,
    rounded to a word: the document at the cut is taken in part. The same input gives the same
    mix. Null and empty texts have size 0 and give nothing; the null source is a source; rows
    that repeat a doc_id are separate documents; an empty table gives an empty mix.
    """
    sized = landed(spark, docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("_source"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11).alias("_key"),
    ).withColumn("_range", F.floor(F.col("_key") / F.lit(float(2 ** 53)) * key_ranges)), "mix-sizes")

    ranges = sized.groupBy("_source", "_range").agg(
        F.first("source").alias("source"), F.sum("size").alias("_words"))
    sources = ranges.groupBy("_source").agg(
        F.first("source").alias("source"), F.sum("_words").alias("source_size"))
    targets = source_targets(cyclic_weights(sources, cycle), share, max_repeats)
    earlier = (Window.partitionBy("_source").orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    plan = (ranges.select("_source", "_range", F.coalesce(F.sum("_words").over(earlier), F.lit(0))
                          .alias("_earlier"))
            .join(targets.drop("source", "weight"), "_source"))

    inside = (Window.partitionBy("_source", "_range").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("bigint")
    repeats = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - repeats * F.col("source_size")
    start = F.col("_earlier") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return (sized.join(plan, ["_source", "_range"])
            .select("doc_id", "source", "size", "source_size", "target",
                    (repeats * F.col("size") + part).cast("bigint").alias("taken")))


def mixed_documents(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix: a whole document stands once per repeat.

    The document at a source's cut stays whole if at least half of its words are taken, and
    goes otherwise. Rows that share a doc_id are repeated alike. Documents without words hold
    nothing to train on and go. Columns as in ``docs``; see ``mix_sources`` for the settings.
    """
    copies = (mix_sources(spark, docs, **settings).where("taken > 0")
              .groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("_copies"))
              .where("_copies > 0"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select([docs[c] for c in docs.columns]))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents, with the default weights and budget."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "source")
    return mix_sources(spark, docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents of the mix, repeated as often as the mix takes them."""
    return mixed_documents(spark, docs.select(DOCUMENT_COLUMNS))
