"""Quality rules: per-text statistics and the frequency of lines across documents.

Lines that recur in many different documents of one host (navigation, notices, slogans) are
removed, and a document that loses most of its words that way is rejected. Everything is
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.llm.text import DOCUMENT_COLUMNS, WHITE_SPACE, landed, read_documents, word_array

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_LINE_DOCUMENTS = 10
MAX_LINE_SHARE = 0.01
MAX_REMOVED_SHARE = 0.8


def _repeated_word_columns(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words`` from ``_words``, and ``_windows``, the hashes of 3-word windows.

    Only texts in which some window recurs are sorted. Sorting puts equal windows side by side;
    the words they cover are then counted from their start positions.
    """
    at = lambda array, i: F.get(array, i)
    words, ordered, starts = F.col("_words"), F.col("_ordered"), F.col("_starts")
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(at(words, i), at(words, i + 1), at(words, i + 2))))
    return (df.withColumn("_windows", windows)
            .withColumn("_ordered", F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
            .withColumn("_starts", F.array_sort(F.transform(
                F.filter(ordered, lambda x, k: (
                    F.coalesce(x["h"] == at(ordered, k + 1)["h"], F.lit(False))
                    | F.coalesce(x["h"] == F.get(ordered, F.greatest(k - 1, F.lit(0)))["h"], F.lit(False))
                    & (k > 0))), lambda x: x["i"])))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(
                F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(at(starts, k + 1) - p, F.lit(3)))),
                F.lit(0).cast("bigint"), lambda total, n: total + n), F.lit(0).cast("bigint")))
            .drop("_ordered", "_starts"))


def _normalised_lines(text: Column) -> Column:
    """Lines in lower case with every run of other characters than letters and digits as one space."""
    plain = F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}\\n]+", " ")
    return F.filter(F.transform(F.split(plain, "\n"), F.trim), lambda line: line != "")


def _smallest_window(words: Column) -> Column:
    """The smallest hash of a line's 3-word windows; a shorter line is one window."""
    return F.when(F.size(words) < 3, F.xxhash64(words)).otherwise(F.array_min(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))))


def text_profile(docs: DataFrame) -> DataFrame:
    """Statistics of every text, and its normalised lines as (hash, words, smallest window hash)."""
    text = F.coalesce("text", F.lit(""))
    profile = (docs.select("doc_id", "source", text.alias("text"))
               .withColumn("_words", word_array(F.col("text"))))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return (_repeated_word_columns(profile)
            .withColumn("_raw_lines", lines)
            .select(
                "doc_id", "source",
                F.xxhash64("doc_id", "source", "text").alias("_row"),
                F.size("_words").cast("bigint").alias("n_words"),
                F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
                (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", "")))
                .cast("bigint").alias("n_symbols"),
                (F.size("_raw_lines") - F.size(F.array_distinct("_raw_lines")))
                .cast("bigint").alias("n_dup_lines"),
                "n_repeat_words",
                # Split first: an expression inside the next function would run again for every window.
                F.transform(F.transform(_normalised_lines(F.col("text")), lambda line: F.split(line, " ")),
                            lambda words: F.struct(F.xxhash64(words).alias("line"), F.size(words).alias("words"),
                                                   _smallest_window(words).alias("low"))).alias("_lines")))


def _above_limits(counted: DataFrame, hosts: DataFrame, min_documents: int, max_share: float) -> DataFrame:
    """The rows (_host, _line) of ``counted`` whose number of documents ``_n`` is too large for their host."""
    return (counted.where(F.col("_n") > min_documents).join(hosts, "_host")
            .where(F.col("_n") > F.col("_documents") * max_share).select("_host", "_line"))


def removed_words(spark: SparkSession, profile: DataFrame, min_documents: int, max_share: float) -> DataFrame:
    """(_row, removed_share): the share of a document's words in lines too frequent at its host, for
    documents that have such lines.

    A line is too frequent if more than ``min_documents`` and ``max_share`` of the host's distinct
    documents hold it. Documents are told apart by what they hold besides common lines, those that
    reach the limits when every row counts. So a notice of any number of lines is counted with every
    document around it, while copies of a text, whose lines are all common, count as one document
    and are left for the removal of duplicates. The host's documents are counted by their lines.
    """
    hosts = landed(spark, profile.groupBy(F.xxhash64("source").alias("_host")).agg(
        F.count_distinct(F.xxhash64(F.transform("_lines", lambda x: x["line"]))).alias("_documents")), "hosts")
    host = F.xxhash64("source").alias("_host")
    rows = (profile.select(host, F.explode(F.array_distinct(F.transform("_lines", lambda x: x["line"]))).alias("_line"))
            .groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("_n")))
    common = landed(spark, _above_limits(rows, hosts, min_documents, max_share), "common-lines")
    items = profile.select("_row", host, F.explode("_lines").alias("_item")).select(
        "_row", "_host", F.col("_item.line").alias("_line"), F.col("_item.words").alias("_words"), F.col("_item.low").alias("_low"))
    is_common = F.col("_common").isNotNull()
    holders = landed(spark, items.join(common.withColumn("_common", F.lit(1)), ["_host", "_line"], "left")
                     .groupBy("_row", "_host").agg(
                         F.coalesce(F.min(F.when(~is_common, F.col("_low"))), F.lit(0)).alias("_rest"),
                         F.sum("_words").alias("_all"),
                         F.collect_list(F.when(is_common, F.struct("_line", "_words"))).alias("_held"))
                     .where(F.size("_held") > 0), "common-line-holders")
    held = holders.select("_row", "_host", "_rest", "_all", F.inline("_held"))
    distinct = held.groupBy("_host", "_line").agg(F.count_distinct("_rest").alias("_n"))
    frequent = landed(spark, _above_limits(distinct, hosts, min_documents, max_share), "frequent-lines")
    return (held.join(frequent, ["_host", "_line"]).groupBy("_row")
            .agg((F.sum("_words") / F.first("_all")).alias("removed_share")))


def quality_verdicts(spark: SparkSession, docs: DataFrame, *, min_words: int = MIN_WORDS,
                     max_repeated_percent: int = MAX_REPEATED_PERCENT,
                     min_line_documents: int = MIN_LINE_DOCUMENTS, max_line_share: float = MAX_LINE_SHARE,
                     max_removed_share: float = MAX_REMOVED_SHARE) -> DataFrame:
    """Statistics and the verdict for every document; ``source`` is its host.

    Returns per input row: doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in 3-word windows that
    recur in the text), base_failed (fewer than ``min_words`` words or too many repeated),
    removed_share (share of its words in lines too frequent at its host), kept. A document is
    kept if it passes the base rules and loses at most ``max_removed_share`` of its words. Null
    and empty texts have zero counts and are not kept; the null source is a host of its own;
    repeated rows get equal verdicts; other columns are ignored.
    """
    profile = landed(spark, text_profile(docs), "quality-profile")
    removed = removed_words(spark, profile, min_line_documents, max_line_share)
    base_failed = ((F.col("n_words") < min_words)
                   | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent))
    share = F.coalesce("removed_share", F.lit(0.0))
    return (profile.drop("_lines").join(removed, "_row", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"), (~base_failed & (share <= max_removed_share)).alias("kept"),
                    share.alias("removed_share"), "_row"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdicts of all documents."""
    return quality_verdicts(spark, read_documents(spark, tables_dir)).drop("_row")


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents that pass the quality rules."""
    kept = quality_verdicts(spark, docs).where("kept").select("_row").distinct()
    row = F.xxhash64("doc_id", "source", F.coalesce("text", F.lit("")))
    return docs.withColumn("_row", row).join(kept, "_row", "left_semi").select(DOCUMENT_COLUMNS)
