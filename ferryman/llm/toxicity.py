"""Toxicity by class-conditional Kneser-Ney models of words.

A word is modelled by its beginnings: its first 3, 4, 5 and 6 bytes and then the whole word, each
given the one before. Both classes count in how many different contexts (preceding words) a
beginning occurs, which keeps repeated lines and copied texts from counting more than once. Absolute
discounting hands a part of each class's mass to a backoff that both classes share, so a
beginning that is rare in either class says little, while a new word with a known stem still
counts. Most words of a toxic text are ordinary, so its likelihood takes each word from the toxic
model with a small chance and from the ordinary one else. The score compares that log-likelihood with
the one of an ordinary text, per word, over all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.llm.text import DOCUMENT_COLUMNS, read_documents
from ferryman.llm.words import Words, mixed, row_slices, words_of
from ferryman.sources.tables import read_table

TRAINING_ROWS = 1000  # labelled rows of either class to learn from
FOLDS = 5
HELD_OUT_FOLD = 0
DISCOUNT = 0.75
TOXIC_SHARE = 0.005  # share of a toxic text's words that are drawn from the toxic model
_BEGINNINGS = (3, 4, 5, 6, 1 << 30)


def _beginnings(words: Words) -> list[np.ndarray]:
    """Hashes of the beginnings of all words, from the shortest to the whole word."""
    return [Words(words.data, words.start, np.minimum(words.end, words.start + n), words.first).hashes
            for n in _BEGINNINGS]


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of word beginnings, toxic over ordinary, and the scale of the score."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    offset: float
    slope: float

    @classmethod
    def fit(cls, texts: pd.Series, toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
        """Counts on three quarters of the rows and fits the scale on the rest.

        ``weight`` undoes the sampling of the classes. Without rows of both classes, every text gets
        the share of toxic rows as its score.
        """
        if not len(texts) or toxic.all() or not toxic.any():
            return cls([], 30.0 if len(texts) and toxic.all() else -30.0, 0.0)
        counted = np.arange(len(texts)) % 4 != 0
        column = pa.array(texts, pa.large_string())
        slices = [column.slice(a, b - a) for a, b in row_slices(column)]
        sizes, parts = [], []
        for part in slices:
            words = words_of(part, split_marks=True)
            sizes.append(np.diff(words.first))
            parts.append(_beginnings(words))
        row = np.repeat(np.arange(len(texts)), np.concatenate(sizes))
        hashes = [np.concatenate(level) for level in zip(*parts, strict=True)]
        before = np.r_[np.uint64(0), hashes[-1]][:len(row)]
        context = mixed(mixed(hashes[-1]) + before) * np.uint64(2) + toxic[row].astype(np.uint64)
        chosen = np.flatnonzero(counted[row])
        chosen = chosen[np.unique(context[chosen], return_index=True)[1]]
        model = cls([], 0.0, 0.0)
        parents = np.zeros(len(chosen), np.uint64)
        for level, hashed in enumerate(hashes):
            nodes = hashed[chosen]
            following = hashes[min(level + 1, len(hashes) - 1)][chosen]
            model.levels.append(_level(nodes, parents, following, toxic[row][chosen]))
            parents = nodes
        evidence = np.concatenate([model.evidence(words_of(part, split_marks=True)) for part in slices])
        rest = ~counted if toxic[~counted].any() and not toxic[~counted].all() else np.ones(len(texts), bool)
        model.offset, model.slope = _logistic(evidence[rest], toxic[rest], weight[rest])
        return model

    def evidence(self, words: Words) -> np.ndarray:
        """The log-likelihood of every row as a toxic text less that as an ordinary one, per word."""
        row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        if not self.levels or not len(row):
            return np.zeros(len(words.first) - 1)
        _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        distinct = Words(words.data, words.start[first], words.end[first], words.first)
        parents, ratio = np.zeros(len(first), np.uint64), np.zeros(len(first))
        for (nodes, ratios, known_parents, backoffs), hashed in zip(self.levels, _beginnings(distinct), strict=True):
            at, found = _find(nodes, hashed)
            up, known = _find(known_parents, parents)
            ratio += np.where(found, ratios[at], np.where(known, backoffs[up], 0.0))
            parents = hashed
        ratio = np.log1p(TOXIC_SHARE * np.expm1(ratio))
        return np.bincount(row, ratio[inverse], len(words.first) - 1) / np.maximum(np.diff(words.first), 1)

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-(self.offset + self.slope * self.evidence(words_of(column, split_marks=True)))))


def _level(nodes, parents, following, toxic):
    """Kneser-Ney ratios of one length of beginnings given the next shorter one."""
    keys, first, inverse = np.unique(nodes, return_index=True, return_inverse=True)
    above, up = np.unique(parents[first], return_inverse=True)
    # The ways in which a beginning goes on.
    kinds = nodes[np.unique(mixed(nodes) ^ following, return_index=True)[1]]
    shared = np.bincount(np.searchsorted(keys, kinds), minlength=len(keys)).astype(float)
    shared /= np.bincount(up, shared)[up]
    likelihood, backoff = [], []
    for mine in (toxic, ~toxic):
        count = np.bincount(inverse, mine, len(keys))
        total = np.bincount(up, count)
        spare = np.where(total > 0, np.bincount(up, np.minimum(count, DISCOUNT)) / np.maximum(total, 1), 1.0)
        likelihood.append(np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[up] + spare[up] * shared)
        backoff.append(spare)
    return keys, np.log(likelihood[0] / likelihood[1]), above, np.log(backoff[0] / backoff[1])


def _logistic(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a lightly regularised logistic regression on one feature."""
    scale = x.std() or 1.0
    features, beta = np.stack([np.ones(len(x)), x / scale], axis=1), np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-features @ beta))
        slope = features.T @ (weight * (toxic - p)) - 1e-2 * beta
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), max(float(beta[1] / scale), 0.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from about ``training_rows`` labelled texts of either class, fewer if there are fewer.

    ``labels`` has doc_id and toxic (1 or 0; other values are no label). Rows are chosen by a hash of
    their id. This bounded sample is all that reaches the driver.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", (F.col("toxic") == 1).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), min(1.0, training_rows / counts.get(True, 1))).otherwise(
        min(1.0, training_rows / counts.get(False, 1)))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id"), 11) / F.lit(float(2 ** 53))
    chosen = known.where(place < share).withColumn("weight", 1 / share)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
            .orderBy("doc_id", "text").toPandas())
    return ToxicityModel.fit(rows["text"], rows["toxic"].to_numpy(bool), rows["weight"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score`` (0 to 1) to every row of ``docs``; only ``text`` is looked at.

    Null and empty texts get the score of a text without any toxic word.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.levels, model.offset, model.slope))

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = ToxicityModel(*shared.value)
        for text in columns:
            parts = [model.score(text.slice(a, b - a)) for a, b in row_slices(text)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", F.arrow_udf(score, "double")("text"))


def _fold(doc_id, folds: int = FOLDS):
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def toxicity_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores all ``docs`` with a model that never saw the labels of the held-out fold.

    Returns one row per input row: doc_id, held_out, score, predicted (1 from a score of 0.5).
    """
    model = fit_toxicity(docs, labels.where(_fold("doc_id") != HELD_OUT_FOLD))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", (_fold("doc_id") == HELD_OUT_FOLD).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the label table."""
    return toxicity_scores(spark, read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def toxicity_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents that are not toxic."""
    labels = read_table(spark, tables_dir, "labels").where(_fold("doc_id") != HELD_OUT_FOLD)
    scored = score_toxicity(docs.select(DOCUMENT_COLUMNS), fit_toxicity(docs, labels))
    return scored.where("score < 0.5").select(DOCUMENT_COLUMNS)
