"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its 5-word shingles. Banded signatures propose pairs. Their signatures are
then compared batch by batch: after every batch, the posterior of the similarity given the matches
so far decides whether the pair can still reach the threshold, and hopeless pairs go at a chosen
miss probability. What survives is checked on the full shingle sets.

Pairs are never listed for a whole bucket. Every document is first checked against the smallest
document of its bucket, which settles groups of copies with one comparison each. Only where a
bucket still holds documents of different components are those compared with each other, in
tiles that hold their signatures and shingles and return only links that join components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.llm.components import connected_components
from ferryman.llm.text import DOCUMENT_COLUMNS, landed, read_documents
from ferryman.llm.tiles import paired_tiles, tile_groups
from ferryman.llm.words import mixed, row_slices, words_of

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS, BAND_ROWS = 32, 5
BAND_BITS = 5
HASHES = BANDS * BAND_ROWS
BINS = 384
BATCH = 32
MISS_PROBABILITY = 1e-6
ROWS_PER_TILE = 1024
PARTNERS_PER_PART = 256

_RANDOM = np.random.default_rng(11).integers(0, 2 ** 32, (2, HASHES), dtype=np.uint32)


def shingle_sets(column: pa.Array) -> tuple[list[np.ndarray], list[bytes]]:
    """The sorted distinct shingle hashes of every row, and a digest of its word sequence.

    A text with fewer than five words has one shingle, the whole sequence.
    """
    words = words_of(column)
    hashes = words.hashes
    long = np.zeros(max(len(hashes) - SHINGLE_WORDS + 1, 0), np.uint64)
    for n in range(SHINGLE_WORDS):
        long = long * np.uint64(0x9E3779B97F4A7C15) + hashes[n:n + len(long)]
    long = mixed(long)
    sets, digests = [], []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        digest = hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest()
        digests.append(digest)
        sets.append(np.unique(long[a:b - SHINGLE_WORDS + 1]) if b - a >= SHINGLE_WORDS
                    else np.frombuffer(digest[:8], np.uint64) if b > a else np.zeros(0, np.uint64))
    return sets, digests


def signature(shingles: np.ndarray) -> bytes:
    """The smallest value of the shingles under each of the hash functions, then a byte per bin.

    The shingles are also dealt into bins, and each bin keeps a byte of its smallest shingle, 0 if it has
    none. That costs one pass for all bins, and tells small sets apart almost exactly.
    """
    smallest = np.full(_RANDOM.shape[1], 2 ** 32 - 1, np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(high), 4096):
        np.minimum(smallest, ((high[at:at + 4096, None] ^ _RANDOM[0]) * (_RANDOM[1] | np.uint32(1))).min(axis=0),
                   out=smallest)
    bins = np.zeros(BINS, np.uint8)
    at = ((shingles & np.uint64(0xFFFFFFFF)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    filled, first = np.unique(at, return_index=True)  # the shingles are sorted
    bins[filled] = shingles[first] % np.uint64(255) + np.uint64(1)
    return smallest.tobytes() + bins.tobytes()


def least_matches(threshold: float, miss: float, most: int = HASHES + BINS) -> np.ndarray:
    """Matches that a pair needs to stay, by the number of values compared, up to ``most``.

    With a uniform prior, the similarity given m matches of n is Beta(m + 1, n - m + 1)
    distributed, and exceeds the threshold with the probability that a binomial variable of
    n + 1 trials is at most m.
    """
    log_factorial = np.r_[0.0, np.cumsum(np.log(np.arange(1, most + 2)))]
    needed = []
    for trials in range(1, most + 2):
        m = np.arange(trials + 1)
        log_chance = (log_factorial[trials] - log_factorial[m] - log_factorial[trials - m]
                      + m * math.log(threshold) + (trials - m) * math.log1p(-threshold))
        needed.append(int(np.searchsorted(np.cumsum(np.exp(log_chance)), miss)))
    return np.array(needed)


def promising(a: np.ndarray, b: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Indexes of the rows whose signatures may belong to similar sets."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for begin in range(0, HASHES, BATCH):
        part = slice(begin, begin + BATCH)
        matches = matches + (a[alive, part] == b[alive, part]).sum(axis=1)
        stays = matches >= needed[begin + BATCH]
        alive, matches = alive[stays], matches[stays]
    one, two = (np.ascontiguousarray(x[alive, HASHES:]).view(np.uint8) for x in (a, b))
    filled = (one | two) != 0
    matches = matches + ((one == two) & filled).sum(axis=1)
    return alive[matches >= needed[HASHES + filled.sum(axis=1)]]


def first_shared_band(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first band in which the signatures of each row agree, for rows that share one."""
    same = a[:, :BANDS * BAND_ROWS] == b[:, :BANDS * BAND_ROWS]
    return same.reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, content (digest of the word sequence) and signature of every document."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in row_slices(batch["text"]):
                rows = batch.slice(begin, end - begin)
                sets, digests = shingle_sets(rows["text"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "content": pa.array(digests, pa.binary()),
                    "signature": pa.array([signature(s) if len(s) else None for s in sets], pa.binary())})
    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, content binary, signature binary")


def shingle_table(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, signature and sorted shingle hashes of every document, all of which must have words."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in row_slices(batch["text"]):
                rows = batch.slice(begin, end - begin)
                sets = shingle_sets(rows["text"])[0]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "signature": pa.array(map(signature, sets), pa.binary()),
                    "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, signature binary, shingles binary")


def similar(one: np.ndarray, two: np.ndarray, threshold_percent: int) -> bool:
    """Whether two sorted sets share ``threshold_percent`` of their union or more."""
    small, large = sorted((one, two), key=len)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    both = int((large[at] == small).sum())
    return 100 * both >= threshold_percent * (len(one) + len(two) - both)


def _promising_partners(table: pa.Table, component: np.ndarray, threshold_percent: int,
                        needed: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Per row of a pair of tiles, the rows of other components whose signatures may belong to similar sets.

    A pair that shares several buckets is named in the first of them. ``component`` may change on the way.
    """
    ids, second, size = (table[c].to_numpy() for c in ("doc_id", "second", "n_shingles"))
    own_band = table["bucket"][0].as_py() & (BANDS - 1)
    signs = _signatures(table["signature"])
    one, two = (np.flatnonzero(~second), np.flatnonzero(second)) if second.any() else (np.arange(len(ids)),) * 2
    for i in one:
        others = two[(component[two] != component[i]) & ((ids[two] > ids[i]) | second.any())
                     & (100 * np.minimum(size[two], size[i]) >= threshold_percent * np.maximum(size[two], size[i]))]
        others = others[promising(np.broadcast_to(signs[i], (len(others), signs.shape[1])), signs[others], needed)]
        yield i, others[first_shared_band(signs[i:i + 1], signs[others]) == own_band]


def _members_with_partners(threshold_percent: int, needed: np.ndarray):
    """The documents of each pair of tiles that have a promising partner there: each at most once."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tile_groups(batches, "bucket"):
            found = np.zeros(table.num_rows, bool)
            for i, others in _promising_partners(table, table["component"].to_numpy(), threshold_percent, needed):
                found[others] = True
                found[i] |= len(others) > 0
            yield from table.select(["bucket", "doc_id"]).filter(pa.array(found)).to_batches()
    return find


def _joining_links(threshold_percent: int, needed: np.ndarray):
    """The links between documents of each pair of tiles that join components.

    Promising pairs are checked on their full shingle sets at once. Pairs whose components a
    link has joined before are skipped, so a tile returns fewer links than it has documents.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tile_groups(batches, "bucket"):
            ids, component = table["doc_id"].to_numpy(), np.array(table["component"].to_numpy())
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
            links = []
            for i, others in _promising_partners(table, component, threshold_percent, needed):
                for j in others:
                    if component[i] != component[j] and similar(sets[i], sets[j], threshold_percent):
                        links.append(sorted((int(ids[i]), int(ids[j]))))
                        component[component == component[j]] = component[i]
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()),
                                              "b": pa.array([b for _, b in links], pa.int64())})
    return compare


def _similar_to_leader(threshold_percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, leading = None, None
        for batch in batches:
            for begin, end in row_slices(batch["text"]):
                rows = batch.slice(begin, end - begin)
                found = []
                for a, b, own in zip(rows["a"].to_pylist(), rows["b"].to_pylist(), shingle_sets(rows["text"])[0],
                                     strict=True):
                    if a == b:
                        leader, leading = a, own
                        continue
                    if a != leader:
                        raise ValueError(f"no text of document {a} before those compared with it")
                    if similar(own, leading, threshold_percent):
                        found.append((a, b))
                yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in found], pa.int64()),
                                                  "b": pa.array([x for _, x in found], pa.int64())})
    return check


def verified_pairs(texts: DataFrame, pairs: DataFrame, threshold_percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough.

    The text of every b travels to its a. An a with many partners is dealt into as many parts as they
    fill, each with a copy of its text in front.
    """
    parts = landed(pairs.sparkSession, pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS_PER_PART).alias("parts")),
                   "partner-counts")
    partners = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    leaders = parts.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    return (texts.select(F.col("doc_id").alias("b"), "text").join(partners.union(leaders), "b")
            .repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
            .select("a", "b", "text").mapInArrow(_similar_to_leader(threshold_percent), "a bigint, b bigint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, *, threshold_percent: int = THRESHOLD_PERCENT,
                    miss_probability: float = MISS_PROBABILITY, rows_per_tile: int = ROWS_PER_TILE) -> DataFrame:
    """Components of documents linked by a similarity of ``threshold_percent`` or more.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per input row: doc_id,
    n_shingles, component_id (smallest doc_id reachable) and kept (the document is that smallest).
    Null texts and texts without words have no shingles and link with nothing. Rows that share a
    doc_id share its component. A row with a null doc_id takes part in no comparison and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    prints = landed(spark, fingerprints(docs), "fingerprints")
    usable = prints.where("n_shingles > 0 and doc_id is not null")
    # Landed, so that a text with very many copies can be split over several tasks of the join.
    copies = landed(spark, usable.groupBy("content").agg(F.min("doc_id").alias("first")), "first-copies")
    same = landed(spark, usable.select("doc_id", "content").join(copies, "content")
                  .select("doc_id", "first").distinct(), "equal-texts")
    texts = same.where("doc_id = first").select("doc_id")

    # The lowest bits of a bucket name its band.
    band = lambda i: F.shiftleft(F.xxhash64(i, F.substring("signature", i * (4 * BAND_ROWS) + 1, F.lit(4 * BAND_ROWS))),
                                 BAND_BITS).bitwiseOR(i.cast("bigint"))
    of_document = usable.select("doc_id", F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band).alias("buckets"))
    bands = (landed(spark, of_document.join(texts, "doc_id"), "document-buckets")
             .select("doc_id", F.explode("buckets").alias("bucket")))
    buckets = bands.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    members = landed(spark, bands.join(landed(spark, buckets.select("bucket", "a"), "shared-buckets"), "bucket"),
                     "bucket-members")
    # Most documents share no bucket, so the comparisons move the signatures of the others only.
    grouped = landed(spark, usable.select("doc_id", "n_shingles", "signature")
                     .join(members.select("doc_id"), "doc_id", "left_semi"), "grouped-signatures")

    needed = least_matches(threshold_percent / 100, miss_probability)

    @F.arrow_udf("boolean")
    def may_be_similar(a: pa.Array, b: pa.Array) -> pa.Array:
        keep = np.zeros(len(a), bool)
        if len(a):
            keep[promising(_signatures(a), _signatures(b), needed)] = True
        return pa.array(keep)

    signatures = lambda key: grouped.select(F.col("doc_id").alias(key), F.col("signature").alias(f"of_{key}"),
                                            F.col("n_shingles").alias(f"size_{key}"))
    # Sets of too different sizes cannot be similar enough.
    sizes_allow = (100 * F.least("size_a", "size_b") >= threshold_percent * F.greatest("size_a", "size_b"))
    near_leader = landed(spark, members.where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
                         .join(signatures("a"), "a").join(signatures("b"), "b")
                         .where(sizes_allow).where(may_be_similar("of_a", "of_b")).select("a", "b"), "leader-candidates")
    with_text = docs.where("text is not null")
    in_pairs = near_leader.select(F.explode(F.array("a", "b")).alias("doc_id"))
    compared = with_text.join(in_pairs, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = landed(spark, verified_pairs(compared, near_leader, threshold_percent), "leader-links")
    known = connected_components(spark, links)

    # Buckets that still hold documents of different components.
    split = landed(spark, members.select("bucket", "doc_id").join(known, members["doc_id"] == known["node"], "left")
                   .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")), "bucket-components")
    mixed_buckets = (split.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                     .where("x < y").select("bucket"))
    # Signatures leave few documents, and only those are compared with their shingles.
    tiles = lambda rows: paired_tiles(rows, "bucket", "doc_id", rows_per_tile)
    in_mixed = split.join(landed(spark, mixed_buckets, "mixed-buckets"), "bucket").join(grouped, "doc_id")
    with_partners = landed(spark, tiles(in_mixed).mapInArrow(
        _members_with_partners(threshold_percent, needed), "bucket bigint, doc_id bigint").distinct(), "open-members")
    few_texts = with_text.join(with_partners.select("doc_id"), "doc_id", "left_semi")
    sets = landed(spark, shingle_table(few_texts.dropDuplicates(["doc_id"])), "open-shingles")
    open_rows = with_partners.join(split, ["bucket", "doc_id"]).join(sets, "doc_id")
    links = links.union(landed(spark, tiles(open_rows).mapInArrow(_joining_links(threshold_percent, needed), "a bigint, b bigint"),
                               "tile-links"))
    known = connected_components(spark, links)
    classes = (same.join(known.withColumnRenamed("node", "first"), "first", "left")
               .groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("_component")))
    component = F.coalesce("_component", "doc_id")
    return (prints.select("doc_id", "n_shingles").join(classes, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark, read_documents(spark, tables_dir))


def deduplication_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: one document of every group of near-duplicates."""
    gone = near_duplicates(spark, docs).where("not kept").select("doc_id").distinct()
    return docs.join(landed(spark, gone, "duplicates"), "doc_id", "left_anti").select(DOCUMENT_COLUMNS)
