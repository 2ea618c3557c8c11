"""Token ids of a corpus in wavelet-matrix files, in ascending document order.

Documents are range-partitioned and sorted by id; every task cuts its run of documents into
files of bounded size under the shared work folder. A written table lists the files, so only
files of tasks that ended well are ever read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferryman.llm.text import landed, lasting, read_documents
from ferryman.llm.wavelet import WaveletMatrix
from ferryman.llm.words import row_slices, words_of
from ferryman.sources.tables import run_dir

END_ID = 2
FILE_TOKENS = 1 << 22
KNOWN_WORDS = 600_000
NULL_ID = -(2 ** 63)


class WordTokenizer:
    """Encodes whole columns with a ``tokenizers`` file that drops white space.

    Such a tokenizer treats words, and letters and marks inside them, one by one, so each
    distinct part is encoded once and kept while there is room. A text that holds the name of a
    special token, which may stand inside a word, is encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._names = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._reset()

    def _reset(self) -> None:
        self._place: dict[int, int] = {}
        self._ids, self._start = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in a row, and where each row's ids begin and end."""
        named = np.zeros(len(column), bool)
        for name in self._names:
            named |= pc.match_substring(column, name).fill_null(False).to_numpy(zero_copy_only=False)
        ids, first = self._encode_parts(column)
        if named.any():
            rows = [self._tokenizer.encode(column[i].as_py(), add_special_tokens=False).ids if named[i] else ids[a:b]
                    for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True))]
            ids, first = np.concatenate(rows).astype(np.uint32), np.cumsum([0, *map(len, rows)])
        return ids, first

    def _encode_parts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(column, split_marks=True)
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._place) > KNOWN_WORDS:
            self._reset()
        keys = distinct.tolist()
        place = self._place
        new = [i for i, key in enumerate(keys) if key not in place]
        if new:
            parts = [words.text(first[i]).decode("utf-8", "replace") for i in new]
            found = [e.ids for e in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            for i in new:
                place[keys[i]] = len(place)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self._start = np.concatenate([self._start, self._start[-1] + np.cumsum(lengths)])
            self._ids = np.concatenate([self._ids, np.fromiter((x for ids in found for x in ids), np.uint32,
                                                               int(lengths.sum()))])
        places = np.fromiter((place[key] for key in keys), np.int64, len(keys))[inverse]
        length = self._start[places + 1] - self._start[places]
        ends = np.cumsum(length)
        source = np.repeat(self._start[places] - (ends - length), length) + np.arange(int(length.sum()))
        return self._ids[source], np.concatenate([[0], ends])[words.first]


def _with_ends(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with ``end_id`` after every document."""
    return np.insert(ids, first[1:], end_id), first + np.arange(len(first))


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_path: str, *, end_id: int = END_ID,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) into files and returns their list.

    The list has path, first_id, place (within a task), n_docs and n_tokens of every file; by
    (first_id, place) it follows the ascending order of doc_id, null first. Null and empty texts
    have only the end id. Rows that share a doc_id stand side by side, ordered by text.
    """
    folder = run_dir(spark, "token-files")
    spark.createDataFrame([(folder,)], "folder string").write.parquet(f"{folder}/about")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        tokenizer = lasting(f"words of {tokenizer_path}", lambda: WordTokenizer(tokenizer_path))
        doc_ids, parts, starts, held, place = [], [], [np.zeros(1, np.int64)], 0, 0

        def flush():
            nonlocal doc_ids, parts, starts, held, place
            all_ids = np.concatenate(doc_ids)
            ids = np.concatenate(parts)
            ids = ids.astype(np.uint16) if ids.max() < 1 << 16 else ids
            path = f"{root}/{uuid.uuid4().hex}.wavelet"
            with system.open_output_stream(path) as out:
                out.write(WaveletMatrix.build(ids, all_ids, np.concatenate(starts)).to_bytes())
            row = pa.RecordBatch.from_pydict({
                "path": [path], "first_id": pa.array([int(all_ids[0])], pa.int64()), "place": pa.array([place], pa.int64()),
                "n_docs": pa.array([len(all_ids)], pa.int64()), "n_tokens": pa.array([len(ids)], pa.int64())})
            doc_ids, parts, starts, held, place = [], [], [np.zeros(1, np.int64)], 0, place + 1
            return row

        for batch in batches:
            for begin, end in row_slices(batch["text"]):
                rows = batch.slice(begin, end - begin)
                ids, first = _with_ends(*tokenizer.encode(rows["text"]), end_id)
                doc_ids.append(rows["doc_id"].fill_null(NULL_ID).to_numpy(zero_copy_only=False))
                parts.append(ids)
                starts.append(first[1:] + held)
                held += len(ids)
                if held >= file_tokens:
                    yield flush()
        if doc_ids:
            yield flush()

    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return landed(spark, ordered.mapInArrow(
        write, "path string, first_id bigint, place bigint, n_docs bigint, n_tokens bigint"), "token-file-list")


def read_token_files(spark: SparkSession, files: DataFrame, folder_uri: str) -> DataFrame:
    """One row per document in the files: doc_id, start (ids before it), n_tokens, ids_crc32.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = fs.FileSystem.from_uri(folder_uri)[0]
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist(), strict=True):
                with system.open_input_stream(path) as data:
                    matrix = WaveletMatrix.from_bytes(data.read())
                ids, starts = matrix.tokens().astype("<u4"), matrix.starts.astype(np.int64)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(matrix.doc_ids, mask=matrix.doc_ids == NULL_ID), "start": starts[:-1] + before,
                    "n_tokens": np.diff(starts), "ids_crc32": pa.array(crcs, pa.int64())})

    # Running totals per task first, so that the one unpartitioned window has a row per task.
    task = Window.partitionBy("task").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("task", F.regexp_replace(F.input_file_name(), ".*/", ""))
    tasks = files.groupBy("task").agg(F.min_by("first_id", "place").alias("first"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    placed = (files.withColumn("inside", F.coalesce(F.sum("n_tokens").over(task), F.lit(0))).join(tasks, "task")
              .select("path", (F.col("earlier") + F.col("inside")).alias("before")))
    spread = placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ids of all documents to token files and describes each document from the files.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(spark, read_documents(spark, tables_dir), path)
    return read_token_files(spark, files, run_dir(spark, "token-files"))
