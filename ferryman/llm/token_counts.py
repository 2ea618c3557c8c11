"""Token counts of a corpus without its token ids.

A tokenizer that drops white space treats a text's words, and the letters and marks inside them,
one by one. So the pieces of every distinct pre-token are counted once for the whole corpus, and a
text's count is the sum over its pre-tokens. Texts are described in blocks: a block holds its
distinct pre-tokens once and, for each of its texts, how often each occurs. A pre-token that stands
in every text then meets its count once per block, not once per text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.llm.text import landed, read_documents
from ferryman.llm.words import Words, ranges, row_slices, words_of

TOKEN_LIMIT = 2048
BLOCK_BYTES = 32 << 20
BLOCK_SCHEMA = ("block bigint, steps binary, uses binary, doc_id array<bigint>, n_bytes array<bigint>, "
                "names array<bigint>, first array<bigint>, words array<string>")


def special_names(tokenizer_path: str) -> list[str]:
    """The names that the tokenizer reads as one token each wherever they stand in a text."""
    from tokenizers import Tokenizer
    tokens = Tokenizer.from_file(tokenizer_path).get_added_tokens_decoder().values()
    if any(t.normalized or t.lstrip or t.rstrip or t.single_word for t in tokens):
        raise ValueError("only added tokens that match their exact name are supported")
    return [t.content for t in tokens]


def _strings(words: Words, at: np.ndarray) -> pa.Array:
    """The words at the positions ``at`` as a string column."""
    start, length = words.start[at], words.end[at] - words.start[at]
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(words.data[ranges(start, length)]))


def packed(numbers: np.ndarray) -> bytes:
    """Integers below 2**32 in few bytes: their first bytes, then their second ones and so on, compressed."""
    planes = np.ascontiguousarray(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=4 * n, codec="zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


def _described(text: pa.Array, names: list[str]) -> tuple:
    """Special names per text; hashes and texts of the distinct words; and which words each text uses
    how often: text ``i`` has ``place[first[i]:first[i + 1]]`` and ``uses`` beside it."""
    found = np.zeros(len(text), np.int64)
    for name in names:
        count = pc.count_substring(text, name).fill_null(0).to_numpy(zero_copy_only=False)
        if count.any():
            found += count
            text = pc.replace_substring(text, name, " ")
    words = words_of(text, split_marks=True)
    distinct, at, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    width = max(len(distinct), 1)
    pairs, uses = np.unique(np.repeat(np.arange(len(text)), np.diff(words.first)) * width + place, return_counts=True)
    return (found, distinct, _strings(words, at), np.searchsorted(pairs, np.arange(len(text) + 1) * width),
            (pairs % width).astype(np.int32), uses.astype(np.int32))


def _block(number: int, ids: list[pa.Array], sizes: list[pa.Array], parts: list[tuple]) -> pa.RecordBatch:
    found, distinct, texts, first, place, uses = zip(*parts, strict=True)
    _, at, merged = np.unique(np.concatenate(distinct), return_index=True, return_inverse=True)
    # Frequent words get small numbers, which pack well.
    begins = np.cumsum([0, *map(len, distinct)])
    place = [merged[p + b] for p, b in zip(place, begins[:-1], strict=True)]
    order = np.argsort(-np.bincount(np.concatenate(place), minlength=len(at)), kind="stable")
    rank = np.empty(len(at), np.int64)
    rank[order] = np.arange(len(at))
    rows = np.cumsum([0, *map(len, place)])
    first = np.concatenate([*(f[:-1] + b for f, b in zip(first, rows[:-1], strict=True)), rows[-1:]])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place, uses = rank[np.concatenate(place)], np.concatenate(uses)
    sorted_rows = np.lexsort((place, text))
    columns = {
        "doc_id": pa.concat_arrays(ids), "n_bytes": pa.concat_arrays(sizes), "names": pa.array(np.concatenate(found)),
        "first": pa.array(first), "words": pa.concat_arrays(texts).take(pa.array(at[order]))}
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), pa.array([packed(np.diff(place[sorted_rows], prepend=0))], pa.binary()),
         pa.array([packed(uses[sorted_rows])], pa.binary()),
         *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values())],
        ["block", "steps", "uses", *columns])


def word_blocks(docs: DataFrame, names: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (doc_id, text) in blocks of about ``block_bytes``, each with its distinct pre-tokens.

    Text ``i`` of a block holds ``names[i]`` special names, and uses words from ``first[i]`` to
    ``first[i + 1]`` of a list that is packed as the steps from one word number to the next and the
    ``uses`` of each.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, sizes, parts, held = [], [], [], 0
        for batch in batches:
            for begin, end in row_slices(batch["text"]):
                rows = batch.slice(begin, end - begin)
                ids.append(rows["doc_id"])
                sizes.append(pc.binary_length(rows["text"]).fill_null(0).cast(pa.int64()))
                parts.append(_described(rows["text"], names))
                held += pc.sum(sizes[-1]).as_py()
                if held >= block_bytes:
                    yield _block(number, ids, sizes, parts)
                    ids, sizes, parts, held, number = [], [], [], 0, number + 1
        if parts:
            yield _block(number, ids, sizes, parts)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(describe, BLOCK_SCHEMA)


def pieces_per_word(words: DataFrame, tokenizer_path: str) -> DataFrame:
    """``words`` (word, found) as ``found`` and the number of ``pieces`` that the tokenizer cuts each word into."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or Tokenizer.from_file(tokenizer_path)
            found = tokenizer.encode_batch_fast(batch["word"].to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch["found"], pa.array(map(len, found), pa.int32())], ["found", "pieces"])
    return words.select("word", "found").mapInArrow(count, "found array<struct<block:bigint,at:int>>, pieces int")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, sizes, names, first = (batch[c][i].values for c in ("doc_id", "n_bytes", "names", "first"))
            first = first.to_numpy()
            steps, uses = (unpacked(batch[c][i].as_py(), int(first[-1])) for c in ("steps", "uses"))
            place = np.cumsum(steps, dtype=np.uint32)
            pieces = np.zeros(int(place.max(initial=0)) + 1, np.int64)
            counted = batch["pieces"][i].values
            if counted is not None:
                pieces[counted.field("at").to_numpy()] = counted.field("pieces").to_numpy()
            total = np.concatenate([[0], np.cumsum(pieces[place] * uses)])
            yield pa.RecordBatch.from_arrays(
                [ids, sizes, pa.array(total[first[1:]] - total[first[:-1]] + names.to_numpy())],
                ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str, *, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every row of ``docs``.

    ``docs`` has doc_id and text; other columns are ignored. ``tokenizer_path`` is a ``tokenizers``
    file that drops white space and cuts words between letters and marks. Null, empty and blank texts
    have no tokens. Repeated rows and rows without a doc_id are counted like any other; no rows give
    no rows. A text of any length is read whole, as a block of its own when it is very long.
    """
    blocks = landed(spark, word_blocks(docs, special_names(tokenizer_path)), "word-blocks")
    words = (blocks.select("block", F.posexplode("words").alias("at", "word")).groupBy("word")
             .agg(F.collect_list(F.struct("block", "at")).alias("found")))
    by_block = (pieces_per_word(words, tokenizer_path).select("pieces", F.inline("found")).groupBy("block")
                .agg(F.collect_list(F.struct("at", "pieces")).alias("pieces")))
    sums = (blocks.drop("words").join(by_block, "block", "left")
            .mapInArrow(_summed, "doc_id bigint, n_bytes bigint, n_tokens bigint"))
    return sums.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark, read_documents(spark, tables_dir), path)
