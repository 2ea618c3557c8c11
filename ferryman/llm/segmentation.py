"""Sampled SentencePiece segmentations that decode to the exact text.

All segmentations of a text into pieces form a lattice. A forward pass adds up the probability of
every prefix; a backward pass then draws pieces from the end, each with its share of that sum, so
a segmentation comes up as often as its probability says. No piece reaches over the start of a
run of spaces or over a control character, so the lattice falls apart into chunks: the forward pass
runs once per distinct chunk, the backward pass for every occurrence. Random numbers are hashes
of the row key and the position, so a row always gets the same segmentation.

Models merged by rank hold no probabilities. Following Zipf's law, the piece of rank r gets a
probability in proportion to 1 / r; bytes stand in where no piece fits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.llm.text import DOCUMENT_COLUMNS, read_documents
from ferryman.llm.words import mixed, ranges, row_slices

BYTE_SCORE = -60.0
_BASE = np.uint64(0x100000001B3)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PieceSampler:
    """Segments and decodes with the pieces of a SentencePiece model file."""

    def __init__(self, model_file: str, seed: int = 0):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        self.seed = np.uint64(seed)
        ids = range(model.get_piece_size())
        texts = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                 else b"" if model.is_control(i) or model.is_unknown(i)
                 else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.length = np.array([len(t) for t in texts])
        self.flat = np.frombuffer(b"".join(texts), np.uint8)
        self.begin = np.cumsum(self.length) - self.length
        self.byte_id = np.zeros(256, np.int64)
        plain = []
        for i in ids:
            if model.is_byte(i):
                self.byte_id[texts[i][0]] = i
            elif texts[i]:
                plain.append(i)
        plain.sort(key=model.get_score, reverse=True)
        score = -np.log(np.arange(1, len(plain) + 1))
        score -= np.log(np.exp(score).sum())
        self.by_length, self.maybe = {}, {}
        for n in sorted({len(texts[i]) for i in plain}):
            some = [(texts[i], i, s) for i, s in zip(plain, score, strict=True) if len(texts[i]) == n]
            keys = np.zeros(len(some), np.uint64)
            for at in range(n):
                keys = keys * _BASE + np.array([t[at] for t, _, _ in some], np.uint64) + np.uint64(1)
            order = np.argsort(keys)
            self.by_length[n] = keys[order], np.array([i for _, i, _ in some])[order], np.array(
                [s for _, _, s in some])[order]
            self.maybe[n] = np.zeros(1 << 18, bool)  # rules out most byte strings that are no piece
            self.maybe[n][(keys * _SPREAD) >> np.uint64(46)] = True

    def _edges(self, data: np.ndarray, previous: np.ndarray):
        """(end, before, id, score) of every piece that fits into the chunks.

        ``previous`` points from each byte of a chunk to the one before it, or to -1; ``before`` is
        the last byte before the piece.
        """
        ends, befores = [np.arange(len(data), dtype=np.int32)], [previous]
        ids, scores = [self.byte_id[data]], [np.full(len(data), BYTE_SCORE)]
        at = before = ends[0]
        keys, done = np.zeros(len(data), np.uint64), 0
        values = data.astype(np.uint64) + np.uint64(1)
        power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(self.by_length), _BASE)])
        for n, (known, piece_ids, piece_scores) in self.by_length.items():
            for back in range(done, n):  # the hash grows to the left
                if back:
                    inside = before >= 0
                    at, before, keys = at[inside], before[inside], keys[inside]
                keys = keys + values[before] * power[back]
                before = previous[before]
            done = n
            hit = np.flatnonzero(self.maybe[n][(keys * _SPREAD) >> np.uint64(46)])
            found = np.minimum(np.searchsorted(known, keys[hit]), len(known) - 1)
            same = known[found] == keys[hit]
            hit, found = hit[same], found[same]
            ends.append(at[hit])
            befores.append(before[hit])
            ids.append(piece_ids[found])
            scores.append(piece_scores[found])
        return tuple(map(np.concatenate, (ends, befores, ids, scores)))

    def _lattice(self, data: np.ndarray, alive: np.ndarray):
        """Forward pass: the edges into each byte of the chunks, with running shares.

        The chunks stand in descending order of length and ``data`` holds their first bytes, then
        their second bytes and so on; ``alive`` says how many chunks have an n-th byte.
        """
        previous = np.arange(len(data), dtype=np.int32) - np.repeat(np.r_[0, alive[:-1]], alive).astype(np.int32)
        previous[:alive[0]] = -1
        end, before, piece, score = self._edges(data, previous)
        order = np.argsort(end, kind="stable")  # merges runs that are in order already
        end, before, piece, score = end[order], before[order], piece[order], score[order]
        edge = np.r_[0, np.cumsum(np.bincount(end, minlength=len(data)))]
        total, share = np.zeros(len(data) + 1), np.empty(len(end))  # log probability up to a byte; 0 at -1
        high = 0
        for count in alive:
            low, high = high, high + count
            a, b = edge[low], edge[high]
            value = score[a:b] + total[before[a:b]]
            groups, sizes = edge[low:high] - a, np.diff(edge[low:high + 1])
            top = np.maximum.reduceat(value, groups)
            weight = np.exp(value - np.repeat(top, sizes))
            sums = np.add.reduceat(weight, groups)
            total[low:high] = top + np.log(sums)
            running = np.cumsum(weight / np.repeat(sums, sizes))
            share[a:b] = running - np.repeat(np.r_[0.0, running[groups[1:] - 1]], sizes)
        share[edge[1:] - 1] = 2.0  # the last edge takes what rounding leaves
        return edge, before, piece, share

    def encode(self, column: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all rows in a row, and where each row's ids begin and end.

        Every text must begin with the space that marks the start of a word, unless it is empty.
        """
        texts = column.cast(pa.large_string()).fill_null("")
        _, offsets, buffer = texts.buffers()
        rows = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if rows[0] == rows[-1]:
            return np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
        data = np.frombuffer(buffer, np.uint8)[rows[0]:rows[-1]]
        rows = rows - rows[0]
        begins = data < 32
        begins[1:] |= (data[:-1] < 32) | (data[1:] == 32) & (data[:-1] != 32)
        begins[rows[:-1][rows[:-1] < rows[1:]]] = True
        start = np.flatnonzero(begins)
        length = np.diff(np.r_[start, len(data)])
        power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(int(length.max()), _BASE)])
        within = np.arange(len(data)) - np.repeat(start, length)
        hashes = mixed(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * power[within], start))
        _, example, chunk = np.unique(hashes, return_index=True, return_inverse=True)

        by_size = np.argsort(-length[example], kind="stable")
        example, rank = example[by_size], np.argsort(by_size)
        alive = np.searchsorted(-length[example], -np.arange(int(length.max())), "left")
        base = np.cumsum(alive) - alive
        nth = np.repeat(np.arange(len(alive)), alive)
        edge, edge_before, edge_piece, share = self._lattice(
            data[start[example][np.arange(len(nth)) - base[nth]] + nth], alive)

        first_chunk = np.searchsorted(start, rows)
        row = np.repeat(np.arange(len(column)), np.diff(first_chunk))
        state = mixed(keys.astype(np.uint64) ^ self.seed)[row] + (start - rows[row]).astype(np.uint64) * np.uint64(1 << 20)
        at, active = base[length - 1] + rank[chunk], np.arange(len(start))
        drawn, step = [], np.uint64(0)
        count = np.zeros(len(start), np.int64)
        while len(active):
            chance = ((mixed(state + step) >> np.uint64(12)) + 0.5) * 2.0 ** -52
            pick = edge[at]
            more = np.flatnonzero(chance >= share[pick])
            while len(more):
                pick[more] += 1
                more = more[chance[more] >= share[pick[more]]]
            drawn.append((active, edge_piece[pick]))
            count[active] += 1
            at = edge_before[pick]
            on = at >= 0
            active, at, state = active[on], at[on], state[on]
            step += np.uint64(1)
        ends = np.cumsum(count)
        ids = np.empty(int(ends[-1]), np.int64)
        for back, (occurrence, piece) in enumerate(drawn, 1):
            ids[ends[occurrence] - back] = piece
        return ids, np.r_[0, ends][first_chunk]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The texts of rows of ids; undoes ``encode`` exactly, except for the leading space."""
        length = self.length[ids]
        data = self.flat[ranges(self.begin[ids], length)]
        ends = np.r_[0, np.cumsum(length)][first]
        keep = np.ones(len(data), bool)
        keep[ends[:-1][ends[:-1] < ends[1:]]] = False
        offsets = np.r_[0, np.cumsum(keep)][ends]
        return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                                pa.py_buffer(data[keep].tobytes()))


def sampled_pieces(docs: DataFrame, model_file: str, *, seed: int = 0) -> DataFrame:
    """One sampled segmentation per document: doc_id, n_pieces, ids and lossless.

    ``docs`` has doc_id and text; other columns are ignored. The same doc_id, text and ``seed`` give
    the same ids on every run. ``lossless`` says that the ids decode to the very text. Null and empty
    texts have no ids and decode to the empty text. A null doc_id is a key like any other.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(model_file, seed)
        for batch in batches:
            for begin, end in row_slices(batch["marked"]):
                rows = batch.slice(begin, end - begin)
                ids, first = sampler.encode(rows["marked"], rows["key"].to_numpy())
                decoded = sampler.decode(ids, first)
                same = pa.compute.equal(decoded, rows["text"].cast(pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())), same],
                    ["doc_id", "n_pieces", "ids", "lossless"])

    text = F.coalesce("text", F.lit(""))
    marked = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id").alias("key"),
                         text.alias("text"), F.when(text != "", F.concat(F.lit(" "), text)).otherwise("").alias("marked"))
    return marked.mapInArrow(encode, "doc_id bigint, n_pieces bigint, ids array<int>, lossless boolean")


def _model_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A sampled segmentation of every document.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model`` and defaults to the variable TOKENIZER_DIR.
    """
    return sampled_pieces(read_documents(spark, tables_dir), _model_file(tokenizer_dir))


def segmentation_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the sampled piece ids of every document."""
    return sampled_pieces(docs.select(DOCUMENT_COLUMNS), _model_file(None))
