"""Language-model scores by context-tree weighting over bytes.

Every byte is predicted bit by bit from the bytes before it. Each context of up to ``DEPTH`` bytes keeps
Krichevsky-Trofimov counts of the bits that followed, and its prediction is mixed with those of the
longer contexts under it, with the weights that context-tree weighting derives from how well either
side would have coded the training text. The tree is built in branches, so it may outgrow any
machine.

A text is read as its lower-case words with one space between them and an end mark. Scoring needs the
probability of each context and byte, and the count of each word. Documents are kept in blocks; a
block asks once for every distinct key that it holds, and gets the answers back in the order of the
keys. Keys travel packed: what a block asks of one part of the tree is a row of sorted, compressed keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.llm.text import landed, read_documents
from ferryman.llm.words import Words, mixed, ranges, row_slices, words_of

DEPTH = 6
BRANCH_PARTS = 256
KEYS_AT_ONCE = 3_000_000
FOLDS = 7
HELD_OUT_FOLD = 2
_WORD = np.uint64(1 << 63)  # marks the keys of words; contexts have smaller keys
_LN10 = math.log(10)
_PACKED = "part int, size bigint, keys binary, numbers binary"
_ANSWERS = "block int, part int, size bigint, numbers binary"


def context_keys(words: Words, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """The key of every byte of the texts with the ``depth`` bytes before it, and the row of each key.

    The byte itself is the lowest one of its key. Before a text begins, there are zeros.
    """
    rows = len(words.first) - 1
    length = words.end - words.start
    before = np.r_[0, np.cumsum(length + 1)]
    size = np.maximum(before[words.first[1:]] - before[words.first[:-1]], 1)
    begin = np.cumsum(size + depth) - size  # where the text of a row begins, after its zeros
    row = np.repeat(np.arange(rows), np.diff(words.first))
    to = begin[row] + before[:-1] - before[words.first[row]]
    data = np.zeros(int(size.sum()) + rows * depth, np.uint8)
    data[ranges(to, length)] = words.data[ranges(words.start, length)]
    data[to + length] = 32
    data[begin + size - 1] = 10
    wide = data.astype(np.uint64)
    keys = wide.copy()
    for back in range(1, depth + 1):
        keys[back:] |= wide[:-back] << np.uint64(8 * back)
    at = ranges(begin, size)
    return keys[at], np.repeat(np.arange(rows), size)


def word_keys(words: Words) -> np.ndarray:
    return words.hashes | _WORD


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their numbers."""
    keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _part(keys: np.ndarray) -> np.ndarray:
    """Contexts are dealt by their last two bytes, words by their hash into parts of their own."""
    of_context = mixed(keys >> np.uint64(8) & np.uint64(0xFFFF)) % np.uint64(BRANCH_PARTS)
    of_word = keys % np.uint64(BRANCH_PARTS) + np.uint64(BRANCH_PARTS)
    return np.where(keys < _WORD, of_context, of_word).astype(np.uint16)


def _compressed(values: np.ndarray) -> bytes:
    """Values of eight bytes, with equal places side by side."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _expanded(data: bytes, size: int, kind: type) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def _rounded(values: np.ndarray) -> np.ndarray:
    """Values to one part in a million: the lower half of each is zeros, which take no space when packed."""
    return ((values.view(np.uint64) + np.uint64(1 << 31)) >> np.uint64(32) << np.uint64(32)).view(float)


def _packed(part: int, keys: np.ndarray, numbers: np.ndarray) -> dict:
    """A row of sorted keys with a number for each."""
    return {"part": part, "size": len(keys), "keys": _compressed(np.diff(keys, prepend=np.uint64(0))),
            "numbers": _compressed(numbers.astype(float))}


def _dealt(keys: np.ndarray, numbers: np.ndarray) -> list[dict]:
    """Sorted keys and their numbers as a packed row for every part."""
    part = _part(keys)
    order = np.argsort(part, kind="stable")
    parts, start = np.unique(part[order], return_index=True)
    return [_packed(int(p), keys[at], numbers[at])
            for p, at in zip(parts, np.split(order, start[1:]), strict=True)]


def _keys(row: dict) -> np.ndarray:
    return np.cumsum(_expanded(row["keys"], row["size"], np.uint64), dtype=np.uint64)


def _numbers(row: dict) -> np.ndarray:
    return _expanded(row["numbers"], row["size"], float)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in fields]))


def _block_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block by themselves; small blocks are read together."""
    for batch in batches:
        block = batch["block"].to_numpy()
        edges = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(begin, end - begin)


def _needs(depth: int):
    """The distinct keys of every block and their number in training texts, packed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None

        def flush():
            nonlocal held
            keys, n = _merged(held)
            held = []
            return _batch([{"block": block} | row for row in _dealt(keys, n)], f"block int, {_PACKED}")

        for run in _block_runs(batches):
            for begin, end in row_slices(run["text"]):
                rows = run.slice(begin, end - begin)
                if held and (rows["block"][0].as_py() != block or sum(len(k) for k, _ in held) > KEYS_AT_ONCE):
                    yield flush()
                block = rows["block"][0].as_py()
                words, trains = words_of(rows["text"]), ~rows["held_out"].to_numpy(zero_copy_only=False)
                context, row = context_keys(words, depth)
                trained = trains[row], np.repeat(trains, np.diff(words.first))
                for keys, chosen in zip((context, word_keys(words)), trained, strict=True):
                    held.append(np.unique(keys[chosen], return_counts=True))
                    rest, n = np.unique(keys[~chosen], return_counts=True)
                    held.append((rest, 0 * n))
        if held:
            yield flush()
    return count


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One packed row per part with the sums of its keys, how much they are in all and how many are not 0."""
    def total(part, held):
        keys, n = _merged(held)
        return _batch([_packed(part, keys, n) | {"n": int(n.sum()), "types": int((n > 0).sum())}],
                      f"{_PACKED}, n bigint, types bigint")

    part, held, size, merged = None, [], 0, 0
    for row in _rows(batches):
        if held and row["part"] != part:
            yield total(part, held)
            held, size, merged = [], 0, 0
        part = row["part"]
        held.append((_keys(row), _numbers(row)))
        size += row["size"]
        if size > 2 * merged + KEYS_AT_ONCE:
            held = [_merged(held)]
            size = merged = len(held[0][0])
    if held:
        yield total(part, held)


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers the keys of every block with the numbers of the row without a block that leads their part.

    A block gets one row a part, with a number for each distinct key in order. The keys stay behind, as
    the block can tell them from its texts.
    """
    keys = numbers = part = block = None
    asked = []

    def answers():
        wanted = asked[0] if len(asked) == 1 else np.unique(np.concatenate(asked))
        return _batch([{"block": block, "part": part, "size": len(wanted),
                        "numbers": _compressed(numbers[np.searchsorted(keys, wanted)])}], _ANSWERS)

    for row in _rows(batches):
        if asked and (row["part"], row["block"]) != (part, block):
            yield answers()
            asked = []
        if row["block"] is None:
            part, keys, numbers = row["part"], _keys(row), _numbers(row)
            continue
        if row["part"] != part:
            raise ValueError(f"no answers for part {row['part']} before its questions")
        block = row["block"]
        asked.append(_keys(row))
    if asked:
        yield answers()


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a text with these bits."""
    def log_gamma(x):  # Stirling's series from x + 6
        y = x + 6
        return ((y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
                + 1 / (1260 * y ** 5) - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)))
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _mixed(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Half the probability of a context's own estimate and half that of its longer contexts."""
    return np.logaddexp(own, below) - math.log(2)


class _Branches:
    """Contexts from ``top`` to ``depth`` bytes, for all keys that share one of some ``top``-byte endings.

    A node is a context with the first bits of the next byte; sorting the keys by context puts the
    keys of a node side by side.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray, top: int, depth: int):
        self.keys, self.n, self.top, self.depth = keys, n.astype(float), top, depth
        self.byte = (keys & np.uint64(255)).astype(np.int64)
        self.pair = (keys >> np.uint64(8) & np.uint64(0xFFFF)).astype(np.int64)
        self.orders = {}
        for d in range(top, depth + 1):
            context = keys >> np.uint64(8) & np.uint64((1 << 8 * d) - 1)
            order = np.lexsort((self.byte, context))
            self.orders[d] = order, np.r_[True, context[order][1:] != context[order][:-1]]

    def nodes(self, d: int, bit: int):
        """The order of the keys at a depth, where nodes begin in it, and their zeros and ones."""
        order, new = self.orders[d]
        first = self.byte[order] >> (8 - bit)
        start = np.flatnonzero(new | np.r_[True, first[1:] != first[:-1]])
        one = self.byte[order] >> (7 - bit) & 1
        n = self.n[order]
        return order, start, np.add.reduceat(n * (1 - one), start), np.add.reduceat(n * one, start)

    def code(self, bit: int):
        """Bottom-up: for each depth its nodes, their own and their longer contexts' log probability."""
        found, carried = {}, np.zeros(len(self.keys))
        for d in range(self.depth, self.top - 1, -1):
            order, start, zeros, ones = self.nodes(d, bit)
            own = _log_kt(zeros, ones)
            below = own if d == self.depth else np.add.reduceat(carried[order], start)
            found[d] = order, start, zeros, ones, own, below
            carried = np.zeros(len(self.keys))
            carried[order[start]] = own if d == self.depth else _mixed(own, below)
        return found, carried


def _descend(zeros, ones, own, below, said, left, stop, last: bool):
    """Passes the mix of the shorter contexts through some nodes.

    ``said`` is the part of the prediction that is settled, ``left`` the weight still open and ``stop`` the
    prediction if the mix ends here. Contexts without training text change nothing.
    """
    seen = zeros + ones > 0
    p = (ones + 0.5) / (zeros + ones + 1)
    share = 1.0 if last else 1 / (1 + np.exp(np.clip(below - own, -700, 700)))
    return (np.where(seen, said + left * share * p, said), np.where(seen, left * (1 - share), left),
            np.where(seen, said + left * p, stop))


def _branches(row: dict, depth: int) -> _Branches:
    return _Branches(_keys(row), _numbers(row), 2, depth)


def _summaries(depth: int):
    """(pair, node, zeros, ones, mixed) of the two-byte contexts: what shorter contexts need to know."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            branch, parts = _branches(row, depth), []
            for bit in range(8):
                found, carried = branch.code(bit)
                order, start, zeros, ones, _, _ = found[2]
                at = order[start]
                parts.append((branch.pair[at], (1 << bit) + (branch.byte[at] >> (8 - bit)), zeros, ones, carried[at]))
            pair, node, zeros, ones, mixed = map(np.concatenate, zip(*parts, strict=True))
            yield pa.RecordBatch.from_pydict({"pair": pair.astype(np.int32), "node": node.astype(np.int32),
                                              "zeros": zeros, "ones": ones, "mixed": mixed})
    return summarise


def _short_contexts(table: pa.Table) -> pa.Table:
    """The mix of the contexts of no and one byte at one node, for all two-byte contexts.

    At most 65,536 rows, one per pair of bytes.
    """
    pair, zeros, ones, mixed = (table[c].to_numpy() for c in ("pair", "zeros", "ones", "mixed"))
    z, o, below = (np.bincount(pair & 255, x, 256) for x in (zeros, ones, mixed))
    own, some = _log_kt(z, o), np.bincount(pair & 255, minlength=256) > 0
    total = np.array([zeros.sum()]), np.array([ones.sum()])
    root = _descend(*total, _log_kt(*total), np.array([_mixed(own, below)[some].sum()]), 0.0, 1.0, 0.5, False)
    said, left, stop = (x[pair & 255] for x in _descend(z, o, own, below, *root, False))
    part = _part(pair.astype(np.uint64) << np.uint64(8)).astype(np.int32)
    return pa.table({"part": part, "pair": pair, "node": table["node"], "said": said, "left": left, "stop": stop})


def _predict(depth: int):
    """The natural log probability of each key's byte after its context, packed."""
    def predict(counts: pa.Table, above: pa.Table) -> pa.Table:
        row, = counts.to_pylist()
        branch, total = _branches(row, depth), 0.0
        known = above["pair"].to_numpy().astype(np.int64) << 8 | above["node"].to_numpy()
        order = np.argsort(known)
        known, mix = known[order], np.stack([above[c].to_numpy()[order] for c in ("said", "left", "stop")])
        for bit in range(8):
            found, _ = branch.code(bit)
            state = mix[:, np.searchsorted(known, branch.pair << 8 | 1 << bit | branch.byte >> (8 - bit))]
            for d in range(2, depth + 1):
                order, start, zeros, ones, own, below = found[d]
                passed = _descend(zeros, ones, own, below, *state[:, order[start]], d == depth)
                state = np.empty_like(state)
                state[:, order] = np.repeat(passed, np.diff(np.r_[start, len(order)]), axis=1)
            chance = np.where(branch.byte >> (7 - bit) & 1, state[2], 1 - state[2])
            total = total + np.log(np.maximum(chance, 1e-15))
        return pa.Table.from_batches([_batch([row | {"numbers": _compressed(_rounded(total))}], _PACKED)])
    return predict


def _branch_values(spark: SparkSession, sums: DataFrame, depth: int) -> DataFrame:
    """The packed log probabilities of packed counts, one row per part.

    Each part of the tree is summed up on its own, and what the two shortest contexts say is handed
    down to it. A context without training text says nothing, and the mix ends above it.
    """
    branches = sums.select("part", "size", "keys", "numbers")
    summaries = landed(spark, branches.mapInArrow(
        _summaries(depth), "pair int, node int, zeros double, ones double, mixed double"), "context-pairs")
    above = summaries.groupBy("node").applyInArrow(
        _short_contexts, "part int, pair int, node int, said double, left double, stop double")
    return branches.groupBy("part").cogroup(above.groupBy("part")).applyInArrow(_predict(depth), _PACKED)


def _summed(spark: SparkSession, packed: DataFrame) -> DataFrame:
    return landed(spark, packed.select("part", "size", "keys", "numbers").repartition("part")
                  .sortWithinPartitions("part").mapInArrow(_sums, f"{_PACKED}, n bigint, types bigint"), "key-counts")


def byte_probabilities(spark: SparkSession, counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(key, value): the natural log probability of the last byte of every key after its context.

    ``counts`` has a row per key with its number ``n`` in the training texts, 0 for keys that only
    occur elsewhere.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _batch(_dealt(*_merged([(batch["key"].to_numpy().view(np.uint64), batch["n"].to_numpy())])), _PACKED)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield pa.RecordBatch.from_pydict({"key": _keys(row).view(np.int64), "value": _numbers(row)})

    sums = _summed(spark, counts.select("key", "n").mapInArrow(pack, _PACKED))
    return _branch_values(spark, sums, depth).mapInArrow(unpack, "key bigint, value double")


class _Answers:
    """Numbers by key. Keys lie in the order of their hashes, so that each is found near its place."""

    def __init__(self, keys: np.ndarray, rows: list[dict]):
        """``keys`` are the distinct keys of a block, sorted, and ``rows`` the answers to them."""
        keys = keys[np.argsort(_part(keys), kind="stable")]
        numbers = np.concatenate([np.zeros(0), *map(_numbers, sorted(rows, key=lambda row: row["part"]))])
        if len(keys) != len(numbers):
            raise ValueError(f"{len(numbers)} answers for {len(keys)} keys")
        hashed = mixed(keys)
        order = np.argsort(hashed)
        self.keys, self.numbers = keys[order], numbers[order]
        bits = max(len(keys).bit_length(), 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(hashed[order] >> self.shift, np.arange(1 << bits, dtype=np.uint64))
        self.longest = int(np.diff(self.first, append=len(keys)).max())

    def of(self, asked: np.ndarray) -> np.ndarray:
        at, rest = self.first[mixed(asked) >> self.shift], np.arange(len(asked))
        for _ in range(self.longest):
            rest = rest[self.keys[np.minimum(at[rest], len(self.keys) - 1)] != asked[rest]]
            if not len(rest):
                return self.numbers[at]
            at[rest] += 1
        if len(rest):
            raise ValueError("a block asks for a key that it did not announce")
        return self.numbers[at]


def _distinct_keys(text: pa.Array, depth: int) -> np.ndarray:
    """All keys of some texts, sorted."""
    found, held, merged = [np.zeros(0, np.uint64)], 0, 0
    for begin, end in row_slices(text):
        words = words_of(text.slice(begin, end - begin))
        found += [np.unique(context_keys(words, depth)[0]), np.unique(word_keys(words))]
        held += len(found[-2]) + len(found[-1])
        if held > 2 * merged + KEYS_AT_ONCE:
            found = [np.unique(np.concatenate(found))]
            held = merged = len(found[0])
    return np.unique(np.concatenate(found))


def _score(depth: int, train_tokens: int, train_types: int, train_documents: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        text, parts = docs["text"].combine_chunks(), []
        known = _Answers(_distinct_keys(text, depth), list(_rows(answers.to_batches())))
        whole = train_tokens + train_types + 1
        for begin, end in row_slices(text):
            words = words_of(text.slice(begin, end - begin))
            row = np.repeat(np.arange(end - begin), np.diff(words.first))
            count = known.of(word_keys(words))
            context, byte_row = context_keys(words, depth)
            end_mark = math.log10((train_documents + 1) / whole)
            parts.append((np.diff(words.first) + 1,
                          np.bincount(row, count > 0, end - begin).astype(np.int64) + (train_documents > 0),
                          np.bincount(row, np.log10((count + 1) / whole), end - begin) + end_mark,
                          np.bincount(byte_row, known.of(context), end - begin) / _LN10,
                          np.bincount(byte_row, minlength=end - begin)))
        n_tokens, n_known, base, total, n_bytes = map(np.concatenate, zip(*parts, strict=True))
        return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": n_tokens.astype(np.int64),
                         "n_known": n_known, "train_tokens": np.full(len(total), train_tokens), "base_score": base,
                         "score": total, "bits_per_byte": -total / n_bytes * math.log2(10)})
    return score


def text_scores(spark: SparkSession, docs: DataFrame, held_out: Column, *, depth: int = DEPTH) -> DataFrame:
    """Scores every text by models of the texts that are not ``held_out``.

    ``docs`` has doc_id and text; other columns are only used by ``held_out``. Returns one row per input
    row: doc_id, held_out, n_tokens (words and the end), n_known (those seen in training), train_tokens,
    base_score (log10 probability by word frequencies with one added to each), score (log10 probability
    by context-tree weighting) and bits_per_byte (its code length). Null texts count as empty, which
    have the end mark only. Repeated rows are separate texts.
    """
    docs = landed(spark, docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                     F.coalesce(held_out, F.lit(False)).alias("held_out"),
                                     F.spark_partition_id().alias("block")), "text-blocks")
    needs = landed(spark, docs.mapInArrow(_needs(depth), f"block int, {_PACKED}"), "block-keys")
    sums = _summed(spark, needs)
    words = sums.where(F.col("part") >= BRANCH_PARTS)
    seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("types"), F.lit(0)).alias("types")).first()
    documents = docs.where("not held_out").count()
    answers = _branch_values(spark, sums.where(F.col("part") < BRANCH_PARTS), depth).union(
        words.select("part", "size", "keys", "numbers"))
    columns = ["block", "part", "size", "keys", "numbers"]
    asked = needs.withColumn("numbers", F.lit(None).cast("binary"))
    placed = (answers.withColumn("block", F.lit(None).cast("int")).select(columns).union(asked.select(columns))
              .repartition("part").sortWithinPartitions("part", F.col("block").asc_nulls_first())
              .mapInArrow(_answered, _ANSWERS))
    return docs.groupBy("block").cogroup(placed.groupBy("block")).applyInArrow(
        _score(depth, seen["n"] + documents, seen["types"] + (documents > 0), documents),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double, bits_per_byte double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; one of seven folds is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return text_scores(spark, read_documents(spark, tables_dir), fold == HELD_OUT_FOLD)
