"""Text operators against brute force, on rows made up for these tests."""

from __future__ import annotations

import functools
import itertools
import math
import os
import random
import re
import textwrap
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from ferryman.llm import context_tree, minhash, mixing, quality, segmentation, token_files, toxicity
from ferryman.llm.licenses import FULL_TEXTS, find_licenses, known_licenses
from ferryman.llm.words import words_of

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(word):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, repeated windows, odd white space and missing values."""
    rng = random.Random(4)
    vocabulary = ["The", "the", "dog,", "cat", "Été", "漢字", "runs", "|", "$5", "a", "home", "x" * 40]
    rows = [None, "", " \n\t ", "one", "one two three", "a a a a a a a a", "word " * 9000, "same\nsame\nother"]
    for _ in range(40):
        base = [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(rng.randrange(60, 120))]
        rows.append(" ".join(base))
        if rng.random() < 0.5:
            near = list(base)
            near[rng.randrange(len(near))] = "changed"
            rows += [" ".join(near), " ".join(base).upper(), "\n".join(base)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 4}", None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_counts(spark, docs, texts):
    got = {r.doc_id: r for r in quality.quality_verdicts(spark, docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = words(text)
        windows = list(zip(w, w[1:], w[2:]))
        count = Counter(windows)
        covered = {j + k for j, x in enumerate(windows) if count[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))


def test_documents_of_frequent_lines_are_rejected(spark):
    rng = random.Random(1)
    notice = " ".join(f"notice{i}" for i in range(60))
    own = lambda n: " ".join(str(rng.random()) for _ in range(n))
    rows = [(i, f"{notice}\n{own(5 if i < 10 else 80)}", "host") for i in range(40)]
    rows += [(100 + i, "copied " + " ".join(f"w{j}" for j in range(70)), "host") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    rejected = {r.doc_id for r in quality.quality_verdicts(spark, df).collect() if not r.kept}
    assert rejected == set(range(10))


def test_long_notices_and_copies_do_not_hide_frequent_lines(spark):
    rng = random.Random(3)
    own = lambda n: " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(n))
    notice, copied = own(190), own(60)
    rows = [(i, f"{notice}\n{own(10)}", "long notice") for i in range(40)]
    rows += [(100 + i, own(60), "long notice") for i in range(300)]
    rows += [(1000 + i, f"{notice}\n{own(10)}", "many copies") for i in range(15)]
    rows += [(2000 + i, copied, "many copies") for i in range(1600)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    rejected = {r.doc_id for r in quality.quality_verdicts(spark, df).collect() if not r.kept}
    assert rejected == {*range(40), *range(1000, 1015)}


def test_notices_of_several_lines_are_found_and_copies_are_not(spark):
    rng = random.Random(6)
    own = lambda n: " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(n))
    rows, rejected = [], set()
    for lines in (1, 2, 4, 8):
        # Made-up hosts: pages around one notice, copies of one page of several lines, and other pages.
        host, first = f"notice of {lines}", lines * 10_000
        notice, copied = "\n".join(own(200 // lines) for _ in range(lines)), "\n".join(own(20) for _ in range(4))
        rows += [(first + i, f"{notice}\n{own(10)}", host) for i in range(100)]
        rows += [(first + 1000 + i, copied, host) for i in range(60)]
        rows += [(first + 2000 + i, "\n".join(own(30) for _ in range(3)), host) for i in range(300)]
        rejected |= set(range(first, first + 100))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(5)
    assert {r.doc_id for r in quality.quality_verdicts(spark, df).collect() if not r.kept} == rejected


def test_mix_meets_its_targets(spark, docs, texts):
    rows = mixing.mix_sources(spark, docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(spark, docs.coalesce(1)).collect())) \
        if all(r.source for r in rows) else len(rows) == len(texts)
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(words(texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    want, free, left = {}, set(order), 1.5 * sum(size.values())
    while True:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * size[s]}
        if not full:
            break
        want |= {s: 2 * size[s] for s in full}
        left -= sum(2 * size[s] for s in full)
        free -= full
    want |= {s: level * weight[s] for s in free}
    for s in order:
        assert math.isclose(target[s], want[s], rel_tol=1e-9) and abs(taken[s] - target[s]) <= 1


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    sets = []
    for text in texts:
        w = [lower(x) for x in words(text)]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(spark, docs).collect())
    assert got == [(i, len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component, strict=True))]


def test_language_model_scores(spark, docs, texts):
    held_out = docs["doc_id"] % 5 == 0
    rows = context_tree.text_scores(spark, docs, held_out).collect()
    count = Counter(t for i, text in enumerate(texts) if i % 5 for t in [*map(lower, words(text)), None])
    whole = sum(count.values()) + len(count) + 1
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*map(lower, words(texts[r.doc_id])), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(count[t] > 0 for t in tokens))
        assert math.isclose(r.base_score, sum(math.log10((count[t] + 1) / whole) for t in tokens), rel_tol=1e-9)
        assert r.score < 0


def test_language_model_scores_of_small_blocks(spark, docs):
    """Blocks that are read together score as one block does."""
    held_out = docs["doc_id"] % 5 == 0
    one, many = ({r.doc_id: r.score for r in context_tree.text_scores(spark, d, held_out).collect()}
                 for d in (docs.coalesce(1), docs.repartition(12)))
    assert one.keys() == many.keys() and all(math.isclose(one[i], many[i], rel_tol=1e-9) for i in one)


def test_language_model_scores_match_a_plain_context_tree(spark):
    rng, depth = random.Random(8), 3
    texts = [" ".join(rng.choice(["Ab", "abba", "bab", "é", "a"]) for _ in range(rng.randrange(12))) for _ in range(30)]
    padded = [b"\0" * depth + (" ".join(map(lower, words(t))) + "\n").encode() for t in texts]
    held_out = lambda i: i % 5 == 2
    counts, longer = Counter(), {}
    for i, text in enumerate(padded):
        for at in range(depth, len(text)) if not held_out(i) else ():
            for bit, d in itertools.product(range(8), range(depth + 1)):
                context, node = text[at - d:at], 1 << bit | text[at] >> (8 - bit)
                counts[context, node, text[at] >> (7 - bit) & 1] += 1
                if d:
                    longer.setdefault((context[1:], node), set()).add(context)

    @functools.cache
    def coded(context, node):
        """Log probability of the bits at a node by its own estimate and by its longer contexts."""
        zeros, ones = counts[context, node, 0], counts[context, node, 1]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == depth:
            return own, own
        return own, sum(np.logaddexp(*coded(c, node)) - math.log(2) for c in longer[context, node])

    def chance(before, node, d=0):
        """Probability of a one after ``before``."""
        context = before[len(before) - d:]
        zeros, ones = counts[context, node, 0], counts[context, node, 1]
        if not zeros + ones:
            return None
        p, (own, below) = (ones + 0.5) / (zeros + ones + 1), coded(context, node)
        rest = chance(before, node, d + 1) if d < depth else None
        share = 1 if rest is None else 1 / (1 + math.exp(below - own))
        return share * p + (1 - share) * (rest or 0)

    def score(text):
        total = 0
        for at, bit in itertools.product(range(depth, len(text)), range(8)):
            one = chance(text[at - depth:at], 1 << bit | text[at] >> (8 - bit))
            one = 0.5 if one is None else one
            total += math.log10(one if text[at] >> (7 - bit) & 1 else 1 - one)
        return total

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = context_tree.text_scores(spark, df, df["doc_id"] % 5 == 2, depth=depth).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.score == pytest.approx(score(padded[r.doc_id]), rel=2e-6)


def test_context_tree_is_a_distribution(spark):
    """The probabilities of all bytes after one context add up to one."""
    context = int.from_bytes(b"abcab", "big") << 8
    rows = [(context | byte, 7 if byte == 99 else 1 if byte == 32 else 0) for byte in range(256)]
    got = context_tree.byte_probabilities(spark, spark.createDataFrame(rows, "key bigint, n bigint")).collect()
    chance = {r.key & 255: math.exp(r.value) for r in got}
    assert math.isclose(sum(chance.values()), 1, rel_tol=1e-9) and max(chance, key=chance.get) == 99


def test_context_tree_looks_six_bytes_back(spark):
    rows = [(int.from_bytes(text, "big"), 50) for text in (b"abcdefx", b"zbcdefy")]
    rows += [(int.from_bytes(text, "big"), 0) for text in (b"abcdefy", b"zbcdefx")]
    got = context_tree.byte_probabilities(spark, spark.createDataFrame(rows, "key bigint, n bigint")).collect()
    chance = {r.key.to_bytes(7, "big"): math.exp(r.value) for r in got}
    assert min(chance[b"abcdefx"], chance[b"zbcdefy"]) > 0.9 and max(chance[b"abcdefy"], chance[b"zbcdefx"]) < 0.1


def test_toxicity_learns_words_and_stems(spark):
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in "bcdfgh" for b in ("ale", "ore", "int", "usk", "emo")]
    rows, labels = [(9000, None), (9001, "")], []
    for i in range(600):
        text = [rng.choice(plain) for _ in range(60)]
        if i % 4 == 0:  # insults made up for this test, with changing endings
            text[rng.randrange(60)] = text[rng.randrange(60)] = "zurgh" + rng.choice(plain)
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    scored = toxicity.toxicity_scores(spark, spark.createDataFrame(rows, "doc_id bigint, text string"),
                                      spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    held_out = [r for r in scored if r.held_out and r.doc_id < 600]
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held_out) > 0.95 * len(held_out)
    assert {r.predicted for r in scored if r.doc_id >= 9000} == {0}


def test_sampled_pieces_decode_to_the_text(spark, docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    one = {r.doc_id: r for r in segmentation.sampled_pieces(docs, model).collect()}
    two = {r.doc_id: r for r in segmentation.sampled_pieces(docs.coalesce(1), model).collect()}
    assert len(one) == len(texts) and all(r.lossless for r in one.values()) and one == two
    from sentencepiece import SentencePieceProcessor
    decode = SentencePieceProcessor(model_file=model).decode
    assert all(decode(list(one[i].ids)) == (t or "") for i, t in enumerate(texts))


def test_token_files_hold_the_ids_of_the_tokenizer(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(spark, docs, path, file_tokens=2000)
    got = sorted(map(tuple, token_files.read_token_files(spark, files, files.first().path).collect()))
    start = 0
    for row, text in zip(got, texts, strict=True):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2] if text else [2]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert row[1:] == (start, len(ids), zlib.crc32(data))
        start += len(ids)


def test_names_of_special_tokens_are_one_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["one text <|endoftext|> another", "plain", "a<|startoftext|>b<|endoftext|>", "<|EndOfText|>"]
    files = token_files.write_token_files(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path)
    got = sorted(map(tuple, token_files.read_token_files(spark, files, files.first().path).collect()))
    start = 0
    for row, text in zip(got, texts, strict=True):
        ids = [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 2]
        assert row[1:] == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)


def test_licenses_in_other_spellings(spark):
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + FULL_TEXTS["MIT"].upper().replace(",", "")), (2, None), (3, ""),
            (4, "This work is licenced under a Creative Commons Attribution 4.0 International Licence\nmore text"),
            (5, "no license here")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), known_licenses(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, "MIT", "text", 1), (4, "CC-BY-4.0", "line", 1)]


def test_long_licenses_in_any_line_wrap(spark):
    folder = Path("/usr/share/common-licenses")
    files = {"Apache-2.0": "Apache-2.0", "GPL-3.0": "GPL-3", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0"}
    if not all((folder / name).exists() for name in files.values()):
        pytest.skip("needs the license texts that Linux distributions install")

    def wrapped(text, width):
        """The text with new line ends; statements of copyright keep theirs."""
        lines = re.split(r"(?m)(^\W*Copyright (?:\(C\)|\[).*(?:\n {2,}51 .*)?$)|\n\s*\n", text)
        return "\n\n".join(
            part if re.match(r"\W*Copyright [(\[]", part)
            else textwrap.fill(part, width, break_long_words=False, break_on_hyphens=False)
            for part in lines if part)

    rows, expected = [], []
    for i, (name, file) in enumerate(files.items()):
        text = (folder / file).read_text(encoding="utf-8")
        rows += [(10 * i, text, None), (10 * i + 1, wrapped(text, 60), None), (10 * i + 2, wrapped(text, 111).upper(), None)]
        expected += [(10 * i + k, name, "text", 1) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, license string")
    found = find_licenses(docs, known_licenses(spark)).where("scope = 'text'").collect()
    assert sorted(map(tuple, found)) == expected
    assert find_licenses(docs.where("false"), known_licenses(spark)).isEmpty()


def test_empty_tables(spark, docs):
    none = docs.where("false")
    model = os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert quality.quality_verdicts(spark, none).isEmpty()
    assert mixing.mix_sources(spark, none).isEmpty()
    assert minhash.near_duplicates(spark, none).isEmpty()
    assert context_tree.text_scores(spark, none, none["doc_id"] == 1).isEmpty()
    assert toxicity.toxicity_scores(spark, none, labels).isEmpty()
    assert segmentation.sampled_pieces(none, f"{model}/piece_bpe_32k.model").isEmpty()
    assert token_files.write_token_files(spark, none, f"{model}/word_bpe_49k.json").isEmpty()


def test_code_for_executors_stays_small():
    assert len(words_of(pa.array(["a few words"])).hashes) == 3
    assert len(cloudpickle.dumps(minhash.shingle_sets)) < 100_000
