"""Token counts against the tokenizer itself, on texts made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

from ferryman.llm.token_counts import count_tokens

SCHEMA = "doc_id bigint, text string, n_tokens string, word string, block string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    parts = ["The", "it's", "we'll", "'s", "don't'", "été", "İstanbul", "ΑΣ.Α", "漢字", "≠", "a b", "x y",
             "12,5", "<|endoftext|>", "<|ENDOFTEXT|>", "<|starto<|endoftext|>ftext|>", "😀!!", "q" * 300, "\t", "\n", "\x85", "--"]
    made = ["".join(rng.choice(parts) + rng.choice(["", " ", "\r\n"]) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    return [None, "", " \n ", "same text.", "same text.", "word " * 400_000, "z" * 200_000, *made]


def test_counts_equal_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [(None if i == 3 else i, text, "clash", "clash", "clash") for i, text in enumerate(texts)]
    got = count_tokens(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), TOKENIZER).collect()
    expected = [(r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
    key = lambda r: (r[0] is None, r)
    assert sorted([(r.doc_id, r.n_bytes, r.n_tokens) for r in got], key=key) == sorted(expected, key=key)
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got)


def test_no_texts_and_repeated_rows(spark):
    assert count_tokens(spark, spark.createDataFrame([], SCHEMA), TOKENIZER).collect() == []
    twice = spark.createDataFrame([(1, "two words", None, None, None)] * 2, SCHEMA)
    assert [r.n_tokens for r in count_tokens(spark, twice, TOKENIZER, limit=1).collect()] == [2, 2]
