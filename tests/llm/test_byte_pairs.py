"""Byte-pair ids made up a tree, against the tokenizer's own over whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from hirelens.llm.byte_pairs import BytePairs, decode_ids, encode_texts, round_trip_digests

RANKS = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
PARTS = ["the", " cat", "'s", "'re", "'", "'ll", " ", "  ", "\n\n", "\t", "aaaa", "a", "é", "日本語", "😀", " ", "123", "...", "-", "ing", "́", "\x1c"]


def coder(leaf: int) -> BytePairs:
    with open(RANKS, "rb") as file:
        return BytePairs(file.read(), leaf)


@pytest.mark.parametrize("leaf", [1, 5, 60])
def test_joined_parts_equal_whole_texts(leaf):
    rng, tree, whole = random.Random(leaf), coder(leaf), coder(1 << 20)
    for n in range(400):
        few = rng.sample(PARTS, rng.choice([1, 2, 20]))  # one or two parts make periodic texts, which shift when joined
        text = "".join(rng.choice(few) for _ in range(rng.randrange(300)))
        ids = tree.encode(text)
        assert ids.tolist() == whole.encode(text).tolist(), text
        assert tree.decode(ids) == text.encode()


def test_very_long_runs_do_not_stop_the_tokenizer():
    tree = coder(4096)
    for text in (" " * 3_000_001 + "x", "a" * 1_000_001, "é" * 500_001):
        assert tree.decode(tree.encode(text)) == text.encode()


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, "a a"), (None, "a a"), (3, "<|endoftext|>"), (4, "word " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS decoded")
    got = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded).decode()) for r in got) == sorted((d or 0, t or "") for d, t in rows)
    assert decode_ids(encode_texts(docs.limit(0), RANKS), RANKS).count() == 0


def test_whole_table(spark, sf0001):
    whole = coder(1 << 20)
    want = []
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect():
        ids = whole.encode(r.text or "")
        digests = (hashlib.sha256(x).hexdigest() for x in (ids.astype("<u4").tobytes(), (r.text or "").encode()))
        want.append((r.doc_id, len(ids), *digests))
    assert sorted(tuple(r) for r in round_trip_digests(spark, sf0001).collect()) == sorted(want)


def test_empty_parts_join():
    tree = coder(10)
    none, some = np.zeros(0, "<u4"), tree.encode("some text")
    assert tree.join(none, some).tolist() == tree.join(some, none).tolist() == some.tolist()
