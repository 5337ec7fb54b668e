"""Token files: ids as the tokenizer gives them for whole texts, and files that read back exactly."""

from __future__ import annotations

import os
import random
import sys
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hirelens.llm.token_files import WordEncoder, encoded_documents, read_token_files, write_token_files
from hirelens.session import scratch_path

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
END = 1


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_equal_whole_texts(tokenizer):
    rng = random.Random(11)
    kinds = {}
    for c in map(chr, range(1, sys.maxunicode)):
        kinds.setdefault(unicodedata.category(c), []).append(c)
    kinds = [chars for kind, chars in kinds.items() if kind not in ("Cs", "Cn", "Co")]
    plain = [*"abcXYZ019.,;:!?*#$%&'<|>-  \n\t", "İ", "\x01", "'s", "<|endoftext|>", "́"]
    texts = ["".join(rng.choice(plain) if rng.random() < 0.6 else rng.choice(rng.choice(kinds)) for _ in range(rng.randrange(40))) for _ in range(4000)]
    texts += [f"{letter}{mark}" for letter in "İßǰŉΐẖﬁ" for mark in ".%&!"] + ["", None, "word " * 20_000, "x" * 50_000]
    with open(VOCABULARY, encoding="utf-8") as file:
        ids, bounds = WordEncoder(file.read()).encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == ids_of(tokenizer, text), repr(text)[:200]


def test_words_of_earlier_texts_are_not_encoded_again(monkeypatch):
    texts = [pa.array([" ".join(f"word{i}" for i in range(start, start + 250_000))]) for start in (0, 250_000, 500_000)]
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    first, *_ = [encoder.encode(text) for text in texts]
    asked = []
    encode_apart = encoder._encode_apart
    monkeypatch.setattr(encoder, "_encode_apart", lambda words: asked.extend(words) or encode_apart(words))
    again = encoder.encode(texts[0])
    assert not asked
    assert all(np.array_equal(a, b) for a, b in zip(first, again))


ROWS = [(5, "Five words, all in one."), (None, "no id"), (2, None), (2, "again"), (7, ""), (-1, "word " * 30_000), (9, "<|endoftext|>")]


def test_files_hold_documents_in_order_of_id(spark, tokenizer):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS ids")
    folder = scratch_path(spark, "tokens")
    manifest = write_token_files(docs.repartition(3), folder, VOCABULARY, END).collect()
    want = sorted((d is not None, d or 0, np.array([*ids_of(tokenizer, t), END], "<u4").tobytes()) for d, t in ROWS)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in found) == want
    assert [r.doc_id for r in found] == [None, -1, 2, 2, 5, 7, 9]
    assert [r.start for r in found] == [sum(len(r.ids) // 4 for r in found[:k]) for k in range(len(found))]
    assert sum(m.documents for m in manifest) == len(ROWS)
    assert sum(m.tokens for m in manifest) == sum(len(r.ids) // 4 for r in found)
    some = read_token_files(spark, folder, [2, 7, 1000]).collect()
    assert sorted(map(tuple, some)) == sorted(tuple(r) for r in found if r.doc_id in (2, 7))


def test_damage_is_found_in_the_frame_that_is_read(spark):
    docs = spark.createDataFrame([(i, f"text number {i} " * 50) for i in range(3)], "doc_id long, text string").coalesce(1)
    folder = scratch_path(spark, "tokens")
    first = write_token_files(docs, folder, VOCABULARY, END).where("documents > 0").orderBy("part").first()
    with open(f"{folder}/data/{first.file}", "r+b") as file:  # damage made for the test: one byte inside the first document's frame
        file.seek(20)
        byte = file.read(1)[0]
        file.seek(20)
        file.write(bytes([byte ^ 0xFF]))
    assert read_token_files(spark, folder, [1, 2]).count() == 2
    with pytest.raises(Exception, match="damaged|ZstdError|decompress"):
        read_token_files(spark, folder, [0]).collect()


def test_no_documents(spark):
    folder = scratch_path(spark, "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, VOCABULARY, END)
    assert read_token_files(spark, folder).count() == 0


def test_whole_table(spark, sf0001, tokenizer):
    want, start = [], 0
    for r in sorted(spark.read.parquet(f"{sf0001}/documents.parquet").collect(), key=lambda r: r.doc_id):
        ids = [*ids_of(tokenizer, r.text), END]
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, encoded_documents(spark, sf0001).collect())) == want
