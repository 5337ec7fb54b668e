"""Importance resampling against a plain count of all features."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from hirelens.llm.importance import BUCKETS, SHORTEST_TEXT, benchmark_like_documents, resample


def features(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def expected(docs, target, percent=5):
    found = [(i, *features(t)) for i, t in docs]
    source = Counter(b for _, _, f in found for b in f)
    wanted = Counter(b for t in target for b in features(t)[1])
    s_all, t_all = sum(source.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in range(BUCKETS)]
    rows = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((-score, i) for i, n, _, _, score in rows if n >= SHORTEST_TEXT)
    ranks = {i: rank for rank, (_, i) in enumerate(fit[: len(fit) * percent // 100], 1)}
    return sorted((i, n_features, weight, score, ranks.get(i, 0)) for i, _, n_features, weight, score in rows)


def rows(df):
    return sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"] or 0) for r in df.collect())


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_matches_plain_count_with_odd_texts(spark, percent):
    rng = random.Random(percent)
    words = ["the", "Cat", "été", "日本", "42", "a_b", "Z"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, "?!"), (503, "cat " * 30_000), (-3, docs[1][1])]
    target = ["the cat the cat été", None, "", "unseen words"]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS buckets", "2 AS position", "3 AS fit")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert rows(resample(df.repartition(3), wanted, percent)) == expected(docs, target, percent)


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    some = spark.createDataFrame([(None, "word " * 30), (1, "word " * 30), (1, "word " * 30)], "doc_id long, text string")
    drawn = resample(some, none, 100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in drawn) == [(0, 0), (1, 1), (1, 2)]


def test_draw_resembles_the_target(spark):
    rng = random.Random(1)
    kinds = ["red green blue yellow", "one two three four"]
    docs = [(i, " ".join(rng.choice(kinds[i % 10 == 0].split()) for _ in range(40))) for i in range(1000)]
    target = spark.createDataFrame([(" ".join(rng.choice(kinds[1].split()) for _ in range(200)),)], "text string")
    drawn = resample(spark.createDataFrame(docs, "doc_id long, text string"), target).where("rank IS NOT NULL")
    assert [r.doc_id % 10 for r in drawn.collect()] == [0] * 50


def test_whole_table(spark, sf0001):
    docs, target = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "benchmark"))
    want = expected([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert rows(benchmark_like_documents(spark, sf0001)) == want
