"""Benchmark passages in documents, against a word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re

from hirelens.llm.decontaminate import benchmark_leaks, contamination, drop_contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def expected(docs, items, width=10):
    """Every window of every item tried at every place."""
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(width, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                owners = windows.get(tuple(w[i : i + size]))
                if owners:
                    hit.update(range(i, i + size))
                    found |= owners
        out.append((doc, len(w), len(hit), sorted(str(x) for x in found if x is not None), bool(hit)))
    return sorted(out, key=str)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_matches_search_on_small_odd_rows(spark):
    rng = random.Random(5)
    vocabulary = ["a", "B", "é", "İ", "x1", "the", "of", "Ω", "to x"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 4, 9, 10, 14, 25]))) for i in range(3, 25)] + [(1, None), (2, "..."), (None, "only here once"), (7, "two texts")]
    docs = [(i, text(rng.randint(0, 40))) for i in range(60)] + [(60, None), (61, ""), (61, items[5][1]), (62, "x " + items[6][1].upper() + " y"), (63, "Only HERE, once!")]
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS words", "1 AS row", "2 AS hash")
    b = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 AS doc_id")
    assert rows(contamination(d.repartition(5), b, width=10)) == expected(docs, items)


def test_passages_in_long_texts(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    items = [(i, text(40)) for i in range(20)]
    leak = " ".join(items[3][1].split()[5:31])
    docs = [(1, text(200_000) + " " + leak + " " + text(50_000)), (2, text(500)), (3, " ".join(items[3][1].split()[5:14])), (4, leak)]
    d, b = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = rows(contamination(d, b))
    assert got == expected(docs, items)
    assert [r[4] for r in got] == [True, False, False, True]
    assert sorted(r.doc_id for r in drop_contaminated(d, b).collect()) == [2, 3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert rows(contamination(none, no_items)) == []
    assert rows(contamination(one, no_items)) == [(1, 3, 0, [], False)]
    assert rows(contamination(none, spark.createDataFrame([(1, "a")], "item_id long, text string"))) == []


def test_whole_tables(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    want = [(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), c) for d, n, h, i, c in expected(docs, items)]
    got = rows(benchmark_leaks(spark, sf0001))
    assert got == sorted(want, key=str)
    assert any(r[5] for r in got)
