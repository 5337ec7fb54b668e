"""The mix against its targets, and against a plain queue on small rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from hirelens.llm.mixing import mix, mixed_documents, mixture


def targets(sizes, weights, budget, repeats):
    """Share the budget by weight, fixing full sources one turn at a time."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = budget * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in full]
        share = (total - sum(full.values())) / sum(weight[s] for s in open_) if open_ else 0
        over = {s: repeats * sizes[s] for s in open_ if weight[s] * share >= repeats * sizes[s]}
        if not over:
            return full | {s: weight[s] * share for s in open_}
        full |= over


def check(rows, texts, sources):
    sizes = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in texts.items()}
    by_source = defaultdict(int)
    for d, n in sizes.items():
        by_source[sources[d]] += n
    want, taken = targets(by_source, (5, 2, 1), 1.5, 2), defaultdict(int)
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.size, r.source_size) == (sizes[r.doc_id], by_source[sources[r.doc_id]])
        assert r.target == pytest.approx(want[sources[r.doc_id]])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[sources[r.doc_id]] += r.taken
    longest = max(sizes.values(), default=0)
    for s, t in want.items():
        assert abs(taken[s] - t) <= 2 * longest + 1
    assert abs(sum(taken.values()) - sum(want.values())) <= longest + 1


def test_whole_table_meets_targets_and_repeats(spark, sf001):
    rows = mixed_documents(spark, sf001).collect()
    given = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()
    check(rows, {r.doc_id: r.text for r in given}, {r.doc_id: r.source for r in given})
    assert sorted(rows) == sorted(mixed_documents(spark, sf001).collect())


def test_odd_rows_and_one_large_source(spark):
    docs = [(i, "w " * (i % 7), ["hot", "hot", "b", None, "é"][i % 5]) for i in range(500)] + [(900, None, "b"), (901, "  x\x0b", "Z"), (None, "a b", "b")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS part", "'x' AS queue")
    plan = mixture(df.repartition(6))
    rows = plan.selectExpr("doc_id", "size", "source_size", "target", "size * copies AS taken").collect()
    check(rows, {d: t for d, t, _ in docs}, {d: s for d, _, s in docs})
    mixed = mix(df)
    assert mixed.columns == df.columns
    copies = defaultdict(int)
    for r in mixed.collect():
        copies[r.doc_id] += 1
    assert copies == {r.doc_id: r.copies for r in plan.collect() if r.copies}


def test_repeated_ids_and_empty_tables(spark):
    schema = "doc_id long, text string, source string"
    same = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, "c", "x")], schema)
    rows = {r.doc_id: r.size for r in mixture(same).collect()}
    assert rows == {1: 4, 2: 1}
    assert mixture(spark.createDataFrame([], schema)).count() == 0
    assert mix(spark.createDataFrame([(1, None, None), (2, "", "x")], schema)).count() == 0


def test_documents_with_rows_of_several_sources(spark):
    docs = [(i // 2, "w " * (i % 5 + 1), "ab"[i % 2]) for i in range(200)] + [(500, "w", None), (500, "w", "a")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    taken = {r.doc_id: r.copies for r in mixture(df).collect()}
    copies = defaultdict(int)
    for r in mix(df).collect():
        copies[r.doc_id] += 1
    assert copies == {d: 2 * n for d, n in taken.items() if n}
