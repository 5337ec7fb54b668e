"""Groups of near duplicates, against similarities of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm.near_duplicates import SIMILARITY, components, duplicate_groups, keep_one_of_each, near_duplicates, similarity, weighted_texts
from hirelens.llm.weighted_sets import consistent_samples, sets_of

SCHEMA = "doc_id long, text string"


def text(rng, n):
    return " ".join(f"w{rng.randint(0, 3000)}" for _ in range(n))


def edited(rng, base, changes):
    words = base.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randint(0, 9999)}"
    return " ".join(words)


def half(s):
    return (s.elements >> np.uint64(32)).astype(np.uint32)


def sets(texts):
    """Each text's phrases, weighted by TF-IDF."""
    s = sets_of(pa.array([(t or "").encode() for t in texts], pa.binary()))
    _, at, docs = np.unique(s.elements, return_inverse=True, return_counts=True)
    weights = (s.counts * (1 - np.log(docs[at]) / np.log(len(texts)) / 2)).astype(np.float32)
    return [(half(s)[a:b].tobytes(), weights[a:b].tobytes()) for a, b in zip(s.bounds[:-1], s.bounds[1:])]


def expected(docs):
    """Smallest doc_id of each connected component, from all pairs."""
    own = sets([t for _, t in docs])
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if group[i] != group[j] and similarity(own[i], own[j]) >= SIMILARITY:
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((docs[i][0], min(docs[j][0] for j in range(len(docs)) if group[j] == group[i])) for i in range(len(docs)))


def test_matches_all_pairs_with_odd_rows(spark):
    rng = random.Random(2)
    docs = [(i, text(rng, rng.randint(60, 200))) for i in range(60)]
    for i in range(60, 150):  # copies with few or many changes, and copies of copies
        docs.append((i, edited(rng, rng.choice(docs)[1], rng.choice([0, 1, 1, 2, 2, 12]))))
    docs += [(200, None), (201, ""), (202, "..."), (203, "a b c"), (204, "A, b c!"), (205, "c b a"), (206, " "), (-7, docs[3][1].upper())]
    df = spark.createDataFrame(docs, SCHEMA).selectExpr("*", "1 AS `group`", "'x' AS text_id", "2 AS a")
    got = sorted((r.doc_id, r.class_id) for r in near_duplicates(df.repartition(4)).collect())
    assert got == expected(docs)
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in got})


def test_large_group_and_shared_passage(spark):
    rng = random.Random(3)
    base, passage = text(rng, 150), text(rng, 60)
    docs = [(i, edited(rng, base, rng.choice([0, 1, 2]))) for i in range(300)] + [(1000 + i, text(rng, 60) + " " + passage) for i in range(300)]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert {got[i] for i in range(300)} == {0}
    assert all(got[1000 + i] == 1000 + i for i in range(300))


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "something else"), (2, "a b"), (None, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.text for r in keep_one_of_each(df).collect()) == ["a b", "something else", "x"]
    assert near_duplicates(df.limit(0)).count() == 0 and keep_one_of_each(df.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(40)] + [("x", "y")], "a string, b string")
    assert {r.text_id: r.group for r in components(links).collect()} == {f"{i:03}": "000" for i in range(41)} | {"x": "x", "y": "x"}


def test_samples_agree_as_often_as_sets_do():
    rng = random.Random(1)
    base = text(rng, 400)
    texts = [base, edited(rng, base, 8), edited(rng, base, 40)]
    s = sets_of(pa.array([t.encode() for t in texts]))
    weights = np.where(s.elements % np.uint64(3) == 0, 2.5, 1).astype(np.float32)
    samples = consistent_samples(s, np.log(weights), 4000)
    own = [(half(s)[a:b].tobytes(), weights[a:b].tobytes()) for a, b in zip(s.bounds[:-1], s.bounds[1:])]
    for i in (1, 2):
        assert (samples[0] == samples[i]).mean() == pytest.approx(similarity(own[0], own[i]), abs=0.03)


def test_whole_table_groups_similar_texts(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in duplicate_groups(spark, sf0001).collect())
    assert got == expected(docs)


def test_common_phrases_do_not_depend_on_partitions(spark):
    phrase = " ".join(f"common{i}" for i in range(30))
    texts = [(str(i), f"{phrase} {i}".encode()) for i in range(40)]
    docs = spark.createDataFrame(texts, "text_id string, text binary")
    together, apart = ({r.text_id: np.frombuffer(r.logs, np.uint16).tolist() for r in weighted_texts(d).collect()} for d in (docs.coalesce(1), docs.repartition(40)))
    assert len(together) == 40 and together == apart
    assert all(sorted(logs) == [0] + [65_535] * 26 for logs in together.values())


def test_phrases_of_few_documents_weigh_less_the_more_have_them(spark):
    rng = random.Random(5)
    docs = [(i, text(rng, 8)) for i in range(100, 480)]
    for first, copies in ((0, 2), (10, 16)):  # each copy has one word of its own, and any two are equally alike
        words = text(rng, 100).split()
        docs += [(first + i, " ".join([*words[: 6 * i + 5], f"own{first + i}", *words[6 * i + 6 :]])) for i in range(copies)]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got[0] == got[1] == 0
    assert all(got[i] == i for i in range(10, 26))
