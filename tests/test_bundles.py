"""Skill bundles, against counts of all combinations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from hirelens.functions.text import COMMA_SPLIT, skill_tokens
from hirelens.operators.bundles import skill_bundles
from hirelens.sources.tables import read_postings


def expected(skill_sets, share=0.01, fewest=10):
    """Larger sets are built from frequent smaller ones only."""
    enough = lambda n: n >= fewest and n >= share * len(skill_sets)
    common = {t for t, n in Counter(t for s in skill_sets for t in s).items() if enough(n)}
    kept, size, out = [sorted(s & common) for s in skill_sets], 3, []
    while found := {c: n for c, n in Counter(c for s in kept for c in combinations(s, size)).items() if enough(n)}:
        out += [(", ".join(c), size, n) for c, n in found.items()]
        members = {t for c in found for t in c}
        kept, size = [[t for t in s if t in members] for s in kept], size + 1
    return sorted(out)


def test_bundles(spark):
    rows = ["SQL, excel,Word, SQL"] * 12 + ["word, EXCEL, sql, C++"] * 10 + ["word, excel"] * 50 + [None, "", "a, b, c"] * 9
    df = spark.createDataFrame([(s,) for s in rows], "skills string")
    sets = [{t.strip().lower() for t in (s or "").split(",") if t.strip()} for s in rows]
    want = expected(sets)
    assert ("c++, excel, sql, word", 4, 10) in want
    assert sorted(tuple(r) for r in skill_bundles(df).collect()) == want
    assert skill_bundles(df.limit(5)).count() == 0
    assert skill_bundles(df.limit(0)).count() == 0


def test_whole_table(spark, sf0001):
    postings = read_postings(spark, sf0001)
    sets = [set(r.t) for r in postings.select(skill_tokens("skills", COMMA_SPLIT).alias("t")).collect()]
    want = expected([{t for t in s} for s in sets], share=0.02)
    assert sorted(tuple(r) for r in skill_bundles(postings, share=0.02).collect()) == want


def test_long_lists_of_common_skills(spark):
    rng = random.Random(5)
    sets = [set(rng.sample([f"s{i}" for i in range(60)], 48)) for _ in range(200)]
    df = spark.createDataFrame([(", ".join(s),) for s in sets], "skills string").repartition(3)
    want = expected(sets, share=0.565)
    assert want and sorted(tuple(r) for r in skill_bundles(df, share=0.565).collect()) == want
