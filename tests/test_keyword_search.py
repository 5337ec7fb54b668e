"""Keyword search against a plain ranking of all postings. All postings are made up."""

from __future__ import annotations

import math
import random
import tempfile

import regex

from hirelens.operators import keyword_search
from hirelens.operators.keyword_search import search, write_index

SCHEMA = "posting_id long, title string, skills string"


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def plain_search(rows, asked):
    found = {pid: words(title) + words(skills) for pid, title, skills in rows}
    mean = sum(map(len, found.values())) / len(found)
    scores = {}
    for word in set(words(asked)):
        holders = [pid for pid, held in found.items() if word in held]
        for pid in holders:
            f, length = found[pid].count(word), len(found[pid])
            rarity = math.log(1 + (len(found) - len(holders) + 0.5) / (len(holders) + 0.5))
            scores[pid] = scores.get(pid, 0) + rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))
    return sorted((-round(score, 6), pid) for pid, score in scores.items())[:10]


def made_up():
    rng = random.Random(5)
    text = lambda most: rng.choice([None, "", " ".join(rng.choice(["Senior", "data", "C++,", "Linux", "محاسب", "Café", "R&D", "SQL", "2"]) for _ in range(rng.randint(1, most)))])
    return [(i, text(4), text(12)) for i in range(300)] + [(1000, "data " * 50_000, None)]


def test_matches_equal_a_plain_ranking(spark):
    rows, index = made_up(), tempfile.mkdtemp(prefix="run-")
    write_index(spark.createDataFrame(rows, SCHEMA).repartition(5), index)
    asked = ["senior DATA data", "c++ linux محاسب", "café", "nowhere", "...", ""]
    got = search(spark, index, [*asked, asked[0]]).collect()
    for one in asked:
        ranked = sorted((r.position, -r.score, r.posting_id) for r in got if r.search == one)
        want = plain_search(rows, one)
        assert [(p, pid) for p, _, pid in ranked] == [(n, pid) for n, (_, pid) in enumerate(want, 1)]
        assert all(abs(a[1] - b[0]) < 2e-6 for a, b in zip(ranked, want))


def test_no_postings(spark):
    index = tempfile.mkdtemp(prefix="run-")
    write_index(spark.createDataFrame([], SCHEMA), index)
    assert search(spark, index, ["sql"]).count() == 0


def test_tasks_sort_few_words_each(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(keyword_search, "TOGETHER", 100)
    postings = spark.createDataFrame([(i, "a b", f"c{i}, d") for i in range(200)], "posting_id long, title string, skills string")
    keyword_search.write_index(postings, f"{tmp_path}/index")
    files = [r.n for r in spark.read.parquet(f"{tmp_path}/index/words").groupBy("_metadata.file_path").agg({"*": "count"}).toDF("file", "n").collect()]
    assert sum(files) == 800 and max(files) < 400
