"""Estimated counts against exact ones computed by brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelens.operators import profile, ranking
from hirelens.operators.skills import explode_skills
from hirelens.sources.tables import read_postings


def test_distinct_estimates_within_five_percent(spark, data_root):
    for scale in ("sf0.01", "odd"):
        postings = read_postings(spark, str(data_root / scale))
        exact = profile.distinct_counts(postings).first().asDict()
        for parts in (1, 7):
            est = profile.approx_distinct_counts(postings.repartition(parts)).first().asDict()
            for key, value in exact.items():
                assert abs(est[key] - value) <= 0.05 * value, (scale, key, est[key], value)


def test_empty_text_and_null_are_values(spark):
    df = spark.createDataFrame([("a", "t", "l", "x"), ("", "t", "", "x"), (None, None, None, None)], "company string, title string, location string, skills string")
    assert profile.approx_distinct_counts(df).first() == profile.distinct_counts(df).first()


def test_approx_top_skills_error_bounds(spark, data_root):
    postings = read_postings(spark, str(data_root / "sf0.01"))
    exact = {r.skill: r.n for r in ranking.skill_counts(postings).collect()}
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = ranking.approx_top_skills(postings).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 11))
    assert [r.n for r in got] == sorted((r.n for r in got), reverse=True)
    for r in got:
        assert abs(r.n - exact[r.skill]) <= 0.001 * total
    names = {r.skill for r in got}
    for skill, n in exact.items():
        if n > tenth + 0.002 * total:
            assert skill in names


def test_explode_matches_brute_force(spark):
    # Made-up skill lists with odd separators and blanks.
    rows = [(1, "SQL, Excel;C++ | r&d"), (2, None), (3, " ,, "), (4, "Node.js\tPython")]
    df = spark.createDataFrame(rows, "posting_id long, skills string")
    got = sorted((r.posting_id, r.skill) for r in explode_skills(df).collect())
    assert got == sorted(
        [(1, "sql"), (1, "excel"), (1, "c"), (1, "r"), (1, "d"), (4, "node"), (4, "js\tpython")]
    )
    assert explode_skills(df).where(F.col("posting_id") == 2).count() == 0
