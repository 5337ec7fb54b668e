"""Ranking edge cases: ties, null groups, a company named 'other', empty input."""

from __future__ import annotations

import pytest

from hirelens.operators import ranking


def counts_of(spark, rows):
    df = spark.createDataFrame([(c,) for c in rows], "company string")
    return ranking.value_counts(df, "company")


def ranked(df):
    return [(r.company, r.n, r.is_other) for r in df.orderBy("position").collect()]


def test_top_ten_and_other(spark):
    rows = [f"c{i:02d}" for i in range(1, 13) for _ in range(i)]
    counts = counts_of(spark, rows)
    got = ranked(ranking.with_other(counts, "company"))
    assert [c for c, _, _ in got[:10]] == [f"c{i:02d}" for i in range(12, 2, -1)]
    assert got[10] == ("other", 2, True)
    assert ranked(ranking.with_other(counts, "company", other="rows"))[10] == ("other", 3, True)


def test_ties_break_by_key(spark):
    counts = counts_of(spark, [f"c{i:02d}" for i in range(1, 13)])
    got = ranked(ranking.with_other(counts, "company"))
    assert [c for c, _, _ in got[:10]] == [f"c{i:02d}" for i in range(1, 11)]
    assert got[10] == ("other", 2, True)


@pytest.mark.parametrize("groups,rows_out", [(10, 11), (3, 4)])
def test_few_groups_give_zero_other(spark, groups, rows_out):
    got = ranked(ranking.with_other(counts_of(spark, [f"c{i}" for i in range(groups)]), "company"))
    assert len(got) == rows_out and got[-1] == ("other", 0, True)


def test_null_group_ranks_and_real_other(spark):
    rows = [None] * 5 + ["other"] * 3 + ["x"]
    got = ranked(ranking.with_other(counts_of(spark, rows), "company"))
    assert got == [(None, 5, False), ("other", 3, False), ("x", 1, False), ("other", 0, True)]
    tail = ranking.ranked_tail(counts_of(spark, rows), "company", 1).collect()
    assert sorted((r.company, r.n) for r in tail) == [("other", 3), ("x", 1)]


def test_empty_input(spark):
    got = ranking.with_share(ranking.with_other(counts_of(spark, []), "company")).collect()
    assert [(r.company, r.n, r.is_other, r.share) for r in got] == [("other", 0, True, None)]


def test_n_zero_above_and_negative(spark):
    counts = counts_of(spark, ["a", "b", "b"])
    assert ranking.top_n(counts, "company", 0).count() == 2
    assert ranking.top_n(counts, "company", 50).count() == 2
    with pytest.raises(ValueError):
        ranking.top_n(counts, "company", -1)


def test_top_and_tail_partition_the_groups(spark):
    rows = [f"g{i % 37}" for i in range(500)] + [None] * 7
    counts = counts_of(spark, rows)
    top = {r.company for r in ranking.top_n(counts, "company", 10).collect()}
    tail = {r.company for r in ranking.ranked_tail(counts, "company", 10).collect()}
    assert not top & tail and len(top | tail) == counts.count()


def test_plan_is_top_k(spark):
    counts = counts_of(spark, ["a", "b", "b"])
    plan = ranking.top_n(counts, "company", 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
