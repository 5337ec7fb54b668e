"""Physical plan checks: pruning, pushdown, top-k, and no Python in hot paths."""

from __future__ import annotations

from hirelens.plans import postings as P


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_ranking_reads_one_column(spark, sf001):
    plan = plan_of(P.top_companies(spark, sf001))
    assert "ReadSchema: struct<company:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_cleaning_pushes_null_filters_to_the_scan(spark, sf001):
    plan = plan_of(P.cleaned_postings(spark, sf001))
    assert "PushedFilters: [IsNotNull(title), IsNotNull(company), IsNotNull(location)" in plan


def test_skill_ranking_has_no_python(spark, sf001):
    plan = plan_of(P.most_required_skills(spark, sf001))
    assert "ReadSchema: struct<skills:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_other_slice_needs_no_join(spark, sf001):
    plan = plan_of(P.companies_and_other(spark, sf001))
    assert "Join" not in plan
