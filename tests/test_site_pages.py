"""Pages published together equal those computed alone."""

from __future__ import annotations

import pytest

from hirelens.operators.prepare import prepare_postings
from hirelens.plans import exports
from hirelens.session import scratch_path
from hirelens.sources.tables import read_postings
from tests.test_plans import plan_of


@pytest.mark.parametrize("rows", [None, 30, 0])
def test_published_pages_equal_single_pages(spark, sf0001, rows):
    prepared = prepare_postings(read_postings(spark, sf0001))
    prepared = prepared if rows is None else prepared.limit(rows)
    alone = {
        "skills": exports.skills_page(prepared),
        "locations": exports.locations_page(prepared),
        "titles": exports.titles_page(prepared),
        "companies": exports.companies_pie_page(prepared).select("position", "company", "n"),
        "summary": exports.summary_page(prepared),
    }
    together = exports.site_pages(exports.label_counts(prepared)).collect()
    for page, single in alone.items():
        assert sorted(tuple(r)[1:] for r in together if r.page == page) == sorted(map(tuple, single.collect())), page


def test_labels_of_all_pages_take_one_scan(spark, sf0001):
    plan = plan_of(exports.label_counts(prepare_postings(read_postings(spark, sf0001))))
    assert plan.count("\nLocation: ") == 1
    assert "Python" not in plan


def test_publication(spark, sf0001):
    prepared = prepare_postings(read_postings(spark, sf0001))
    output = scratch_path(spark, "site")
    pages = exports.publish_site(prepared, output)
    assert {r.page for r in pages.collect()} == {"skills", "locations", "titles", "companies", "summary"}
    assert sorted(spark.read.parquet(f"{output}/postings").collect()) == sorted(exports.table_page(prepared).collect())
    assert spark.read.parquet(f"{output}/clusters").count() == 100
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.publish_site(prepared, output)
