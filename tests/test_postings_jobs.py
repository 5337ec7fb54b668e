"""Each postings job against its SQL statement, run by DuckDB on the same table."""

from __future__ import annotations

import pytest

from hirelens.plans import postings as P
from tests.oracle import assert_same, duck

PAIRS = [
    (P.prepared_table, P.PREPARED_TABLE_SQL),
    (P.min_years, P.MIN_YEARS_SQL),
    (P.min_year_frequencies, P.MIN_YEAR_FREQUENCIES_SQL),
    (P.deduplicated_postings, P.DEDUPLICATED_POSTINGS_SQL),
    (P.complete_postings, P.COMPLETE_POSTINGS_SQL),
    (P.cleaned_postings, P.CLEANED_POSTINGS_SQL),
    (P.repeated_posting_groups, P.REPEATED_POSTING_GROUPS_SQL),
    (P.cleaning_stages, P.CLEANING_STAGES_SQL),
    (P.posting_count, P.POSTING_COUNT_SQL),
    (P.field_null_counts, P.FIELD_NULL_COUNTS_SQL),
    (P.distinct_value_counts, P.DISTINCT_VALUE_COUNTS_SQL),
    (P.summary, P.SUMMARY_SQL),
    (P.clean_summary, P.CLEAN_SUMMARY_SQL),
    (P.first_postings, P.FIRST_POSTINGS_SQL),
    (P.numbered_first_postings, P.NUMBERED_FIRST_POSTINGS_SQL),
    (P.posting_skill_tokens, P.POSTING_SKILL_TOKENS_SQL),
    (P.skill_occurrences, P.SKILL_OCCURRENCES_SQL),
    (P.most_required_skills, P.MOST_REQUIRED_SKILLS_SQL),
    (P.most_required_skills_comma_split, P.MOST_REQUIRED_SKILLS_COMMA_SPLIT_SQL),
    (P.most_required_skills_cleaned, P.MOST_REQUIRED_SKILLS_CLEANED_SQL),
    (P.level_frequencies, P.LEVEL_FREQUENCIES_SQL),
    (P.top_countries, P.TOP_COUNTRIES_SQL),
    (P.top_companies, P.TOP_COMPANIES_SQL),
    (P.top_titles, P.TOP_TITLES_SQL),
    (P.top_locations, P.TOP_LOCATIONS_SQL),
    (P.top_companies_cleaned, P.TOP_COMPANIES_CLEANED_SQL),
    (P.company_tail, P.COMPANY_TAIL_SQL),
    (P.companies_and_other, P.COMPANIES_AND_OTHER_SQL),
    (P.companies_and_other_postings, P.COMPANIES_AND_OTHER_POSTINGS_SQL),
    (P.company_pie_shares, P.COMPANY_PIE_SHARES_SQL),
    (P.company_posting_shares, P.COMPANY_POSTING_SHARES_SQL),
    (P.skills_by_level, P.SKILLS_BY_LEVEL_SQL),
    (P.min_years_by_company, P.MIN_YEARS_BY_COMPANY_SQL),
    (P.skill_companions, P.SKILL_COMPANIONS_SQL),
    (P.skill_trends, P.SKILL_TRENDS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    folder = str(data_root / scale)
    assert_same(job(spark, folder), duck(folder), sql)
