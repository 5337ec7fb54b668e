"""Keyword searches over the postings snapshot.

The word index is built once for a state of the table and serves all later
searches of the session; when the table's files change, the next search builds it anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import keyword_search
from hirelens.session import scratch_path
from hirelens.sources.tables import files_version, read_postings, table_path

SEARCHES = ("Senior Data Analyst SQL", "remote accountant", "C++ developer, Linux")

_indexes: dict[tuple[str, str], str] = {}


def word_index(spark: SparkSession, folder: str) -> str:
    """The folder of the word index of all postings in ``folder`` (built on first use)."""
    key = spark.sparkContext.applicationId, files_version(spark, table_path(folder, "postings"))
    if key not in _indexes:
        index = scratch_path(spark, "word-index")
        keyword_search.write_index(read_postings(spark, folder), index)
        _indexes[key] = index
    return _indexes[key]


def search_postings(spark: SparkSession, folder: str, searches: tuple[str, ...] = SEARCHES) -> DataFrame:
    """The ten best matches of each search in title and skills."""
    return keyword_search.search(spark, word_index(spark, folder), list(searches))


SEARCH_POSTINGS_SQL = r"""
WITH found AS (SELECT posting_id, regexp_extract_all(lower(coalesce(title, '')), '[\p{L}\p{M}\p{N}]+')
                 || regexp_extract_all(lower(coalesce(skills, '')), '[\p{L}\p{M}\p{N}]+') AS words FROM postings),
asked AS (SELECT search, unnest(list_distinct(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{N}]+'))) AS word
          FROM (VALUES ('Senior Data Analyst SQL'), ('remote accountant'), ('C++ developer, Linux')) AS s(search)),
totals AS (SELECT count(*) AS postings, avg(len(words)) AS mean_length FROM found),
hits AS (SELECT posting_id, len(words) AS length, word, len(list_filter(words, lambda w: w = word)) AS n
         FROM found, (SELECT DISTINCT word FROM asked) WHERE list_contains(words, word)),
held AS (SELECT word, count(*) AS holders FROM hits GROUP BY word),
scored AS (SELECT search, posting_id,
             round(sum(ln(1 + (postings - holders + 0.5) / (holders + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
           FROM asked JOIN hits USING (word) JOIN held USING (word), totals GROUP BY search, posting_id)
SELECT search, CAST(row_number() OVER best AS INTEGER) AS position, posting_id, score FROM scored
WINDOW best AS (PARTITION BY search ORDER BY score DESC, posting_id) QUALIFY position <= 10"""
