"""Jobs over the postings snapshot.

Every job takes ``(spark, folder)``, reads ``postings`` from that folder and
returns a lazy DataFrame. Rankings and the summary work on all raw rows:
cleaning is a separate, explicit step and never reaches them.

Some jobs carry an SQL statement beside them (``*_SQL``): the same result
stated in plain SQL over a view named ``postings``, used by the tests as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.text import COMMA_SPLIT, min_year, skill_tokens
from hirelens.operators import bundles, cleaning, companies, preview, profile, ranking, similar
from hirelens.operators.prepare import min_years_experience, prepare_postings, prepared_columns
from hirelens.operators.skills import explode_skills, tokenize_skills
from hirelens.sources.tables import read_feed, read_postings

# ---------------------------------------------------------------- SQL pieces
# Skill tokens of every posting in SQL: lower-case, strip U+0000-U+0020 at the
# ends, split at ASCII punctuation with the whitespace around it, keep tokens
# holding a non-whitespace character.
_TOKEN_KEEP = (
    r"'[^\x09-\x0D\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]'"
)
_TOKEN_PIECES = (
    r"regexp_split_to_array(regexp_replace(lower(skills), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), "
    r"'[[:space:]]*[[:punct:]][[:space:]]*')"
)
_COMMA_PIECES = (
    r"regexp_split_to_array(regexp_replace(lower(skills), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), "
    r"'[[:space:]]*,[[:space:]]*')"
)
_MIN_YEAR = "coalesce(nullif(regexp_extract(years_exp, '[0-9]+', 0), ''), '0')"
_FIELDS = "title, company, location, type, level, years_exp, country, skills"
_CLEAN = (
    f"(SELECT min(posting_id) AS posting_id, {_FIELDS} FROM postings "
    "WHERE " + " AND ".join(f"{f} IS NOT NULL" for f in _FIELDS.split(", ")) + f" GROUP BY {_FIELDS})"
)


def _exploded(source: str, pieces: str = _TOKEN_PIECES) -> str:
    return (
        f"(SELECT posting_id, skill FROM (SELECT posting_id, unnest({pieces}) AS skill FROM {source}) "
        f"WHERE regexp_matches(skill, {_TOKEN_KEEP}))"
    )


def _ranked(source: str, key: str, n: int = 10) -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY n DESC, {key} ASC NULLS LAST) AS INTEGER) AS position, "
        f"{key}, n FROM (SELECT {key}, CAST(count(*) AS BIGINT) AS n FROM {source} GROUP BY {key}) "
        f"ORDER BY n DESC, {key} ASC NULLS LAST LIMIT {n}"
    )


def _with_other(other_n: str) -> str:
    counts = "(SELECT company, CAST(count(*) AS BIGINT) AS n FROM postings GROUP BY company)"
    ranked = (
        f"(SELECT company, n, row_number() OVER (ORDER BY n DESC, company ASC NULLS LAST) AS rk FROM {counts})"
    )
    return (
        f"SELECT CAST(rk AS INTEGER) AS position, company, n, false AS is_other FROM {ranked} WHERE rk <= 10 "
        f"UNION ALL SELECT CAST(least(count(*), 10) + 1 AS INTEGER), 'other', "
        f"CAST(coalesce({other_n}, 0) AS BIGINT), true FROM {ranked}"
    )


# ---------------------------------------------------------------- prepared table
def prepared_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw posting with the eight fields and min_year, no cleaning."""
    return prepare_postings(read_postings(spark, folder))


PREPARED_TABLE_SQL = f"SELECT posting_id, {_FIELDS}, {_MIN_YEAR} AS min_year FROM postings"


def prepared_column_list(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared table's column names in display order."""
    return prepared_columns(spark, prepared_table(spark, folder))


def min_years(spark: SparkSession, folder: str) -> DataFrame:
    """posting_id, years_exp and the derived min_year of every posting."""
    return min_years_experience(read_postings(spark, folder))


MIN_YEARS_SQL = f"SELECT posting_id, years_exp, {_MIN_YEAR} AS min_year FROM postings"


def min_year_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How many postings ask for each min_year text ('03' and '3' differ)."""
    return ranking.value_counts(min_years(spark, folder), "min_year")


MIN_YEAR_FREQUENCIES_SQL = (
    f"SELECT {_MIN_YEAR} AS min_year, CAST(count(*) AS BIGINT) AS n FROM postings GROUP BY 1"
)


# ---------------------------------------------------------------- cleaning
def deduplicated_postings(spark: SparkSession, folder: str) -> DataFrame:
    """One posting per set of postings equal in all eight fields (smallest id)."""
    return cleaning.drop_duplicates(read_postings(spark, folder))


DEDUPLICATED_POSTINGS_SQL = f"SELECT min(posting_id) AS posting_id, {_FIELDS} FROM postings GROUP BY {_FIELDS}"


def complete_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings with no null among the eight fields."""
    return cleaning.drop_incomplete(read_postings(spark, folder))


COMPLETE_POSTINGS_SQL = f"SELECT posting_id, {_FIELDS} FROM postings WHERE " + " AND ".join(
    f"{f} IS NOT NULL" for f in _FIELDS.split(", ")
)


def cleaned_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, then complete postings."""
    return cleaning.clean_postings(read_postings(spark, folder))


CLEANED_POSTINGS_SQL = f"SELECT * FROM {_CLEAN}"


def repeated_posting_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each set of repeated postings with its kept id and number of copies."""
    return cleaning.duplicate_groups(read_postings(spark, folder))


REPEATED_POSTING_GROUPS_SQL = (
    f"SELECT min(posting_id) AS keep_id, CAST(count(*) AS BIGINT) AS copies, {_FIELDS} "
    f"FROM postings GROUP BY {_FIELDS} HAVING count(*) >= 2"
)


def cleaning_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts before and after each cleaning step."""
    return cleaning.cleaning_report(read_postings(spark, folder))


CLEANING_STAGES_SQL = (
    "SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n FROM postings "
    f"UNION ALL SELECT 'deduplicated', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {_FIELDS} FROM postings) "
    "UNION ALL SELECT 'complete', CAST(count(*) AS BIGINT) FROM postings WHERE "
    + " AND ".join(f"{f} IS NOT NULL" for f in _FIELDS.split(", "))
    + f" UNION ALL SELECT 'clean', CAST(count(*) AS BIGINT) FROM {_CLEAN}"
)


# ---------------------------------------------------------------- profile
def posting_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of postings, all rows counted."""
    return profile.row_count(read_postings(spark, folder))


POSTING_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM postings"


def field_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many postings lack each of the eight fields."""
    return profile.null_counts(read_postings(spark, folder))


FIELD_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f}' AS column, "
    f"CAST(count(*) - count({f}) AS BIGINT) AS nulls FROM postings"
    for i, f in enumerate(_FIELDS.split(", "))
)


def _distinct_sql(source: str) -> str:
    def d(c: str) -> str:
        return f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT {c} FROM {source}))"

    skills = f"(SELECT CAST(count(DISTINCT skill) AS BIGINT) FROM {_exploded(source)})"
    return f"SELECT {d('company')} AS companies, {d('title')} AS titles, {d('location')} AS locations, {skills} AS skills"


def distinct_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct companies, titles, locations and skill tokens (null is a value)."""
    return profile.distinct_counts(read_postings(spark, folder))


DISTINCT_VALUE_COUNTS_SQL = _distinct_sql("postings")


def estimated_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimates of the four distinct counts, for very large tables."""
    return profile.approx_distinct_counts(read_postings(spark, folder))


def _summary_sql(source: str) -> str:
    d = f"({_distinct_sql(source)})"
    rows = f"(SELECT CAST(count(*) AS BIGINT) FROM {source})"
    return (
        f"SELECT CAST(1 AS INTEGER) AS position, 'rows' AS metric, {rows} AS value "
        "UNION ALL SELECT 2, 'columns', CAST(9 AS BIGINT) "
        f"UNION ALL SELECT 3, 'companies', companies FROM {d} "
        f"UNION ALL SELECT 4, 'titles', titles FROM {d} "
        f"UNION ALL SELECT 5, 'locations', locations FROM {d} "
        f"UNION ALL SELECT 6, 'skills', skills FROM {d}"
    )


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """The six-row dataset summary over all raw postings."""
    return profile.dataset_summary(read_postings(spark, folder))


SUMMARY_SQL = _summary_sql("postings")


def clean_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The six-row dataset summary after cleaning."""
    return profile.dataset_summary(cleaning.clean_postings(read_postings(spark, folder)))


CLEAN_SUMMARY_SQL = _summary_sql(_CLEAN)


# ---------------------------------------------------------------- previews
def first_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 prepared postings in export order."""
    return preview.head_postings(prepared_table(spark, folder))


FIRST_POSTINGS_SQL = f"{PREPARED_TABLE_SQL} ORDER BY posting_id LIMIT 100"


def numbered_first_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 prepared postings numbered 1..100."""
    return preview.numbered_preview(prepared_table(spark, folder))


NUMBERED_FIRST_POSTINGS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY posting_id) AS INTEGER) AS position, * "
    f"FROM ({FIRST_POSTINGS_SQL})"
)


# ---------------------------------------------------------------- skills
def posting_skill_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting's skill tokens as an array."""
    return tokenize_skills(read_postings(spark, folder))


POSTING_SKILL_TOKENS_SQL = (
    f"SELECT posting_id, coalesce(list_filter({_TOKEN_PIECES}, lambda t: regexp_matches(t, {_TOKEN_KEEP})), []) "
    "AS tokens FROM postings"
)


def skill_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per skill token occurrence per posting."""
    return explode_skills(read_postings(spark, folder))


SKILL_OCCURRENCES_SQL = f"SELECT * FROM {_exploded('postings')}"


def most_required_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most required skill tokens over all raw postings."""
    return ranking.top_skills(read_postings(spark, folder))


MOST_REQUIRED_SKILLS_SQL = _ranked(_exploded("postings"), "skill")


def most_required_skills_comma_split(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most required skills when lists split on commas only (C++ stays whole)."""
    return ranking.top_skills(read_postings(spark, folder), split_pattern=COMMA_SPLIT)


MOST_REQUIRED_SKILLS_COMMA_SPLIT_SQL = _ranked(_exploded("postings", _COMMA_PIECES), "skill")


def most_required_skills_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most required skill tokens after cleaning."""
    return ranking.top_skills(cleaning.clean_postings(read_postings(spark, folder)))


MOST_REQUIRED_SKILLS_CLEANED_SQL = _ranked(_exploded(_CLEAN), "skill")


def estimated_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most required skill tokens with estimated counts, bounded memory."""
    return ranking.approx_top_skills(read_postings(spark, folder))


def skills_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most required skill tokens at each career level, to compare entry and senior postings."""
    postings = read_postings(spark, folder)
    tokens = postings.select("level", F.explode(skill_tokens("skills")).alias("skill"))
    counts = tokens.groupBy("level", "skill").agg(F.count(F.lit(1)).alias("n"))
    return ranking.top_in_groups(counts, "level", "skill").select("level", "position", "skill", "n")


SKILLS_BY_LEVEL_SQL = f"""
SELECT level, CAST(place AS INTEGER) AS position, skill, n FROM (
  SELECT level, skill, n, row_number() OVER (PARTITION BY level ORDER BY n DESC, skill) AS place FROM (
    SELECT level, skill, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT level, unnest({_TOKEN_PIECES}) AS skill FROM postings) WHERE regexp_matches(skill, {_TOKEN_KEEP})
    GROUP BY level, skill))
WHERE place <= 10
"""


def skill_companions(spark: SparkSession, folder: str) -> DataFrame:
    """For each skill, the ten that postings most often name beside it, to show what to learn next.

    Skill lists are split on commas only, so that the parts of one name are no
    companions; a posting counts once for a pair.
    """
    named = read_postings(spark, folder).select(F.array_distinct(skill_tokens("skills", COMMA_SPLIT)).alias("skills"))
    pairs = named.select("skills", F.explode("skills").alias("skill")).select("skill", F.explode("skills").alias("companion"))
    counts = pairs.where("skill != companion").groupBy("skill", "companion").agg(F.count(F.lit(1)).alias("n"))
    return ranking.top_in_groups(counts, "skill", "companion")


SKILL_COMPANIONS_SQL = f"""
WITH named AS (SELECT DISTINCT posting_id, skill FROM {_exploded("postings", _COMMA_PIECES)}),
     pairs AS (SELECT a.skill, b.skill AS companion, CAST(count(*) AS BIGINT) AS n
               FROM named a JOIN named b ON a.posting_id = b.posting_id AND a.skill <> b.skill GROUP BY ALL)
SELECT skill, CAST(place AS INTEGER) AS position, companion, n
FROM (SELECT *, row_number() OVER (PARTITION BY skill ORDER BY n DESC, companion) AS place FROM pairs) WHERE place <= 10
"""


def skill_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly demand for each skill among arriving postings, beside the week before.

    Weeks begin on Monday, 00:00 UTC. ``share`` is the part of the week's postings
    that name the skill; a skill named only the week before has share 0.
    """
    day = F.floor(F.unix_micros("posted_at") / F.lit(86_400_000_000)).cast("int")  # day 0 was a Thursday
    feed = read_feed(spark, folder).dropDuplicates(["posting_id"]).where("posted_at IS NOT NULL")
    weekly = feed.select((day - F.pmod(day + 3, F.lit(7))).alias("week"), F.array_distinct(skill_tokens("skills")).alias("skills"))
    postings = weekly.groupBy("week").agg(F.count(F.lit(1)).alias("postings"))
    counts = weekly.select("week", F.explode("skills").alias("skill")).groupBy("week", "skill").agg(F.count(F.lit(1)).alias("n"))
    later = counts.select((F.col("week") + 7).alias("week"), "skill", F.lit(0).alias("n"), F.col("n").alias("before"))
    both = counts.withColumn("before", F.lit(0)).unionByName(later).groupBy("week", "skill").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
    last = postings.select((F.col("week") + 7).alias("week"), F.col("postings").alias("postings_before"))
    joined = both.join(postings, "week").join(last, "week", "left")
    return joined.select(
        F.date_from_unix_date("week").alias("week"), "skill", "n", (F.col("n") / F.col("postings")).alias("share"), (F.col("before") / F.col("postings_before")).alias("previous_share")
    )


SKILL_TRENDS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (posting_id) posting_id, CAST(date_trunc('week', posted_at) AS DATE) AS week, skills
           FROM posting_feed WHERE posted_at IS NOT NULL),
     t AS (SELECT week, count(*) AS postings FROM f GROUP BY week),
     c AS (SELECT week, skill, count(DISTINCT posting_id) AS n FROM f JOIN {_exploded("f")} USING (posting_id) GROUP BY ALL),
     k AS (SELECT week, skill FROM c UNION SELECT week + 7, skill FROM c)
SELECT k.week, k.skill, CAST(coalesce(c.n, 0) AS BIGINT) AS n, coalesce(c.n, 0) / t.postings AS share,
       CASE WHEN b.postings IS NOT NULL THEN coalesce(p.n, 0) / b.postings END AS previous_share
FROM k JOIN t ON t.week = k.week LEFT JOIN c ON c.week = k.week AND c.skill = k.skill
LEFT JOIN t b ON b.week = k.week - 7 LEFT JOIN c p ON p.week = k.week - 7 AND p.skill = k.skill
"""


def min_years_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """How the minimum years of experience are spread within each of the ten largest employers."""
    postings = read_postings(spark, folder)
    largest = ranking.top_values(postings, "company").select(F.col("company").alias("_company"))
    counts = postings.groupBy("company", min_year("years_exp").alias("min_year")).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(F.broadcast(largest), F.col("company").eqNullSafe(F.col("_company")), "left_semi")


MIN_YEARS_BY_COMPANY_SQL = f"""
SELECT company, {_MIN_YEAR} AS min_year, CAST(count(*) AS BIGINT) AS n FROM postings
WHERE EXISTS (SELECT 1 FROM (SELECT company AS c FROM postings GROUP BY company
                             ORDER BY count(*) DESC, company ASC NULLS LAST LIMIT 10) WHERE c IS NOT DISTINCT FROM company)
GROUP BY ALL
"""


# ---------------------------------------------------------------- rankings
def level_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact frequency of every career level (null is a value)."""
    return ranking.value_counts(read_postings(spark, folder), "level", key="value")


LEVEL_FREQUENCIES_SQL = "SELECT level AS value, CAST(count(*) AS BIGINT) AS n FROM postings GROUP BY level"


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent countries, from the country frequency table."""
    return ranking.top_n(ranking.value_counts(read_postings(spark, folder), "country"), "country", 10)


TOP_COUNTRIES_SQL = _ranked("postings", "country")


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten companies with the most postings."""
    return ranking.top_values(read_postings(spark, folder), "company")


TOP_COMPANIES_SQL = _ranked("postings", "company")


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most common job titles."""
    return ranking.top_values(read_postings(spark, folder), "title")


TOP_TITLES_SQL = _ranked("postings", "title")


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten locations with the most postings."""
    return ranking.top_values(read_postings(spark, folder), "location")


TOP_LOCATIONS_SQL = _ranked("postings", "location")


def top_companies_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The ten companies with the most postings after cleaning."""
    return ranking.top_values(cleaning.clean_postings(read_postings(spark, folder)), "company")


TOP_COMPANIES_CLEANED_SQL = _ranked(_CLEAN, "company")


def company_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Company groups ranked after the top ten."""
    return ranking.ranked_tail(ranking.value_counts(read_postings(spark, folder), "company"), "company")


COMPANY_TAIL_SQL = (
    "SELECT company, n FROM (SELECT company, CAST(count(*) AS BIGINT) AS n FROM postings GROUP BY company) "
    "ORDER BY n DESC, company ASC NULLS LAST OFFSET 10"
)


def companies_and_other(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten companies plus 'other' holding the number of remaining companies."""
    return ranking.with_other(ranking.value_counts(read_postings(spark, folder), "company"), "company")


COMPANIES_AND_OTHER_SQL = _with_other("count(*) FILTER (WHERE rk > 10)")


def companies_and_other_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten companies plus 'other' holding the postings of the rest."""
    counts = ranking.value_counts(read_postings(spark, folder), "company")
    return ranking.with_other(counts, "company", other="rows")


COMPANIES_AND_OTHER_POSTINGS_SQL = _with_other("sum(n) FILTER (WHERE rk > 10)")


def company_pie_shares(spark: SparkSession, folder: str) -> DataFrame:
    """The company pie: top ten plus 'other' (remaining companies), with shares."""
    return ranking.with_share(companies_and_other(spark, folder))


def _share_sql(base: str) -> str:
    return (
        "SELECT position, company, n, is_other, "
        "CASE WHEN sum(n) OVER () = 0 THEN NULL ELSE CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) END "
        f"AS share FROM ({base})"
    )


COMPANY_PIE_SHARES_SQL = _share_sql(COMPANIES_AND_OTHER_SQL)


def company_posting_shares(spark: SparkSession, folder: str) -> DataFrame:
    """True share of all postings for the top ten companies and the rest."""
    return ranking.with_share(companies_and_other_postings(spark, folder))


COMPANY_POSTING_SHARES_SQL = _share_sql(COMPANIES_AND_OTHER_POSTINGS_SQL)


# ---------------------------------------------------------------- relations
def similar_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten other postings for each one that ask for much the same title and skills."""
    return similar.similar_postings(read_postings(spark, folder))


def skill_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of three or more skills that at least one posting in a hundred names together."""
    return bundles.skill_bundles(read_postings(spark, folder))


def company_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of an employer's name beside its preferred one, with their postings."""
    return companies.company_spellings(read_postings(spark, folder))


COMPANY_SPELLINGS_SQL = r"""
WITH counts AS (SELECT company AS spelling, CAST(count(*) AS BIGINT) AS n FROM postings WHERE company IS NOT NULL GROUP BY company),
folded AS (SELECT *, trim(regexp_replace(lower(strip_accents(spelling)),
             '[\x09-\x0D\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS name FROM counts)
SELECT spelling, first_value(spelling) OVER (PARTITION BY name ORDER BY n DESC, spelling) AS company, n,
       CAST(sum(n) OVER (PARTITION BY name) AS BIGINT) AS company_n
FROM folded"""


def company_size_at_posting(spark: SparkSession, folder: str) -> DataFrame:
    """How many postings its company had published before each newly arrived one."""
    return companies.size_at_posting(read_feed(spark, folder), read_postings(spark, folder))


COMPANY_SIZE_AT_POSTING_SQL = """
WITH arrived AS (SELECT DISTINCT posting_id, company, posted_at FROM posting_feed),
snapshot AS (SELECT company, count(*) AS n FROM postings GROUP BY company)
SELECT posting_id, a.company, posted_at, CASE WHEN a.company IS NOT NULL AND posted_at IS NOT NULL THEN CAST(
         count(posted_at) OVER (PARTITION BY a.company ORDER BY posted_at NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         - count(posted_at) OVER (PARTITION BY a.company, posted_at) + coalesce(s.n, 0) AS BIGINT) END AS earlier_n
FROM arrived a LEFT JOIN snapshot s ON a.company = s.company"""
