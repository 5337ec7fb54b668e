"""Dataset profile: row count, distinct counts, the six-row summary, null counts.

Distinct counts treat null as one value (it is a group of the frequency
table). Each count is one aggregate; the summary unions a few one-row
aggregates and never collects to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import PUNCT_SPLIT
from hirelens.operators.skills import explode_skills
from hirelens.schema import FIELDS, PREPARED_COLUMNS

# The summary rows, in display order.
SUMMARY_METRICS = ["rows", "columns", "companies", "titles", "locations", "skills"]


def row_count(df: DataFrame) -> DataFrame:
    """One row ``n``: every row counts, repeated and incomplete ones included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_distinct_with_null(column: str) -> Column:
    """Exact number of distinct values of ``column``, null counting as one value."""
    has_null = F.coalesce(F.max(F.col(column).isNull().cast("long")), F.lit(0))
    return (F.count_distinct(F.col(column)) + has_null).cast("bigint")


def approx_distinct_with_null(column: str, lg_k: int = 14) -> Column:
    """HyperLogLog sketch estimate of distinct values, null counting as one value.

    The sketch has 2**lg_k registers (relative standard error about
    1.04/sqrt(2**lg_k), 0.8% at the default); sketches merge across
    partitions, so memory per task is fixed whatever the table size.
    """
    # Sketches pass over nulls and empty strings, so each of them is counted beside the sketch.
    beside = [F.coalesce(F.max(test.cast("long")), F.lit(0)) for test in (F.col(column).isNull(), F.col(column) == "")]
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)), F.lit(0))
    return (estimate + beside[0] + beside[1]).cast("bigint")


def _field_and_skill_counts(postings: DataFrame, distinct, split_pattern: str) -> DataFrame:
    fields = postings.agg(
        F.count(F.lit(1)).alias("rows"),
        distinct("company").alias("companies"),
        distinct("title").alias("titles"),
        distinct("location").alias("locations"),
    )
    skills = explode_skills(postings, split_pattern, key=None).agg(distinct("skill").alias("skills"))
    # Two one-row aggregates side by side: a join of one row with one row.
    return fields.join(skills, how="inner")


def distinct_counts(postings: DataFrame, split_pattern: str = PUNCT_SPLIT) -> DataFrame:
    """One row: exact distinct companies, titles, locations and skill tokens."""
    return _field_and_skill_counts(postings, count_distinct_with_null, split_pattern).select(
        "companies", "titles", "locations", "skills"
    )


def approx_distinct_counts(postings: DataFrame, lg_k: int = 14, split_pattern: str = PUNCT_SPLIT) -> DataFrame:
    """One row: HyperLogLog estimates of the four distinct counts, fixed memory."""

    def estimate(column: str) -> Column:
        return approx_distinct_with_null(column, lg_k)

    return _field_and_skill_counts(postings, estimate, split_pattern).select(
        "companies", "titles", "locations", "skills"
    )


def dataset_summary(postings: DataFrame, split_pattern: str = PUNCT_SPLIT) -> DataFrame:
    """The six-row summary ``(position, metric, value)``.

    rows, columns (the prepared table's nine columns, row key not counted),
    companies, titles, locations, skills. On no rows: 0, 9, 0, 0, 0, 0.
    """
    counts = _field_and_skill_counts(postings, count_distinct_with_null, split_pattern).withColumn(
        "columns", F.lit(len(PREPARED_COLUMNS)).cast("bigint")
    )
    return stack_metrics(counts, SUMMARY_METRICS)


def stack_metrics(one_row: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn a one-row table of counts into ``(position, metric, value)`` rows."""
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(m).alias("metric"),
            F.col(m).cast("bigint").alias("value"),
        )
        for i, m in enumerate(metrics)
    ]
    return one_row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def null_counts(postings: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Eight rows ``(position, column, nulls)``: postings lacking each field."""
    sums = postings.agg(
        *[F.count(F.when(F.col(f).isNull(), F.lit(1))).alias(f) for f in fields]
    )
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f).alias("column"),
            F.col(f).cast("bigint").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return sums.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
