"""Cleaning: drop postings repeated in all eight fields, then incomplete ones.

Equality is exact text with null equal to null; the row key is never part of
the comparison. Deduplication is a ``groupBy`` on the eight fields with
``min(posting_id)``: partial aggregation runs before the shuffle, so a set of
copies holding a large share of all rows collapses to one row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.schema import FIELDS, ROW_KEY


def drop_duplicates(postings: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Keep, of each set of rows equal in ``fields``, the one with the smallest key."""
    return (
        postings.groupBy(*fields)
        .agg(F.min(ROW_KEY).alias(ROW_KEY))
        .select(ROW_KEY, *fields)
    )


def all_present(fields: list[str] = FIELDS) -> Column:
    """True when none of ``fields`` is null."""
    return reduce(lambda acc, f: acc & F.col(f).isNotNull(), fields[1:], F.col(fields[0]).isNotNull())


def drop_incomplete(postings: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Keep rows with no null among ``fields``; blanks and the text 'null' are values.

    Written as IS NOT NULL predicates (not ``na.drop``), so they reach the
    Parquet reader as pushed filters.
    """
    return postings.where(all_present(fields))


def clean_postings(postings: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Drop repeated postings, then postings with a null field.

    Dropping incomplete rows first gives the same survivors (a set of copies is
    either wholly complete or wholly incomplete), and lets the null filter reach
    the scan before the shuffle.
    """
    return drop_duplicates(drop_incomplete(postings, fields), fields)


def duplicate_groups(postings: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Each set of two or more equal postings: kept id, number of copies, fields."""
    return (
        postings.groupBy(*fields)
        .agg(F.min(ROW_KEY).alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("keep_id", "copies", *fields)
    )


def cleaning_report(postings: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Row counts before and after each cleaning step, in one shuffle.

    raw: all rows; deduplicated: distinct tuples; complete: rows without a
    null field (repeats kept); clean: distinct complete tuples.
    """
    complete = all_present(fields)
    groups = postings.groupBy(*fields).agg(F.count(F.lit(1)).alias("copies"))
    totals = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.coalesce(F.sum(F.when(complete, F.col("copies")).otherwise(0)), F.lit(0))
        .cast("bigint")
        .alias("complete"),
        F.count(F.when(complete, F.lit(1))).alias("clean"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("n"))
                    for s in ("raw", "deduplicated", "complete", "clean")
                ]
            )
        ).alias("r")
    ).select("r.stage", "r.n")
