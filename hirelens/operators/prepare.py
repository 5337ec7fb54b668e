"""The prepared table: raw postings plus the derived ``min_year``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.functions.text import min_year
from hirelens.schema import FIELDS, PREPARED_COLUMNS, ROW_KEY


def with_min_year(postings: DataFrame) -> DataFrame:
    """Add ``min_year`` (first run of ASCII digits in years_exp, else '0')."""
    return postings.withColumn("min_year", min_year("years_exp"))


def prepare_postings(postings: DataFrame) -> DataFrame:
    """Every posting with its row key, the eight fields and ``min_year``.

    No cleaning: repeated and incomplete postings stay, because every served
    result is computed over the raw rows.
    """
    return with_min_year(postings.select(ROW_KEY, *FIELDS))


def min_years_experience(postings: DataFrame) -> DataFrame:
    """posting_id, years_exp unchanged, and the derived min_year."""
    return postings.select(ROW_KEY, "years_exp", min_year("years_exp").alias("min_year"))


def prepared_columns(spark: SparkSession, prepared: DataFrame) -> DataFrame:
    """The column names of the prepared table in display order, numbered from 1.

    Only the shape of ``prepared`` is used; the row key is not listed.
    """
    names = [c for c in prepared.columns if c != ROW_KEY]
    missing = [c for c in PREPARED_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"not a prepared table, missing {missing}")
    return spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(PREPARED_COLUMNS)], "position int, column string"
    )
