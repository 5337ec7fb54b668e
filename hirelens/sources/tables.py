"""Readers for the Parquet posting tables.

Each reader takes the folder that holds the tables and returns a lazy scan;
projections and filters applied later reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.schema import FIELDS, ROW_KEY


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The postings snapshot: posting_id and the eight fields."""
    return spark.read.parquet(table_path(folder, "postings")).select(ROW_KEY, *FIELDS)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed of newly arrived postings, as a batch table."""
    return spark.read.parquet(table_path(folder, "posting_feed"))


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV export lines stored as a table: file_name, line_no, line."""
    return spark.read.parquet(table_path(folder, "posting_csv_lines")).select(
        "file_name", "line_no", "line"
    )


def files_version(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of a table's files; it changes when the table is rewritten.

    No file is opened: only the listing is read, by the executors.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = F.xxhash64("path", "length", "modificationTime")
    count, digest = files.agg(F.count(F.lit(1)), F.bit_xor(state)).first()
    return f"{path}:{count}:{digest}"
