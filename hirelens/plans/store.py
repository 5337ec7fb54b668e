"""Jobs that write posting tables: the cleaned store and the merged snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.text import min_year
from hirelens.operators.cleaning import clean_postings
from hirelens.schema import FIELDS, ROW_KEY
from hirelens.sources.tables import read_postings

MERGED_COLUMNS = [ROW_KEY, *FIELDS, "min_year", "posted_at"]


def write_clean_postings(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Clean the snapshot (drop repeated, then incomplete rows), add min_year, write it.

    The duplicate comparison never uses posting_id. Cleaning the written
    table again changes nothing. ``output`` must not exist yet. Returns the written table.
    """
    cleaned = clean_postings(read_postings(spark, folder)).withColumn("min_year", min_year("years_exp"))
    cleaned.write.parquet(output)
    return spark.read.parquet(output)


def write_snapshot_store(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Start a postings store from the snapshot: fields, min_year, posted_at (null)."""
    snapshot = read_postings(spark, folder).select(
        ROW_KEY,
        *FIELDS,
        min_year("years_exp").alias("min_year"),
        F.lit(None).cast("timestamp").alias("posted_at"),
    )
    snapshot.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def merge_arrivals(spark: SparkSession, target: str, arrivals: DataFrame) -> DataFrame:
    """Upsert arrived postings into the store at ``target``, keyed by posting_id.

    Re-delivered rows (same posting_id, identical) count once, and ids already
    in the store are left as they are, so merging the same arrivals again adds
    nothing. Only the key column of the store is read for the anti join, and
    the new rows are appended as new files.
    """
    existing = spark.read.parquet(target).select(ROW_KEY)
    new = (
        arrivals.select(ROW_KEY, *FIELDS, "posted_at")
        .dropDuplicates([ROW_KEY])
        .join(existing, ROW_KEY, "left_anti")
        .select(ROW_KEY, *FIELDS, min_year("years_exp").alias("min_year"), "posted_at")
    )
    new.write.mode("append").parquet(target)
    return spark.read.parquet(target).select(*MERGED_COLUMNS)
