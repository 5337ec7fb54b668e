"""Streaming ingest of new postings and the statistics kept over them.

Layout. New postings land in an inbox folder as Parquet files, delivered at
least once (a re-delivered posting repeats an earlier row exactly) and in
arrival order, so late postings sit among newer ones.

``ingest`` reads the inbox incrementally with a fixed schema, drops
re-delivered posting_ids (the seen ids live in the query's state store, which
is part of its checkpoint, so they are remembered across restarts), derives
``min_year`` and appends each posting once to the postings store. The store
is written by the file sink, whose commit log makes every micro-batch land
exactly once; a restart resumes from the checkpoint.

Every statistic is a second stream that reads the store (each posting once)
and keeps running aggregates in its own checkpointed state:

- ``company_counts``: postings per company;
- ``daily_postings``: postings per UTC day of ``posted_at``; late rows count
  toward their own day;
- ``skill_counts`` and ``top_skills``: occurrences of every skill token;
- ``summary``: the six-row dataset summary, from per-key counts of company,
  title, location and skill;
- ``late_rows``: postings that arrived more than an hour after going online;
- ``windowed_company_counts``: hourly postings per company by ``posted_at``.
  A posting counts if it arrived before its hour's end plus a limit, which its
  own times decide; so the result depends neither on how files are cut into
  batches nor on their order.

Running aggregates run in update mode: each micro-batch adds the rows that it
changed to a result folder of its own, and a reader takes the latest row of each
key. A re-run batch replaces its own folder, so results stay exact across
failures and restarts, and a reader never finds the result missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hirelens.functions.text import min_year
from hirelens.operators.profile import SUMMARY_METRICS
from hirelens.operators.skills import explode_skills
from hirelens.schema import FEED_SCHEMA, FIELDS, ROW_KEY

STORE_COLUMNS = [ROW_KEY, "posted_at", "arrived_at", "source_file", *FIELDS, "min_year"]

LATE_AFTER_SECONDS = 3600


def _stream(spark: SparkSession, schema: StructType, folder: str, batch_bytes: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader).parquet(folder)


def read_inbox(spark: SparkSession, inbox: str, batch_bytes: int | None = None) -> DataFrame:
    """The inbox as a stream of feed rows, with the fixed feed schema.

    ``batch_bytes`` bounds a micro-batch; by default each
    one takes all files that are there.
    """
    return _stream(spark, FEED_SCHEMA, inbox, batch_bytes)


def deduplicated(feed: DataFrame) -> DataFrame:
    """Drop re-delivered posting_ids (exactly equal rows) and add min_year.

    All rows are shuffled by posting_id. Their texts travel as one JSON array,
    which takes less room than a row of many short columns.
    """
    times, texts = [ROW_KEY, "posted_at", "arrived_at"], ["source_file", *FIELDS]
    once = feed.select(*times, F.to_json(F.array(*texts)).alias("texts")).dropDuplicates([ROW_KEY])
    parsed = once.select(*times, F.from_json("texts", "array<string>").alias("texts"))
    rows = parsed.select(*times, *[F.col("texts")[i].alias(name) for i, name in enumerate(texts)])
    return rows.withColumn("min_year", min_year("years_exp")).select(*STORE_COLUMNS)


def ingest(
    spark: SparkSession, inbox: str, store: str, checkpoint: str, batch_bytes: int | None = None
) -> StreamingQuery:
    """Start the ingest stream: inbox -> deduplicated postings store (append)."""
    postings = deduplicated(read_inbox(spark, inbox, batch_bytes))
    return (
        postings.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(store)
    )


def read_store(spark: SparkSession, store: str, batch_bytes: int | None = None) -> DataFrame:
    """The postings store as a stream: every ingested posting exactly once."""
    schema = deduplicated(spark.createDataFrame([], FEED_SCHEMA)).schema
    return _stream(spark, schema, store, batch_bytes)


# ---------------------------------------------------------------- statistics
def company_counts(postings: DataFrame) -> DataFrame:
    """Running number of postings per company (exact text; null is one group)."""
    return postings.groupBy("company").agg(F.count(F.lit(1)).alias("n"))


def daily_postings(postings: DataFrame) -> DataFrame:
    """Running number of postings per UTC calendar day of posted_at."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("posted_at") / F.lit(86_400_000_000)).cast("int"))
    return postings.where(F.col("posted_at").isNotNull()).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )


def skill_counts(postings: DataFrame) -> DataFrame:
    """Running occurrences of every skill token."""
    return explode_skills(postings, key=None).groupBy("skill").agg(F.count(F.lit(1)).alias("n"))


def summary_keys(postings: DataFrame) -> DataFrame:
    """Running counts per (metric, key) for companies, titles, locations, skills.

    Every posting gives one key per field, so the number of postings is the
    sum of counts under 'companies'; each distinct count is a number of keys.
    """
    fields = postings.select(
        F.explode(
            F.array(
                F.struct(F.lit("companies").alias("metric"), F.col("company").alias("key")),
                F.struct(F.lit("titles").alias("metric"), F.col("title").alias("key")),
                F.struct(F.lit("locations").alias("metric"), F.col("location").alias("key")),
            )
        ).alias("k")
    ).select("k.metric", "k.key")
    skills = explode_skills(postings, key=None).select(F.lit("skills").alias("metric"), F.col("skill").alias("key"))
    return fields.unionByName(skills).groupBy("metric", "key").agg(F.count(F.lit(1)).alias("n"))


def summary_from_keys(keys: DataFrame) -> DataFrame:
    """The six-row summary from the (metric, key, n) state."""
    per_metric = keys.groupBy("metric").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("total")
    )
    wide = per_metric.agg(
        *[
            F.coalesce(F.max(F.when(F.col("metric") == m, F.col("groups"))), F.lit(0)).alias(m)
            for m in ("companies", "titles", "locations", "skills")
        ],
        F.coalesce(F.max(F.when(F.col("metric") == "companies", F.col("total"))), F.lit(0)).alias("rows"),
    ).withColumn("columns", F.lit(9))
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(m).alias("metric"),
            F.col(m).cast("bigint").alias("value"),
        )
        for i, m in enumerate(SUMMARY_METRICS)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def top_from_counts(counts: DataFrame, key: str, n: int = 10) -> DataFrame:
    """``(position, key, n)``: the ``n`` largest counts, ties by key."""
    order = [F.col("n").desc(), F.col(key).asc_nulls_last()]
    kept = counts.orderBy(*order).limit(n)
    return kept.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), key, "n")


def late_rows(postings: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Postings that arrived more than ``after_seconds`` after going online."""
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("posted_at")
    return postings.where(F.col("posted_at").isNotNull() & (lag_us > after_seconds * 1_000_000)).select(
        ROW_KEY, "posted_at", "arrived_at", F.floor(lag_us / 1_000_000).cast("bigint").alias("lag_seconds")
    )


def windowed_company_counts(postings: DataFrame, lateness_seconds: int = 2 * 3600, width_seconds: int = 3600) -> DataFrame:
    """Postings per company per hour of posted_at, without those that arrived too late.

    A posting is too late if it arrived more than ``lateness_seconds`` after the
    end of its hour. A window is final once the feed has passed that time; until
    then its row holds what has arrived so far.
    """
    width = F.lit(width_seconds * 1_000_000)
    start = F.unix_micros("posted_at") - F.pmod(F.unix_micros("posted_at"), width)
    on_time = F.unix_micros("arrived_at") <= start + width + F.lit(lateness_seconds * 1_000_000)
    return (
        postings.where(F.col("posted_at").isNotNull() & on_time)
        .groupBy(F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + width).alias("window_end"), "company")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# ---------------------------------------------------------------- running
def run_updating(aggregate: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the rows of a running aggregate in ``output``, to be read with ``latest``.

    Every micro-batch writes the rows that it changed to a folder of its own.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def latest(changes: DataFrame, value: str = "n") -> DataFrame:
    """The current rows of a running aggregate: of each key, the one of the last batch that changed it."""
    keys = [c for c in changes.columns if c not in (value, "batch")]
    return changes.groupBy(*keys).agg(F.max_by(value, "batch").alias(value))


def run_appending(rows: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append rows (finalised windows, side outputs) to ``output`` exactly once."""
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )
