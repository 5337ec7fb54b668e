"""Keyword search over postings, answered from a word index that is kept as a table.

The index holds one row for each word and posting, sorted by word, so that a search
reads only the parts of its files that hold the searched words. Matches are ranked
by BM25: rare words count more, repeats count less each time, and so do words of
long postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.schema import ROW_KEY

MATCHES = 10
TOGETHER = 500_000  # words of postings that one task sorts into the index
SATURATION = 1.2
LENGTH_SHARE = 0.75
_WORD = r"[\p{L}\p{M}\p{N}]++"


def words(text: str | Column) -> Column:
    """The lower-cased runs of letters, marks and digits of a text, in order; none for null."""
    text = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def write_index(postings: DataFrame, folder: str) -> None:
    """Write the word index of title and skills: tables ``words`` and ``totals`` in ``folder``."""
    found = postings.select(ROW_KEY, F.concat(words("title"), words("skills")).alias("words")).withColumn("length", F.size("words").cast("long"))
    found.agg(F.count(F.lit(1)).alias("postings"), F.avg("length").alias("mean_length")).write.parquet(f"{folder}/totals")
    totals = postings.sparkSession.read.parquet(f"{folder}/totals").first()
    parts = int(totals.postings * (totals.mean_length or 0) / TOGETHER) + 1
    each = found.select(ROW_KEY, "length", F.explode("words").alias("word"))
    # Ranges of word and posting spread a common word over many tasks, and the count needs no other shuffle.
    counted = each.repartitionByRange(parts, "word", ROW_KEY).groupBy("word", ROW_KEY, "length").agg(F.count(F.lit(1)).alias("n"))
    counted.sortWithinPartitions("word", ROW_KEY).write.parquet(f"{folder}/words")


def search(spark: SparkSession, folder: str, searches: list[str], most: int = MATCHES) -> DataFrame:
    """``(search, position, posting_id, score)``: the ``most`` best matches of each search in an index.

    Equal scores, rounded to six decimals, are ordered by posting_id. Case, order
    and repeats of searched words don't matter; a search without words matches none.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words("search"))).alias("word"))
    # The caller's own words, so few; as a filter they let Parquet skip row groups.
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    hits = spark.read.parquet(f"{folder}/words").where(F.col("word").isin(wanted))
    known = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    terms = asked.join(known, "word").crossJoin(spark.read.parquet(f"{folder}/totals"))  # totals is one row
    rarity = F.log(1 + (F.col("postings") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    part = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + damping)
    scored = hits.join(F.broadcast(terms), "word").groupBy("search", ROW_KEY).agg(F.round(F.sum(part), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), F.asc(ROW_KEY))
    ranked = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most)
    return ranked.select("search", "position", ROW_KEY, "score")
