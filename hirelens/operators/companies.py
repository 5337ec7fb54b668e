"""Employers: the spellings of their names, and their size at the time of a posting."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.ordering import number_rows
from hirelens.operators.ranking import value_counts
from hirelens.schema import ROW_KEY

_ACCENTS = re.compile("[\u0300-\u036f]")
# Characters with the Unicode property White_Space, no-break spaces included.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded_name(name: str) -> str:
    """A name without differences of accents, case and white space."""
    letters = _ACCENTS.sub("", unicodedata.normalize("NFD", name)).lower()
    return _SPACE.sub(" ", letters).strip(" ")


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folded = pa.array(map(folded_name, batch.column("company").to_pylist()), pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, folded], ["company", "n", "folded"])


def company_spellings(postings: DataFrame) -> DataFrame:
    """One row for each exact company text: ``(spelling, company, n, company_n)``.

    ``company`` is the most used spelling of that employer (of equally used ones
    the smallest by code point), ``n`` counts the postings with this spelling and
    ``company_n`` those of the employer. Spark has no Unicode normal forms, so
    names go through Python, each distinct one once; the postings don't.
    """
    counts = value_counts(postings.where("company IS NOT NULL"), "company").select("company", "n")
    folded = counts.mapInArrow(_fold, "company string, n long, folded string")
    same = Window.partitionBy("folded")
    preferred = F.first("company").over(same.orderBy(F.desc("n"), F.asc("company")))
    return folded.select(F.col("company").alias("spelling"), preferred.alias("company"), "n", F.sum("n").over(same).alias("company_n"))


def size_at_posting(feed: DataFrame, postings: DataFrame) -> DataFrame:
    """How many postings each company had published before each arrived posting: ``(posting_id, company, posted_at, earlier_n)``.

    All ``postings`` of the company count, and those of the feed with an earlier
    ``posted_at``, copies of a posting once. Null if the company or the time is
    unknown. All arrivals are numbered in order of company and time, so a number
    less that of the company's first arrival tells how many came before; unlike a
    window over each company, this spreads a large employer over many tasks.
    """
    arrived = feed.select(ROW_KEY, "company", "posted_at").dropDuplicates([ROW_KEY])
    known = F.col("company").isNotNull() & F.col("posted_at").isNotNull()
    numbered = number_rows(arrived.where(known), [F.asc("company"), F.asc("posted_at"), F.asc(ROW_KEY)], start=0)
    moments = numbered.groupBy("company", "posted_at").agg(F.min("position").alias("before"))
    starts = numbered.groupBy("company").agg(F.min("position").alias("start"))
    snapshot = value_counts(postings, "company").select("company", "n")
    bases = starts.join(snapshot, "company", "left").select("company", (F.coalesce("n", F.lit(0)) - F.col("start")).alias("base"))
    sized = numbered.join(moments, ["company", "posted_at"]).join(bases, "company")
    unknown = arrived.where(~known).withColumn("earlier_n", F.lit(None).cast("long"))
    return sized.select(ROW_KEY, "company", "posted_at", (F.col("before") + F.col("base")).alias("earlier_n")).unionByName(unknown)
