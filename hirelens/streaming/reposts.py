"""Jobs that an employer keeps announcing again.

Postings with equal title, company and location announce the same job, and a run
lasts as long as no gap between two of them exceeds a limit. Time is cut into
periods of that length, so all postings of a job in one period belong to one run,
and a stream only has to keep the first and last time and the number for each job
and period (``job_periods``). That aggregate takes late rows in any order, and a
job with very many postings is a few rows. ``repost_runs`` then joins periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

JOB = ["title", "company", "location"]
GAP_DAYS = 14
_DAY = 86_400_000_000  # microseconds


def job_periods(postings: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Running ``(title, company, location, period, seen)``; ``seen`` holds the first and last time and the number.

    Postings without one of the three texts or ``posted_at`` are left out.
    """
    at = F.unix_micros("posted_at")
    known = postings.dropna(subset=[*JOB, "posted_at"])
    periods = known.groupBy(*JOB, F.floor(at / F.lit(gap_days * _DAY)).alias("period"))
    seen = periods.agg(F.min("posted_at").alias("first"), F.max("posted_at").alias("last"), F.count(F.lit(1)).alias("n"))
    return seen.select(*JOB, "period", F.struct("first", "last", "n").alias("seen"))


def repost_runs(periods: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """``(title, company, location, first_posted_at, last_posted_at, n)`` of each run of two or more postings.

    ``periods`` are the rows of ``job_periods`` with the same ``gap_days``. A
    posting exactly that long after the one before it still belongs to its run.
    """
    order = Window.partitionBy(*JOB).orderBy("period")
    gap = F.unix_micros("seen.first") - F.unix_micros(F.lag("seen.last").over(order))
    runs = periods.withColumn("starts", (gap > gap_days * _DAY).cast("int")).withColumn("run", F.sum(F.coalesce("starts", F.lit(0))).over(order))
    joined = runs.groupBy(*JOB, "run").agg(
        F.min("seen.first").alias("first_posted_at"), F.max("seen.last").alias("last_posted_at"), F.sum("seen.n").alias("n")
    )
    return joined.where("n > 1").drop("run")
