"""Alerts for skills that are suddenly asked for far more often than in the week before.

A stream keeps the number of postings for each skill and hour (``skill_hours``).
From these few rows follows how many postings a day needs for an alert, and in
which hour that number was reached; only the postings of those hours are read
again to find the very one (``skill_alerts``). So an alert depends on arrival times
alone, not on how the feed was cut into batches. ``raise_alerts`` delivers
those that were not delivered before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import skill_tokens

FEWEST = 10  # postings of a day that can raise an alert
DEVIATIONS = 3
WEEK = 7
_HOUR = 3_600_000_000  # microseconds


def _hour() -> Column:
    return F.floor(F.unix_micros("arrived_at") / F.lit(_HOUR)).alias("hour")


def skill_hours(postings: DataFrame) -> DataFrame:
    """Running ``(skill, hour, n)``: postings that name a skill, by hour of arrival since 1970.

    A skill counts once in a posting. Postings without skills count under null,
    so that the first hour is known.
    """
    named = postings.select(_hour(), F.explode_outer(F.array_distinct(skill_tokens("skills"))).alias("skill"))
    return named.groupBy("skill", "hour").agg(F.count(F.lit(1)).alias("n"))


def _reached(hours: DataFrame) -> DataFrame:
    """Days with an alert: ``(skill, day, hour, n, usual, nth)``; posting ``nth`` of that hour brings the day to ``n``."""
    day = F.floor(F.col("hour") / 24)
    first = hours.agg(F.min(day).alias("first_day"))
    skills = hours.where("skill IS NOT NULL").withColumn("day", day)
    week = Window.partitionBy("skill").orderBy("day").rangeBetween(-WEEK, -1)
    daily = skills.groupBy("skill", "day").agg(F.sum("n").alias("total"))
    usual = daily.withColumn("usual", F.coalesce(F.sum("total").over(week), F.lit(0)) / F.lit(float(WEEK)))
    needed = F.greatest(F.lit(FEWEST), F.floor(F.col("usual") + DEVIATIONS * F.sqrt("usual")) + 1)
    days = usual.withColumn("n", needed.cast("long")).where("total >= n").crossJoin(first)  # first is one row
    days = days.where(F.col("day") >= F.col("first_day") + WEEK).select("skill", "day", "n", "usual")
    so_far = Window.partitionBy("skill", "day").orderBy("hour")
    counted = skills.withColumn("after", F.sum("n").over(so_far)).select("skill", "day", "hour", "after", (F.col("after") - F.col("n")).alias("before"))
    passed = counted.join(days, ["skill", "day"]).where("before < n AND n <= after")
    return passed.select("skill", "day", "hour", "n", "usual", (F.col("n") - F.col("before")).alias("nth"))


def skill_alerts(hours: DataFrame, postings: DataFrame) -> DataFrame:
    """``(day, skill, raised_at, n, usual)``: each UTC day on which a skill was asked for unusually often.

    ``usual`` is the mean daily number of the seven days before. The alert is
    raised by the posting that brings the day's number ``n`` to at least ten and
    above ``usual + 3 * sqrt(usual)``. The first seven days raise none. ``hours``
    are the rows of ``skill_hours`` over ``postings``, which hold each posting once.
    """
    reached = _reached(hours)
    named = postings.select(_hour(), "arrived_at", F.explode(F.array_distinct(skill_tokens("skills"))).alias("skill"))
    arrivals = Window.partitionBy("skill", "hour").orderBy("arrived_at")
    found = named.join(reached, ["skill", "hour"]).withColumn("place", F.row_number().over(arrivals)).where("place = nth")
    return found.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "skill", F.col("arrived_at").alias("raised_at"), "n", "usual")


def raise_alerts(alerts: DataFrame, log: str) -> DataFrame:
    """Append to the table ``log`` the alerts that it doesn't hold yet, and return all of it.

    A stopped run leaves no part of its alerts behind, so the next one raises them.
    """
    spark = alerts.sparkSession
    alerts.limit(0).write.mode("append").parquet(log)
    raised = spark.read.schema(alerts.schema).parquet(log)
    alerts.join(raised.select("day", "skill"), ["day", "skill"], "left_anti").select(*alerts.columns).write.mode("append").parquet(log)
    return spark.read.schema(alerts.schema).parquet(log)
