"""Streaming ingest and statistics on a small feed built by the test.

The postings are made up for the test: re-deliveries repeat rows exactly,
some rows arrive days late, one has no posted_at.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from hirelens.schema import FEED_SCHEMA, FIELDS
from hirelens.streaming import feed

T0 = dt.datetime(2026, 1, 5, 0, 0)


def row(pid, posted_h, arrived_h, company, skills="SQL, Excel", years="2-4 Yrs"):
    posted = None if posted_h is None else T0 + dt.timedelta(hours=posted_h)
    arrived = T0 + dt.timedelta(hours=arrived_h)
    return (pid, posted, arrived, f"inbox-{int(arrived_h):04d}", "Analyst", company, "Cairo", "Full Time",
            "Entry Level", years, "Egypt", skills)


FIRST = [
    row(1, 0, 0.1, "Acme"),
    row(2, 1, 1.1, "Birch", "C++, C#"),
    row(3, 2, 2.1, None, None),
    row(1, 0, 0.1, "Acme"),
]
SECOND = [
    row(4, 0.5, 50, "Acme", "Power BI"),
    row(2, 1, 1.1, "Birch", "C++, C#"),
    row(5, None, 51, "acme"),
    row(6, 3, 52, "Cedar", "sql", "03 Yrs"),
]


def write_batch(spark, inbox, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


@pytest.fixture(scope="module")
def store(spark):
    root = tempfile.mkdtemp(prefix="run-")
    inbox, out, ckpt = f"{root}/inbox", f"{root}/store", f"{root}/ingest"
    write_batch(spark, inbox, FIRST)
    feed.ingest(spark, inbox, out, ckpt).awaitTermination()
    # A restart from the same checkpoint picks up only the new files.
    write_batch(spark, inbox, SECOND)
    feed.ingest(spark, inbox, out, ckpt).awaitTermination()
    feed.ingest(spark, inbox, out, ckpt).awaitTermination()
    return out


def test_ingest_once_each_across_restarts(spark, store):
    rows = spark.read.parquet(store).collect()
    assert sorted(r.posting_id for r in rows) == [1, 2, 3, 4, 5, 6]
    assert {r.posting_id: r.min_year for r in rows}[6] == "03"


def run_stat(spark, store, aggregate, batch_bytes=None):
    root = tempfile.mkdtemp(prefix="run-")
    stream = aggregate(feed.read_store(spark, store, batch_bytes))
    feed.run_updating(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    return feed.latest(spark.read.parquet(f"{root}/out"))


def test_company_counts(spark, store):
    got = {r.company: r.n for r in run_stat(spark, store, feed.company_counts).collect()}
    assert got == {"Acme": 2, "Birch": 1, None: 1, "acme": 1, "Cedar": 1}


def test_daily_postings_keep_late_rows(spark, store):
    got = {r.day: r.n for r in run_stat(spark, store, feed.daily_postings).collect()}
    assert got == {dt.date(2026, 1, 5): 5}


def test_top_skills_and_summary(spark, store):
    top = feed.top_from_counts(run_stat(spark, store, feed.skill_counts), "skill").collect()
    assert [(r.skill, r.n) for r in sorted(top, key=lambda r: r.position)] == [
        ("sql", 3), ("c", 2), ("excel", 2), ("power bi", 1),
    ]
    summary = {r.metric: r.value for r in feed.summary_from_keys(run_stat(spark, store, feed.summary_keys)).collect()}
    assert summary == {"rows": 6, "columns": 9, "companies": 5, "titles": 1, "locations": 1, "skills": 4}


def test_late_rows(spark, store):
    root = tempfile.mkdtemp(prefix="run-")
    feed.run_appending(feed.late_rows(feed.read_store(spark, store)), f"{root}/out", f"{root}/c").awaitTermination()
    got = {r.posting_id: r.lag_seconds for r in spark.read.parquet(f"{root}/out").collect()}
    assert got == {4: int(49.5 * 3600), 6: 49 * 3600}


def test_days_are_utc_in_any_session(spark, store):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [(str(r.day), r.n) for r in run_stat(spark, store, feed.daily_postings).selectExpr("CAST(day AS STRING) AS day", "n").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("2026-01-05", 5)]


@pytest.mark.parametrize("partitions", [4, 40])
@pytest.mark.parametrize("batch_bytes", [None, 1])
def test_windowed_counts_do_not_depend_on_batches(spark, partitions, batch_bytes):
    # Hour 0 ends at 1 and takes arrivals up to 3; the posting that arrives at 3.5 is too late.
    given = [row(i, i % 9 + 0.5, i % 9 + 0.6, "Acme") for i in range(90)]
    given += [row(100, 0.5, 3, "Acme"), row(101, 0.5, 3.5, "Acme"), row(102, 0.2, 0.3, None), row(103, None, 1, "Acme"), row(3, 3.5, 3.6, "Acme")]
    root = tempfile.mkdtemp(prefix="run-")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        write_batch(spark, f"{root}/inbox", given)
        feed.ingest(spark, f"{root}/inbox", f"{root}/store", f"{root}/ingest").awaitTermination()
        rows = run_stat(spark, f"{root}/store", feed.windowed_company_counts, batch_bytes).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    hour = lambda r: round((r.window_start - T0).total_seconds() / 3600)
    assert all(r.window_end - r.window_start == dt.timedelta(hours=1) for r in rows)
    assert {(hour(r), r.company): r.n for r in rows} == {(h, "Acme"): 10 + (h == 0) for h in range(9)} | {(0, None): 1}


def test_ingest_stopped_inside_a_batch_loses_and_doubles_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-")
    write_batch(spark, f"{root}/inbox", [row(i, 0, 1, "Acme") for i in range(3000)])
    query = feed.ingest(spark, f"{root}/inbox", f"{root}/store", f"{root}/ingest")
    while query.isActive and not query.status["isTriggerActive"]:
        pass
    query.stop()  # in the middle of the first batch, or right after it on a fast machine
    write_batch(spark, f"{root}/inbox", [row(i, 0, 1, "Acme") for i in range(2500, 3500)])
    feed.ingest(spark, f"{root}/inbox", f"{root}/store", f"{root}/ingest").awaitTermination()
    assert sorted(r.posting_id for r in spark.read.parquet(f"{root}/store").collect()) == list(range(3500))


def test_deduplicated_rows_keep_every_text_exactly(spark):
    odd = ["", None, " a ", 'quo"te', "back\\slash\\n", "line\nbreak\r\t", "null", "[1, {}]", "\x00\x1f\u2028 \u00e9\U0001f600"]  # made up for the test
    now = dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    rows = [(i, None if i % 2 else now, now, "file", *[odd[(i + k) % len(odd)] for k in range(8)]) for i in range(len(odd))]
    names = ["posting_id", "posted_at", "arrived_at", "source_file", *FIELDS]
    sent = spark.createDataFrame([dict(zip(names, row)) for row in rows + rows], FEED_SCHEMA)
    got = feed.deduplicated(sent)
    assert sorted(tuple(r) for r in got.select(*names).collect()) == rows
