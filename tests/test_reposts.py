"""Runs of repeated announcements against a plain loop, in any order of arrival. All postings are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from itertools import groupby

import pytest

from hirelens.streaming import feed, reposts

T0 = dt.datetime(2026, 1, 5)
GAP = dt.timedelta(days=14)
TICK = dt.timedelta(microseconds=1)
SCHEMA = "title string, company string, location string, posted_at timestamp"


def plain_runs(rows):
    out = []
    for job, group in groupby(sorted(r for r in rows if None not in r), key=lambda r: r[:3]):
        runs = []
        for at in (r[3] for r in group):
            if runs and at - runs[-1][-1] <= GAP:
                runs[-1].append(at)
            else:
                runs.append([at])
        out += [(*job, run[0], run[-1], len(run)) for run in runs if len(run) > 1]
    return sorted(out)


def made_up():
    rng = random.Random(4)
    rows = [("Analyst", rng.choice(["Acme", "acme", "Birch"]), "Cairo", T0 + rng.random() * dt.timedelta(days=400)) for _ in range(120)]
    rows += [("Edge", "Acme", "Giza", T0 + k * GAP) for k in range(4)]
    rows += [("Edge", "Birch", "Giza", at) for at in (T0, T0, T0 + GAP, T0 + 2 * GAP + TICK, T0 + 3 * GAP + TICK)]
    rows += [("Old", "Acme", "Giza", dt.datetime(1969, 12, 30) + k * GAP) for k in range(3)]
    rows += [(None, "Acme", "Giza", T0)] * 2 + [("Edge", "Acme", None, T0)] * 2 + [("Edge", "Acme", "Giza", None)] * 2
    rng.shuffle(rows)
    return rows


def test_runs_equal_a_plain_loop(spark):
    rows = made_up()
    got = reposts.repost_runs(reposts.job_periods(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(map(tuple, got.collect())) == plain_runs(rows)


def test_no_rows(spark):
    assert reposts.repost_runs(reposts.job_periods(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("batches", [1, 3])
def test_batches_and_restarts_change_nothing(spark, batches):
    rows, root = made_up(), tempfile.mkdtemp(prefix="run-")
    for k in range(batches):
        spark.createDataFrame(rows[k::batches], SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/store")
        stream = reposts.job_periods(spark.readStream.schema(SCHEMA).parquet(f"{root}/store"))
        feed.run_updating(stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    got = reposts.repost_runs(feed.latest(spark.read.parquet(f"{root}/out"), "seen"))
    assert sorted(map(tuple, got.collect())) == plain_runs(rows)
