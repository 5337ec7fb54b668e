"""Alerts for rising skills against a plain count, one posting after the other. All postings are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from collections import Counter

from hirelens.streaming import alerts

T0 = dt.datetime(2026, 1, 5, 23)
SCHEMA = "posting_id long, arrived_at timestamp, skills string"


def plain_alerts(rows):
    counts, out = Counter(), {}
    first = min(at.date() for _, at, _ in rows)
    for _, at, skills in sorted(rows, key=lambda r: r[1]):
        day = at.date()
        for skill in {s.strip().lower() for s in (skills or "").split(",")} - {""}:
            counts[day, skill] += 1
            n, usual = counts[day, skill], sum(counts[day - dt.timedelta(days=d), skill] for d in range(1, 8)) / 7
            if n >= 10 and n > usual + 3 * math.sqrt(usual) and day >= first + dt.timedelta(days=7):
                out.setdefault((day, skill), (at, n, usual))
    return {(*key, *value) for key, value in out.items()}


def made_up():
    rng = random.Random(6)
    rows = [(-1, T0, None)]
    for day in range(20):
        for skill, usual in {"SQL": 30, "Excel": 4, "Rust": 12 if day in (8, 9, 17) else 0, "Go": 9}.items():
            for _ in range(usual * (3 if rng.random() < 0.2 else 1)):
                at = T0 + dt.timedelta(hours=2 + 24 * day, seconds=rng.randrange(79_000))
                rows.append((len(rows), at, rng.choice([skill, f"{skill}, {skill.lower()}", f"{skill},Word"])))
    rng.shuffle(rows)
    return rows


def found(spark, rows):
    postings = spark.createDataFrame(rows, SCHEMA)
    return alerts.skill_alerts(alerts.skill_hours(postings), postings)


def test_alerts_equal_a_plain_count(spark):
    rows = made_up()
    want = plain_alerts(rows)
    got = [tuple(r) for r in found(spark, rows).select("day", "skill", "raised_at", "n", "usual").collect()]
    assert len(want) > 5 and len(got) == len(want) and set(got) == want


def test_each_alert_is_raised_once(spark):
    rows, log = sorted(made_up(), key=lambda r: r[1]), tempfile.mkdtemp(prefix="run-") + "/alerts"
    for upto in (len(rows) // 2, len(rows), len(rows)):
        raised = alerts.raise_alerts(found(spark, rows[:upto]), log)
    got = [tuple(r) for r in raised.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_alerts(rows)


def test_no_postings(spark):
    assert alerts.raise_alerts(found(spark, []), tempfile.mkdtemp(prefix="run-") + "/alerts").count() == 0
