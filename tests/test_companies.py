"""Spellings and sizes of employers, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from hirelens.operators.companies import company_spellings, folded_name, size_at_posting
from hirelens.sources.tables import read_feed, read_postings


def test_folding_keeps_only_letters_and_marks():
    same = ["Café  Noir", "CAFE NOIR", " café noir ", "Cafe　Noir\n"]
    assert {folded_name(n) for n in same} == {"cafe noir"}
    assert folded_name("C.A.F.E. Noir") == "c.a.f.e. noir"
    assert folded_name(" ") == ""
    assert folded_name("a\x1fb") == "a\x1fb"  # a control character, not white space


def spelled(companies):
    counts = Counter(c for c in companies if c is not None)
    groups = {}
    for name, n in counts.items():
        groups.setdefault(folded_name(name), []).append((-n, name))
    return sorted((s, min(g)[1], -n, -sum(m for m, _ in g)) for g in groups.values() for n, s in g)


def test_spellings(spark, sf0001):
    names = ["Acme", "ACME", "acme ", "acme ", None, "Ácme", "Other", ""]
    df = spark.createDataFrame([(n,) for n in names], "company string")
    assert sorted(tuple(r) for r in company_spellings(df).collect()) == spelled(names)
    assert company_spellings(df.limit(0)).count() == 0
    postings = read_postings(spark, sf0001)
    want = spelled([r.company for r in postings.select("company").collect()])
    got = sorted(tuple(r) for r in company_spellings(postings).collect())
    assert got == want
    assert len(got) > len({company for _, company, _, _ in got})


def sizes(feed, postings):
    """feed: posting_id -> (company, posted_at)."""
    out = []
    for i, (company, at) in feed.items():
        earlier = sum(c == company and t is not None and t < at for c, t in feed.values()) if company is not None and at else None
        out.append((i, None if earlier is None else earlier + postings[company]))
    return sorted(out)


def test_sizes_at_posting(spark, sf0001):
    rng = random.Random(5)
    moments = [dt.datetime(2026, 1, 5, 12, 0, s) for s in range(20)] + [None]
    feed = {i: (rng.choice(["hot", "hot", "hot", "Hot", "b", None]), rng.choice(moments)) for i in range(300)}
    rows = [(i, *v) for i, v in feed.items()] + [(i, *feed[i]) for i in range(0, 300, 7)]
    before = ["hot"] * 5 + ["unseen", None]
    df = spark.createDataFrame(rows, "posting_id long, company string, posted_at timestamp").repartition(3)
    snapshot = spark.createDataFrame([(c,) for c in before], "company string")
    assert sorted((r.posting_id, r.earlier_n) for r in size_at_posting(df, snapshot).collect()) == sizes(feed, Counter(before))
    assert size_at_posting(df.limit(0), snapshot).count() == 0
    feed = {r.posting_id: (r.company, r.posted_at) for r in read_feed(spark, sf0001).collect()}
    postings = read_postings(spark, sf0001)
    want = sizes(feed, Counter(r.company for r in postings.select("company").collect()))
    assert sorted((r.posting_id, r.earlier_n) for r in size_at_posting(read_feed(spark, sf0001), postings).collect()) == want
