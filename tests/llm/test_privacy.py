"""Personal data: exact spans against Python's regular expressions, and what the votes add.

All addresses, numbers and tokens here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from hirelens.llm.privacy import document_privacy, label_probabilities, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def real(kind, span):
    digits = re.sub("[^0-9]", "", span)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in span.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def expected(text):
    found = [(m.start(), n, k, m.end()) for n, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if real(k, m[0])]
    return [(k, a, b) for a, _, k, b in sorted(found)]


def base_of(row):
    return [(s.kind, s.start, s.stop) for s in row.spans if s.base]


def test_exact_spans_in_odd_texts(spark):
    rng = random.Random(9)
    parts = ["a.b", "@", "x-1", ".", "c_d", " ", "+1", "49", " (030) ", "4111 1111 1111 1111", "5500005555555559", "-", "10.0.0.1", "300.1.2.3", "001.002.3.4.5", "é", "😀", "\n", "%", "2", "+"]
    texts = [None, "", "a" * 60_000, "1" * 60_000, "+1" + " " * 60_000, "é@b.c_d@e.f.g 😀 x@y", ("4111-1111-1111-1111 +49 (30) 123456 " * 2000)]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").selectExpr("*", "'x' AS kind", "1 AS row")
    got = {r.doc_id: base_of(r) for r in personal_data(df.repartition(4)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_votes_add_secrets_but_not_long_words(spark):
    rng = random.Random(3)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    word = lambda: "ab".join("".join(rng.choice("lmnorstu") for _ in range(7)) for _ in range(3)) + "7"
    docs = [(i, f'so the token = "{secret()}" was sent') for i in range(60)] + [(100 + i, f"they wrote {word()} about it") for i in range(200)]
    rows = personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in rows}
    assert all(found[i] == [("secret", 16, 56)] for i in range(60))
    assert not any(found[100 + i] for i in range(200))


def test_names_of_people_but_not_of_things(spark):
    # Made-up people; each line says which phrase is a person.
    rng = random.Random(7)
    given, family = ["Maria", "Omar", "Peter", "Zelda"], ["Quillfeather", "Ashgrove", "Dunmoor", "Élan"]
    person = lambda: f"{rng.choice(given)} {rng.choice(family)}"
    lines = [("so it was {} who wrote", True), ("yours, signed {}", True), ("my name is {} and", True), ("dear {}, thanks", True)]
    things = ["Apache License", "General Public License", "And And And", "Orre Orre Orre", "The Maria", "Old Harbour", "Maria Street", "Paul Paul", "Stteen Erachtz"]
    docs, want = [], []
    for i in range(300):
        line, name = rng.choice(lines)[0], person()
        start = len(line.split("{}")[0])
        text = f"{line.format(name)}; under the {rng.choice(things)}, as agreed"
        docs.append((i, text))
        want.append({(start, start + len(name))} if not (name.startswith("Zelda") and line.startswith("so")) else set())
    rows = personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    names = {r.doc_id: {(s.start, s.stop) for s in r.spans if s.kind == "name"} for r in rows}
    assert names == dict(enumerate(want))
    more = spark.createDataFrame([("Zelda",), ("Zelda",), (None,)], "name string")
    rows = personal_data(spark.createDataFrame([(1, "so it was Zelda Dunmoor who wrote")], "doc_id long, text string"), more).collect()
    assert [(s.kind, s.start, s.stop) for s in rows[0].spans] == [("name", 10, 23)]


def test_reliable_labelers_outvote_others():
    rng = random.Random(8)
    counts, truth = {}, {}
    for _ in range(20_000):
        t = rng.random() < 0.3
        votes = tuple((1 if t else -1) * (1 if rng.random() < q else -1) for q in (0.95, 0.9, 0.6, 0.5))
        counts[votes] = counts.get(votes, 0) + 1
        truth[votes] = truth.get(votes, 0) + t
    patterns = sorted(counts.items())
    for (votes, n), p in zip(patterns, label_probabilities(patterns)):
        if n > 300:
            assert abs(p - truth[votes] / n) < 0.1


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a@b.c"), (1, "a@b.c"), (None, "x")], "doc_id long, text string")
    assert sorted(len(r.spans) for r in personal_data(df).collect()) == [0, 1, 1]
    assert personal_data(df.limit(0)).count() == 0


def test_whole_table(spark, sf001):
    rows = {r.doc_id: r for r in document_privacy(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        want, got = expected(r.text), rows[r.doc_id]
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert [got.n_email, got.n_ip, got.n_card, got.n_phone] == [sum(k == kind for k, _, _ in want) for kind in PLAIN]
        assert got.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert set(filter(None, joined.split(","))) <= set(got.spans.split(","))
    assert sum(r.spans.count("secret") for r in rows.values()) > 10
