"""Boilerplate lines, against exact counts of sites."""

from __future__ import annotations

from collections import defaultdict

from hirelens.llm.boilerplate import SHORTEST, cleaned_documents, remove_boilerplate

SPACE = " \t\n\x0b\x0c\r"


def runs(text):
    """Places of the lines in each shortest run of SHORTEST characters, down and up from every line, and its text."""
    lines = [(i, line.strip(SPACE)) for i, line in enumerate((text or "").split("\n")) if line.strip(SPACE)]
    for way in (1, -1):
        for k in range(len(lines)):
            for end in range(k, len(lines) if way == 1 else -1, way):
                run = lines[k : end + 1] if way == 1 else lines[end : k + 1]
                if len("\n".join(line for _, line in run)) >= SHORTEST:
                    yield [i for i, _ in run], (way if len(run) > 1 else 0, *(line for _, line in run))
                    break


def expected(docs, sites=10):
    """docs: (doc_id, text, source)."""
    found = defaultdict(set)
    for _, text, source in docs:
        for _, run in runs(text):
            found[run].add(source)
    out = []
    for doc, text, _ in docs:
        lines = (text or "").split("\n")
        gone = {i for places, run in runs(text) if len(found[run]) >= sites for i in places}
        kept = [line for i, line in enumerate(lines) if i not in gone]
        out.append((doc, "\n".join(kept) if text is not None else None, len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_short_lines_go_with_their_neighbours_only(spark):
    menu = "Home\nNews\n\n Jobs \nContact us\nPrivacy policy"
    docs = [(i, f"{menu}\nunlike any other text {i}\nThe end.\nand more of this text {i}\nAll rights of this site are reserved\nImprint", f"s{i}") for i in range(12)]
    got = remove_boilerplate(spark.createDataFrame(docs, "doc_id long, text string, source string")).select("doc_id", "text", "n_lines", "n_removed").collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(docs)
    assert {r.text for r in got} == {f"\nunlike any other text {i}\nThe end.\nand more of this text {i}" for i in range(12)}


def test_exact_around_the_limit_and_odd_rows(spark):
    docs = [
        (n * 100 + i, f"  line that stands on {n:03} sites \t\nown text {n} {i}\n\nshort {n}", None if i == 0 else f"s{i}")
        for n in (1, 8, 9, 10, 11, 12, 60)
        for i in range(n)
    ]
    docs += [(9000 + i, "a refrain of one single site\n" * 3, "s1") for i in range(50)]
    docs += [(9100, None, "s2"), (9101, "", None), (9102, "x" * 100_000 + "\nline that stands on 060 sites", ""), (None, "line that stands on 060 sites", "s1"), (1, "line that stands on 060 sites", "s3")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS key", "2 AS n_lines", "'x' AS site")
    got = remove_boilerplate(df.repartition(5))
    assert got.columns == ["doc_id", "text", "source", "key", "site", "n_lines", "n_removed"]
    assert sorted((tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_removed").collect()), key=str) == expected(docs)
    assert remove_boilerplate(df.limit(0)).count() == 0


def test_whole_table(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()]
    got = sorted((tuple(r) for r in cleaned_documents(spark, sf001).collect()), key=str)
    assert got == expected(docs)
    assert any(r[3] for r in got)


def test_long_blank_runs_take_linear_time(spark):
    text = f"one line{' ' * 1_000_000}and its end{' ' * 1_000_000}\n"
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")
    assert remove_boilerplate(docs).first().text == text
