"""Text rules: minimum years of experience and skill tokens, on hand-made values."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from hirelens.functions.text import COMMA_SPLIT, PUNCT_SPLIT, min_year, skill_tokens

MIN_YEAR_CASES = [
    ("1-3 Yrs", "1"),
    ("10-2", "10"),
    ("03 Yrs", "03"),
    ("-2", "2"),
    ("1.5", "1"),
    ("none", "0"),
    ("٣ Yrs", "0"),
    ("", "0"),
    ("99999999999", "99999999999"),
    ("null Yrs of Exp", "0"),
    (None, "0"),
]

TOKEN_CASES = [
    ("C++, C#", ["c", "c"]),
    (".NET", ["net"]),
    ("R&D_ops", ["r", "d", "ops"]),
    ("Power  BI", ["power  bi"]),
    ("\tJava\n", ["java"]),
    ("a,\u000bb", ["a", "b"]),
    ("a, ,b", ["a", "b"]),
    ("a, ,b", ["a", " ", "b"]),
    ("a،b", ["a،b"]),
    ("a–b", ["a–b"]),
    (",,--", []),
    ("", []),
    (None, []),
    ("SQL, sql ,SQL", ["sql", "sql", "sql"]),
    ("  Excel ,  E-Commerce  ", ["excel", "e", "commerce"]),
]


def test_min_year(spark):
    df = spark.createDataFrame(MIN_YEAR_CASES, "years_exp string, want string")
    got = df.select(min_year("years_exp").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_skill_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "skills string")
    got = [r.tokens for r in df.select(skill_tokens("skills").alias("tokens")).collect()]
    assert got == [want for _, want in TOKEN_CASES]


@pytest.mark.parametrize(
    "text,want",
    [("C++, C#", ["c++", "c#"]), ("ASP.NET ,Node.js", ["asp.net", "node.js"]), (",, ,", []), (None, [])],
)
def test_comma_only_tokens(spark, text, want):
    df = spark.createDataFrame([(text,)], "skills string")
    assert df.select(skill_tokens("skills", COMMA_SPLIT).alias("t")).first().t == want


def test_token_expression_stays_in_jvm(spark):
    df = spark.createDataFrame([("a, b",)], "skills string").select(F.explode(skill_tokens("skills")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_splitting_equals_the_plain_rule(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(" \t\n,-;ab\x00\x1f") for _ in range(rng.randrange(14))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "skills string")
    blank = " \t\n\x0b\f\r"
    low = "".join(map(chr, range(33)))
    for pattern, marks in ((PUNCT_SPLIT, "[,;-]"), (COMMA_SPLIT, ",")):
        want = [[w for p in re.split(marks, t.strip(low)) if (w := p.strip(blank)).strip("\x1c\x1d\x1e\x1f" + blank)] for t in texts]
        assert [r.t for r in df.select(skill_tokens("skills", pattern).alias("t")).collect()] == want


def test_long_blank_runs_take_linear_time(spark):
    # Were each place of a run tried as a start, this would take hours.
    run = " " * 1_000_000
    df = spark.createDataFrame([(f"{run}a{run}b,{run}c{run}",)], "skills string")
    assert df.select(skill_tokens("skills").alias("t")).first().t == [f"a{run}b", "c"]
