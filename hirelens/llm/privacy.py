"""Personal data in texts: labelers vote on candidate spans, and a classifier learns from their votes.

No labelled examples are needed. Patterns propose spans of each kind. Four
labelers vote for or against each one or abstain: its exact form, a gazetteer of
known parts, the words before it, and signs of filler. Expectation-maximisation
finds how reliable each labeler is for each kind of data, and so the probability
that a span with given votes is real. A logistic classifier over votes, kind and
shape is trained on these probabilities and decides.

Spans of the kinds in BASE that pass their exact checks are always kept; the
classifier decides on the others, of which it only sees those that at least one
labeler votes for: capital letters alone don't make a name.

Everything that touches texts or spans is a column expression. Only counts of
vote patterns, whose number is bounded, reach Spark's driver for the fit.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import materialise, read_table

# Candidate patterns. Possessive quantifiers and look-behinds find the same
# matches as plain ones, but in time proportional to the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
    "name": r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+(?![\p{L}\p{N}])",
}
BASE = ("email", "ip", "card", "phone")
KINDS = tuple(PATTERNS)
# A text without a character of these can't hold the kind, and is not searched for it.
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+", "secret": "[0-9]", "name": r"\p{Lu}"}

# Exact forms of real data.
FORMS = {
    "email": r"^[A-Za-z0-9][^@]*@[^@]+\.[A-Za-z]{2,}$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+[1-9]",
    "secret": r"^(?=.*[0-9])(?=.*[A-Za-z])(?!.*[-/_].*[-/_]).{24,}$",
}
# Capitalised phrases that aren't people: a word twice, function words, and words that end the names of things.
NO_NAME = (
    r"(?<!\p{L})(\p{L}+) (?:\p{L}+ )?\1(?!\p{L})"
    r"|(?<!\p{L})(?:An|And|As|At|But|By|For|From|He|How|If|In|Is|It|Not|Of|On|Or|She|That|The|They|This|To|We|What|When|Where|Who|Why|With|You"
    r"|Das|Der|Die|Ein|Eine|Ist|Mit|Und|Von|Zu|Des|Est|Et|La|Le|Les|Une|El|Las|Los|Una)(?!\p{L})"
    r"|(?<!\p{L})(?:Act|Agreement|Airport|Association|Avenue|Bank|Bridge|Church|City|College|Commons|Company|Corporation|Council|County|Court|Department"
    r"|Foundation|Government|Group|Hospital|House|Institute|Island|Library|License|Licence|Ministry|Museum|Ocean|Office|Party|Policy"
    r"|Public|Republic|River|Road|School|Sea|Services?|Society|Software|Square|States?|Street|Terms|Union|University|Version|War)(?!\p{L})"
)
# Gazetteers: endings of addresses, calling codes and prefixes of keys.
LISTED = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|nl|pl|ch|at|br|mx|jp|cn|in|au|ca)$",
    "ip": r"^(?:10|192\.168|172\.(?:1[6-9]|2[0-9]|3[01]))\.",
    "card": r"^(?:4[0-9]{3}|5[1-5][0-9]{2}|3[47][0-9]{2}|6011)",
    "phone": r"^\+(?:1|7|20|27|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:AKIA|ghp_|sk-|xox|eyJ|AIza)|^[0-9a-f]{32}$|^[0-9a-f]{40}$|^[0-9a-f]{64}$",
}
# Frequent given names, where the caller has no larger table of them.
GIVEN_NAMES = (
    "Ahmed Aisha Alexander Ali Alice Amina Ana Anders Andrea Andrew Anna Antonio Barbara Ben Carlos Carmen Charles Chen Christian Claire "
    "Daniel David Elena Elizabeth Emily Emma Eva Fatima Francesco Frank George Giulia Hannah Hans Hassan Helen Henry Ibrahim Ines Ivan "
    "Jack James Jan Jane Jean Jennifer John Jorge Jose Joseph Juan Julia Karen Karl Katarina Khaled Laura Layla Li Linda Lisa Louis Lucas "
    "Lucia Luis Manuel Maria Marie Mark Martin Mary Matthew Michael Miguel Mohamed Mona Nancy Nina Noah Nour Olga Oliver Omar Pablo Patricia "
    "Paul Pedro Peter Pierre Priya Rachel Rahul Richard Robert Sara Sarah Simon Sofia Sophie Stefan Susan Thomas Wei William Yusuf"
).split()
# Words that announce a kind, at most 40 characters before it.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|login|from)\b",
    "card": r"(?i)\b(?:card|credit|visa|mastercard|amex|tarjeta|carte|karte)\b",
    "phone": r"(?i)\b(?:phone|call|tel|fax|mobile|cell|whatsapp)\b",
    "secret": r"(?i)\b(?:token|key|secret|password|passwd|pwd|credential|bearer)\b\W*$",
    "name": r"(?i)\b(?:name is|mr|mrs|ms|dr|dear|signed|regards|sincerely)\b\W*$",
}
FILLER = r"(.)\1{5}|123456|abcdef|(?i)example|xxxx|test"
LABELERS = ("form", "listed", "cue", "filler")
AROUND = 40
ACCEPT = 0.5


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _passes(kind: str, span: Column) -> Column:
    """The exact check of a kind in BASE."""
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
        return F.forall(F.split(span, r"\."), lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= "255")))
    if kind in ("card", "phone"):
        fewest, most = (12, 19) if kind == "card" else (9, 15)
        enough = F.length(_digits(span)).between(fewest, most)
        return enough & F.when(enough, F.call_function("luhn_check", _digits(span))).otherwise(False) if kind == "card" else enough
    return F.lit(True)


def _found(kind: str, text: Column) -> Column:
    """Matches of one kind in order: the span, the length of the text since the last one, and what stands before it."""
    pattern = F.lit(PATTERNS[kind])
    spans, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, PATTERNS[kind], -1)
    each = F.zip_with(
        spans, F.slice(gaps, 1, F.size(spans)),
        lambda span, gap: F.struct(F.lit(kind).alias("kind"), span.alias("span"), F.length(gap).alias("gap"), F.right(gap, F.lit(AROUND)).alias("before")),
    )
    return F.when(text.rlike(NEEDS[kind]), each).otherwise(F.array().cast("array<struct<kind:string,span:string,gap:int,before:string>>"))


def candidate_spans(docs: DataFrame, given_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Document rows (row, doc_id), and candidates: row, kind, span, before, start, stop, base, given.

    Places count code points from 0; ``stop`` is the first after the span.
    ``given`` tells names that begin with one of ``given_names`` (column name).
    """
    first = given_names.select(F.col("name").cast("string").alias("first")).distinct().withColumn("given", F.lit(True))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    matches = docs.select("doc_id", text.alias("text")).select("doc_id", *[_found(k, F.col("text")).alias(f"found_{k}") for k in KINDS])
    rows = materialise(matches.withColumn("row", F.monotonically_increasing_id()), "span-candidates")
    each = None
    for kind in KINDS:
        one = rows.select("row", F.posexplode(f"found_{kind}").alias("n", "found")).select("row", "n", "found.*")
        if kind == "name":
            one = one.withColumn("first", F.substring_index("span", " ", 1)).join(first, "first", "left").drop("first")
        else:
            one = one.withColumn("given", F.lit(False))
        each = one if each is None else each.unionByName(one)
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("gap") + F.length("span")).over(so_far)
    placed = each.withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("span"))
    base = F.lit(False)
    for kind in BASE:
        base = F.when(F.col("kind") == kind, _passes(kind, F.col("span"))).otherwise(base)
    return rows.select("row", "doc_id"), placed.select("row", "kind", "span", "before", "start", "stop", base.alias("base"), F.coalesce("given", F.lit(False)).alias("given"))


def _by_kind(patterns: dict[str, str], text: Column) -> Column:
    out = F.lit(False)
    for kind, pattern in patterns.items():
        out = F.when(F.col("kind") == kind, text.rlike(pattern)).otherwise(out)
    return out


def cast_votes(spans: DataFrame) -> DataFrame:
    """Add a column for each labeler: 1 for real data, -1 against, 0 to abstain; and the span's shape."""
    span, name = F.col("span"), F.col("kind") == "name"
    # Any two capitalised words have the form of a name, so that says nothing for one.
    return spans.select(
        "*",
        F.when(name, F.when(span.rlike(NO_NAME), -1).otherwise(0)).when(_by_kind(FORMS, span), 1).otherwise(-1).alias("form"),
        F.when(F.col("given") | _by_kind(LISTED, span), 1).otherwise(0).alias("listed"),
        F.when(_by_kind(CUES, F.col("before")), 1).otherwise(0).alias("cue"),
        F.when(span.rlike(FILLER), -1).otherwise(0).alias("filler"),
        F.least(F.floor(F.length("span") / 8), F.lit(7)).cast("int").alias("size"),
        F.round(3 * F.length(_digits(span)) / F.length("span")).cast("int").alias("digits"),
    )


def label_probabilities(patterns: list[tuple[tuple[int, ...], float]], turns: int = 50) -> list[float]:
    """Expectation-maximisation: for each pattern of votes (votes, count), the probability that it is real data.

    Labelers count as independent given the truth. They start as mostly right,
    and each vote keeps a small share, so that no probability becomes 0 or 1.
    """
    share = 0.5
    labelers = range(len(patterns[0][0]))
    rates = [{(v, t): 1 / 3 + 0.2 * v * (1 if t else -1) for v in (-1, 0, 1) for t in (0, 1)} for _ in labelers]
    for _ in range(turns):
        real = []
        for votes, _count in patterns:
            odds = math.log(share / (1 - share)) + sum(math.log(rates[k][v, 1] / rates[k][v, 0]) for k, v in enumerate(votes))
            real.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
        weights = {t: [n * (p if t else 1 - p) for (_, n), p in zip(patterns, real)] for t in (0, 1)}
        total = {t: sum(w) for t, w in weights.items()}
        share = (total[1] + 1) / (total[0] + total[1] + 2)
        rates = [
            {(v, t): (sum(w for (votes, _), w in zip(patterns, weights[t]) if votes[k] == v) + 1 + 0.6 * v * (1 if t else -1)) / (total[t] + 3) for v in (-1, 0, 1) for t in (0, 1)}
            for k in labelers
        ]
    return real


def _inputs() -> list[Column]:
    """What the classifier sees of a span: its kind, votes and shape."""
    return [*((F.col("kind") == k).cast("double") for k in KINDS), *(F.col(v).cast("double") for v in LABELERS), F.col("size") / 8, F.col("digits") / 3]


def train_classifier(voted: DataFrame) -> list[float]:
    """Weights of the inputs, fitted to the probabilities that the votes give for each kind."""
    shape = ["kind", *LABELERS, "size", "digits"]
    # At most 6 kinds, 2 * 2 * 2 * 2 votes, 8 sizes and 4 shares of digits.
    counted = voted.groupBy(*shape).agg(F.count(F.lit(1)).alias("n")).select(*shape, "n", F.array(*_inputs()).alias("inputs")).orderBy(*shape).collect()
    inputs, real, counts = [], [], []
    for kind in KINDS:
        rows = [r for r in counted if r["kind"] == kind]
        if rows:
            inputs += [r["inputs"] for r in rows]
            real += label_probabilities([(tuple(r[v] for v in LABELERS), float(r["n"])) for r in rows])
            counts += [float(r["n"]) for r in rows]
    x, y, n = np.array(inputs, float).reshape(-1, len(_inputs())), np.array(real), np.array(counts)
    weights = np.zeros(x.shape[1])
    for _ in range(25 if len(n) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - 0.1 * weights
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights.tolist()


def personal_data(docs: DataFrame, given_names: DataFrame | None = None) -> DataFrame:
    """Personal data of each document row: doc_id and spans, an array of (start, kind, stop, base, probability).

    ``docs`` has doc_id and text; other columns are ignored, a null text is
    empty, and rows that repeat a doc_id are documents of their own. Spans are
    in order of their start, then of KINDS; places count code points from 0.

    ``given_names`` (column name) is the gazetteer of names of people; the built-in
    one holds the most frequent ones only. A person is found if the name begins
    with one of them or if the words before announce it.
    """
    if given_names is None:
        given_names = docs.sparkSession.createDataFrame([(n,) for n in GIVEN_NAMES], "name string")
    rows, spans = candidate_spans(docs, given_names)
    voted = materialise(cast_votes(spans), "span-votes")
    strength = F.lit(0.0)
    for weight, value in zip(train_classifier(voted), _inputs()):
        strength = strength + F.lit(float(weight)) * value
    probability = 1 / (1 + F.exp(-strength))
    added = ~F.col("kind").isin(*BASE) & (F.greatest(*LABELERS) > 0) & (F.col("probability") >= ACCEPT)
    chosen = voted.withColumn("probability", probability).where(F.col("base") | added)
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    item = F.struct("start", order.alias("order"), "kind", "stop", "base", "probability")
    listed = chosen.groupBy("row").agg(F.sort_array(F.collect_list(item)).alias("spans"))
    return rows.join(listed, "row", "left").select("doc_id", F.coalesce("spans", F.array().cast(listed.schema["spans"].dataType)).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def document_privacy(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the exact matches, and all spans."""
    found = personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{k}") for k in BASE]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
