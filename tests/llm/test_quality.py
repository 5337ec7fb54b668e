"""Quality scores: accuracy on documents whose labels were held out, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hirelens.llm.quality import FEATURES, THRESHOLD, document_quality, fit_ranker, keep_good, learn_quality, score_quality, text_features

SCHEMA = "doc_id long, text string, quality string"
GOOD = "The {0} of a quiet river and the old mill by its {1} bank were drawn by many."
BAD = "BUY {0}!!! NOW!!! BUY {0}!!! NOW!!! $$$ {1} ***"


def test_held_out_accuracy(spark, sf001):
    rows = {r.doc_id: r for r in document_quality(spark, sf001).collect()}
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null").collect()
    held = [(rows[r.doc_id], r.quality) for r in labels if rows[r.doc_id].held_out]
    assert len(rows) == 1000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= THRESHOLD) for r in rows.values())
    assert np.mean([r.predicted == q for r, q in held]) >= 0.95
    good, bad = ([r.score for r, q in held if q == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) >= 0.98


def test_odd_rows_keep_their_columns(spark):
    rows = [(i, (GOOD if i % 2 else BAD).format("x" * (i % 9), i), str(i)) for i in range(80)]
    odd = [(100, None, None), (101, "", "a"), (None, "  \n", None), (102, GOOD * 5000, "b"), (1, GOOD, "again")]
    df = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "9 AS score", "text AS _text", "true AS good")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (5, None), (7777, 0)], "doc_id long, quality int")
    ranker = learn_quality(df, labels)
    kept = keep_good(df, ranker)
    assert kept.columns == df.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {i for i in range(80) if i % 2} | {102} <= set(ids) and not {i for i in range(80) if i % 2 == 0} & set(ids)
    assert ids.count(1) == 2
    assert score_quality(df, ranker).where("score between 0 and 1").count() == 85


def test_without_preferences_all_documents_are_at_the_threshold(spark):
    ranker = fit_ranker(np.zeros((0, len(FEATURES))), np.zeros(0, bool))
    assert np.allclose(ranker.scores(text_features(pa.array([b"a b", None]))), THRESHOLD)
    none = spark.createDataFrame([], SCHEMA)
    assert score_quality(none, learn_quality(none, none.selectExpr("doc_id", "1 AS quality"))).count() == 0
