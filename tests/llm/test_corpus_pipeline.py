"""Every stage of the corpus pipeline on its own input, and all of them in a row."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, run
from hirelens.session import checkpoint_root

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_take_effect_and_keep_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    ids = [r.doc_id for r in docs.select("doc_id").collect()]
    for name, stage in STAGES[:-1]:
        out = corpus_pipeline.materialise(stage(spark, docs, sf001), "test-stage")
        assert out.columns == COLUMNS
        kept = [r.doc_id for r in out.select("doc_id").collect()]
        assert set(kept) < set(ids)
        if name == "quality":
            assert sum(labels.get(i) == 1 for i in kept) > 0.98 * sum(labels.get(i) == 1 for i in ids)
            assert sum(labels.get(i) == 0 for i in kept) < 0.1 * sum(labels.get(i) == 0 for i in ids)
        assert (len(kept) > len(set(kept))) == (name == "mixing")
        docs, ids = out, kept
    rows = STAGES[-1][1](spark, docs, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    assert max(r.start + r.n_tokens for r in rows) == sum(r.n_tokens for r in rows)


@pytest.mark.parametrize("stage", [s for _, s in STAGES], ids=[n for n, _ in STAGES])
def test_stages_take_odd_rows_and_no_rows(spark, sf0001, stage):
    odd = [(None, None, None, None, None), (1, "", None, None, 0), (1, "", None, None, 0), (2, "word " * 50_000, "en", "a", None), (3, "one two three", "en", "a", 13)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    docs = spark.createDataFrame(odd, schema).selectExpr("*", "1 AS row", "'x' AS score")
    out = stage(spark, docs, sf0001)
    assert len(out.collect()) <= 2 * len(odd)
    assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_whole_run_leaves_only_its_results(spark, sf0001):
    root = Path(checkpoint_root(spark))
    before = set(root.iterdir())
    assert run(spark, sf0001).count() > 0
    tables = [m[1] for path in set(root.iterdir()) - before if (m := re.fullmatch("(.+)-[0-9a-f]{32}", path.name))]
    assert sorted(tables) == sorted(name.replace(" ", "-") for name, _ in STAGES)
