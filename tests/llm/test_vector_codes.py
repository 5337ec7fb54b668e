"""Vector codes against a plain loop over all entries and all parts."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from hirelens.llm.vector_codes import ENTRIES, PARTS, ROUNDS, Blocks, compress, compressed_embeddings, hilbert_keys

SCHEMA = "id long, label long, vector array<long>"


def expected(rows):
    """rows: (id, components). Codes and errors by row, and the codebooks as [part][entry]."""
    width = len(rows[0][1]) // PARTS
    first = [v for _, v in sorted(rows)[:ENTRIES]]
    books = [[v[p * width : (p + 1) * width] for v in first] for p in range(PARTS)]

    def nearest(part, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), e) for e, entry in enumerate(books[part]))

    def assigned():
        return [[nearest(p, v[p * width : (p + 1) * width]) for p in range(PARTS)] for _, v in rows]

    for _ in range(ROUNDS):
        members = defaultdict(list)
        for (_, v), found in zip(rows, assigned()):
            for p, (_, e) in enumerate(found):
                members[p, e].append(v[p * width : (p + 1) * width])
        for (p, e), points in members.items():
            books[p][e] = [sum(x) // len(points) for x in zip(*points)]
    codes = [(i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found)) for (i, _), found in zip(rows, assigned())]
    return codes, books


@pytest.mark.parametrize(("n", "width", "spread"), [(1, 1, 5), (50, 2, 2), (400, 3, 4), (400, 2, 40_000)])
def test_matches_plain_loop_with_ties_and_repeats(spark, n, width, spread):
    rng = random.Random(n + width)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(PARTS * width)]) for i in range(n)]
    rows += rows[: n // 5] + [(n + i, rows[0][1]) for i in range(n // 4)]
    odd = [(-5, 1, None), (-6, None, [None] * PARTS * width), (-7, 1, [])]
    df = spark.createDataFrame([(i, 1, v) for i, v in rows] + odd, SCHEMA).selectExpr("*", "1 AS code", "2 AS places")
    codes, books = compress(df.repartition(3))
    want, want_books = expected(rows)
    assert sorted((r.id, r.code, r.error) for r in codes.collect()) == sorted(want)
    assert books.tolist() == want_books


def test_no_vectors(spark):
    codes, books = compress(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0
    assert books.size == 0


def test_boxes_spare_most_comparisons():
    rng = np.random.default_rng(0)
    points = rng.integers(-100, 100, (8000, 3))
    blocks = Blocks.build(points)
    assert np.array_equal(blocks.points, points[blocks.places])
    assert blocks.shortlist(points[:ENTRIES]).mean() < 0.25


def test_curve_visits_neighbouring_cells():
    side = np.arange(16)
    cells = np.stack([a.ravel() for a in np.meshgrid(side, side, side)], axis=1) * 64 + np.array([0, 0, 0])
    cells = np.concatenate([cells, [[1023, 1023, 1023]]])  # the box has 1,024 places a side, so cells keep their bits
    path = cells[:-1][np.argsort(hilbert_keys(cells)[:-1])] // 64
    assert set(np.abs(np.diff(path, axis=0)).sum(axis=1)) == {1}


def test_whole_table(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    kept = [r for r in table if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    codes, books = expected([(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in kept])
    by_label = defaultdict(int)
    for r, (_, _, error) in zip(kept, codes):
        by_label[r.label] += error
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    want = [(i, code, error, by_label[r.label], digest) for r, (i, code, error) in zip(kept, codes)]
    assert sorted(tuple(r) for r in compressed_embeddings(spark, sf0001).collect()) == sorted(want)
