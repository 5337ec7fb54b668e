"""Sets of skills that employers often require together.

Only skills that are common themselves can be part of a bundle. Bundles are found by
size: sets of one more skill are candidates if all their parts are common, and a pass
over the postings counts them. A task keeps one bit for each skill and posting, so it
counts a candidate for eight postings at a time, however long their lists are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import COMMA_SPLIT, skill_tokens
from hirelens.session import cut_lineage

TOGETHER = 4 << 20  # bytes of candidates' bits that are held at once

Batches = Iterable[pa.RecordBatch]


def _count(candidates: np.ndarray) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """How many postings (column ``codes``) name all skills of each candidate, a row of skill numbers."""

    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(candidates), np.int64)
        for batch in batches:
            lists = batch.column("codes")
            named = np.zeros((int(candidates.max()) + 1, batch.num_rows), bool)
            codes = lists.flatten().to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            known = codes < len(named)
            named[codes[known], rows[known]] = True
            bits = np.packbits(named, axis=1)
            step = max(1, TOGETHER // max(1, bits.shape[1]))
            for start in range(0, len(candidates), step):
                part = candidates[start : start + step]
                both = reduce(np.bitwise_and, (bits[column] for column in part.T))
                totals[start : start + step] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"items": pa.array(candidates.tolist(), pa.list_(pa.int32())), "n": totals})

    return count


def _candidates(found: list[tuple[int, ...]]) -> np.ndarray:
    """Sets of one more skill, in ascending order, whose parts are all in ``found``."""
    known, by_start = set(found), {}
    for items in sorted(found):
        by_start.setdefault(items[:-1], []).append(items[-1])
    longer = (
        (*start, a, b) for start, ends in by_start.items() for i, a in enumerate(ends) for b in ends[i + 1 :]
    )
    return np.array([c for c in longer if all(c[:i] + c[i + 1 :] in known for i in range(len(c) - 2))], np.int32)


def skill_bundles(postings: DataFrame, smallest: int = 3, share: float = 0.01, fewest: int = 10) -> DataFrame:
    """Sets of ``smallest`` or more skills that many postings name: ``(bundle, size, n)``.

    Skills are split on commas only. A bundle is named by at least ``share`` of all
    postings, those without skills included, and by at least ``fewest``; ``bundle``
    lists its skills in order of code points. Every part of a bundle of that size is
    a bundle too.
    """
    lists = cut_lineage(postings.select(F.array_distinct(skill_tokens("skills", COMMA_SPLIT)).alias("skills")))
    total = lists.count()
    least = max(fewest, math.ceil(total * share - 1e-6))
    counts = lists.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    # At most as many as a posting names on average, divided by the share.
    common = sorted(r.skill for r in counts.where(F.col("n") >= least).select("skill").collect())
    names = F.array(*map(F.lit, common)) if common else F.array().cast("array<string>")
    codes = F.transform(F.array_intersect("skills", names), lambda skill: F.array_position(names, skill).cast("int") - 1)
    coded = cut_lineage(lists.select(codes.alias("codes")).where(F.size("codes") >= max(2, smallest)))
    levels, found = [], [(code,) for code in range(len(common))]
    while len(candidates := _candidates(found)):
        counted = coded.mapInArrow(_count(candidates), "items array<int>, n long").groupBy("items").agg(F.sum("n").alias("n"))
        level = cut_lineage(counted.where(F.col("n") >= least))
        found = [tuple(r.items) for r in level.select(F.col("items")).collect()]
        if candidates.shape[1] >= smallest:
            levels.append(level)
    if not levels:
        levels = [postings.sparkSession.createDataFrame([], "items array<int>, n long")]
    bundle = F.array_join(F.transform("items", lambda code: F.get(names, code)), ", ")
    return reduce(DataFrame.unionByName, levels).select(bundle.alias("bundle"), F.size("items").alias("size"), "n")
