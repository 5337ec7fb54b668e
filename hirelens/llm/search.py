"""Exact nearest vectors by inner product: three phases with a uniform threshold.

A vector's components are cut into slices, and the score of a pair is the sum
of its partial scores, one for each slice. Every block of vectors keeps these
lists where it lies; only short lists are gathered:

1. each block sends, for each query, the totals of the rows that lead one of
   its lists. The k-th best total of all blocks is the cutoff: at least k rows
   reach it, so no row below it can be among the k best;
2. the cutoffs go back to the blocks. A row whose partial scores all lie below
   cutoff / slices can't reach the cutoff, so each block collects only the rows
   that reach it in some slice;
3. the totals of the rows collected are worked out exactly, and a block's k best
   at or above the cutoff go into the final ranking.

Queries are a table in the shared folder that tasks read in small batches, so
neither the vectors nor the queries need to fit in a task or in Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import file_system, read_table
from hirelens.session import scratch_path

SLICES = 2
QUERY_BATCH = 256
NONE = np.iinfo(np.int64).min  # below any score

Batches = Iterable[pa.RecordBatch]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each vector, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """Inner products of all queries with all vectors, slice by slice, as 64-bit integers."""
    width = min(queries.shape[1], vectors.shape[1])
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
    kind = np.float64 if most < 2**53 else np.int64  # floating-point products are exact up to there, and much faster
    a, b = queries[:, :width].astype(kind), vectors[:, :width].astype(kind)
    return [(a[:, s] @ b[:, s].T).astype(np.int64) for s in np.array_split(np.arange(width), SLICES)]


def _pairs(batches: Batches, queries: str, columns: list[str]) -> Iterator[tuple]:
    """Each block of vectors with each batch of queries, and the scores of their pairs by slice."""
    system, path = file_system(queries)
    files = [f.path for f in system.get_file_info(FileSelector(path)) if f.path.endswith(".parquet")]
    for block in batches:
        vectors = _matrix(block.column("vector"))
        for file in sorted(files):
            for batch in pq.ParquetFile(system.open_input_file(file)).iter_batches(QUERY_BATCH, columns=["row", "vector", *columns]):
                partial = _partial_scores(_matrix(batch.column("vector")), vectors)
                own = batch.column("row").to_numpy()[:, None] == block.column("row").to_numpy()
                yield block, batch, partial, own


def _leaders(queries: str, k: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def lead(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block, batch, partial, own in _pairs(batches, queries, []):
            listed = np.zeros(own.shape, bool)
            first = max(0, block.num_rows - k - 1)  # one more than k: the query itself may be among them
            for scores in partial:
                np.put_along_axis(listed, np.argpartition(scores, first, axis=1)[:, first:], True, axis=1)
            totals = np.where(listed & ~own, sum(partial), NONE)
            best = np.sort(totals, axis=1)[:, -k:]
            query, _ = np.nonzero(best != NONE)
            yield pa.RecordBatch.from_pydict({"query": batch.column("row").to_numpy()[query], "score": best[best != NONE]})

    return lead


def _resolve(queries: str, k: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def resolve(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block, batch, partial, own in _pairs(batches, queries, ["id", "cutoff"]):
            cutoff = batch.column("cutoff").to_numpy()[:, None]
            enough = np.zeros(own.shape, bool)
            for scores in partial:
                enough |= scores >= np.ceil(cutoff / SLICES)
            enough |= cutoff == NONE
            total = sum(partial)
            query, vector = np.nonzero(enough & (total >= cutoff) & ~own)
            score, ids, rows = total[query, vector], block.column("id").to_numpy()[vector], block.column("row").to_numpy()[vector]
            order = np.lexsort((rows, ids, -score, query))
            starts = np.searchsorted(query, np.arange(batch.num_rows))  # np.nonzero lists the queries in order
            order = order[np.arange(len(order)) - starts[query[order]] < k]
            yield pa.RecordBatch.from_pydict(
                {
                    "query": batch.column("row").to_numpy()[query[order]],
                    "query_id": batch.column("id").to_numpy()[query[order]],
                    "row": rows[order],
                    "vec_id": ids[order],
                    "score": score[order],
                }
            )

    return resolve


def top_k(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the highest inner products.

    ``vectors`` has id (long) and vector (array of long); ``is_query`` is a
    condition on it. Returns query_id, rank from 1, vec_id and score, ties going
    to the smaller id; all other rows if there are fewer than ``k``. Rows with a
    null vector or a null component take no part, a shorter vector counts as
    filled up with zeros, and each of several rows with one id is a row of its
    own. Scores must fit into 64 bits.
    """
    spark = vectors.sparkSession
    whole = F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    path, asked, limited = (scratch_path(spark, name) for name in ("vectors", "queries", "cutoffs"))
    numbered = vectors.where(whole).select("id", "vector", is_query.alias("is_query")).withColumn("row", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    rows = spark.read.schema(numbered.schema).parquet(path)
    queries = rows.where("is_query").drop("is_query")
    queries.write.parquet(asked)
    blocks = rows.select("row", "id", "vector")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"))
    leaders = blocks.mapInArrow(_leaders(asked, k), "query long, score long")
    cutoffs = leaders.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k).select(F.col("query").alias("row"), F.col("score").alias("cutoff"))
    queries.join(cutoffs, "row", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(int(NONE)))).write.parquet(limited)
    found = blocks.mapInArrow(_resolve(limited, k), "query long, query_id long, row long, vec_id long, score long")
    final = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by integer inner product.

    Components x become floor(1024 * x); vectors that are null or hold null or
    non-finite components take no part.
    """
    embeddings = read_table(spark, folder, "embeddings")
    real = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists(real, lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(real, lambda x: F.floor(x * 1024))
    return top_k(embeddings.where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector")), F.col("id") % 100 == 0)
