"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Vectors are cut into ``PARTS`` equal parts, and every part position has a codebook
of its own, improved in rounds (k-means with integer means). Whole numbers
throughout make the result the same on any number of machines.

Vectors are packed once into slabs, a few thousand in a row of a table. In a slab
each part position is sorted along a Hilbert curve and laid out in flat blocks of
``BLOCK`` neighbouring points, with the box around each block and its sum. In every
round the distances from the boxes to the entries leave a short list of entries
for each block, mostly one to four:

- an entry whose nearest corner is farther than another entry's farthest corner
  can't be nearest to any point of the block;
- a block with one entry left adds its stored sum, without a look at its points;
- all others compare their points with the entries of their list.

Tasks send one sum for each entry, so a round moves a few kilobytes a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.storage import materialise, read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
BLOCK = 32
SLAB = 1 << 13  # vectors; places in a slab fit into 16 bits
KERNEL = 1 << 20  # numbers that one comparison holds at once

Batches = Iterable[pa.RecordBatch]
SLAB_SCHEMA = "ids array<long>, labels array<long>, places binary, points binary, low binary, high binary, sums binary"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Where each point (one a row) lies on a Hilbert curve through the box around all of them.

    The axes are halved as often as 62 bits allow; of more than 62 axes the first 62 count.
    """
    points = points[:, :62]
    axes = points.shape[1]
    bits = min(10, 62 // max(1, axes))
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    x = ((points - low) * ((1 << bits) - 1) // span).T.copy()
    # From the highest bit down, turn each cell's corner so that the curve goes on in its neighbour.
    for bit in 1 << np.arange(bits - 1, 0, -1):
        for axis in range(axes):
            above = (x[axis] & bit) != 0
            swapped = np.where(above, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(above, bit - 1, swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[-1])
    for bit in 1 << np.arange(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = key << 1 | (x[axis] >> bit & 1)
    return key


class Blocks(NamedTuple):
    """One part position of a slab, in the order of the curve."""

    places: np.ndarray  # each point's vector in the slab
    points: np.ndarray  # (points, axes)
    low: np.ndarray  # (blocks, axes)
    high: np.ndarray
    sums: np.ndarray

    @staticmethod
    def build(points: np.ndarray) -> Blocks:
        places = np.argsort(hilbert_keys(points), kind="stable").astype("<u2")
        ordered, starts = points[places], np.arange(0, len(points), BLOCK)
        return Blocks(places, ordered, *(f.reduceat(ordered, starts, axis=0) for f in (np.minimum, np.maximum, np.add)))

    def shortlist(self, entries: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a point of each block: (blocks, entries)."""
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1, keepdims=True)

    def compare(self, listed: np.ndarray, entries: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Points of ``blocks``, their nearest entries (the lower of equally near ones) and squared distances."""
        sizes = listed.sum(axis=1)
        for size in np.unique(sizes[blocks]):
            alike = blocks[sizes[blocks] == size]
            step = max(1, KERNEL // (BLOCK * int(size) * max(1, entries.shape[1])))
            for chosen in (alike[i : i + step] for i in range(0, len(alike), step)):
                short = np.nonzero(listed[chosen])[1].reshape(len(chosen), 1, size)
                at = chosen[:, None] * BLOCK + np.arange(BLOCK)
                points = self.points[np.minimum(at, len(self.points) - 1)]  # the last block may have fewer
                far = ((points[:, :, None] - entries[short]) ** 2).sum(axis=3)
                best = far.argmin(axis=2)
                real = at < len(self.points)
                nearest = np.take_along_axis(np.broadcast_to(short, far.shape), best[..., None], 2)[..., 0]
                yield at[real], nearest[real], far.min(axis=2)[real]


def _pack(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(i, SLAB) for b in batches for i in range(0, b.num_rows, SLAB)):
        vectors = batch.column("vector")
        sizes = np.unique(np.diff(vectors.offsets.to_numpy()))
        if len(sizes) > 1 or sizes[0] % PARTS:
            raise ValueError(f"vectors of {sizes.tolist()} components; all need one number of them, a multiple of {PARTS}")
        matrix = vectors.flatten().to_numpy().reshape(batch.num_rows, PARTS, -1)
        parts = [Blocks.build(matrix[:, part]) for part in range(PARTS)]
        small = next(t for t in ("<i2", "<i4", "<i8") if not len(matrix) or np.iinfo(t).min <= matrix.min(initial=0) and matrix.max(initial=0) <= np.iinfo(t).max)
        packed = {"places": "<u2", "points": small, "low": small, "high": small, "sums": "<i8"}
        columns = {name: [np.stack([getattr(p, name) for p in parts]).astype(kind).tobytes()] for name, kind in packed.items()}
        whole = pa.array([0, batch.num_rows], pa.int32())
        lists = {name: pa.ListArray.from_arrays(whole, batch.column(source)) for name, source in (("ids", "id"), ("labels", "label"))}
        yield pa.RecordBatch.from_pydict({**lists, **columns})


def _slabs(batches: Batches, axes: int) -> Iterator[tuple[dict, list[Blocks]]]:
    """Each slab's row and its part positions."""
    for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
        n = len(row["ids"])
        small = f"<i{len(row['points']) // max(1, n * PARTS * axes)}" if axes else "<i2"
        places = np.frombuffer(row["places"], "<u2").reshape(PARTS, n)
        points = np.frombuffer(row["points"], small).astype(np.int64).reshape(PARTS, n, axes)
        boxes = [np.frombuffer(row[name], kind).astype(np.int64).reshape(PARTS, -(-n // BLOCK), axes) for name, kind in (("low", small), ("high", small), ("sums", "<i8"))]
        yield row, [Blocks(*fields) for fields in zip(places, points, *boxes)]


def _gather(codebooks: np.ndarray) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """For each entry, the number and sum of the points nearest to it."""

    def gather(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for _, parts in _slabs(batches, codebooks.shape[2]):
            for blocks, entries, total, count in zip(parts, codebooks, sums, counts):
                listed = blocks.shortlist(entries)
                settled = listed.sum(axis=1) == 1
                only = listed[settled].argmax(axis=1)
                sizes = np.minimum(BLOCK, len(blocks.points) - np.arange(len(listed)) * BLOCK)
                np.add.at(total, only, blocks.sums[settled])
                np.add.at(count, only, sizes[settled])
                for at, nearest, _ in blocks.compare(listed, entries, np.flatnonzero(~settled)):
                    np.add.at(total, nearest, blocks.points[at])
                    np.add.at(count, nearest, 1)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": counts[part, entry], "total": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    return gather


def _assign(codebooks: np.ndarray) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def assign(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row, parts in _slabs(batches, codebooks.shape[2]):
            n = len(row["ids"])
            code, error = np.zeros((n, PARTS), np.uint8), np.zeros(n, np.int64)
            for part, (blocks, entries) in enumerate(zip(parts, codebooks)):
                listed = blocks.shortlist(entries)
                for at, nearest, far in blocks.compare(listed, entries, np.arange(len(listed))):
                    code[blocks.places[at], part] = nearest
                    error[blocks.places[at]] += far
            yield pa.RecordBatch.from_pydict(
                {
                    "id": pa.array(row["ids"], pa.int64()),
                    "label": pa.array(row["labels"], pa.int64()),
                    "code": [c.tobytes().hex() for c in code],
                    "error": error,
                }
            )

    return assign


def first_codebooks(vectors: DataFrame) -> np.ndarray:
    """The parts of the vectors with the smallest ids: (parts, entries, axes)."""
    first = vectors.select("id", "vector").orderBy("id", "vector").limit(ENTRIES).collect()
    axes = len(first[0].vector) // PARTS if first else 0
    matrix = np.array([r.vector for r in first], np.int64).reshape(len(first), PARTS, axes)
    return matrix.transpose(1, 0, 2).copy()


def improve(codebooks: np.ndarray, slabs: DataFrame) -> np.ndarray:
    """Every entry becomes the mean of the points nearest to it, rounded down; unused ones stay."""
    axes = codebooks.shape[2]
    gathered = slabs.mapInArrow(_gather(codebooks), "part long, entry long, n long, total array<long>")
    means = gathered.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(axes)))
    improved = codebooks.copy()
    for part, entry, n, *total in means.collect():  # at most PARTS * ENTRIES rows
        improved[part, entry] = [t // n for t in total]
    return improved


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that give them meaning (parts, entries, axes).

    ``vectors`` has id (long), label (long, carried along) and vector (array of
    long); other columns are left out. All vectors need the same number of
    components, a multiple of ``PARTS``, and squared distances that fit into 64
    bits. Returns id, label, code (the entry of each part, two hex digits each)
    and error (the squared distance between the vector and its code). Rows with a
    null or empty vector or a null component take no part; repeated rows and ids are kept.
    Without any vector there are no codes, and the codebooks are empty.
    """
    whole = (F.size("vector") > 0) & ~F.exists("vector", F.isnull)
    kept = vectors.where(whole).select("id", "label", "vector")
    codebooks = first_codebooks(kept)
    slabs = materialise(kept.mapInArrow(_pack, SLAB_SCHEMA), "slabs")
    for _ in range(rounds if codebooks.size else 0):
        codebooks = improve(codebooks, slabs)
    return slabs.mapInArrow(_assign(codebooks), "id long, label long, code string, error long"), codebooks


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with their errors and those of all embeddings with the same label.

    Components x become floor(256 * x); vectors that are null or hold null or
    non-finite components take no part. ``codebooks_sha256`` tells which codebooks
    the codes refer to.
    """
    embeddings = read_table(spark, folder, "embeddings")
    real = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists(real, lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(real, lambda x: F.floor(x * 256))
    codes, codebooks = compress(embeddings.where(finite).select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), scaled.alias("vector")))
    codes = materialise(codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
