"""Groups of near-duplicate documents, by weighted similarity of their phrases.

A text is a set of five-word shingles weighted by TF-IDF, and two texts are near
duplicates if the weighted Jaccard similarity of their sets is 0.8 or more.

1. The documents of every shingle are counted. A text whose shingles mostly stand
   in no other document has no near duplicate and takes no further part. Equal
   texts are one text from here on; hot groups of copies collapse while partial
   results are combined.
2. Improved consistent weighted sampling gives each text BANDS x ROWS samples.
   Texts that agree in all samples of a band share a bucket and are candidates.
3. Each bucket's text with the most neighbours is its leader. Every other text
   is compared with the leader; links join texts to groups.
4. Texts of one bucket that are still in different groups are compared with each
   other, unless their samples differ too much for a link. The comparison is part
   of the join's condition, so only links come out of it, and pairs inside a
   group are never listed. The samples only estimate similarity: of the links
   exactly at the limit, fewer than one in 20,000 are lost by them.

Comparisons use the sets themselves, not the samples. Groups are the connected
components of all links.

The IDF of a shingle in d of n documents is log(n / d) + log(n), divided by its
largest value: 1 for a shingle of one document, half of that for one of all. The
added term smooths it as usual, so that the few phrases that set a copy apart
don't outweigh those that it shares with a large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.slots import slot_filter
from hirelens.llm.storage import materialise, read_table, temporary_tables, text_chunks
from hirelens.llm.weighted_sets import Sets, consistent_samples, sets_of
from hirelens.llm.words import bytes_of, mix

SIMILARITY = 0.8
BANDS, ROWS = 20, 6  # texts at the limit share a bucket with probability 0.998
LEEWAY = 0.15  # samples estimate similarity with a standard deviation of 0.037 at the limit
UNIT = float(1 << 24)  # weight 1 in a unit
CHUNK = 2 << 20
PART = 1 << 20  # shingles whose document frequencies are counted together, about
WORD_BYTES = 6  # in running text, about

Batches = Iterable[pa.RecordBatch]


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary value for each stretch of ``values`` between two bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    raw, bounds = bytes_of(pa.concat_arrays(column.chunks))
    return raw.view(kind), bounds // np.dtype(kind).itemsize


def _shingles(parts: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """The shingles of each block of texts, a row for each part of the range of hashes."""

    def split(batches: Batches) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        small = (batch.slice(i, 1 << 16) for batch in batches for i in range(0, batch.num_rows, 1 << 16))
        for batch in text_chunks(small, "text", CHUNK):
            sets = sets_of(batch.column("text"))
            owners = np.repeat(np.arange(batch.num_rows, dtype=np.uint16), np.diff(sets.bounds))
            part = ((sets.elements >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.min_scalar_type(parts))
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            bounds, rest = np.append(starts, len(order)), [None] * (len(found) - 1)
            totals = np.add.reduceat(sets.counts, sets.bounds[:-1])
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array(np.full(len(found), block)),
                    "part": pa.array(found.astype(np.int64)),
                    "owners": _packed(owners[order], bounds),
                    "shingles": _packed(sets.elements[order].astype(np.uint32), bounds),
                    "text_ids": pa.array([batch.column("text_id").to_pylist(), *rest], pa.list_(pa.string())),
                    "totals": pa.array([totals.tolist(), *rest], pa.list_(pa.int64())),
                }
            )
            block += 1

    return split


def _frequencies(docs: int) -> Callable[[pa.Table], pa.Table]:
    """Replace the shingles of one part by the logarithms of their document frequencies, 0 for 1 and 65,535 for all."""

    def count(part: pa.Table) -> pa.Table:
        shingles, bounds = _unpacked(part["shingles"], np.uint32)
        _, at, found = np.unique(shingles, return_inverse=True, return_counts=True)
        logs = np.log(np.minimum(found, docs)) / np.log(max(docs, 2)) * 65_535
        return part.drop_columns(["shingles"]).append_column("logs", _packed(np.rint(logs).astype(np.uint16)[at], bounds))

    return count


def _shared_texts(block: pa.Table) -> pa.Table:
    """Texts of a block that may have near duplicates, with the logarithms for their shingles in ascending order."""
    block = block.sort_by("part")
    owners, logs = _unpacked(block["owners"], np.uint16)[0], _unpacked(block["logs"], np.uint16)[0]
    order = np.argsort(owners, kind="stable")
    owners, logs = owners[order], logs[order]
    ids, totals = block["text_ids"][0].values, block["totals"][0].values.to_numpy()
    own = np.bincount(owners[logs == 0], minlength=len(ids))  # shingles that no other document has
    table = pa.table({"text_id": ids, "logs": _packed(logs, np.searchsorted(owners, np.arange(len(ids) + 1)))})
    return table.filter(pa.array(own <= (1 - SIMILARITY) * totals + 1e-6))


def weighted_texts(texts: DataFrame) -> DataFrame:
    """The distinct texts that may have near duplicates: text_id, text and ``logs``, from which ``_rarity`` takes the IDF.

    Every shingle's document frequency is counted. Shingles are dealt by their
    hashes to parts of about PART, each counted by one task, and the counts go
    back to the block of texts that they came from. A part tells shingles apart by 32 bits,
    so one in 4,000 is counted together with another. A text with more than a
    fifth of its weight in shingles of its own can't be similar to any other.
    """
    docs, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    sent = "block long, part long, owners binary, shingles binary, text_ids array<string>, totals array<long>"
    counted = "block long, part long, owners binary, text_ids array<string>, totals array<long>, logs binary"
    shingles = texts.select("text_id", "text").mapInArrow(_shingles(size // (WORD_BYTES * PART) + 1), sent)
    shared = shingles.groupBy("part").applyInArrow(_frequencies(docs), counted).groupBy("block").applyInArrow(_shared_texts, "text_id string, logs binary")
    shared = materialise(shared.groupBy("text_id").agg(F.first("logs").alias("logs")), "document-frequencies")
    listed = texts.where(slot_filter(shared.select("text_id"))(F.col("text_id")))
    return materialise(listed.groupBy("text_id").agg(F.first("text").alias("text")).join(shared, "text_id"), "shared-texts")


def _rarity(batch: pa.RecordBatch) -> np.ndarray:
    """The inverse document frequency of each element: 1 for a shingle of one document, 1/2 for one of all."""
    return 1 - bytes_of(batch.column("logs"))[0].view(np.uint16).astype(np.float32) / np.float32(2 * 65_535)


def _units(sets: Sets, rarity: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The sets with a unit for each occurrence: plain ones, and those of common shingles.

    A unit is the upper half of a hash; for a common shingle, the lower half is
    its weight. Two sets share as many units of a shingle as the smaller number
    of its occurrences, so the units that they share have the weight of their
    intersection.
    """
    starts = np.cumsum(sets.counts) - sets.counts
    nth = (np.arange(sets.counts.sum()) - np.repeat(starts, sets.counts)).astype(np.uint64)
    hashes = mix(np.repeat(sets.elements, sets.counts) + nth * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    weights = np.repeat(rarity, sets.counts)
    owners = np.repeat(np.repeat(np.arange(len(sets.bounds) - 1), np.diff(sets.bounds)), sets.counts)
    lists = []
    for chosen, values in ((weights == 1, hashes.astype(np.uint32).view(np.int32)), (weights < 1, ((hashes << np.uint64(32)) | (weights * UNIT).astype(np.uint64)).view(np.int64))):
        bounds = np.searchsorted(owners[chosen], np.arange(len(sets.bounds))).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(bounds, values[chosen]))
    return lists[0], lists[1]


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _sample(batches: Batches) -> Iterator[pa.RecordBatch]:
    factors = np.cumprod(np.full(ROWS, 0xC2B2AE3D27D4EB4F, np.uint64))
    for batch in text_chunks(batches, "text", CHUNK):
        sets = sets_of(batch.column("text"))
        samples = consistent_samples(sets, np.log(sets.counts * _rarity(batch)), BANDS * ROWS)
        bands = (samples.reshape(-1, BANDS, ROWS).astype(np.uint64) * factors).sum(axis=2, dtype=np.uint64)
        short = (samples ^ (samples >> np.uint32(16))).astype(np.uint16).view(np.int16)
        yield batch.select(["text_id"]).append_column("bands", _lists(bands.view(np.int64))).append_column("samples", _lists(short))


def _elements(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text", CHUNK):
        sets = sets_of(batch.column("text"))
        rarity = _rarity(batch)
        weights = sets.counts.astype(np.float32) * rarity
        plain, frequent = _units(sets, rarity)
        halves = (sets.elements >> np.uint64(32)).astype(np.uint32)  # enough to tell the elements of two texts apart
        yield pa.RecordBatch.from_pydict(
            {
                "text_id": batch.column("text_id"),
                "elements": _packed(halves, sets.bounds),
                "weights": _packed(weights, sets.bounds),
                "plain": plain,
                "common": frequent,
            }
        )


def similarity(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> float:
    """Weighted Jaccard similarity of two sets: 32-bit elements in ascending order, and their weights."""
    (x, v), (y, w) = ((np.frombuffer(e, np.uint32), np.frombuffer(s, np.float32)) for e, s in (a, b))
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    same = y[at] == x
    shared = float(np.minimum(v[same], w[at[same]]).sum(dtype=float))
    return shared / (float(v.sum(dtype=float)) + float(w.sum(dtype=float)) - shared)


def _verify(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [list(zip(batch.column(f"elements_{s}").to_pylist(), batch.column(f"weights_{s}").to_pylist())) for s in "ab"]
        linked = pa.array([similarity(a, b) >= SIMILARITY for a, b in zip(*sides)], pa.bool_())
        yield batch.select(["a", "b"]).filter(linked)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    side = lambda s: sets.select(F.col("text_id").alias(s), F.col("elements").alias(f"elements_{s}"), F.col("weights").alias(f"weights_{s}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(_verify, "a string, b string")


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): text_id and group, the smallest text_id in it.

    Each turn gives every text the smallest group among its own, its neighbours'
    and that group's own group, so long chains shorten by half and more.
    """
    both = materialise(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = materialise(both.groupBy(F.col("a").alias("text_id")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "groups")
    while True:
        named = groups.select(F.col("text_id").alias("b"), F.col("group").alias("near"))
        nearest = both.join(named, "b").groupBy(F.col("a").alias("text_id")).agg(F.min("near").alias("near"))
        beyond = groups.select(F.col("text_id").alias("group"), F.col("group").alias("next"))
        smallest = F.least("group", "near", F.coalesce("next", "group"))
        step = groups.join(nearest, "text_id").join(beyond, "group", "left").select("text_id", smallest.alias("group"), (smallest != F.col("group")).alias("moved"))
        step = materialise(step, "groups")
        groups = step.drop("moved")
        if step.where("moved").isEmpty():
            return groups


def _weight(units: F.Column) -> F.Column:
    """The weight of units of common shingles."""
    return F.aggregate(units, F.lit(0.0), lambda total, unit: total + unit.bitwiseAND(F.lit(0xFFFFFFFF)) / UNIT)


def _text_groups(texts: DataFrame, sampled: DataFrame) -> DataFrame:
    """text_id and group of all texts that have a near duplicate other than equal texts."""
    bucket = ["band", "key"]
    placed = sampled.select("text_id", F.posexplode("bands").alias("band", "key"))
    sizes = placed.groupBy(bucket).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = materialise(placed.join(sizes, bucket), "shared-buckets")
    known = shared.groupBy("text_id").agg(F.sum("size").alias("neighbours"))
    sets = texts.join(known.select("text_id"), "text_id", "left_semi").mapInArrow(_elements, "text_id string, elements binary, weights binary, plain array<int>, common array<long>")
    sets = materialise(sets, "phrase-sets")

    ranked = shared.join(known, "text_id")
    leaders = ranked.groupBy(bucket).agg(F.max(F.struct("neighbours", "text_id"))["text_id"].alias("leader"))
    spokes = shared.join(leaders, bucket).where("text_id != leader").select(F.least("text_id", "leader").alias("a"), F.greatest("text_id", "leader").alias("b")).distinct()
    spokes = materialise(spokes, "leader-pairs")
    links = materialise(_links(spokes, sets), "leader-links")
    groups = components(links)

    # Members of a bucket that are in different groups; a text without a link is a group of its own.
    member = shared.select(*bucket, "text_id").join(groups, "text_id", "left").withColumn("group", F.coalesce("group", "text_id"))
    open_buckets = member.groupBy(bucket).agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select(bucket)
    told = member.join(open_buckets, bucket).join(sampled.select("text_id", "bands", "samples"), "text_id")
    told = told.join(sets.select("text_id", "plain", "common", (F.size("plain") + _weight(F.col("common"))).alias("weight")), "text_id")
    columns = [c for c in told.columns if c not in bucket]
    a, b = (told.select(*bucket, *[F.col(c).alias(f"{c}_{s}") for c in columns]) for s in "ab")
    first_band = F.array_position(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), True) == F.col("band") + 1
    alike = F.size(F.filter(F.zip_with("samples_a", "samples_b", lambda x, y: x == y), lambda same: same))
    close = alike >= (SIMILARITY - LEEWAY) * BANDS * ROWS
    apart = (F.col("text_id_a") < F.col("text_id_b")) & (F.col("group_a") != F.col("group_b"))
    both = F.size(F.array_intersect("plain_a", "plain_b")) + _weight(F.array_intersect("common_a", "common_b"))
    linked = both >= SIMILARITY * (F.col("weight_a") + F.col("weight_b") - both)
    crossing = a.join(b.withColumnsRenamed({c: f"{c}_b" for c in bucket}), [a[c] == F.col(f"{c}_b") for c in bucket] + [apart, first_band, close, linked])
    rest = materialise(crossing.select(F.col("text_id_a").alias("a"), F.col("text_id_b").alias("b")), "other-links")
    return groups if rest.isEmpty() else components(links.unionByName(rest))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of each document row: doc_id, text_id, group, class_id.

    ``docs`` has doc_id and text; other columns are ignored. ``class_id`` is the
    smallest doc_id in the group, the document's own if it has no near duplicate.
    ``text_id`` tells equal texts, and ``group`` tells groups apart even where
    doc_ids repeat. A null text is an empty one. Texts of fewer
    than five words are alike only if all their words are, texts without words
    only if they are equal. Rows that repeat a doc_id are documents of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", text.alias("text")).withColumn("text_id", F.md5("text"))
    with temporary_tables(docs.sparkSession):
        documents = materialise(texts.select("doc_id", "text_id"), "documents")
        shared = weighted_texts(texts)
        sampled = materialise(shared.mapInArrow(_sample, "text_id string, bands array<long>, samples array<short>"), "samples")
        groups = _text_groups(shared, sampled)
        distinct = documents.groupBy("text_id").agg(F.min("doc_id").alias("first_id"))
        own = distinct.join(groups, "text_id", "left").withColumn("group", F.coalesce("group", "text_id"))
        own = materialise(own, "text-groups")
        classes = own.groupBy("group").agg(F.min("first_id").alias("class_id"))
        named = own.join(classes, "group").select("text_id", "group", "class_id")
        return materialise(documents.join(named, "text_id").select("doc_id", "text_id", "group", "class_id"), "document-groups", lasting=True)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id; all columns stay.

    Only documents that may go are joined with the list of those that do; all other
    texts stay where they are.
    """
    with temporary_tables(docs.sparkSession):
        rows = near_duplicates(docs).groupBy("group", "doc_id", "text_id", "class_id").agg(F.count(F.lit(1)).alias("rows"))
        # Rows that share the smallest doc_id may have different texts; one of these is chosen.
        first = rows.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("group").agg(F.min("text_id").alias("chosen"))
        keys = rows.join(first, "group").select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"), (F.col("text_id") == F.col("chosen")) & F.col("doc_id").eqNullSafe(F.col("class_id")), "rows")
        keys = keys.toDF("_doc_id", "_text_id", "_chosen", "_rows")
        gone = materialise(keys.where("NOT _chosen OR _rows > 1").select("_doc_id", "_text_id", "_chosen"), "repeated-documents", lasting=True)
    text_id = F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))
    listed = slot_filter(gone.select("_doc_id"))(F.col("doc_id"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (text_id == F.col("_text_id"))
    kept = docs.where(~listed).unionByName(docs.where(listed).join(gone, same, "left_anti"))
    again = gone.where("_chosen")  # documents whose rows repeat exactly
    if again.isEmpty():
        return kept
    once = docs.where(listed).join(again, same).dropDuplicates(["_doc_id", "_text_id"])
    return kept.unionByName(once.select(*docs.columns))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, named by the smallest doc_id in it."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "class_id")
