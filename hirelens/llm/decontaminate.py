"""Find benchmark passages in documents: a prefix-filtered set join with exact checks.

A benchmark item leaks into a document when a window of its words occurs there
word for word. Each window counts as a set of shingles (runs of three words).
All of them must be in a document that holds the window, so it is enough to
look for one, and the rarest in the corpus gives the fewest false hits:

1. count how often the windows' shingles occur in the corpus; a window with a
   shingle that never occurs can't occur either and is left out;
2. order each window's shingles by rarity and keep the first as its key;
3. emit the places in documents where a key occurs, with the words around them,
   and join them with the windows on the key;
4. drop pairs where the window would begin before or end after the document,
   and compare the words one by one.

Documents are read twice and never shuffled; what is shuffled grows with the
number of occurrences. Tasks recognise shingles by a bit table of fixed size,
whatever the size of the benchmark; the join removes false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.llm.storage import materialise, read_table, temporary_tables, text_chunks
from hirelens.llm.words import Words, shingles_of, words_of

SHINGLE = 3  # words in a shingle; shorter windows are a single shingle
SLOT_BITS = 24  # the bit table has 2**24 slots: 16 MB at most
CHUNK = 2 << 20
FOUND = "n_words long, keys array<struct<hash: long, place: long, before: int, around: array<string>>>"

Batches = Iterable[pa.RecordBatch]


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _windows(width: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def split(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text", CHUNK // 8):
            rows: dict[str, list] = {"item_id": [], "words": [], "shingles": []}
            words = words_of(batch.column("text"))
            by_size = {n: dict(zip(places.tolist(), _signed(hashes).tolist())) for n in range(1, SHINGLE + 1) for hashes, places in [shingles_of(words, n)]}
            for item, first, end in zip(batch.column("item_id").to_pylist(), words.ends[:-1].tolist(), words.ends[1:].tolist()):
                strings, size = words.strings(first, end), min(width, end - first)
                for start in range(first, end - size + 1) if size else ():
                    run = min(SHINGLE, size)
                    rows["item_id"].append(item)
                    rows["words"].append(strings[start - first : start - first + size])
                    rows["shingles"].append([by_size[run][p] for p in range(start, start + size - run + 1)])
            yield pa.RecordBatch.from_pydict(
                {"item_id": pa.array(rows["item_id"], pa.string()), "words": pa.array(rows["words"], pa.list_(pa.string())), "shingles": pa.array(rows["shingles"], pa.list_(pa.int64()))}
            )

    return split


def _slot_table(spark: SparkSession, hashes: DataFrame):
    """A broadcast table of the slots that the column ``hash`` fills; its size is fixed by SLOT_BITS."""
    slots = hashes.select(F.shiftrightunsigned("hash", 64 - SLOT_BITS).cast("int").alias("slot")).distinct()
    table = np.zeros(1 << SLOT_BITS, bool)
    table[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    return spark.sparkContext.broadcast(np.packbits(table))


def _known(words: Words, sizes: list[int], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the batch whose slot is filled, and their places."""
    found = []
    for size in sizes:
        hashes, places = shingles_of(words, size)
        hit = table[_slots(hashes)]
        found.append((hashes[hit], places[hit]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _count(sizes: list[int], packed) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(packed.value).view(bool)
        for batch in text_chunks(batches, "text", CHUNK):
            hashes, counts = np.unique(_known(words_of(batch.column("text")), sizes, table)[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"hash": _signed(hashes), "found": counts.astype(np.int64)})

    return count


def _places(sizes: list[int], width: int, packed) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("place", pa.int64()), ("before", pa.int32()), ("around", pa.list_(pa.string()))]))

    def search(batches: Batches) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(packed.value).view(bool)
        for batch in text_chunks(batches, "text", CHUNK):
            words = words_of(batch.column("text"))
            found: list[list | None] = [None] * batch.num_rows
            hashes, places = _known(words, sizes, table)
            texts = np.searchsorted(words.ends, places, side="right") - 1
            for key, place, text in zip(_signed(hashes).tolist(), places.tolist(), texts.tolist()):
                first = max(int(words.ends[text]), place - width + 1)
                around = words.strings(first, min(int(words.ends[text + 1]), place + width))
                found[text] = found[text] or []
                found[text].append({"hash": key, "place": place - int(words.ends[text]), "before": place - first, "around": around})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.ends), pa.int64()), pa.array(found, kind)], names=["doc_id", "n_words", "keys"]
            )

    return search


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10) -> tuple[DataFrame, DataFrame]:
    """Occurrences of the items' windows in the documents.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. A window is ``width`` words in a row of an item, or the whole item
    if it is shorter; an item without words has none. Returns two tables:
    ``rows`` with one row for each document row (row, doc_id, n_words), where
    ``row`` tells repeated doc_ids apart, and ``hits`` (row, start, stop,
    item_id) for every occurrence of a window, ``start`` counting words from 0.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    named = items.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary").alias("text"))
    owned = materialise(named.mapInArrow(_windows(width), "item_id string, words array<string>, shingles array<long>"), "item-windows")
    windows = owned.dropDuplicates(["words"]).select("words", F.posexplode("shingles").alias("offset", "hash"))
    sizes = [r[0] for r in owned.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]  # at most SHINGLE numbers
    if sizes:
        counted = texts.mapInArrow(_count(sizes, _slot_table(spark, windows)), "hash long, found long").groupBy("hash").agg(F.sum("found").alias("found"))
        rarity = windows.join(counted, "hash", "left")
        rarest = F.min(F.struct("found", "hash", "offset"))
        occurring = F.count("found") == F.count(F.lit(1))
        keyed = rarity.groupBy("words").agg(rarest.alias("key"), occurring.alias("occurs")).where("occurs").select("words", "key.hash", "key.offset")
    else:
        keyed = windows.select("words", "hash", "offset")
    keyed = materialise(keyed, "window-keys")
    searched = texts.mapInArrow(
        _places(sizes or [SHINGLE], width, _slot_table(spark, keyed)),
        StructType([docs.schema["doc_id"], *StructType.fromDDL(FOUND).fields]),
    )
    rows = materialise(searched.withColumn("row", F.monotonically_increasing_id()), "searched-documents")
    start, length = F.col("place") - F.col("offset"), F.size("words")
    pairs = rows.select("row", "n_words", F.inline("keys")).join(keyed, "hash").where((start >= 0) & (start + length <= F.col("n_words")))
    same = F.slice("around", F.col("before") - F.col("offset") + 1, length) == F.col("words")
    occurrences = pairs.where(same).select("row", start.alias("start"), (start + length).alias("stop"), "words")
    return rows.select("row", "doc_id", "n_words"), occurrences.join(owned.select("item_id", "words").distinct(), "words").drop("words")


def contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """For each document row: its words, those inside benchmark passages, and the items they come from.

    A null or empty text has no words. Items without an id mark words but are
    not listed. ``contaminated`` is true when any word is part of a passage.
    """
    rows, hits = find_passages(docs, items, width)
    hits = materialise(hits, "passages")
    spans = hits.select("row", "start", "stop").distinct()
    so_far = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(so_far), F.lit(0))))
    covered = spans.withColumn("fresh", fresh).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    listed = hits.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    n_hit, items_found = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return (
        rows.join(covered, "row", "left")
        .join(listed, "row", "left")
        .select("doc_id", "n_words", n_hit.cast("long").alias("n_hit"), items_found.alias("items"), (n_hit > 0).alias("contaminated"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay.

    Every row with the doc_id of such a document goes, a null id counting as an id.
    """
    with temporary_tables(docs.sparkSession):
        bad = contamination(docs, items, width).where("contaminated").select(F.col("doc_id").alias("_bad")).distinct()
        bad = materialise(bad, "contaminated-documents", lasting=True)
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("_bad")), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: counts of words and items, and a digest of the items' ids."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )
