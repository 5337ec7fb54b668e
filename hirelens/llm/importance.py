"""Draw the documents that look most like a target: importance resampling over hashed phrases.

Every text is cut into words, and its features are all runs of one to three words.
Features fall into buckets by their CRC-32. Where the target has a larger share of
a bucket than the documents have, the bucket's gain is positive; a document's
weight is the sum of the gains of its features, the logarithm of how much likelier
the target is to hold such a text. Adding noise of the Gumbel distribution to the
weights and taking the highest sums draws documents without replacement, each with
a chance in proportion to its likelihood ratio. The noise comes from a hash of the
document's id, so a draw can be repeated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.storage import materialise, read_table, text_chunks
from hirelens.operators.ordering import number_rows

BUCKETS = 10_000
LONGEST = 3  # words in a feature
SHORTEST_TEXT = 20  # words that a document needs to be drawn
PERCENT = 5  # of the documents that are long enough
SEED = 42
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # between words; A-Z are lower-cased before

Batches = Iterable[pa.RecordBatch]


def buckets_of(line: str, offsets: list[tuple[int, int]]) -> np.ndarray:
    """The bucket of every run of one to ``LONGEST`` words, repeats included.

    ``offsets`` says where each word starts and ends in ``line``, in which one space
    parts two words; so a run reaches from its first word's start to its last one's end.
    """
    starts, stops = [a for a, _ in offsets], [b for _, b in offsets]
    data = line.encode()
    if len(data) > len(line):  # offsets count characters; find the bytes where these begin
        begins = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
        starts, stops = begins[starts].tolist(), begins[stops].tolist()
    codes = [crc32(data[a:b]) for n in range(LONGEST) for a, b in zip(starts, stops[n:])]
    return (np.array(codes, np.uint32) % BUCKETS).astype("<u2")


def _features(batches: Batches) -> Iterator[pa.RecordBatch]:
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    split = Split(Regex(NOT_WORDS), "removed")
    for batch in text_chunks(batches, "text", 4 << 20):
        words, buckets = [], []
        for text in pc.replace_substring_regex(pc.ascii_lower(batch.column("text")), NOT_WORDS, " "):
            line = text.as_py() or ""
            offsets = [place for _, place in split.pre_tokenize_str(line)]
            words.append(len(offsets))
            buckets.append(buckets_of(line, offsets).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(buckets, pa.binary())], ["doc_id", "n_words", "buckets"])


def hashed_features(docs: DataFrame) -> DataFrame:
    """For each document doc_id, n_words, and buckets: one unsigned 16-bit number for each feature."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_features, "doc_id long, n_words long, buckets binary")


def _count(batches: Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        counts += np.bincount(np.frombuffer(b"".join(batch.column("buckets").to_pylist()), "<u2"), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})


def histogram(features: DataFrame) -> np.ndarray:
    """How many features lie in each bucket. Tasks send one row a bucket, at most ``BUCKETS`` reach the driver."""
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in features.select("buckets").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from the histograms of the documents and of the target, one added to each count."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def _weigh(gain: np.ndarray) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def weigh(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(b.as_py(), "<u2") for b in batch.column("buckets")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("n_words"),
                    pa.array([len(b) for b in found], pa.int64()),
                    pa.array([int(gain[b].sum()) for b in found], pa.int64()),
                ],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return weigh


def noise(doc_id: str, seed: int):
    """Gumbel noise in thousandths, from the first 32 bits of a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(part)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` % of ``docs`` so that they resemble ``target``.

    Both have text, ``docs`` also doc_id (long); other columns are left out.
    Returns every row of ``docs`` as doc_id, n_features, weight, score and rank: 1,
    2, 3... for those drawn, by falling score and rising doc_id, else null.
    Documents of fewer than ``SHORTEST_TEXT`` words are scored but not drawn, nor
    counted for the share. A null or empty text has no features and weight 0. Rows
    with a null doc_id get no noise: score and rank are null. Of rows with one
    doc_id each is a document of its own, in no fixed order if their scores are
    equal too.
    """
    features = materialise(hashed_features(docs), "features")
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"))
    weighed = features.mapInArrow(_weigh(gains(histogram(features), histogram(wanted))), "doc_id long, n_words long, n_features long, weight long")
    fit = (F.col("n_words") >= SHORTEST_TEXT) & F.col("doc_id").isNotNull()
    scored = weighed.withColumn("score", F.col("weight") + noise("doc_id", seed)).withColumn("fit", fit)
    numbered = number_rows(scored, [F.desc("fit"), F.desc("score"), F.asc("doc_id")])
    drawn = features.where(fit).count() * percent // 100
    rank = F.when(F.col("fit") & (F.col("position") <= drawn), F.col("position"))
    return numbered.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents that resemble the texts of the table ``benchmark``."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
