"""Quality of documents: a Bradley-Terry model learned from preferences.

Labelled documents give preferences: each document marked as good is preferred
to several marked as bad. In the Bradley-Terry model a document has a strength,
here a weighted sum of features of its text, and is preferred to another with
the logistic probability of the difference of their strengths. So the weights
are a logistic regression on differences of features, without a constant.

Strengths order documents but have no natural zero. The threshold is therefore
a quantile: the strength below which lies the share of labelled documents that
are bad. Scores are strengths on the logistic scale, moved so that the threshold
has a fixed score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.storage import read_table, text_chunks
from hirelens.llm.words import bytes_of, shingles_of, words_of

MOST_LABELLED = 20_000  # labelled documents that the model is fitted on
OPPONENTS = 8  # pairs for each labelled document
PENALTY = 1e-3
THRESHOLD = 0.3  # score of the threshold
CHUNK = 2 << 20

# Kinds of bytes, whose shares in a text are features.
KINDS = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "line end": b"\n\r",
    "sentence mark": b".,;:?'\"()-",
    "exclamation": b"!",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "control": bytes(b for b in range(128) if b < 32 and b not in b"\t\n\r") + b"\x7f",
    "beyond ASCII": bytes(range(128, 256)),
}
FEATURES = (*KINDS, "length", "word length", "repeated words", "echoed words", "repeated phrases")
_KIND_OF = np.zeros(256, np.int64)
for _number, _bytes in enumerate(KINDS.values(), 1):
    _KIND_OF[list(_bytes)] = _number

Batches = Iterable[pa.RecordBatch]


def _repeated(hashes: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """For each text, the share of its hashes that it has had before."""
    keys = hashes ^ (texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    return np.bincount(texts[again], minlength=count) / np.maximum(np.bincount(texts, minlength=count), 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text (binary UTF-8); all zero for a null or empty one."""
    words, (raw, bounds) = words_of(texts), bytes_of(texts)
    sizes = np.diff(bounds)
    kinds = len(KINDS) + 1
    of_text = np.repeat(np.arange(len(texts)) * kinds, sizes)
    shares = np.bincount(of_text + _KIND_OF[raw], minlength=kinds * len(texts)).reshape(-1, kinds)[:, 1:] / np.maximum(sizes, 1)[:, None]
    counts = np.diff(words.ends)
    in_words = np.bincount(np.repeat(np.arange(len(texts)), counts), words.stops - words.starts, len(texts))
    phrases, places = shingles_of(words, 3)
    texts_of_words = np.repeat(np.arange(len(texts)), counts)
    echoes = (words.hashes[1:] == words.hashes[:-1]) & (texts_of_words[1:] == texts_of_words[:-1])
    columns = [
        np.log1p(counts) / 10,
        in_words / np.maximum(counts, 1) / 10,
        _repeated(words.hashes, texts_of_words, len(texts)),
        np.bincount(texts_of_words[1:][echoes], minlength=len(texts)) / np.maximum(counts, 1),
        _repeated(phrases, texts_of_words[places], len(texts)),
    ]
    return np.column_stack([shares, *columns])


@dataclass(frozen=True)
class Ranker:
    """Weights of the features and the strength of the threshold."""

    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        moved = features @ self.weights - self.threshold + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(moved, -30, 30)))


def fit_ranker(features: np.ndarray, good: np.ndarray, seed: int = 0) -> Ranker:
    """Fit the model on labelled rows by Newton's method.

    With labels of one kind only there are no preferences: all weights are 0,
    and every document has the threshold's score.
    """
    wins, losses = features[good], features[~good]
    if not len(wins) or not len(losses):
        return Ranker(np.zeros(features.shape[1]), 0.0)
    rng = np.random.default_rng(seed)
    n = OPPONENTS * len(features)
    scale = features.std(axis=0) + 1e-9
    pairs = (wins[np.resize(rng.permutation(len(wins)), n)] - losses[np.resize(rng.permutation(len(losses)), n)[rng.permutation(n)]]) / scale
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        doubt = 1 / (1 + np.exp(np.clip(pairs @ weights, -30, 30)))  # of the preference
        slope = pairs.T @ doubt / n - PENALTY * weights
        curve = (pairs * (doubt * (1 - doubt))[:, None]).T @ pairs / n + PENALTY * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    weights /= scale
    return Ranker(weights, float(np.quantile(features @ weights, len(losses) / len(features))))


def _with_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text", CHUNK):
        features = text_features(batch.column("text"))
        lists = pa.ListArray.from_arrays(np.arange(len(features) + 1, dtype=np.int32) * len(FEATURES), features.ravel())
        yield pa.RecordBatch.from_pydict({"good": batch.column("good"), "features": lists})


def _with_scores(ranker: Ranker) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def score(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text", CHUNK):
            scores = pa.array(ranker.scores(text_features(batch.column("text"))))
            yield batch.drop_columns(["text"]).append_column("score", scores)

    return score


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Ranker:
    """Fit the model on labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1: good, 0: bad;
    rows with a null are ignored). At most ``most`` labels are used, chosen by a
    hash of doc_id, so what reaches Spark's driver is bounded; all documents are
    scored.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(F.col("doc_id").alias("_id"), (F.col("quality") == 1).alias("good"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "good").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("good", F.col("text").cast("string").cast("binary").alias("text"))
    rows = texts.mapInArrow(_with_features, "good boolean, features array<double>").toPandas()
    rows = rows.assign(key=[tuple(f) for f in rows["features"]]).sort_values(["good", "key"])  # the same order in every run
    features = np.array(rows["key"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_ranker(features, rows["good"].to_numpy(bool))


def score_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """``docs`` with a column ``score`` instead of ``text``: 0 to 1, higher for better texts.

    A null text is scored as an empty one. A column named score is replaced.
    """
    rest = docs.drop("score", "text")
    rows = docs.select(*[docs[c] for c in rest.columns], docs["text"].cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(_with_scores(ranker), rest.schema.add("score", "double"))


def keep_good(docs: DataFrame, ranker: Ranker, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches ``threshold``, with all their columns."""
    scored = score_quality(docs.select(F.struct(*docs.columns).alias("_doc"), "text"), ranker)
    return scored.where(F.col("score") >= threshold).select("_doc.*")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that a model may learn from; every fifth document by CRC-32 of its id is held out."""
    return read_table(spark, folder, "labels").where(~_held_out())


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, from a model that never saw the labels of those held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn_quality(docs, training_labels(spark, folder)))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
