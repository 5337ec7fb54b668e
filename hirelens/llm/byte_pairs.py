"""Byte-level BPE ids of whole texts, and the texts of ids, by reduction up a tree.

Encoded texts form a monoid: two neighbours can be joined into the encoding of
both texts in a row. A text is cut into halves until a part is short enough to be
encoded at once, and the parts are joined up the tree. So no call to the
tokenizer sees more than a bounded stretch of text, whatever a text's length is.

Joining re-encodes a window around the joint. How the split pattern cuts a text
at some place depends on at most four characters before and two after it, and ids
in a row are the right ones for their bytes if each neighbouring pair of them is.
So where the window's ids agree with the old ids over ``SURE`` bytes, all ids
beyond stay as they are. Until they agree on the left the window grows; until they
agree on the right it moves on into the right part.

Decoding concatenates up the same tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.storage import read_table, text_chunks

# How texts are cut before bytes are paired; each match is encoded apart.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF = 4096  # characters, or ids, that are worked on at once
SURE = 32  # bytes of agreement that settle the ids beyond them: eight characters at least
WINDOW = 96  # bytes of the first window on either side of a joint
CHUNK = 8 << 20  # bytes of text or ids in one batch of results


class BytePairs:
    """Encoder and decoder for one list of ranks."""

    def __init__(self, ranks: bytes, leaf: int = LEAF) -> None:
        pairs = dict(line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs.items()}
        self._encoding = tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._leaf = leaf

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``."""
        if len(text) <= self._leaf:
            return np.array(self._encoding.encode_ordinary(text), "<u4")
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= self._leaf:
            return self._encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two texts in a row, from the ids of each."""
        before = after = WINDOW
        while len(right):
            start = len(left) - self._cover(left[::-1], before, lambda n: left[len(left) - n :])
            end = self._cover(right, after, lambda n: right[n:])
            window = self.encode_window(np.concatenate([left[start:], right[:end]]))
            if start and not self._agree(left[start:], window):
                before *= 2
                continue
            if end == len(right) or self._agree(right[:end][::-1], window[::-1]):
                return np.concatenate([left[:start], window, right[end:]])
            # The left part and the window are now the ids of a longer left part.
            left, right = np.concatenate([left[:start], window]), right[end:]
            before, after = WINDOW, min(2 * after, self._leaf)
        return left

    def encode_window(self, ids: np.ndarray) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(self._encoding.decode_bytes(ids.tolist()).decode()), "<u4")

    def _cover(self, ids: np.ndarray, size: int, rest: Callable[[int], np.ndarray]) -> int:
        """How many of ``ids`` hold ``size`` bytes and end between two characters; all if there are too few."""
        n = int(np.searchsorted(np.cumsum(self._sizes[ids[:size]]), size)) + 1
        while n < len(ids) and self._inside_character(rest(n)):
            n += 1
        return min(n, len(ids))

    def _inside_character(self, ids: np.ndarray) -> bool:
        return self._encoding.decode_single_token_bytes(int(ids[0]))[0] & 0xC0 == 0x80

    def _agree(self, old: np.ndarray, new: np.ndarray) -> bool:
        """Whether both begin with the same ids over at least ``SURE`` bytes."""
        n = min(len(old), len(new))
        differ = np.flatnonzero(old[:n] != new[:n])
        return int(self._sizes[old[: differ[0] if len(differ) else n]].sum()) >= SURE


@lru_cache(maxsize=1)
def _coder(ranks: bytes) -> BytePairs:
    """The coder of this Python process, which serves many tasks in turn."""
    return BytePairs(ranks)


def _mapped(ranks: bytes, source: str, target: str, convert: Callable[[BytePairs, pa.Scalar], bytes]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes ``target`` from ``source`` value by value; all columns but the text stay."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks)
        for batch in text_chunks(batches, source, CHUNK):
            values = pa.array([convert(coder, value) for value in batch.column(source)], pa.binary())
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, values], [*kept, target])

    return run


def _encoded(coder: BytePairs, text: pa.Scalar) -> bytes:
    return coder.encode(text.as_py() or "").tobytes()


def _decoded(coder: BytePairs, ids: pa.Scalar) -> bytes:
    return coder.decode(np.frombuffer(ids.as_py() or b"", "<u4"))


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """The ids of every document: doc_id and ids, little-endian unsigned 32-bit integers in a row.

    ``docs`` has doc_id (long) and text; other columns are left out. ``ranks`` is
    the path of a list of byte-pair ranks, one token in Base64 and its rank a
    line; its content travels with the tasks. Texts are taken whole, special
    tokens in them are ordinary text. A null or empty text has no ids; null and
    repeated doc_ids are kept, row by row.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_mapped(Path(ranks).read_bytes(), "text", "ids", _encoded), "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """The UTF-8 bytes of every row that ``encode_texts`` made: doc_id, ids and decoded.

    Null or no ids give no bytes; an id without a token raises an error.
    """
    rows = encoded.select(F.col("doc_id").cast("long"), "ids")
    return rows.mapInArrow(_mapped(Path(ranks).read_bytes(), "ids", "decoded", _decoded), "doc_id long, ids binary, decoded binary")


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: its number of ids, and SHA-256 digests of its ids and of the bytes they give back."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
