"""Token-id files: one zstandard frame for each document, with a seek table at the end.

A file is a series of independent zstandard frames in the published seekable
layout. Every document is a frame of its own (its token ids as little-endian
unsigned 32-bit integers), so a reader decompresses only the documents it is
asked for. The frame after the last document lists the document ids. A
skippable frame ends the file: for each frame its compressed size, its size and
the lower half of the XXH64 hash of its content, then the number of frames.
Any zstandard tool can decompress such a file; ``read_token_files`` checks the
hash of every frame that it opens.

Documents are range-sorted by id across files, so file after file gives the
corpus in ascending order of id.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import file_system, read_table, text_chunks
from hirelens.session import scratch_path

# The seekable layout: magic numbers, an entry for each frame, and the footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
CHECKSUM_FLAG = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")

NO_ID = np.iinfo(np.int64).min  # stands for a null document id in a file
IDS = pa.large_list(pa.uint32())
BYTES_KEPT = 64 << 20  # of encoded words that a Python process remembers at once, about a million words
CHUNK = 8 << 20  # bytes of text encoded together
_ENDINGS = ".,;:!?*#$%&"  # marks that form a token group of their own after an ASCII letter
_MARK = "\x01"  # a word of one id that stands between others


class SeekableWriter:
    """Appends frames to a stream; ``close`` adds the seek table."""

    def __init__(self, out, level: int = 3) -> None:
        self._out = out
        self._packer = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []

    def add(self, data: bytes) -> None:
        packed = self._packer.compress(data)
        self._out.write(packed)
        self._frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        table = np.array(self._frames, ENTRY).tobytes()
        footer = FOOTER.pack(len(self._frames), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)


class SeekableReader:
    """Opens single frames of a seekable zstandard file and checks them."""

    def __init__(self, file) -> None:
        self._file, self._unpacker = file, zstandard.ZstdDecompressor()
        end = file.size()
        file.seek(end - FOOTER.size)
        frames, flags, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC or not flags & CHECKSUM_FLAG:
            raise ValueError("not a seekable zstandard file with checksums")
        file.seek(end - FOOTER.size - frames * ENTRY.itemsize)
        self.frames = np.frombuffer(file.read(frames * ENTRY.itemsize), ENTRY)
        self._starts = np.cumsum(self.frames["packed"], dtype=np.int64) - self.frames["packed"]

    def read(self, frame: int) -> bytes:
        entry = self.frames[frame]
        self._file.seek(int(self._starts[frame]))
        data = self._unpacker.decompress(self._file.read(int(entry["packed"])), max_output_size=int(entry["size"]))
        if len(data) != entry["size"] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {frame} is damaged")
        return data


class WordEncoder:
    """Encodes texts word by word, remembering the words it has seen.

    The vocabulary never joins characters across white space, so the ids of a
    text are those of its words in order, and each distinct word is encoded once.
    Words and their ids are kept in Arrow arrays, which take a tenth of the room
    of Python objects.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to other tasks
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], IDS)

    @staticmethod
    def _split(words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The words without the marks that end them, if these form a token group of their own, and these marks.

        Other letters may end in a combining mark once the vocabulary has lower-cased
        them, which then belongs to the marks that follow.
        """
        stems = pc.utf8_rtrim(words, characters=_ENDINGS)
        apart = pc.and_(pc.match_substring_regex(stems, "[A-Za-z]$"), pc.invert(pc.match_substring(words, "<|")))
        marks = pc.replace_substring_regex(words, f"(?s)^.*[^{_ENDINGS}]", "")
        return pc.if_else(apart, stems, words), pc.if_else(apart, marks, "")

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The list of ids of each word."""
        parts = pa.chunked_array(self._split(words)).combine_chunks().dictionary_encode()
        if self._words.nbytes + self._ids.nbytes > BYTES_KEPT:
            self._forget()
        at = pc.fill_null(pc.index_in(parts.dictionary, self._words), -1).to_numpy().copy()
        unseen = at < 0
        if unseen.any():
            at[unseen] = len(self._words) + np.arange(unseen.sum())
            new = parts.dictionary.filter(pa.array(unseen))
            self._ids = pa.concat_arrays([self._ids, self._encode_apart(new.to_pylist())])
            self._words = pa.concat_arrays([self._words, new])
        known = self._ids.take(pa.array(at))
        both = parts.indices.to_numpy().reshape(2, -1).T.ravel()  # each word's stem, then its marks
        sizes = pc.list_value_length(known).to_numpy()[both].reshape(-1, 2).sum(axis=1)
        return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)])), known.take(pa.array(both)).flatten())

    def _encode_apart(self, words: Sequence[str]) -> pa.Array:
        """The list of ids of each word. Words go to the tokenizer in long lines, which spares half of the time."""
        mark = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        together = len(mark) == 1 and not any(_MARK in w for w in words)
        size = 1024 if together else 1
        lines = [f" {_MARK} ".join(words[i : i + size]) for i in range(0, len(words), size)]
        ids, sizes = [], []
        for code in self._tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            line = np.array(code.ids, np.uint32)
            between = line == mark[0] if together else np.zeros(len(line), bool)
            ids.append(line[~between])
            sizes.append(np.diff(np.flatnonzero(np.concatenate([[True], between, [True]]))) - 1)
        return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))])), pa.array(np.concatenate(ids)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text starts and ends in them."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        ends = words.offsets.to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        lists = self._ids_of(coded.dictionary.cast(pa.large_string()))
        sizes = pc.list_value_length(lists).to_numpy()
        before = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()])])
        return lists.take(coded.indices).flatten().to_numpy(), before[ends - ends[0]]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process, which serves many tasks in turn."""
    return WordEncoder(tokenizer_json)


def _writer(folder: str, tokenizer_json: str, end_id: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, tokens = _encoder(tokenizer_json), [], 0
        part = TaskContext.get().partitionId()
        # A repeated task writes a file of its own; the manifest names the one that counts.
        name = f"part-{part:08d}-{uuid.uuid4().hex}.tokens.zst"
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            frames = SeekableWriter(out)
            for batch in text_chunks(batches, "text", CHUNK):
                ids, starts = encoder.encode(batch.column("text"))
                for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    frames.add(np.append(ids[start:end], np.uint32(end_id)).astype("<u4").tobytes())
                tokens += len(ids) + batch.num_rows
                doc_ids.append(pc.fill_null(batch.column("doc_id"), int(NO_ID)).to_numpy())
            listed = np.concatenate([*doc_ids, np.zeros(0, np.int64)]).astype("<i8")
            frames.add(listed.tobytes())
            frames.close()
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int64()), "file": [name], "documents": pa.array([len(listed)], pa.int64()), "tokens": pa.array([tokens], pa.int64())}
        )

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them to ``folder`` in ascending order of doc_id.

    ``tokenizer`` is the path of a vocabulary file of the tokenizers library
    whose rules never join words across white space; its content travels with
    the tasks. ``end_id`` ends every document. A null text has only that id; a
    null doc_id sorts first and stays null; repeated ids are kept, each row as a
    document; other columns are left out. Returns the manifest, one row for each
    file, which is also stored as ``manifest`` in ``folder``.
    """
    spark = docs.sparkSession
    content = Path(tokenizer).read_text(encoding="utf-8")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    files = (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_writer(f"{folder}/data", content, end_id), "part long, file string, documents long, tokens long")
    )
    files.write.parquet(f"{folder}/manifest")
    return spark.read.schema(files.schema).parquet(f"{folder}/manifest")


def _reader(folder: str, wanted: frozenset[int] | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(doc_ids: list[int], starts: list[int], ids: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"doc_id": pa.array([None if d == NO_ID else d for d in doc_ids], pa.int64()), "start": pa.array(starts, pa.int64()), "ids": pa.array(ids, pa.binary())}
        )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for file, base in ((r["file"], r["start"]) for b in batches for r in b.to_pylist()):
            with system.open_input_file(f"{path}/{file}") as source:
                frames = SeekableReader(source)
                listed = np.frombuffer(frames.read(len(frames.frames) - 1), "<i8").tolist()
                before = np.cumsum(frames.frames["size"] // 4, dtype=np.int64) - frames.frames["size"] // 4 + base
                held: tuple[list, list, list] = ([], [], [])
                size = 0
                for k, doc_id in enumerate(listed):
                    if wanted is None or doc_id in wanted:
                        ids = frames.read(k)
                        for column, value in zip(held, (doc_id, int(before[k]), ids)):
                            column.append(value)
                        size += len(ids)
                    if size > 8 << 20:
                        yield rows(*held)
                        held, size = ([], [], []), 0
                yield rows(*held)

    return read


def read_token_files(spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """The documents of ``folder``, or only those in ``doc_ids``: doc_id, start, ids.

    ``start`` counts the ids of all documents before it; ``ids`` are the
    document's own as little-endian unsigned 32-bit integers, the end id
    included. Only frames of documents asked for are decompressed. A damaged
    frame raises an error.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    return (
        files.repartitionByRange(max(1, manifest.count()), "part")
        .select("file", "start")
        .mapInArrow(_reader(f"{folder}/data", None if doc_ids is None else frozenset(doc_ids)), "doc_id long, start long, ids binary")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, write the token files, and describe what they hold.

    One row for each document, read back from the files: how many ids come
    before it, its number of ids with the end id, and the CRC-32 of these ids.
    """
    return describe_encoded(read_table(spark, folder, "documents"))


def describe_encoded(docs: DataFrame, end_id: int = 1) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and read their places and checksums back."""
    spark = docs.sparkSession
    target = scratch_path(spark, "token-files")
    write_token_files(docs, target, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, target).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
