"""Tables and files in the folder that all executors share.

Operators keep intermediate tables as Parquet under the session's checkpoint
folder: a written table cuts the lineage, and a lost executor costs only the
tasks that read it again. Tables that no result reads are deleted as soon as the
step that needed them ends (``temporary_tables``). Binary formats that Spark has no writer for are
written by tasks through ``pyarrow.fs``, which reaches the same folder whether
it is a mounted disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from hirelens.session import scratch_path
from hirelens.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the Parquet tables in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


# The tables to delete at the end of each open block, the innermost block last.
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


def materialise(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """``df`` written as a Parquet table of its own in the shared folder, and read again.

    A ``lasting`` table outlives the innermost block of ``temporary_tables``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    owners = _blocks.get()[:-1] if lasting else _blocks.get()
    if owners:
        owners[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialise`` writes inside this block when it ends.

    What the block hands on must be a ``lasting`` table, or not read any other.
    """
    made: list[str] = []
    token = _blocks.set((*_blocks.get(), made))
    try:
        yield
    finally:
        _blocks.reset(token)
        for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path inside it."""
    return fs.FileSystem.from_uri(folder)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each; a longer text stays whole, alone."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(_lengths(batch.column(column))):
            if i > start and size + n > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if batch.num_rows > start:
            yield batch.slice(start)


def _lengths(column: pa.Array) -> list[int]:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_pylist()
