"""From raw documents to token files: the stages of a training corpus, in order.

``run`` applies all stages. Each one gets the documents that the stage before it
kept, written as Parquet and read again, so a stage never repeats earlier work
and survives the loss of executors. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import decontaminate, mixing, near_duplicates, quality, token_files
from hirelens.llm.storage import materialise, read_table, temporary_tables


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the table ``labels``."""
    ranker = quality.learn_quality(read_table(spark, sf_dir, "documents"), quality.training_labels(spark, sf_dir))
    return quality.keep_good(docs, ranker)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that each source gets its target share; some are left out, some taken twice."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files in the shared folder, and say where each document lies in them."""
    return token_files.describe_encoded(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        with temporary_tables(spark):
            docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"), lasting=True)
    return STAGES[-1][1](spark, docs, sf_dir)
