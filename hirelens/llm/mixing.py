"""Mix sources to target weights by weighted fair queueing.

Every source gets a target, a number of words, in proportion to its weight. Its
documents stand in a shuffled queue, in which each may come round several times.
The virtual finish time of a document is the number of words in its queue up to
its own end, divided by the source's target; so every source reaches its target
at time 1, whatever its size. All queues are range-sorted by finish time and cut
where the words taken reach the total budget.

No source passes through one task: running totals are taken within ranges of
the sorted queues, and a table with a row for each range and source gives what
lies before each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import materialise, read_table, temporary_tables
from hirelens.operators.ordering import number_rows

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"


def _ranges(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` range-sorted into parts of similar size; ``part`` numbers them in order."""
    return materialise(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), name)


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """Targets by source for ``sizes`` (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn. They share
    ``budget`` times all words by weight; none gets more than ``repeats`` times
    its size, and what it can't use is shared again among the others.
    """
    numbered = number_rows(sizes, [F.asc_nulls_last("source")], out="place", start=0)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    table = numbered.withColumn("weight", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")))
    most = F.col("source_size") * repeats
    total = table.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:  # ends: in each turn further sources are full, or none is
        capped = most <= F.col("weight") * share
        sums = table.agg(F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight"))), F.count(F.when(capped, 1))).first()
        if sums[2] == full or not sums[1]:
            break
        full = sums[2]
        share = (budget * total - (sums[0] or 0)) / sums[1]
    target = F.least(most.cast("double"), F.col("weight") * share)
    return table.select("source", "source_size", target.alias("target"))


def mixture(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies, and its place in a queue.

    The place is given by source and turn, the order in which that source's
    documents are taken; ``alone`` is false if the document's rows name several sources.

    ``docs`` has doc_id, text and source; other columns are ignored. Size counts
    runs of characters other than ASCII white space; a null text has none. Rows
    that share a doc_id, null included, count as one document, in the first of
    their sources. A document is taken at most ``repeats`` times. The queues are
    shuffled by a hash of ``seed`` and doc_id, so a second run gives the same mix.
    """
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", words.alias("size")).groupBy("doc_id").agg(
        F.sum("size").alias("size"),
        F.min("source").alias("source"),
        (F.min("source").eqNullSafe(F.max("source")) & F.count("source").isin(F.lit(0), F.count(F.lit(1)))).alias("alone"),
    )
    sized = materialise(sized.withColumn("turn", F.xxhash64(F.lit(seed), "doc_id")), "document-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, repeats)
    sources = materialise(sources.withColumn("queue", F.monotonically_increasing_id()), "source-targets")
    named = sources.withColumnRenamed("source", "_source")
    queued = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    queues = _ranges(queued, [F.col("queue"), F.col("turn"), F.col("doc_id")], "queues")
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = queues.groupBy("queue", "part").agg(F.sum("size").alias("words"))
    before = sums.select("queue", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("queue", "part").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ended = queues.join(before, ["queue", "part"]).withColumn("end", F.col("before") + F.sum("size").over(inside))
    ended = materialise(ended.drop("before", "part"), "queue-ends")

    rounds = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    finish = (F.col("end") + F.col("round") * F.col("source_size")) / F.col("target")
    times = ended.where("size > 0").withColumn("round", rounds).select("doc_id", "size", finish.alias("finish"))
    last = _last_taken(times, sources.agg(F.sum("target")).first()[0] or 0.0)
    if last is None:
        copies = F.lit(0)
    else:
        in_time = [
            F.struct(((F.col("end") + F.lit(k) * F.col("source_size")) / F.col("target")).alias("finish"), "doc_id") <= F.struct(F.lit(last[0]).alias("finish"), F.lit(last[1]).cast(docs.schema["doc_id"].dataType).alias("doc_id"))
            for k in range(repeats)
        ]
        copies = F.when(F.col("size") > 0, sum((t.cast("int") for t in in_time), F.lit(0))).otherwise(0)
    return ended.select("doc_id", "size", "source_size", "target", copies.alias("copies"), "source", "turn", "alone")


def _last_taken(times: DataFrame, budget: float) -> tuple[float, object] | None:
    """Finish time and doc_id of the last document that fits into ``budget`` words, in order of finish time."""
    sorted_times = _ranges(times, [F.col("finish"), F.col("doc_id")], "finish-times")
    parts = sorted_times.groupBy("part").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))  # one row for each range
    previous = F.coalesce(F.lag("part").over(Window.orderBy("part")), "part")
    cut = parts.select("*", so_far.alias("through"), previous.alias("previous")).where(F.col("through") > budget).orderBy("part").first()
    if cut is None:
        return tuple(r) if (r := sorted_times.select("finish", "doc_id").orderBy(F.desc("finish"), F.desc("doc_id")).first()) else None
    words = F.sum("size").over(Window.partitionBy("part").orderBy("finish", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    there = sorted_times.where(F.col("part").isin(cut["part"], cut["previous"]))
    fits = there.withColumn("through", F.when(F.col("part") == cut["part"], words + (cut["through"] - cut["words"])).otherwise(0))
    found = fits.where(F.col("through") <= budget).orderBy(F.desc("finish"), F.desc("doc_id")).first()
    return (found["finish"], found["doc_id"]) if found else None


def mix(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """``docs`` as the mix takes them: some left out, some repeated, with their own columns.

    Options are those of ``mixture``. Documents without words are left out. A
    source's documents are taken in turn up to a last one, so the last ones of all
    sources decide about every document, and no text leaves its place. Only if
    rows of one document name several sources are documents joined by id.
    """
    with temporary_tables(docs.sparkSession):
        taken = materialise(mixture(docs, seed=seed, **options).where("copies > 0"), "taken-documents", lasting=True)
        passes = taken.select(F.col("source").alias("_source"), F.explode(F.sequence(F.lit(1), "copies")).alias("pass"), F.struct("turn", "doc_id").alias("last"))
        lasts = passes.groupBy("_source", "pass").agg(F.max("last").alias("last")).groupBy("_source").agg(F.collect_list("last").alias("_lasts"))
        lasts = materialise(lasts, "last-documents", lasting=True)
    if taken.where("NOT alone").isEmpty():
        own = F.struct(F.xxhash64(F.lit(seed), docs["doc_id"]).alias("turn"), docs["doc_id"])
        copies = F.size(F.filter("_lasts", lambda last: own <= last))
        joined = docs.where(F.col("text").rlike(WORD)).join(lasts, F.col("source").eqNullSafe(F.col("_source")))
    else:
        named = taken.select(F.col("doc_id").alias("_doc_id"), F.col("copies").alias("_copies"))
        copies = F.col("_copies")
        joined = docs.join(named, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    repeated = joined.withColumn("_copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
    return repeated.select(*[docs[c] for c in docs.columns])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents to weights 5, 2, 1: each document's words, its source's target, and the words taken."""
    plan = mixture(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
