"""Consecutive row numbers in a global order, without a single-partition step.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-sorted across partitions, tagged with
``monotonically_increasing_id`` (partition index in the upper bits, position in
the partition in the lower 33 bits) and pinned with a checkpoint; a table with
one row per partition then gives each partition's offset. That table is bounded
by the number of partitions, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column], out: str = "position", start: int = 1) -> DataFrame:
    """Add ``out``: ``start``, ``start+1``, ... in the order given by ``order``.

    ``order`` must be a total order (break ties on a unique column), or the
    numbering of tied rows is arbitrary.
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("_rows")
    offsets = sizes.select("_part", before.alias("_before"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    number = F.col("_before") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)
    return numbered.withColumn(out, number).drop("_mid", "_part", "_before")
