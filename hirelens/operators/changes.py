"""What changed from one full export to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.ordering import number_rows
from hirelens.schema import FIELDS


def export_changes(records: DataFrame, exports: DataFrame) -> DataFrame:
    """``(file_name, the eight fields, copies_before, copies)``: records whose number of copies changed.

    ``exports`` names every export once (file_name), those without records too;
    they follow each other by name. ``records`` holds their rows: file_name and
    the eight fields. Records are the same if all fields are, and null equals null.
    Before the first export there is nothing.

    Each count is sent to its own export and to the next one, where both meet in one
    aggregation; so no export is joined with another, and a record with very many
    copies is one row for each export before any data moves.
    """
    order = number_rows(exports.select("file_name"), [F.asc("file_name")], out="place")
    counts = records.groupBy("file_name", *FIELDS).agg(F.count(F.lit(1)).alias("n")).join(order, "file_name")
    none = F.lit(0).cast("long")
    seen = F.array(
        F.struct(F.col("place").alias("place"), none.alias("before"), F.col("n").alias("now")),
        F.struct((F.col("place") + 1).alias("place"), F.col("n").alias("before"), none.alias("now")),
    )
    both = counts.select(*FIELDS, F.inline(seen)).groupBy("place", *FIELDS).agg(F.sum("before").alias("copies_before"), F.sum("now").alias("copies"))
    changed = both.where("copies_before <> copies").join(order, "place")
    return changed.select("file_name", *FIELDS, "copies_before", "copies")
