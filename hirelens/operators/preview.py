"""Previews: the first postings in export order, optionally numbered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.ordering import number_rows
from hirelens.schema import ROW_KEY

PREVIEW = 100


def head_postings(prepared: DataFrame, n: int = PREVIEW) -> DataFrame:
    """The ``n`` rows with the smallest posting_id; ``n=0`` gives all rows.

    The ``n``-th smallest key is found first, from the key column alone; the
    other columns are then read only where a key up to it can be, which a scan
    knows from the statistics of its row groups.
    """
    if n < 0:
        raise ValueError("n must be 0 (all rows) or positive")
    if n == 0:
        return prepared
    last = prepared.select(ROW_KEY).orderBy(ROW_KEY).limit(n).agg(F.max(ROW_KEY)).first()[0]
    return prepared.where(F.col(ROW_KEY) <= F.lit(last)).orderBy(ROW_KEY).limit(n)


def numbered_preview(prepared: DataFrame, n: int = PREVIEW) -> DataFrame:
    """``head_postings`` numbered from 1 in posting_id order, after the cut."""
    if n == 0:
        numbered = number_rows(prepared, [F.col(ROW_KEY).asc()])
        return numbered.select(F.col("position").cast("int"), *prepared.columns)
    head = head_postings(prepared, n)
    position = F.row_number().over(Window.orderBy(ROW_KEY)).cast("int")
    return head.select(position.alias("position"), *prepared.columns)
