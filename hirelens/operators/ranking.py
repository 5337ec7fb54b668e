"""Frequency tables and rankings.

A frequency table is ``(key, n)``: one row per exact value of a column, null
being one value. Rankings order it by ``n`` descending, then key ascending in
code point order with null last, and number the kept rows from 1.

The ordered cut is a ``TakeOrderedAndProject`` (a per-partition top-k, then a
merge of at most ``n`` rows per partition), so no step sees all groups at once.
The numbering window runs after the cut, over at most ``n`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import PUNCT_SPLIT
from hirelens.operators.ordering import number_rows
from hirelens.operators.skills import explode_skills

TOP = 10


def value_counts(df: DataFrame, column: str, key: str | None = None) -> DataFrame:
    """Exact frequency of every value of ``column``; null is its own group.

    No trimming or case folding. Output ``(key, n)`` where key defaults to the
    column name.
    """
    key = key or column
    return df.groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias("n"))


def _rank_order(key: str) -> list[Column]:
    return [F.col("n").desc(), F.col(key).asc_nulls_last()]


def top_n(counts: DataFrame, key: str, n: int = TOP) -> DataFrame:
    """Keep the ``n`` most frequent rows of a frequency table; ``n=0`` keeps all.

    Output ``(position, key, n)``. A negative ``n`` is an error.
    """
    if n < 0:
        raise ValueError("n must be 0 (all rows) or positive")
    if n == 0:
        numbered = number_rows(counts, _rank_order(key))
        return numbered.select(
            F.col("position").cast("int"), F.col(key), F.col("n").cast("bigint")
        )
    kept = counts.orderBy(*_rank_order(key)).limit(n)
    position = F.row_number().over(Window.orderBy(*_rank_order(key))).cast("int")
    return kept.select(position.alias("position"), F.col(key), F.col("n").cast("bigint"))


def ranked_tail(counts: DataFrame, key: str, n: int = TOP) -> DataFrame:
    """The groups ranked after the first ``n``: ``(key, n)``, in no order.

    The top ``n`` rows are a table of at most ``n`` rows, so broadcasting them
    to the anti join is bounded by construction.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    top = counts.orderBy(*_rank_order(key)).limit(n).select(F.col(key).alias("_top_key"))
    return counts.join(
        F.broadcast(top), counts[key].eqNullSafe(top["_top_key"]), "left_anti"
    ).select(key, "n")


def with_other(counts: DataFrame, key: str, n: int = TOP, other: str = "groups") -> DataFrame:
    """The top ``n`` groups, then one row ``'other'`` for everything else.

    ``other="groups"`` puts the number of remaining groups in the last row;
    ``other="rows"`` puts the sum of their counts. ``is_other`` tells the
    appended row from a real group named 'other'. Output
    ``(position, key, n, is_other)`` with positions 1..k+1.

    The remainder is found without a join: every group contributes (1, n), every
    kept group contributes (-1, -n), and one global sum gives what is left.
    """
    if other not in ("groups", "rows"):
        raise ValueError("other must be 'groups' or 'rows'")
    top = top_n(counts, key, n)
    signed = counts.select(F.lit(1).alias("g"), F.col("n").alias("r")).unionByName(
        top.select(F.lit(-1).alias("g"), (-F.col("n")).alias("r"))
    )
    rest = signed.agg(
        F.coalesce(F.sum("g"), F.lit(0)).cast("bigint").alias("groups_left"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows_left"),
        (F.coalesce(F.sum(F.when(F.col("g") < 0, 1)), F.lit(0)) + 1).cast("int").alias("position"),
    )
    other_row = rest.select(
        "position",
        F.lit("other").alias(key),
        F.col("groups_left" if other == "groups" else "rows_left").alias("n"),
        F.lit(True).alias("is_other"),
    )
    return top.withColumn("is_other", F.lit(False)).unionByName(other_row)


def with_share(ranked: DataFrame) -> DataFrame:
    """Add ``share``: each row's n over the sum of n of the (few) ranked rows.

    This is what a pie chart draws. With ``with_other(..., other="rows")`` the
    sum is the number of postings, so shares are true shares of postings.
    Null when the sum is 0. The window spans at most ``n + 1`` rows.
    """
    total = F.sum("n").over(Window.partitionBy())
    return ranked.withColumn("share", F.try_divide(F.col("n").cast("double"), total.cast("double")))


def top_values(df: DataFrame, column: str, n: int = TOP) -> DataFrame:
    """Ranking of one posting column: ``(position, column, n)``."""
    return top_n(value_counts(df, column), column, n)


def skill_counts(postings: DataFrame, split_pattern: str = PUNCT_SPLIT) -> DataFrame:
    """Occurrences of every skill token: ``(skill, n)``.

    A token twice in one posting counts twice.
    """
    return value_counts(explode_skills(postings, split_pattern), "skill")


def top_skills(postings: DataFrame, n: int = TOP, split_pattern: str = PUNCT_SPLIT) -> DataFrame:
    """The ``n`` most required skill tokens: ``(position, skill, n)``."""
    return top_n(skill_counts(postings, split_pattern), "skill", n)


def approx_top_skills(postings: DataFrame, n: int = TOP, tracked: int = 10_000, split_pattern: str = PUNCT_SPLIT) -> DataFrame:
    """The ``n`` most required skill tokens with estimated counts: ``(position, skill, n)``.

    One pass with a frequent-items sketch of at most ``tracked`` tokens for each
    task; sketches merge, and an estimate is off by a few times 1 / ``tracked``
    of all occurrences at most.
    """
    sketch = F.call_function("approx_top_k", F.col("skill"), F.lit(n), F.lit(tracked))
    found = explode_skills(postings, split_pattern, key=None).agg(sketch.alias("found"))
    counts = found.select(F.inline("found")).toDF("skill", "n").withColumn("n", F.col("n").cast("bigint"))
    return top_n(counts, "skill", n)


def top_in_groups(counts: DataFrame, group: str, key: str, n: int = TOP) -> DataFrame:
    """The ``n`` largest rows of each group of a frequency table ``(group, key, n)``, numbered from 1."""
    order = Window.partitionBy(group).orderBy(F.desc("n"), F.asc_nulls_last(key))
    ranked = counts.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= n).select(group, "position", key, "n")
