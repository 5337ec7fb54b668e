"""Skill tokens per posting, as arrays and as one row per occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import PUNCT_SPLIT, is_kept_token, skill_token_pieces, skill_tokens
from hirelens.schema import ROW_KEY


def tokenize_skills(postings: DataFrame, split_pattern: str = PUNCT_SPLIT) -> DataFrame:
    """``(posting_id, tokens)``: each posting's tokens in text order, repeats kept."""
    return postings.select(ROW_KEY, skill_tokens("skills", split_pattern).alias("tokens"))


def explode_skills(
    postings: DataFrame, split_pattern: str = PUNCT_SPLIT, key: str | None = ROW_KEY
) -> DataFrame:
    """One row per token occurrence: ``(posting_id, skill)``.

    The blank-token filter runs after the explode as a plain predicate, which
    keeps it inside generated code (array lambdas are interpreted).
    """
    cols = [key] if key else []
    pieces = postings.select(*cols, F.explode(skill_token_pieces("skills", split_pattern)).alias("skill"))
    return pieces.where(is_kept_token("skill"))
