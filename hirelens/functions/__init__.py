"""Column expressions for the free-text posting fields."""

from hirelens.functions.text import (
    COMMA_SPLIT,
    PUNCT_SPLIT,
    min_year,
    skill_tokens,
    skill_token_pieces,
    is_kept_token,
)

__all__ = [
    "COMMA_SPLIT",
    "PUNCT_SPLIT",
    "min_year",
    "skill_tokens",
    "skill_token_pieces",
    "is_kept_token",
]
