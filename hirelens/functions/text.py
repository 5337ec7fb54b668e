"""Text rules for the free-text posting fields, as native Spark expressions.

All rules run inside the JVM (``regexp_*``, ``split``, ``lower``), so they
stay in whole-stage code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First maximal run of ASCII digits; non-ASCII digits are not digits here.
_FIRST_DIGIT_RUN = "[0-9]+"

# Characters U+0000-U+0020 (what Java's String.trim removes).
_EDGE_CONTROL = "".join(map(chr, range(0x21)))

# Skill separators: one mark with the ASCII whitespace (space, tab, LF, VT, FF, CR)
# around it. A match begins where the last one ended or where no whitespace stands
# before, so that a long run of blanks is scanned once and not from each of its places.
_BLANK = r"[ \t\n\x0B\f\r]"
_SPLIT = rf"(?:\G|(?<!{_BLANK})){_BLANK}*+%s{_BLANK}*+"

# \p{Punct} is the 32 ASCII marks !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ .
PUNCT_SPLIT = _SPLIT % r"\p{Punct}"

# The comma-only variant, which keeps names such as C++ and ASP.NET whole.
COMMA_SPLIT = _SPLIT % ","

# A token is kept when it holds a character outside this whitespace set
# (Java's notion of whitespace; no-break spaces U+00A0, U+2007, U+202F are text).
_NOT_WHITESPACE = (
    r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def min_year(years_exp: str | Column = "years_exp") -> Column:
    """Minimum years of experience: the first run of ASCII digits, as text.

    Leading zeros are kept ('03 Yrs' gives '03'); '0' when there is no digit,
    when the text is empty and when it is null. It is the first run, not the
    smallest: '10-2' gives '10'.
    """
    digits = F.regexp_extract(_col(years_exp), _FIRST_DIGIT_RUN, 0)
    return F.coalesce(F.nullif(digits, F.lit("")), F.lit("0"))


def skill_token_pieces(skills: str | Column = "skills", split_pattern: str = PUNCT_SPLIT) -> Column:
    """The split pieces of a skills value, before blank pieces are dropped.

    Lower-cases (locale-neutral), strips U+0000-U+0020 at both ends and splits
    at ``split_pattern``. Null gives an empty-string piece, which is blank.
    """
    text = F.lower(F.coalesce(_col(skills), F.lit("")))
    return F.split(F.btrim(text, F.lit(_EDGE_CONTROL)), split_pattern)


def is_kept_token(token: str | Column) -> Column:
    """True for a token that holds at least one non-whitespace character."""
    return _col(token).rlike(_NOT_WHITESPACE)


def skill_tokens(skills: str | Column = "skills", split_pattern: str = PUNCT_SPLIT) -> Column:
    """The array of skill tokens of a skills value, in text order, repeats kept.

    'C++, C#' gives ['c', 'c']; 'Power  BI' gives ['power  bi']; null, empty
    and punctuation-only values give [].
    """
    return F.filter(skill_token_pieces(skills, split_pattern), is_kept_token)
