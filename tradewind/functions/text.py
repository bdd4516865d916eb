"""Text expressions: stripping, code-point prefixes, tokens, number printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points of the Unicode White_Space property, as a regex class that both
# Java and RE2 accept.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def strip_space(col: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(col, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def prefix(col: Column, n: int) -> Column:
    """First ``n`` characters, counted in code points."""
    return F.substring(col, 1, n)


def tokens(col: Column) -> Column:
    """Array of lower-cased tokens; NULL text gives an empty array."""
    found = F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))


def float_text(col: Column) -> Column:
    """A double printed with at least one decimal, as in '4.0' or '3.5'."""
    return col.cast("double").cast("string")
