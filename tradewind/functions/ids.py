"""Stable document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_SEPARATOR = "|"
ID_HEX_DIGITS = 32


def stable_id(*parts: Column | str) -> Column:
    """First 32 lower-case hex digits of SHA-256 over the '|'-joined parts.

    Strings are literal parts; pass ``F.col`` for columns.  A NULL part counts
    as empty text (``concat_ws`` alone would skip it and shift the others).
    """
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit(""))
            for p in parts]
    return F.substring(F.sha2(F.concat_ws(ID_SEPARATOR, *cols), 256), 1, ID_HEX_DIGITS)
