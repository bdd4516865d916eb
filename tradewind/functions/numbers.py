"""Parsing of numbers exported as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.text import strip_space

# Decimal text: optional sign, digits with an optional '.' point.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# Integer text: optional sign and digits.
INTEGER_TEXT = r"^[+-]?\d+$"


def parse_amount(col: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal text to ``decimal(precision, scale)``, rounded half up.

    Surrounding white space is ignored.  Empty text, comma decimals, other
    text and values beyond the type's range give NULL.
    """
    text = strip_space(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def parse_int(col: Column) -> Column:
    """Integer text to int; surrounding white space ignored, anything else NULL."""
    text = strip_space(col)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def amount_text_status(col: Column, precision: int = 10, scale: int = 2,
                       integer: bool = False) -> Column:
    """Classify raw number text: 'null', 'bad_number', 'out_of_range' or NULL (valid)."""
    text = strip_space(col)
    pattern = INTEGER_TEXT if integer else DECIMAL_TEXT
    in_range = text.try_cast(f"decimal({precision},{scale})").isNotNull()
    if integer:
        in_range = in_range & text.try_cast("int").isNotNull()
    return (F.when(F.coalesce(text, F.lit("")) == "", F.lit("null"))
            .when(~text.rlike(pattern), F.lit("bad_number"))
            .when(~in_range, F.lit("out_of_range")))
