"""Column expressions shared by the operators; all are Spark built-ins."""

from tradewind.functions.ids import stable_id
from tradewind.functions.numbers import parse_amount, parse_int, amount_text_status
from tradewind.functions.text import strip_space, prefix, tokens, float_text
from tradewind.functions.times import parse_utc_time, utc_date

__all__ = [
    "stable_id", "parse_amount", "parse_int", "amount_text_status", "strip_space",
    "prefix", "tokens", "float_text", "parse_utc_time", "utc_date",
]
