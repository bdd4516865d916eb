"""Time parsing and UTC calendar dates, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
MICROS_PER_DAY = 86_400_000_000


def parse_utc_time(col: Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` read as a UTC instant; anything else NULL.

    Impossible dates (month 13, February 30, year 0) also give NULL.
    """
    parsed = F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(col.rlike(TIME_TEXT), parsed)


def utc_date(col: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = col.cast("timestamp")
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_label(col: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(col, "yyyy-MM")
