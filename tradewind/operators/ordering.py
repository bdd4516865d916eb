"""Order-dependent operators: first row per key, consecutive ids, global ranks.

DataFrames have no row order, so every operator here takes the order as
explicit columns.  Consecutive numbering over a whole table would normally
need a window without a partition key, which Spark runs in one task.  Instead
``assign_ids`` sorts the rows into ranges, writes them once, and adds to each
row's place in its range the number of rows in the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.sources.tables import materialize

_PLACE, _PART, _OFFSET = "_numbered_place", "_numbered_range", "_numbered_offset"

def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first in ``order_by`` order (ON CONFLICT DO NOTHING)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_keep_rank", F.row_number().over(w)).filter("_keep_rank = 1").drop("_keep_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (last write wins)."""
    return keep_first(df, keys, [F.col(order_col).desc()])


def assign_ids(df: DataFrame, key: str | Column, then_by: Sequence[Column | str] = (),
               id_col: str = "id", start: int = 1, descending: bool = False) -> DataFrame:
    """Number all rows ``start, start+1, ...`` with no gaps in a stated order.

    The order is ``key`` (NULL last), ascending unless ``descending``, then
    ``then_by``.  Ranges are cut over the whole order, so equal or NULL keys
    spread over tasks as far as ``then_by`` tells them apart.  Rows that tie in
    every column are numbered arbitrarily.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    primary = key_col.desc_nulls_last() if descending else key_col.asc_nulls_last()
    order = [primary, *(F.col(c) if isinstance(c, str) else c for c in then_by)]
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(
        df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        .withColumn(_PLACE, F.monotonically_increasing_id()), "numbered")

    # monotonically_increasing_id holds the partition above bit 33 and the row
    # within it below.  One row per partition remains, so the running total is
    # a tiny window and its result is broadcast.
    part = F.shiftright(_PLACE, 33)
    offsets = (placed.groupBy(part.alias(_PART)).count().select(
        _PART, F.coalesce(F.sum("count").over(
            Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET)))
    row = F.col(_PLACE).bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn(_PART, part).join(F.broadcast(offsets), _PART)
            .withColumn(id_col, F.col(_OFFSET) + row + F.lit(start).cast("long"))
            .drop(_PART, _OFFSET, _PLACE))
