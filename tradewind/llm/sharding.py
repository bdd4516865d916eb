"""Contiguous shards of near-equal size that keep equal texts together.

Texts are ordered by a hash and fall into cells of that order; a cell is the
atomic group, so equal texts never part.  The smallest feasible shard capacity
is found by binary search over the ordered cell sizes, with a greedy check of
each guess.  Only the cell sizes reach the driver, and their number is fixed
however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.operators.ordering import assign_ids
from tradewind.sources.tables import materialize

CELLS = 1 << 16


def cuts_for(sizes: list[int], capacity: int) -> list[int]:
    """First index of every shard after the first, filling each shard up to ``capacity``."""
    cuts, filled = [], 0
    for i, size in enumerate(sizes):
        if filled and filled + size > capacity:
            cuts.append(i)
            filled = 0
        filled += size
    return cuts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cuts of ordered ``sizes`` into at most ``shards`` runs whose largest sum is as small as possible."""
    low, high = max([0, *sizes, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cuts_for(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return cuts_for(sizes, low)


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                  cells: int = CELLS) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one (a null text has no bytes and
    goes with the empty ones); ``slot`` numbers each shard's rows from 0 in id
    order.  Repeated rows each get a slot.  Fewer groups than shards leave the
    last shards empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(cells)).cast("int").alias("_cell")), "sizes")
    cell_sizes = sorted(rows.groupBy("_cell").agg(F.sum("size").alias("size")).collect())
    cuts = [cell_sizes[i]["_cell"] for i in minimax_cuts([row["size"] for row in cell_sizes], shards)]
    shard: Column = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("_cell") >= cut).cast("int")
    placed = assign_ids(rows.withColumn("shard", shard), "shard", then_by=[id_col, "text_crc32", "size"],
                        id_col="_place", start=0)
    starts = placed.groupBy("shard").agg(F.min("_place").alias("_start"))  # a row per shard
    return placed.join(F.broadcast(starts), "shard").select(
        id_col, "size", "text_crc32", "shard", (F.col("_place") - F.col("_start")).alias("slot"))
