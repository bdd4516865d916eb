"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where over half of its shingle hashes
have it.  Fingerprints within a few bits are linked by the generalised
pigeonhole principle: the 64 bits are cut into partitions, and two
fingerprints within ``t`` bits agree, in at least one partition ``i``, up to
that partition's threshold ``t_i``, whenever the thresholds sum to
``t - partitions + 1``.  Correlated bits go into one partition, so that the
values of different partitions stay selective, and each fingerprint gets the
thresholds with the fewest expected candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tradewind.llm.batches import bound_batches
from tradewind.llm.components import connected_components
from tradewind.sources.tables import materialize

BITS = 64
_HASH_BLOCK = 1 << 16


def fingerprint_text(text: str, shingle_words: int) -> int:
    """SimHash of one text: XXH64 (seed 42) of its word shingles, as a signed 64-bit number."""
    words = text.encode("utf-8").lower().split()  # bytes: only A-Z change case, only ASCII white space splits
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, count = np.zeros(BITS, np.int64), len(words) - size + 1
    for start in range(0, count, _HASH_BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42)
                           for i in range(start, min(start + _HASH_BLOCK, count))], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column (long); a null text or one without words gives 0."""
    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(partial(fingerprint_text, shingle_words=shingle_words)).astype("int64")

    return simhash(F.coalesce(text, F.lit("")))


def _bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How often each two bits are set together, over all fingerprints (64 x 64)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bit_matrix(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"bit": np.arange(BITS), "counts": list(total)})

    rows = (prints.select("fp").mapInArrow(count, "bit long, counts array<double>")
            .groupBy("bit").agg(F.array(*[F.sum(F.col("counts")[i]) for i in range(BITS)]).alias("counts")).collect())
    return np.array([row["counts"] for row in sorted(rows)]) if rows else np.zeros((BITS, BITS))


def group_bits(together: np.ndarray, total: int, partitions: int) -> list[list[int]]:
    """Equal-sized groups of bits, each seeded with a free bit and filled with those most correlated to it."""
    share = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    likeness = np.abs(together / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for left in range(partitions, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) / left:
            best = max(free, key=lambda bit: likeness[bit, group].sum())
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def partition_count(prints: int) -> int:
    """Three partitions probe few keys; from tens of millions of fingerprints on, two longer keys are more selective."""
    return 3 if prints < 1 << 25 else 2


def allocate(costs: np.ndarray, budget: int) -> np.ndarray:
    """Per row, the thresholds (from -1) with the least total cost that sum to ``budget``.

    ``costs[row, partition, threshold + 1]``; dynamic programming over the partitions.
    """
    rows, partitions, levels = costs.shape
    spend = budget + partitions  # thresholds counted from 0 instead of -1
    best = np.full((rows, spend + 1), np.inf)
    best[:, 0] = 0
    taken = np.zeros((partitions, rows, spend + 1), np.int64)
    for p in range(partitions):
        options = np.full((levels, rows, spend + 1), np.inf)
        for level in range(min(levels, spend + 1)):
            options[level, :, level:] = best[:, :spend + 1 - level] + costs[:, p, level, None]
        taken[p], best = options.argmin(axis=0), options.min(axis=0)
    chosen, left, index = np.zeros((rows, partitions), np.int64), np.full(rows, spend), np.arange(rows)
    for p in reversed(range(partitions)):
        chosen[:, p] = taken[p, index, left]
        left = left - chosen[:, p]
    return chosen - 1


class Probes:
    """Index and probe keys of fingerprints for one grouping of the bits."""

    def __init__(self, groups: list[list[int]], shares: np.ndarray, total: int, distance: int):
        self.masks = [np.uint64(sum(1 << bit for bit in group)) for group in groups]
        self.groups, self.shares, self.total, self.distance = groups, shares, total, distance

    def keys(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Partition number and masked value of every fingerprint in every partition."""
        part = np.repeat(np.arange(len(self.masks)), len(prints))
        return part, np.concatenate([prints & mask for mask in self.masks])

    def expected(self, prints: np.ndarray) -> np.ndarray:
        """Expected candidates plus probes for each partition and threshold, from the bits' frequencies."""
        match = np.where(_bit_matrix(prints.view(np.int64)) == 1, self.shares, 1 - self.shares).clip(1e-6, 1 - 1e-6)
        costs = np.zeros((len(prints), len(self.groups), self.distance + 2))
        for p, group in enumerate(self.groups):
            within = np.zeros((len(prints), self.distance + 1))  # chance of exactly d differing bits
            within[:, 0] = 1
            for bit in group:
                same = match[:, bit, None]
                within[:, 1:] = within[:, 1:] * same + within[:, :-1] * (1 - same)
                within[:, :1] *= same
            probes = np.cumsum([1, len(group), len(group) * (len(group) - 1) / 2][:self.distance + 1])
            costs[:, p, 1:] = self.total * within.cumsum(axis=1) + probes
        return costs

    def probes(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, partition and value of every probe that the allocated thresholds ask for."""
        thresholds = allocate(self.expected(prints), self.distance - len(self.groups) + 1)
        found: list[tuple[np.ndarray, int, np.ndarray]] = []
        for p, (group, mask) in enumerate(zip(self.groups, self.masks)):
            rows = np.flatnonzero(thresholds[:, p] >= 0)
            found.append((rows, p, prints[rows] & mask))
            flips = [1 << a for a in group]
            for level, changes in ((1, flips), (2, [a | b for a in flips for b in flips if a < b])):
                rows = np.flatnonzero(thresholds[:, p] >= level)
                if len(rows):
                    found += [(rows, p, (prints[rows] & mask) ^ np.uint64(change)) for change in changes]
        return (np.concatenate([rows for rows, _, _ in found]),
                np.concatenate([np.full(len(rows), p) for rows, p, _ in found]),
                np.concatenate([values for _, _, values in found]))


def _dense_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that keep the components of crowded fingerprints, without comparing them pair by pair.

    Two fingerprints are within ``2r`` bits exactly when some value lies within
    ``r`` bits of both.  All fingerprints around one value are linked to the
    smallest of them.
    """
    if distance != 2:
        raise ValueError("crowded fingerprints are linked for a distance of 2 bits")
    around = [0] + [1 << bit if bit < 63 else -(1 << 63) for bit in range(BITS)]
    balls = prints.select("fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(x)) for x in around])).alias("near"))
    low = balls.groupBy("near").agg(F.min("fp").alias("v"), F.max("fp").alias("high")).filter("v != high").drop("high")
    return balls.join(low, "near").filter("fp != v").select(F.col("fp").alias("u"), "v").distinct()


def links(prints: DataFrame, distance: int = 2, crowd: int = 200) -> DataFrame:
    """Edges (``u``, ``v``) between distinct fingerprints ``fp`` that join all within ``distance`` bits.

    The closure of the edges is that of all links.  Index entries shared by
    more than ``crowd`` fingerprints are not compared pair by pair: their
    fingerprints are linked through common neighbours (``_dense_links``).
    """
    total = prints.count()
    together = bit_statistics(prints)
    groups = group_bits(together, total, partition_count(total))
    plan = Probes(groups, np.diag(together) / max(total, 1), total, distance)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            part, keys = plan.keys(values)
            yield pa.RecordBatch.from_pydict({"part": part, "value": keys.view(np.int64),
                                              "v": np.tile(values, len(plan.masks)).view(np.int64)})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                values = batch.column(0).slice(start, 2000).to_numpy().view(np.uint64)
                row, part, keys = plan.probes(values)
                yield pa.RecordBatch.from_pydict({"part": part, "value": keys.view(np.int64),
                                                  "u": values[row].view(np.int64)})

    entries = prints.select("fp").mapInArrow(index, "part long, value long, v long")
    crowded = entries.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    sparse, dense = crowded.filter(F.col("n") <= crowd), crowded.filter(F.col("n") > crowd)
    probes = prints.select("fp").mapInArrow(probe, "part long, value long, u long")
    near = (entries.join(sparse.select("part", "value"), ["part", "value"])
            .join(probes, ["part", "value"])
            .filter((F.col("u") != F.col("v"))
                    & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance)).select("u", "v"))
    # a crowded entry hides its own fingerprints from every probe, and the probing ones from it
    hidden = (entries.join(dense.select("part", "value"), ["part", "value"]).select(F.col("v").alias("fp"))
              .unionByName(probes.join(dense.select("part", "value"), ["part", "value"])
                           .select(F.col("u").alias("fp"))).distinct())
    return near.unionByName(_dense_links(hidden, distance))


def _components(distinct: DataFrame, distance: int) -> DataFrame:
    """The rows of ``distinct`` (one per fingerprint ``fp``) with the ``component`` that each belongs to."""
    parts = materialize(connected_components(links(distinct.select("fp"), distance)), "components")
    return (distinct.join(parts, distinct.fp == parts.node, "left")
            .select(*[distinct[name] for name in distinct.columns], F.coalesce("component", "fp").alias("component")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits.  Null and empty texts have fingerprint 0 and
    link like any other.  Repeated rows stay; rows with a null id get the
    component of their fingerprint.
    """
    bound_batches(docs.sparkSession)
    prints = materialize(docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle_words).alias("fp")),
                         "fingerprints")
    # copies meet here: one row per fingerprint goes on, with its smallest id
    distinct = materialize(prints.groupBy("fp").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    classes = _components(distinct, distance)
    lowest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(lowest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with only the document of the smallest id of each near-duplicate group.

    Different texts of one id are documents of their own; repeated rows keep
    one row.  A document with a null id stays only if no other of its group has
    an id; of several such documents one stays.
    """
    bound_batches(docs.sparkSession)
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                        F.coalesce(F.md5("text"), F.lit("")).alias("digest"))
    prints = docs.select(document.alias("document"), fingerprint(F.col("text"), shingle_words).alias("fp"))
    distinct = materialize(prints.groupBy("fp").agg(F.min("document").alias("first")), "distinct-fingerprints")
    chosen = (_components(distinct, distance).groupBy("component").agg(F.min("first").alias("document"))
              .select(*_document_key("document")))
    rows = docs.select(F.struct("*").alias("doc"), document.alias("document")).select("doc", *_document_key("document"))
    # the join and the window share one shuffle of the texts
    copy = F.row_number().over(Window.partitionBy("key", "digest").orderBy("digest"))
    return rows.join(chosen, ["key", "digest"]).withColumn("copy", copy).filter("copy = 1").select("doc.*")


def _document_key(document: str) -> list[Column]:
    """Join columns that are never null; no id reads as an empty text."""
    return [F.coalesce(F.col(f"{document}.id").cast("string"), F.lit("")).alias("key"),
            F.coalesce(F.col(f"{document}.digest"), F.lit("")).alias("digest")]
