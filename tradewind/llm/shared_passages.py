"""Removal of word passages that also occur in an earlier document (difference-cover anchors).

Every passage of ``length`` words that starts in a document with a smaller id is found:

1. Short pieces, the anchors, are hashed only at places in a difference cover.  Two
   equal passages, wherever they start, hold an equal anchor at the same distance from
   their starts, so a passage without an anchor in another document is unique.
2. Anchors that occur in several documents are extended: the passages of full length
   around them are compared by 128-bit hashes.
3. The words of each passage that a document with a smaller id holds too are removed.

Ids are whole numbers.  A null id comes before all others.  Rows with one id don't
remove each other's words, whether their texts are equal or not.  Null texts and texts
without words have no passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.batches import bound_batches
from tradewind.llm.difference_cover import IN_COVER, PERIOD
from tradewind.sources.tables import materialize, temporary_table

LENGTH = 50
_NO_ID = -(1 << 63)
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def piece_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of the ``size`` words from each place on."""
    factor = np.uint64(_FACTORS[seed])
    with np.errstate(over="ignore"):
        hashes, width = _mix(words * factor), 1
        while 2 * width <= size:
            hashes = _mix(hashes[:-width] * factor + hashes[width:])
            width *= 2
        # two overlapping halves cover a size that is no power of two
        rest = size - width
        return _mix(hashes[:len(hashes) - rest] * factor + hashes[rest:]) if rest else hashes


def _word_hashes(text: str | None) -> np.ndarray:
    # bytes.split cuts at the ASCII white space alone
    words = text.encode().split() if text else []
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _anchors(length: int):
    """Hashes of the anchors of each text, at places counted from its start."""
    size = length - PERIOD + 1

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes = [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                words = _word_hashes(text)
                if len(words) < length:
                    continue
                at = np.flatnonzero(np.resize(IN_COVER, len(words) - size + 1))
                hashes.append(piece_hashes(words, size)[at])
                places.append(at.astype(np.int32))
                rows.append(np.full(len(at), row))
            if rows:
                taken = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(np.concatenate(places)),
                     pa.array(np.concatenate(hashes).view(np.int64))], ["doc", "tag", "place", "anchor"])

    return per_partition


def _passages(length: int):
    """128-bit hashes of the full passages that hold an anchor at one of the given places."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, places) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3))):
                words = _word_hashes(text)
                places = np.unique(places.values.to_numpy())
                edges = np.zeros(len(words) + 2, np.int64)
                np.add.at(edges, np.maximum(places - PERIOD + 1, 0), 1)
                np.add.at(edges, places + 1, -1)
                starts = np.flatnonzero(np.cumsum(edges)[:len(words) - length + 1])
                doc, tag = (pa.repeat(batch.column(i)[row], len(starts)) for i in (0, 1))
                high, low = (pa.array(piece_hashes(words, length, seed)[starts].view(np.int64)) for seed in (0, 1))
                yield pa.RecordBatch.from_arrays([doc, tag, pa.array(starts.astype(np.int32)), high, low],
                                                 ["doc", "tag", "start", "high", "low"])

    return per_partition


def shared_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc, tag, starts)``: where passages start that a smaller ``doc`` holds too.

    ``docs`` has ``doc`` (long), ``tag`` (a checksum that tells texts of one id apart) and ``text``.
    """
    if length < PERIOD:
        raise ValueError(f"passages need at least {PERIOD} words")
    several = F.min("doc") < F.max("doc")
    with temporary_table(docs.mapInArrow(_anchors(length), "doc long, tag long, place int, anchor long"), "anchors") as anchors:
        shared = materialize(anchors.groupBy("anchor").agg(several.alias("several")).filter("several").select("anchor"),
                             "shared-anchors")
        wanted = anchors.join(shared, "anchor").groupBy("doc", "tag").agg(F.collect_list("place").alias("places"))
        passages = materialize(
            docs.join(wanted, ["doc", "tag"]).select("doc", "tag", "text", "places")
            .mapInArrow(_passages(length), "doc long, tag long, start int, high long, low long"), "passages")
    first = materialize(passages.groupBy("high", "low").agg(F.min("doc").alias("first"), several.alias("several"))
                        .filter("several").drop("several"), "first-passages")
    return (passages.join(first, ["high", "low"]).filter("doc > first")
            .groupBy("doc", "tag").agg(F.collect_list("start").alias("starts")))


def _cut(length: int):
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, starts in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = text.encode().split() if text else []
                totals.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    starts = np.unique(starts.values.to_numpy())  # a repeated row finds each start twice
                    edges[starts] += 1
                    edges[starts + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept"])

    return per_partition


def remove_shared_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, kept)`` for every row of ``docs``.

    ``kept`` holds the words outside every passage of ``length`` words that also
    starts in a document with a smaller id, joined by single spaces.  Passages are
    judged on the input, not on what is left.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"),
                       F.xxhash64(text_col).alias("tag"), F.col(text_col).alias("text"))
    starts = materialize(shared_starts(rows, length), "shared-starts")
    joined = rows.join(starts, ["doc", "tag"], "left").select(
        F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("id"), "text", "starts")
    return joined.mapInArrow(_cut(length), "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
