"""Removal of byte strings that occur earlier in the corpus (suffix-array deduplication).

Every string of ``length`` bytes is found again wherever it starts a second
time, across all documents.  The work is cut into shards that can be sorted
apart:

1. Each window of ``length`` bytes picks an anchor, the piece inside it with the
   smallest hash.  Equal windows pick equal anchors.  Neighbouring windows with
   one anchor form a segment.
2. Segments whose anchor occurs once hold no repeat and are dropped.
3. A segment that occurs earlier as a whole is covered entirely.
4. Different segments with one anchor may share some windows.  They go into one
   shard, whose suffix array (induced sorting) and common prefixes show which.

Rows that share an id and a text count as one document; rows with one id and
different texts are ordered by a checksum of the text.  A null id comes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.suffix_array import common_prefixes, suffix_array
from tradewind.sources.tables import materialize

LENGTH = 100
ANCHOR = 32
SHARD_BYTES = 1 << 17
# A shard must fit in one task, so the segments of an anchor shared by more than
# this number are dealt over several shards.  What is still unique in its shard is
# then compared across them by hashes.
CROWD = 2000
_BATCH_ROWS = 2000
_PLACE_BITS = 20
_NO_ID = -(1 << 63)
_BYTE_CODES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)
_SPANS = "doc long, tag long, start long, stop long"


def _piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on, for a power of two."""
    with np.errstate(over="ignore"):
        hashes, factor, width = _BYTE_CODES[data], np.uint64(0x9E3779B97F4A7C15), 1
        while width < size:
            hashes = hashes[:-width] * factor + hashes[width:]
            factor, width = factor * factor, 2 * width
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        return hashes ^ (hashes >> np.uint64(29))


def segments(data: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> Iterator[tuple[np.ndarray, ...]]:
    """``(anchor hash, first byte, end byte)`` arrays of the segments of one text, in order."""
    span = length - anchor + 1  # anchors that fit in a window
    block = (1 << _PLACE_BITS) - length
    for base in range(0, len(data) - length + 1, block):
        part = np.frombuffer(data, np.uint8, min(block + length - 1, len(data) - base), base)
        hashes = _piece_hashes(part, anchor)
        # the place in the low bits breaks ties to the left and names the anchor
        places = np.arange(len(hashes), dtype=np.uint64)
        low = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | places
        width = 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
        first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        last = np.concatenate([first[1:], [len(low)]]) - 1
        chosen = (low[first] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        yield hashes[chosen].view(np.int64), first + base, last + base + length


def _anchor_batch(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
    """Segments of some documents; those seen earlier among them come as covered spans."""
    order = sorted(range(len(ids)), key=lambda i: (ids[i], zlib.crc32(texts[i])))
    columns: list[list[np.ndarray]] = [[], [], [], [], [], []]
    done = None
    for i in order:
        data, tag = texts[i], zlib.crc32(texts[i])
        if done == (ids[i], tag):
            continue  # a repeated row
        done = ids[i], tag
        for anchors, first, stop in segments(data):
            whole = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), stop.tolist())),
                                np.uint64, len(first)).view(np.int64)
            for column, values in zip(columns, (anchors, whole, np.full(len(first), ids[i]),
                                                np.full(len(first), tag, np.int64), first, stop)):
                column.append(values)
    anchors, whole, doc, tag, start, stop = (np.concatenate([np.empty(0, np.int64), *c]) for c in columns)
    by = np.lexsort((whole, anchors))  # stable: the earliest occurrence stays first
    new_anchor = np.concatenate([[True], anchors[by][1:] != anchors[by][:-1]])[:len(by)]
    new_segment = new_anchor | np.concatenate([[True], whole[by][1:] != whole[by][:-1]])[:len(by)]
    group = np.cumsum(new_anchor) - 1
    kinds = np.bincount(group[new_segment], minlength=group[-1] + 1 if len(by) else 0)
    shared = np.bincount(group, minlength=len(kinds)) > 1
    # An anchor met twice here is known to repeat: its rows are spread at random,
    # and one witness tells the other tasks' rows about it.
    repeats = shared[group]
    route = np.where(repeats, whole[by] + doc[by] * 0x9E3779B97F4A7C1, anchors[by])
    weight = np.where(repeats, 2, 1)
    witness = by[new_anchor & repeats]
    fields = {"route": np.concatenate([route, anchors[witness]]), "weight": np.concatenate([weight, np.full(len(witness), 2)]),
              "anchor": np.concatenate([anchors[by], anchors[witness]]),
              "segment": np.concatenate([whole[by], whole[witness]]),
              "doc": np.concatenate([doc[by], doc[witness]]), "tag": np.concatenate([tag[by], tag[witness]]),
              "start": np.concatenate([start[by], start[witness]]),
              "size": np.concatenate([(stop - start)[by], np.zeros(len(witness), np.int64)]),
              "covered": np.concatenate([~new_segment, np.zeros(len(witness), bool)])}
    return pa.RecordBatch.from_pydict({k: pa.array(v).cast(_ANCHOR_TYPES.get(k, pa.int64())) for k, v in fields.items()})


_ANCHOR_TYPES = {"weight": pa.int32(), "size": pa.int32(), "covered": pa.bool_()}
_ANCHOR_ROWS = ("route long, weight int, anchor long, segment long, doc long, tag long, start long, size int, "
                "covered boolean")


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH_ROWS):
            part = batch.slice(at, _BATCH_ROWS)
            yield _anchor_batch(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist())


def _shard_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of one shard whose windows start earlier elsewhere in it.

    First occurrences from crowded groups come too, each with a 128-bit hash.
    """
    pieces = rows["piece"].tolist()
    sizes = np.array([len(piece) for piece in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.int16) + 2
    offsets = np.cumsum(np.concatenate([[0], sizes[:-1] + 1]))
    text[offsets + sizes], text[-1] = 1, 0
    order = suffix_array(text, LENGTH)
    group = np.cumsum(common_prefixes(text, order, LENGTH) < LENGTH)  # suffixes with one first window
    row = np.searchsorted(offsets, order, "right") - 1
    within = order - offsets[row]
    valid = within + LENGTH <= sizes[row]
    group, row, within = group[valid], row[valid], within[valid]
    doc, tag, start = (rows[name].to_numpy()[row] for name in ("doc", "tag", "start"))
    start = start + within
    by = np.lexsort((start, tag, doc, group))
    first = np.concatenate([[True], group[by][1:] != group[by][:-1]])[:len(by)]
    later = by[~first]
    later = later[np.lexsort((start[later], tag[later], doc[later]))]
    doc_l, tag_l, start_l = doc[later], tag[later], start[later]
    new = np.concatenate([[True], (doc_l[1:] != doc_l[:-1]) | (tag_l[1:] != tag_l[:-1])
                          | (start_l[1:] > start_l[:-1] + 1)])[:len(later)]
    ends = np.append(np.flatnonzero(new)[1:], len(later)) - 1 if len(later) else np.empty(0, np.int64)
    spans = pd.DataFrame({"doc": doc_l[new], "tag": tag_l[new], "start": start_l[new], "stop": start_l[ends] + LENGTH})
    lone = by[first & rows["crowded"].to_numpy()[row[by]]]
    hashes = [xxhash.xxh3_128_intdigest(pieces[r][w:w + LENGTH]) for r, w in zip(row[lone].tolist(), within[lone].tolist())]
    windows = pd.DataFrame({"doc": doc[lone], "tag": tag[lone], "start": start[lone], "stop": start[lone] + LENGTH,
                            "high": pd.array([(h >> 64) - (1 << 63) for h in hashes], "Int64"),
                            "low": pd.array([(h & (1 << 64) - 1) - (1 << 63) for h in hashes], "Int64")})
    return pd.concat([spans.assign(high=pd.NA, low=pd.NA).astype(windows.dtypes), windows])


def _sort_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fill shards with whole groups (rows come sorted by ``shard``) and find their repeats."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        keys = batch["shard"].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(batch)]
        lengths = np.concatenate([[0], np.cumsum(batch["piece"].map(len))])
        begin = 0
        for at, until in zip(cuts, cuts[1:]):
            same = bool(held) and at == begin and held[-1]["shard"].iloc[-1] == keys[at]
            if size + lengths[at] - lengths[begin] >= SHARD_BYTES and not same:
                yield _shard_repeats(pd.concat([*held, batch.iloc[begin:at]], ignore_index=True))
                held, size, begin = [], 0, at
        held.append(batch.iloc[begin:])
        size += int(lengths[-1] - lengths[begin])
    if size:
        yield _shard_repeats(pd.concat(held, ignore_index=True))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc, tag, start, stop)`` byte spans that repeat an earlier string; they may overlap.

    ``docs`` has ``doc`` (long), ``tag`` (checksum of the text) and ``text``.
    """
    # One row per segment goes through the shuffle; only those with a repeated anchor stay.
    rows = docs.select("doc", "text").mapInArrow(_anchor_rows, _ANCHOR_ROWS)
    by_route = Window.partitionBy("route")
    candidates = materialize(
        rows.withColumn("weight", F.sum("weight").over(by_route)).filter("weight > 1 and size > 0")
        .drop("route", "weight"), "segments")
    covered = candidates.filter("covered")
    place = F.struct("doc", "tag", "start", "size")
    firsts = materialize(candidates.filter("not covered").groupBy("anchor", "segment")
                         .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), "first-segments")
    again = (candidates.filter("not covered").join(firsts.filter("n > 1"), ["anchor", "segment"])
             .filter(place != F.col("first")))
    whole = covered.select("doc", "tag", "start", "size").unionByName(again.select("doc", "tag", "start", "size"))
    whole = whole.select("doc", "tag", "start", (F.col("start") + F.col("size")).alias("stop"))

    # Different segments with one anchor: fetch their bytes and compare windows.
    mixed = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    wanted = (firsts.join(mixed, "anchor").select("anchor", "kinds", "first.*")
              .groupBy("doc", "tag").agg(F.collect_list(F.struct("anchor", "kinds", "start", "size")).alias("parts")))
    pieces = materialize(
        docs.join(wanted, ["doc", "tag"])
        .select("doc", "tag", F.col("text").cast("binary").alias("text"), F.explode("parts").alias("part"))
        .select("part.anchor", "part.kinds", "doc", "tag", "part.start",
                F.expr("substring(text, int(part.start + 1), part.size)").alias("piece"))
        .dropDuplicates(["anchor", "doc", "tag", "start"]), "pieces")  # repeated rows fetch a piece twice
    crowded = F.col("kinds") > CROWD
    deal = F.when(crowded, F.pmod(F.xxhash64("doc", "start"), F.ceil(F.col("kinds") / CROWD))).otherwise(0)
    found = materialize(
        pieces.select(F.xxhash64("anchor", deal).alias("shard"), "doc", "tag", "start", "piece", crowded.alias("crowded"))
        .repartition("shard").sortWithinPartitions("shard")
        .mapInPandas(_sort_shards, f"{_SPANS}, high long, low long"), "shard-repeats")
    windows, where = found.filter("high is not null"), F.struct("doc", "tag", "start")
    earliest = (windows.groupBy("high", "low").agg(F.min(where).alias("first"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").drop("n"))
    across = windows.join(earliest, ["high", "low"]).filter(where != F.col("first"))
    columns = ["doc", "tag", "start", "stop"]
    return whole.unionByName(found.filter("high is null").select(columns)).unionByName(across.select(columns))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and drop their bytes."""
    for batch in batches:
        removed, runs, kept = [], [], []
        for text, starts, stops in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            parts, at, total, count = [], 0, 0, 0
            end = -1
            for start, stop in sorted(zip(starts or (), stops or ())):
                if start > end:
                    parts.append(text[at:start])
                    count += 1
                    end = start
                if stop > end:
                    total += stop - end
                    end = at = stop
            removed.append(total)
            runs.append(count)
            kept.append(b"".join(parts) + text[at:] if parts else text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64()), pa.array(removed, pa.int64()),
             pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    ``kept`` holds the bytes outside every string of 100 bytes that also starts
    earlier: in a document with a smaller id, or further left in the same one.
    Spans are judged on the input, not on what is left.  Null texts are empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"), F.crc32(text).alias("tag"),
                       text.alias("text"))
    spans = materialize(repeated_spans(rows), "spans")
    per_text = spans.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = rows.join(per_text.hint("shuffle_hash"), ["doc", "tag"], "left").select(
        F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("id"), F.col("text").cast("binary").alias("text"),
        F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))
    return joined.mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed(
        "id", id_col)
