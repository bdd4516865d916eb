"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: the encoding of ``a + b`` follows from those of ``a``
and ``b``.  A match of the split pattern is encoded by halves; joining two
neighbours re-encodes a window around their border and widens it until the
tokens on both sides of the window are stable.  They are provably stable when
each pair of adjacent tokens is itself the encoding of its bytes, because a
token sequence is the BPE encoding of its bytes exactly when all its adjacent
pairs are.
"""

from __future__ import annotations

import base64
import os
import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tradewind.llm.batches import bound_batches
from tradewind.llm.splitting import BoundedMemo, matches

RANK_FILE = "byte_bpe_50k.tiktoken"
# Parts up to this many bytes are merged directly; longer ones by halves.
LEAF_BYTES = 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes and decodes with one set of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = {rank: token for token, rank in ranks.items()}
        # Encodings by match, and of the bytes of two adjacent tokens.
        self._of_match = BoundedMemo(self._packed, limit=180_000)
        self._of_pair = BoundedMemo(self._merge_pair)

    def _packed(self, match: str) -> bytes:
        ids = self.encode_bytes(match.encode("utf-8"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge_pair(self, pair: tuple[int, int]) -> tuple[int, ...]:
        return self.merge(self.pieces[pair[0]] + self.pieces[pair[1]])

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Encode a short string: merge the lowest-ranked pair, leftmost first, until none is left."""
        if (whole := self.ranks.get(data)) is not None:
            return (whole,)
        if len(data) <= LEAF_BYTES:
            return self._merge_leaf(data)
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:])]
            best = min((rank for rank in pairs if rank is not None), default=None)
            if best is None:
                break
            merged, i = [], 0
            while i < len(parts):
                take = 2 if i < len(pairs) and pairs[i] == best else 1
                merged.append(b"".join(parts[i:i + take]))
                i += take
            parts = merged
        return tuple(self.ranks[part] for part in parts)

    def _merge_leaf(self, data: bytes) -> tuple[int, ...]:
        """``merge`` for few bytes: one merge at a time, with the pairs' ranks kept up to date."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
        return tuple(map(self.ranks.__getitem__, parts))

    def stable(self, a: int, b: int) -> bool:
        """Whether two adjacent tokens are the encoding of their bytes."""
        return self._of_pair[a, b] == (a, b)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two encoded neighbours."""
        i = j = 1
        window = self._of_pair[left[-1], right[0]]
        while True:
            left_holds = i == len(left) or self.stable(left[-i - 1], window[0])
            right_holds = j == len(right) or self.stable(window[-1], right[j])
            if left_holds and right_holds:
                return left[:len(left) - i] + window + right[j:]
            i = i if left_holds else min(2 * i, len(left))
            j = j if right_holds else min(2 * j, len(right))
            window = self.merge(b"".join(self.pieces[t] for t in left[len(left) - i:] + right[:j]))

    def encode_bytes(self, data: bytes) -> tuple[int, ...]:
        """The encoding of one match: direct for a leaf, else the join of its halves."""
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(b"".join(map(self._of_match.__getitem__, found)) for found in matches(text))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of packed token ids: the tokens' bytes, concatenated."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Codec:
    """Column functions for one rank file.

    The file is read once where the job starts; its fixed-size table is sent to
    the executors, which need no copy of the file.  A Python worker keeps the
    encoder, and so its memos, until its tasks no longer use it.
    """

    def __init__(self, spark: SparkSession, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE):
        path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], rank_file)
        bound_batches(spark)
        encoder = spark.sparkContext.broadcast(Encoder(read_ranks(path)))

        @pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            return texts.map(encoder.value.encode)

        @pandas_udf("binary")
        def decode(ids: pd.Series) -> pd.Series:
            return ids.map(encoder.value.decode)

        @pandas_udf("ids binary, decoded binary")
        def round_trip(texts: pd.Series) -> pd.DataFrame:
            ids = texts.map(encoder.value.encode)
            return pd.DataFrame({"ids": ids, "decoded": ids.map(encoder.value.decode)})

        self._encode, self._decode = encode, decode
        # marked so that reading both fields does not run it twice
        self._round_trip = round_trip.asNondeterministic()

    def encode(self, text: Column) -> Column:
        """Packed token ids (binary, 4 bytes per token, little-endian); a null text has none."""
        return self._encode(F.coalesce(text, F.lit("")))

    def round_trip(self, text: Column) -> Column:
        """Struct ``(ids, decoded)``: ``encode`` and ``decode`` of its ids in one Python worker instead of two."""
        return self._round_trip(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The bytes (binary) that packed token ids stand for; null ids give no bytes."""
        return self._decode(F.coalesce(ids, F.lit(b"")))
