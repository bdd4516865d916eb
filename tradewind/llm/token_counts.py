"""Token counts without token ids.

Counting needs only how many byte pairs merge: the count of a match is its
number of initial symbols minus its merges.  Merges run over a linked list of
symbols with a heap of adjacent pairs, lowest rank first and leftmost on ties,
so a match of n symbols takes O(n log n) however long it is.
"""

from __future__ import annotations

import json
import os
import re
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tradewind.llm.splitting import BoundedMemo, matches

TOKENIZER_FILE = "byte_bpe_50k.json"


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in kept else next(spare)) for b in range(256)]


def read_merges(path: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Merge ranks and special strings of a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    splitter, added = spec["pre_tokenizer"], spec["added_tokens"]
    if splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
        raise ValueError(f"{path} has special tokens that take in their surroundings")
    pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
    return {pair: rank for rank, pair in enumerate(pairs)}, [token["content"] for token in added]


class Counter:
    """Counts the tokens of texts with one set of merges."""

    def __init__(self, ranks: dict[tuple[str, str], int], specials: list[str]):
        self._ranks, self._symbols = ranks, byte_symbols()
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first))) if specials else None
        self._of_match = BoundedMemo(self.count_match, limit=250_000)

    def count_match(self, match: str) -> int:
        """Tokens of one match of the split pattern."""
        symbols = [self._symbols[b] for b in match.encode("utf-8")]
        end = len(symbols)
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                if (rank := self._ranks.get((a, b))) is not None]
        heapify(heap)
        merges = 0
        while heap:
            _, i, a, b = heappop(heap)
            j = following[i]
            if j >= end or symbols[i] != a or symbols[j] != b:
                continue  # a neighbour has merged since
            symbols[i], symbols[j] = a + b, ""
            after = following[i] = following[j]
            merges += 1
            if after < end:
                previous[after] = i
                if (rank := self._ranks.get((symbols[i], symbols[after]))) is not None:
                    heappush(heap, (rank, i, symbols[i], symbols[after]))
            before = previous[i]
            if before >= 0 and (rank := self._ranks.get((symbols[before], symbols[i]))) is not None:
                heappush(heap, (rank, before, symbols[before], symbols[i]))
        return end - merges

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        parts = self._special.split(text) if self._special else [text]
        return len(parts) - 1 + sum(
            sum(map(self._of_match.__getitem__, found)) for part in parts for found in matches(part))


# One counter per Python worker and tokenizer, so that its memo serves all tasks.
_COUNTERS: dict[str, Counter] = {}


def token_counter(spark: SparkSession, tokenizer_dir: str | None = None, tokenizer_file: str = TOKENIZER_FILE):
    """A column function that counts the tokens of a text column (null: 0 tokens).

    The file is read once where the job starts; its fixed-size tables are sent
    to the executors, which need no copy of the file.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer_file)
    tables = spark.sparkContext.broadcast(read_merges(path))

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if path not in _COUNTERS:
            _COUNTERS[path] = Counter(*tables.value)
        return texts.map(_COUNTERS[path].count).astype("int64")

    def count_tokens(text: Column) -> Column:
        return count(F.coalesce(text, F.lit("")))

    return count_tokens
