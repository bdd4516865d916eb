"""Periodic runs: stretches of words that repeat the same few words many times over.

A run is a stretch that equals itself shifted by its period and can't be made longer
on either side.  For each period q, only places on a grid of that width are compared
with the place q further on; a run long enough to count crosses the grid.  How far
two places agree (their longest common extension) comes from a sampled suffix array:
only suffixes at places of a difference cover are sorted.  Two places are compared
word by word up to the next places that are both sampled, and from there the answer is
the smallest common prefix between the two in sorted order.

Null texts and texts without words have no runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.batches import bound_batches
from tradewind.llm.difference_cover import IN_COVER, PERIOD, STEPS

_AT_ONCE = 1 << 18  # places compared in one go, which bounds memory
_LONG_RUN = 1000


class CommonExtensions:
    """How many words agree from any two places of one text on.

    ``words`` holds one number per word; each text ends with a number found nowhere
    else.  ``text_of`` tells which text a place belongs to.
    """

    def __init__(self, words: np.ndarray, text_of: np.ndarray):
        self._words = words
        self._places = np.flatnonzero(np.resize(IN_COVER, len(words)))
        self._number = np.full(len(words) + PERIOD, -1, np.int64)  # of each sampled place
        self._number[self._places] = np.arange(len(self._places))
        texts = text_of[self._places]
        order = np.arange(len(texts))
        # rank: the first place in sorted order of all suffixes that are equal so far
        rank = np.searchsorted(texts, texts)
        levels = self._sort(order, rank)
        self._rank = rank
        self._minima = [self._neighbours(order, texts, levels)]
        while 2 ** len(self._minima) <= len(order):
            last, half = self._minima[-1], 2 ** (len(self._minima) - 1)
            self._minima.append(np.minimum(last[:-half], last[half:]))

    def _sort(self, order: np.ndarray, rank: np.ndarray) -> list[np.ndarray]:
        """Sort the suffixes; returns the ranks by their first PERIOD, 2 * PERIOD, ... words."""

        def refine(key: Callable[[np.ndarray], np.ndarray]) -> bool:
            same = rank[order][1:] == rank[order][:-1]
            tied = np.flatnonzero(np.append(same, False) | np.append(False, same)[:len(order)])
            if not len(tied):
                return False
            members = order[tied]
            keys, groups = key(members), rank[members]
            by = np.lexsort((keys, groups))
            keys, groups = keys[by], groups[by]
            order[tied] = members = members[by]
            new = np.append(True, (groups[1:] != groups[:-1]) | (keys[1:] != keys[:-1]))
            rank[members] = tied[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            return True

        # several words fit in one key
        bits = max(int(self._words.max(initial=0)).bit_length(), 1)
        padded = np.append(self._words, np.zeros(PERIOD, np.int64))
        done, tied = 0, True
        while done < PERIOD and tied:
            some = range(done, min(done + 63 // bits, PERIOD))
            tied = refine(lambda m: sum(padded[self._places[m] + k] << (bits * (some[-1] - k)) for k in some))
            done = some[-1] + 1
        levels, step = [rank.copy()], PERIOD
        while tied and refine(lambda m: rank[self._number[self._places[m] + step]]):
            levels.append(rank.copy())
            step *= 2
        return levels

    def _neighbours(self, order: np.ndarray, texts: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each suffix shares with the one sorted before it."""
        shared = np.zeros(len(order), np.int64)
        at = np.flatnonzero(texts[order][1:] == texts[order][:-1]) + 1
        first, second = order[at - 1], order[at]
        for level in range(len(levels) - 1, -1, -1):
            equal = np.flatnonzero(levels[level][first] == levels[level][second])
            step = PERIOD << level
            shared[at[equal]] += step
            first[equal] = self._number[self._places[first[equal]] + step]
            second[equal] = self._number[self._places[second[equal]] + step]
        shared[at] += self._agree(self._places[first], self._places[second], np.full(len(at), PERIOD))
        return shared

    def _agree(self, first: np.ndarray, second: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from each pair of places on, at most ``most``, one by one."""
        length = np.zeros(len(first), np.int64)
        live = np.arange(len(first))
        while len(live := live[length[live] < most[live]]):
            live = live[self._words[first[live] + length[live]] == self._words[second[live] + length[live]]]
            length[live] += 1
        return length

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Equal words from each pair of different places of one text on."""
        steps = STEPS[first % PERIOD, second % PERIOD]
        length = self._agree(first, second, steps)
        met = np.flatnonzero(length == steps)
        ranks = [self._rank[self._number[places[met] + steps[met]]] for places in (first, second)]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks) + 1
        level = np.frexp(high - low)[1] - 1
        for n in np.unique(level).tolist():
            some = level == n
            length[met[some]] += np.minimum(self._minima[n][low[some]], self._minima[n][high[some] - 2 ** n])
        return length


def find_runs(words: np.ndarray, text_of: np.ndarray, repeats: int = 4, least: int = 6) -> tuple[np.ndarray, ...]:
    """``(start, length, period)`` of all runs with ``repeats`` periods and ``least`` words, by start and period.

    ``words`` and ``text_of`` are as for CommonExtensions.
    """
    extend = CommonExtensions(words, text_of)
    text_starts = np.searchsorted(text_of, np.arange(text_of[-1] + 1 if len(text_of) else 0))
    longest = int(np.diff(np.append(text_starts, len(words))).max(initial=1)) - 1
    runs: list[np.ndarray] = []
    # The period and end of a long run around each place.  A multiple of that period
    # would only find the same run again.
    inner, inner_end = np.full(len(words), len(words) + 1), np.zeros(len(words), np.int64)

    def check(held: list[tuple[np.ndarray, int]]) -> None:
        """Keep the runs that cross these places, by period, and none of the grid places before them."""
        places = np.concatenate([p for p, _ in held])
        period = np.repeat([q for _, q in held], [len(p) for p, _ in held])
        some = text_of[places] == text_of[places + period]
        places, period = places[some], period[some]
        grid = (repeats - 1) * period
        room = np.minimum(places - text_starts[text_of[places]], grid)
        after = extend(places, places + period)
        # go back as far as a run of full length needs to
        back = np.maximum(grid - after, 0)
        some = np.flatnonzero(back <= room)
        places, period, grid, room, after, back = (x[some] for x in (places, period, grid, room, after, back))
        some = np.flatnonzero(extend(places - back, places - back + period) >= back)
        places, period, grid, room, after, back = (x[some] for x in (places, period, grid, room, after, back))
        most = room.copy()
        while (back < most).any():
            middle = (back + most + 1) // 2
            agrees = extend(places - middle, places - middle + period) >= middle
            back, most = np.where(agrees, middle, back), np.where(agrees, most, middle - 1)
        length = back + after + period
        some = (back < grid) & (length >= least)
        runs.append(np.stack([places - back, length, period])[:, some])
        for start, size, shortest in runs[-1][:, runs[-1][1] >= _LONG_RUN].T[::-1].tolist():
            inner[start:start + size], inner_end[start:start + size] = shortest, start + size

    held, size = [], 0
    for period in range(1, longest // repeats + 1):
        grid = (repeats - 1) * period
        places = np.flatnonzero(words[:-period:grid] == words[period::grid]) * grid
        places = places[(period % inner[places] > 0) | (places + period >= inner_end[places])]
        held.append((places, period))
        size += len(places)
        if size >= _AT_ONCE or period & (period + 1) == 0:  # now and then, so that long runs are known early
            check(held)
            held, size = [], 0
    if held:
        check(held)
    start, length, period = np.concatenate(runs, axis=1) if runs else np.empty((3, 0), np.int64)
    # a stretch that repeats q words repeats 2q words too; only the smallest period counts
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(by)]
    start, length, period = start[new], length[new], period[new]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _describe(texts: list[str | None], repeats: int, least: int) -> pa.Array:
    split = [text.encode().split() if text else [] for text in texts]
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
    ends = [np.array([len(numbers) + i]) for i in range(len(split))]
    sizes = np.array([len(words) + 1 for words in split])
    firsts = np.cumsum(sizes) - sizes
    text_of = np.repeat(np.arange(len(split)), sizes)
    start, length, period = find_runs(np.concatenate([part for pair in zip(coded, ends) for part in pair]), text_of, repeats, least)
    edges = np.zeros(len(text_of) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges) == 0
    collapsed = [" ".join(text.decode() for text in words) if kept[at:at + len(words)].all()
                 else " ".join(words[i].decode() for i in np.flatnonzero(kept[at:at + len(words)]).tolist())
                 for words, at in zip(split, firsts.tolist())]
    owner = text_of[start]
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - firsts[owner], length, period)],
                                      ["start", "length", "period"])
    offsets = pa.array(np.searchsorted(owner, np.arange(len(split) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.array(sizes - 1, pa.int64()), pa.ListArray.from_arrays(offsets, runs), pa.array(collapsed, pa.string())],
                                      ["n_words", "runs", "collapsed"])


def periodic_runs(spark: SparkSession, text: Column, repeats: int = 4, least: int = 6) -> Column:
    """``(n_words, runs, collapsed)`` of a text.

    ``runs`` lists ``(start, length, period)`` in words, by start and period, of every
    run with at least ``repeats`` periods and ``least`` words.  ``collapsed`` is the text
    with only the first period of each run left, joined by single spaces.
    """
    bound_batches(spark)

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def describe(texts: pa.Array) -> pa.Array:
        return _describe(texts.to_pylist(), repeats, least)

    return describe(text)
