"""Benchmark items that leaked into documents, with small edits allowed.

An item leaked where a document holds its words within an edit distance of a
fifth of its length.  The search never compares all places with all items:

1. A random walk (the CGK embedding) maps edit distance to Hamming distance: it
   reads a word per step and, by a random bit of that word and step, either moves
   on or reads it again, so two walks meet again after an edit.
2. Places whose walk reads the same words as an item's at a few sampled steps are
   candidates.  Each repetition draws new bits and starts the walk at another
   place of the item, so its chance doesn't fall with the item's length.
   ``REPETITIONS`` of them reach the target recall.
3. Item-sized windows around candidates must hold enough of the item's words.
4. The edit distance at every start around a candidate is computed exactly.

Items too short for a walk allow no edits and are found as exact phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.batches import bound_batches

SIMILARITY = 0.8
# At 24 repetitions over 95 % of items are found at any length, with all allowed edits.
REPETITIONS = 24
WALK_STEPS, SAMPLED_STEPS = 5, 3
BLOCK_ITEMS = 10_000
_WORD = re.compile(r"\w+")
_FILTER_BITS = 20
_HELD_CANDIDATES = 1 << 18
# Words around candidates that are compared at once.
_COMPARED_WORDS = 1 << 20


def edit_distances(item: list[int], words: list[int]) -> list[int]:
    """For every start in ``words``, the fewest word edits that turn ``item`` into a run of words from there.

    Myers' bit-parallel search, from the last word to the first: a bit per word
    of the item tells where a column of the distance table rises or falls.
    """
    places: dict[int, int] = {}
    for bit, word in enumerate(reversed(item)):
        places[word] = places.get(word, 0) | 1 << bit
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, distance, found = full, 0, len(item), []
    for word in reversed(words):
        same = places.get(word, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same
        up, down = falls | full & ~(diagonal | rises), rises & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down, same = up << 1, down << 1, same | falls
        rises, falls = (down | ~(same | up)) & full, up & same & full
        found.append(distance)
    return found[::-1]


def edit_distance(item: list[int], window: list[int], limit: int) -> int:
    """Fewest word edits that turn ``item`` into some prefix of ``window``; ``limit + 1`` if more are needed."""
    return min([len(item), limit + 1, *edit_distances(item, window)[:1]])


class Searcher:
    """Finds one block of benchmark items in word sequences."""

    def __init__(self, items: list[tuple[object, str]], similarity: float = SIMILARITY, seed: int = 7):
        split = [(key, _WORD.findall(text.lower())) for key, text in items]
        split = [(key, words) for key, words in split if words]
        self.vocabulary = {word: i for i, word in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.items = [(key, [self.vocabulary[w] for w in words]) for key, words in split]
        self.lengths = np.array([len(words) for _, words in self.items], np.int64)
        self.limits = np.array([int((1 - similarity) * n + 1e-9) for n in self.lengths], np.int64)
        # which words an item has, as sorted pairs
        self.pairs = np.unique(np.concatenate([np.empty(0, np.int64), *(
            self._pair(i, np.array(words)) for i, (_, words) in enumerate(self.items))]))
        self._index_items(np.random.default_rng(seed))

    def _pair(self, item: np.ndarray | int, words: np.ndarray) -> np.ndarray:
        return item * (len(self.vocabulary) + 1) + words

    def _index_items(self, rng: np.random.Generator) -> None:
        """Per walk, the sorted keys of all items, each with its item and the place in it where the walk starts."""
        words = np.concatenate([np.empty(0, np.int64), *(np.array(words) for _, words in self.items)])
        owners = np.repeat(np.arange(len(self.items)), self.lengths)
        ends = np.cumsum(self.lengths)
        self.walks = []
        phrases = [(np.ones((n, len(self.vocabulary) + 1), np.int8), range(n)) for n in range(1, WALK_STEPS)]
        repetitions = [(rng.integers(0, 2, (WALK_STEPS, len(self.vocabulary) + 1), np.int8),
                        [0, *sorted(rng.choice(range(1, WALK_STEPS - 1), SAMPLED_STEPS - 2, replace=False)), WALK_STEPS - 1])
                       for _ in range(REPETITIONS)]
        for moves, sampled in phrases + repetitions:
            walk = moves, sampled, rng.integers(1, 1 << 62, len(sampled), np.int64) * 2 + 1
            size = len(moves)
            starts = np.flatnonzero((self.lengths == size if size < WALK_STEPS else self.lengths >= size)[owners])
            keys, read, last = self.walk(words, starts, walk)
            inside = last < ends[owners[starts]]
            starts, keys, read = starts[inside], keys[inside], read[inside]
            # one start per item, at random among those that read the most words
            order = np.lexsort((rng.random(len(starts)), -read, owners[starts]))
            item, first = np.unique(owners[starts[order]], return_index=True)
            chosen = order[first]
            place = starts[chosen] - (ends - self.lengths)[item]
            order = np.argsort(keys[chosen], kind="stable")
            keys = keys[chosen][order]
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[self._slot(keys)] = True
            if len(keys):
                self.walks.append((walk, present, keys, item[order], place[order]))

    @staticmethod
    def walk(words: np.ndarray, starts: np.ndarray, walk: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per start, a key of the words read at the sampled steps, how many places they are, and the last place."""
        moves, sampled, factors = walk
        words = np.append(words, np.zeros(len(moves), np.int64))
        place, keys = starts, np.zeros(len(starts), np.int64)
        read, before = np.zeros(len(starts), np.int8), np.full(len(starts), -1)
        for step, bits in enumerate(moves):
            here = words[place]
            if step in sampled:
                keys += here * factors[sampled.index(step)]
                read += place != before
                before = place
            place = place + bits[here]
        return keys, read, before

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return keys >> (64 - _FILTER_BITS) & (1 << _FILTER_BITS) - 1

    def encode(self, text: str) -> np.ndarray:
        """Benchmark word numbers of a text's words, 0 for other words."""
        words = _WORD.findall(text.lower())
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def search(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Candidates in one word sequence: where a walk agrees, its item, and the item's start without edits."""
        known = np.flatnonzero(words)
        for walk, present, keys, owners, places in self.walks:
            here, _, _ = self.walk(words, known, walk)
            agree = np.flatnonzero(present[self._slot(here)])
            hits, here = known[agree], here[agree]
            lows, highs = np.searchsorted(keys, here), np.searchsorted(keys, here, "right")
            # many items may share a key, so only so many candidates are made at once
            parts = np.flatnonzero(np.diff(np.cumsum(highs - lows) // _HELD_CANDIDATES)) + 1
            for at, low, high in zip(*(np.split(column, parts) for column in (hits, lows, highs))):
                count = high - low
                entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                at, item = np.repeat(at, count), owners[entry]
                start = at - places[entry]
                enough = self._enough_words(words, item, start)
                yield at[enough], item[enough], start[enough]

    def _enough_words(self, words: np.ndarray, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether all but the edited words of an item can be around its start."""
        enough = np.zeros(len(item), bool)
        order = np.argsort(self.lengths[item], kind="stable")
        done = 0
        while done < len(order):
            # as many as fit if all were as long as the longest of them
            widths = self.lengths[item[order[done:]]] + 2 * self.limits[item[order[done:]]]
            part = order[done:done + max(1, int((widths * np.arange(1, len(widths) + 1) <= _COMPARED_WORDS).sum()))]
            done += len(part)
            limit, length = self.limits[item[part]], self.lengths[item[part]]
            span = np.arange((length + 2 * limit).max())
            place = (start[part] - limit)[:, None] + span
            inside = (place >= 0) & (place < len(words)) & (span < (length + 2 * limit)[:, None])
            pairs = self._pair(item[part][:, None], words[place.clip(0, len(words) - 1)])
            known = self.pairs[np.searchsorted(self.pairs, pairs).clip(0, len(self.pairs) - 1)] == pairs
            enough[part] = (known & inside).sum(axis=1) >= length - limit
        return enough

    def leaks(self, batch: list[np.ndarray]) -> Iterator[tuple[int, object, int, int]]:
        """``(sequence, item key, first word, distance)``: the closest place of each leaked item in each sequence."""
        ends = np.cumsum([len(words) for words in batch])
        joined = np.concatenate([np.empty(0, np.int64), *batch])
        at, item, start = np.concatenate([np.empty((3, 0), np.int64), *map(np.stack, self.search(joined))], axis=1)
        row = np.searchsorted(ends, at, "right")
        order = np.lexsort((start, item, row))
        row, item, start = row[order], item[order], start[order]
        # candidates of one item whose possible starts meet are compared together
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(start) > 2 * self.limits[item[1:]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row))[:len(first)] - 1
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for r, i, low, high in zip(row[first].tolist(), item[first].tolist(), start[first].tolist(), start[last].tolist()):
            words, limit, offset = self.items[i][1], int(self.limits[i]), int(ends[r]) - len(batch[r])
            low = max(0, low - offset - limit)
            distances = edit_distances(words, batch[r][low:high - offset + len(words) + 2 * limit].tolist())
            if distances and (distance := min(distances)) <= limit:
                place = distance, low + distances.index(distance)
                best[r, i] = min(best.get((r, i), place), place)
        for (r, i), (distance, place) in best.items():
            yield r, self.items[i][0], place, distance


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, item_id, first_word, distance)`` for every benchmark item found in a document.

    ``first_word`` counts the document's words from 0.  Null texts hold nothing,
    and items without a word are in no document.  Items of fewer than five words
    are found as exact phrases, a single word wherever it occurs.  Repeated documents and items are each reported.  The benchmark
    is searched in blocks of a fixed number of items, so a large one costs more
    passes, not more memory.
    """
    bound_batches(docs.sparkSession)
    items = benchmark.select("item_id", "text").dropna(subset=["text"])
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, item_id {item_type}, first_word int, distance int"

    def search_block(rows: list[tuple[object, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(rows)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            searcher = Searcher(shared.value, similarity)
            for batch in batches:
                for start in range(0, len(batch), 500):
                    part = batch.iloc[start:start + 500]
                    words = [searcher.encode(text) for text in part.iloc[:, 1]]
                    found = list(searcher.leaks(words)) if searcher.items else []
                    yield pd.DataFrame({id_col: part.iloc[[row for row, *_ in found], 0].array,
                                        "item_id": [key for _, key, _, _ in found],
                                        "first_word": [first for _, _, first, _ in found],
                                        "distance": [distance for *_, distance in found]})

        return docs.select(id_col, text_col).dropna(subset=[text_col]).mapInPandas(search, schema)

    found = [search_block([tuple(row) for row in items.filter(block == i).collect()]) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found)
