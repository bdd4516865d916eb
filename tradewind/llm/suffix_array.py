"""Suffix arrays by induced sorting, and their common prefixes, for one shard of text.

Both look at a bounded depth: suffixes that agree in their first ``depth``
symbols may come in any order.  Each step works on whole character buckets at
once.
"""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the sorted ``seeds`` (leftmost smaller ones), in two sweeps over the buckets."""
    alphabet = int(text.max()) + 1

    def sweep(given: list[np.ndarray], larger_first: bool) -> list[np.ndarray]:
        """Per bucket, in scan order, the suffixes of one class that follow from those after them."""
        scan = range(alphabet - 1, -1, -1) if larger_first else range(alphabet)
        found: list[list[np.ndarray]] = [[] for _ in range(alphabet)]
        for symbol in scan:
            wave = np.concatenate(found[symbol]) if found[symbol] else np.empty(0, np.int64)
            waves = [wave]
            rest = given[symbol]
            while len(wave) or len(rest):
                if not len(wave):
                    wave, rest = rest, rest[:0]
                left = wave[wave > 0] - 1
                left = left[smaller[left] == larger_first]
                symbols = text[left]
                wave = left[symbols == symbol]  # a run of one character fills its own bucket further
                if len(wave):
                    waves.append(wave)
                left, symbols = left[symbols != symbol], symbols[symbols != symbol]
                if len(left):
                    order = np.argsort(symbols, kind="stable")
                    left, symbols = left[order], symbols[order]
                    cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
                    for part, first in zip(np.split(left, cuts), symbols[np.concatenate([[0], cuts])]):
                        found[first].append(part)
            found[symbol] = waves
        return [np.concatenate(parts) for parts in found]

    def buckets(suffixes: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(text[suffixes], kind="stable")
        return np.split(suffixes[order], np.searchsorted(text[suffixes][order], np.arange(1, alphabet)))

    larger = sweep(buckets(seeds), larger_first=False)
    end = np.array([len(text) - 1])
    # the second sweep scans from the right, so its buckets fill from their ends
    given = [part[::-1] for part in larger]
    given[0] = np.concatenate([end, given[0]])
    small = sweep(given, larger_first=True)
    return np.concatenate([end, *(part for a, b in zip(larger, small) for part in (a, b[::-1]))])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start places of the suffixes of ``text`` in the order of their first ``depth`` symbols.

    ``text`` holds small numbers and ends with a 0 that occurs nowhere else.
    Suffixes are classified as smaller or larger than their right neighbour.
    The leftmost smaller ones are sorted by the names of the substrings between
    them, and all others follow from these in linear sweeps.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    # a run of equal symbols has the class of its last one
    changes = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rising = np.append(text[changes[:-1]] < text[changes[:-1] + 1], True)
    smaller = np.repeat(rising, np.diff(changes, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    # Name the substrings from each leftmost smaller suffix to the next, in order
    # (of two equal symbols, the one whose right neighbour is smaller comes first) ...
    data = (2 * text.astype(np.int64) + smaller).astype(">u2").tobytes()
    stops = np.append(leftmost[1:] + 1, n)
    pieces = [data[2 * a:2 * b] for a, b in zip(leftmost.tolist(), stops.tolist())]
    names = {piece: name for name, piece in enumerate(sorted(set(pieces)))}
    reduced = np.array([names[piece] for piece in pieces])
    # ... and sort the suffixes of the shorter text that the names form.
    if len(names) < len(pieces):
        packed, reach = reduced.astype(">u4").tobytes(), 4 * (depth // 2 + 2)
        ranked = sorted(range(len(pieces)), key=[packed[i:i + reach] for i in range(0, len(packed), 4)].__getitem__)
    else:
        ranked = np.argsort(reduced)
    return _induce(text, smaller, leftmost[ranked])


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place of ``order``, how many symbols (up to ``limit``) its suffix shares with the one before it.

    Values are computed in text order (permuted), four symbols of all suffixes
    at once, and only for those that still agree.
    """
    before = np.empty(len(text), np.int64)
    before[order[1:]] = order[:-1]
    symbols = np.concatenate([text, np.zeros(limit + 4, text.dtype)]).astype(np.uint64)
    fours = symbols[:-3] | symbols[1:-2] << 16 | symbols[2:-1] << 32 | symbols[3:] << 48
    shared = np.zeros(len(text), np.int64)
    alive = order[1:]
    for length in range(0, limit, 4):
        agree = fours[alive + length] == fours[before[alive] + length]
        parted, alive = alive[~agree], alive[agree]
        shared[alive] = length + 4
        for place in range(length, length + 3):
            parted = parted[symbols[parted + place] == symbols[before[parted] + place]]
            shared[parted] = place + 1
    return np.minimum(shared, limit)[order]
