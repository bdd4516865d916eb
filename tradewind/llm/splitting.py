"""Pre-tokenisation shared by the byte-level BPE operators.

A text is first split into short matches (a word with its leading space, a
number, punctuation, white space); byte pairs merge only inside a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import regex

# The split pattern that belongs to the byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT_PATTERN)
# One space between two visible characters always starts a new match, so a
# text may be cut there without changing any match.
_CUT = regex.compile(r"(?<=\S) (?=\S)")
CHUNK_CHARS = 1_000_000


def matches(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The matches of the whole text, in lists of about ``chunk_chars`` characters.

    Memory stays bounded for very long texts.  A stretch without a safe place
    to cut is kept in one list, however long.
    """
    start = 0
    while start < len(text):
        end = len(text)
        if end - start > chunk_chars:
            cut = _CUT.search(text, start + chunk_chars)
            end = cut.start() if cut else end
        yield _SPLIT.findall(text, start, end) if end == len(text) else _SPLIT.findall(text[start:end])
        start = end


class BoundedMemo(dict):
    """Results of ``compute`` by key, at most ``2 * limit`` of them.

    When ``limit`` new keys have come in, those not asked for since the last
    time are forgotten.
    """

    def __init__(self, compute, limit: int = 100_000):
        super().__init__()
        self._compute, self._limit, self._older = compute, limit, {}

    def __missing__(self, key):
        value = self._older.pop(key, None)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value
