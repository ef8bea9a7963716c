"""Substring deduplication with a compressed FM-index for each shard.

The shard's texts are indexed by their Burrows-Wheeler transform in a wavelet tree of packed bits. Texts
stream through the index word by word from the right; the backward search keeps, for every position, the range of
suffixes that begin with the words read so far. Where a match reaches the wanted length, the documents in its range tell which is the
earliest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from roomlens.llm.passages import drop_repeats

WINDOW, GRAM = 13, 5


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in sorted order, by doubling the compared length."""
    rank, step, n = np.unique(text, return_inverse=True)[1].astype(np.int64), 1, len(text)
    while True:
        key = rank * (n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        new = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
        rank[order] = new
        if new[-1] == n - 1 or step >= n:
            return order
        step *= 2


class FMIndex:
    """Counts and ranges of word sequences in a text of small integers."""

    def __init__(self, text: np.ndarray):
        self.order = suffix_array(text)
        self.starts = np.r_[0, np.cumsum(np.bincount(text))]
        self.levels = []
        row = text[self.order - 1]  # the word before each sorted suffix
        for bit in range(max(1, int(text.max()).bit_length()) - 1, -1, -1):
            ones = (row >> bit) & 1 == 1
            packed = np.packbits(np.r_[ones, np.zeros(64 - len(ones) % 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed).astype(np.int64))]
            self.levels.append((bit, packed, before, len(row) - int(ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        # where each symbol's run begins below the last level
        self.first = self._descend(np.arange(len(self.starts) - 1), np.zeros(len(self.starts) - 1, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block = at >> 6
            low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & low)
            at = np.where((symbol >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that begin with ``symbol`` and go on as those in ``[low, high)`` do."""
        base = self.starts[symbol] - self.first[symbol]
        return base + self._descend(symbol, low), base + self._descend(symbol, high)


def match_windows(texts: list[np.ndarray], middle: np.ndarray, earliest: np.ndarray, window: int):
    """For each window of each text the smallest ``earliest`` among the texts that hold it."""
    size = np.array([len(t) for t in texts])
    words = np.unique(np.concatenate(texts), return_inverse=True)[1] + 1
    of = np.repeat(np.arange(len(size)), size)
    text = np.zeros(len(words) + len(size), np.int64)  # a 0 ends each text
    place = np.arange(len(words)) + of
    text[place] = words
    owner = np.repeat(np.arange(len(size)), size + 1)
    index = FMIndex(text)
    begin = place - np.repeat(np.cumsum(size + 1) - size - 1, size)
    start = place[begin + window <= size[of]]  # first word of every window
    low, high = index.starts[text[start + window - 1]], index.starts[text[start + window - 1] + 1]
    going = np.arange(len(start))
    for back in range(window - 2, -1, -1):
        going = going[high[going] - low[going] > 1]  # a match found once is the window itself
        low[going], high[going] = index.extend(text[start[going] + back], low[going], high[going])
    first = earliest[owner[start]]
    many = going[high[going] - low[going] > 1]
    if len(many):  # equal windows have equal ranges, and others do not overlap
        ranges, which = np.unique(low[many], return_inverse=True)
        stops = np.zeros(len(ranges), np.int64)
        stops[which] = high[many]
        docs = np.r_[earliest[owner[index.order]], np.iinfo(np.int64).max]
        first[many] = np.minimum.reduceat(docs, np.column_stack([ranges, stops]).ravel())[::2][which]
    return owner[start], start - (np.cumsum(size + 1) - size - 1)[owner[start]], first


def drop_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut words that lie in a 13-word run of an earlier document; see ``passages.drop_repeats``."""
    return drop_repeats(docs, window, GRAM, match_windows)
