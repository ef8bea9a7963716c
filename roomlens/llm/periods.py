"""Runs of words that repeat with a fixed period, found by multi-scale minimizers.

A run is a longest stretch of words in which words ``q`` apart are equal; ``q`` is its smallest period. Short periods are read off by comparing
the text with itself ``q`` words further on. For longer ones, every scale looks at windows of half its size and marks the least four-word hash
in each. Inside a run, windows one period apart are equal and so are their marks: two equal marks at a
distance that suits the scale are a seed, which is then extended to both sides.

Texts are handled many at once: their words stand in one array, hashed together with the number of their text, so that no run crosses two texts.
Texts of few words in endless variation have more seeds than words. Their runs are found from Lyndon words instead, in time that grows with
their length only, and are the same.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.words import grams, hash_words, mix, slices, text_buffer, word_bounds

SHORTEST = 12  # words of the shortest run
DIRECT = 8  # periods below are compared directly
GRAM = 4  # words in a hash that can mark a window
TRIES = 24  # equal marks that a mark is compared with before its text counts as one of few words
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Runs:
    """Start, length and smallest period of each run, by position in the array of words."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray

    @classmethod
    def of(cls, start, length, period) -> Runs:
        """Sorted, each stretch once with its smallest period, without those that are too short."""
        long = length >= np.maximum(SHORTEST, 2 * period)
        start, length, period = start[long], length[long], period[long]
        order = np.lexsort((period, length, start))
        start, length, period = start[order], length[order], period[order]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
        order = np.lexsort((period[new], start[new]))
        return cls(start[new][order], length[new][order], period[new][order])


def _direct(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of all stretches with the given period."""
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[period:] == words[:len(same) - 2]
    edge = np.diff(same)
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return begin, end - begin + period


class _Extender:
    """How far two places of the array of words agree, by hashes of stretches and halving."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words), _BASE)])
        self.sums = np.r_[np.uint64(0), np.cumsum(mix(words) * self.power[:-1], dtype=np.uint64)]

    def _equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``a`` and from ``b > a`` on agree."""
        return (self.sums[a + size] - self.sums[a]) * self.power[b - a] == self.sums[b + size] - self.sums[b]

    def agree(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """The number of equal words from ``a`` and ``b > a`` on, or before them."""
        found = np.zeros(len(a), np.int64)
        room = len(self.words) - b if forward else a
        step = 1 << int(room.max(initial=0)).bit_length()
        while step:
            more = found + step
            ok = np.flatnonzero(more <= room)
            x, y = (a[ok] + found[ok], b[ok] + found[ok]) if forward else (a[ok] - more[ok], b[ok] - more[ok])
            ok = ok[self._equal(x, y, np.full(len(ok), step))]
            found[ok] += step
            step >>= 1
        return found


def _seeds(marks: np.ndarray, value: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of equal marks ``scale`` to ``2 * scale - 1`` apart: place and distance. Third, places that have too many partners."""
    order = np.argsort(value[marks], kind="stable")
    at = marks[order]
    code, places, gaps, left = value[at], [], [], np.arange(len(at))
    for k in range(1, TRIES + 1):
        left = left[left + k < len(at)]
        gap = at[left + k] - at[left]
        near = (code[left + k] == code[left]) & (gap < 2 * scale)
        left, gap = left[near], gap[near]
        far = gap >= scale
        places.append(at[left[far]])
        gaps.append(gap[far])
        if not len(left):
            break
    return np.concatenate(places), np.concatenate(gaps), at[left]


def find_runs(words: np.ndarray, rows: np.ndarray) -> Runs:
    """The runs of many texts, whose words are ``words[rows[k]:rows[k + 1]]``."""
    sizes = np.diff(rows)
    words = mix(words + np.repeat(np.arange(1, len(sizes) + 1).astype(np.uint64), sizes) * _BASE)
    found = []
    for period in range(1, DIRECT):
        start, length = _direct(words, period)
        found.append((start, length, np.full(len(start), period)))
    crowded = np.zeros(len(sizes), bool)
    scale = DIRECT
    while (long := np.flatnonzero((sizes >= 2 * scale) & ~crowded)).size:
        # only texts that have room for two periods go on
        inside = np.repeat(np.isin(np.arange(len(sizes)), long), sizes)
        places = np.flatnonzero(inside)
        some = words[places]
        value = grams(some, GRAM)
        least = np.arange(len(value))
        width = 1
        while width < scale // 2:  # the leftmost least hash of each window, twice as wide each time
            a, b = least[:-width], least[width:]
            least = np.where(value[b] < value[a], b, a)
            width *= 2
        marks = least[np.r_[True, least[1:] != least[:-1]]] if len(least) else least
        at, gap, over = _seeds(marks, value, scale)
        if len(over):
            crowded[np.searchsorted(rows, places[over], "right") - 1] = True
        open_still = ~crowded[np.searchsorted(rows, places[at], "right") - 1]
        at, gap = at[open_still], gap[open_still]
        if len(at):
            extend = _Extender(some)
            before, after = extend.agree(at, at + gap, False), extend.agree(at, at + gap, True)
            runs = Runs.of(places[at - before], before + after + gap, gap)
            wrong = ~_same_throughout(words, runs.start, runs.length, runs.period)  # stretches with equal hashes that differ
            crowded[np.searchsorted(rows, runs.start[wrong], "right") - 1] = True
            found.append((runs.start, runs.length, runs.period))
        scale *= 2
    start, length, period = (np.concatenate(x) for x in zip(*found))
    if crowded.any():
        rest = ~crowded[np.searchsorted(rows, start, "right") - 1]
        parts = [(start[rest], length[rest], period[rest])]
        parts += [_lyndon_runs(words[rows[k]:rows[k + 1]], int(rows[k])) for k in np.flatnonzero(crowded)]
        start, length, period = (np.concatenate(x) for x in zip(*parts))
    return Runs.of(start, length, period)


def _same_throughout(words: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    return np.array([np.array_equal(words[s:s + n - p], words[s + p:s + n]) for s, n, p in zip(start.tolist(), length.tolist(), period.tolist())], bool)


def _ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... words from each place on, up to all different ones."""
    levels, n = [codes.astype(np.int64) + 1], len(codes)
    while levels[-1].max() < n and 1 << len(levels) - 1 < n:
        step = 1 << len(levels) - 1
        levels.append(np.unique(levels[-1] * (n + 1) + np.r_[levels[-1][step:], np.zeros(step, np.int64)], return_inverse=True)[1] + 1)
    return levels


def _lyndon_ends(ranks: list[int]) -> list[int]:
    """Where the longest Lyndon word from each place on ends: at the next place from which the rest is smaller."""
    ends, stack = [0] * len(ranks), [len(ranks)]
    ranks = ranks + [-1]
    for k in range(len(ranks) - 2, -1, -1):
        while ranks[stack[-1]] > ranks[k]:
            stack.pop()
        ends[k] = stack[-1]
        stack.append(k)
    return ends


def _lyndon_runs(words: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of the runs of one text: each holds a longest Lyndon word, in one of two opposite orders, as its period."""
    codes = np.unique(words, return_inverse=True)[1]
    levels, n = _ranks(codes), len(words)
    a = np.tile(np.arange(n), 2)
    b = np.r_[_lyndon_ends(levels[-1].tolist()), _lyndon_ends(_ranks(codes.max() - codes)[-1].tolist())].astype(np.int64)
    after, before = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        rank, step = levels[k], 1 << k
        ok = np.flatnonzero(b + after < n)
        ok = ok[rank[a[ok] + after[ok]] == rank[b[ok] + after[ok]]]
        after[ok] += step
        ok = np.flatnonzero(a - before >= step)
        ok = ok[rank[a[ok] - before[ok] - step] == rank[b[ok] - before[ok] - step]]
        before[ok] += step
    return first + a - before, before + after + b - a, b - a


def _collapse(data: np.ndarray, begin: np.ndarray, end: np.ndarray, rows: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    words = np.flatnonzero(kept)
    text = np.searchsorted(rows, words, "right") - 1
    last = np.r_[text[1:] != text[:-1], True] if len(words) else np.zeros(0, bool)
    size = end[words] - begin[words] + ~last
    out = np.r_[data, np.uint8(32)]
    out[end[words[~last]]] = 32
    edge = np.zeros(len(out) + 1, np.int64)
    np.add.at(edge, begin[words], 1)
    np.add.at(edge, begin[words] + size, -1)
    offsets = np.r_[0, np.cumsum(np.bincount(text, size, len(rows) - 1))].astype(np.int32)
    return pa.StringArray.from_buffers(len(rows) - 1, pa.py_buffer(offsets.tobytes()), pa.py_buffer(out[np.cumsum(edge[:-1]) > 0].tobytes()))


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("longest", RUN), ("collapsed", pa.string())])


def _periods(texts: pa.Array) -> pa.Array:
    data, offsets = text_buffer(texts)
    begin, end, rows = word_bounds(data, offsets)
    data = data[int(offsets[0]): int(offsets[-1])]
    runs = find_runs(hash_words(data, begin, end), rows)
    text = np.searchsorted(rows, runs.start, "right") - 1
    dropped = np.zeros(len(begin) + 1, np.int64)
    np.add.at(dropped, runs.start + runs.period, 1)
    np.add.at(dropped, runs.start + runs.length, -1)
    best = np.lexsort((runs.period, runs.start, -runs.length, text))
    best = best[np.r_[True, text[best][1:] != text[best][:-1]]] if len(best) else best
    pick = np.full(len(texts), -1)
    pick[text[best]] = best
    table = pa.StructArray.from_arrays([pa.array(runs.start - rows[text], pa.int64()), pa.array(runs.length, pa.int64()), pa.array(runs.period, pa.int64())], fields=list(RUN))
    bounds = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(np.diff(rows), pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), table).cast(pa.list_(RUN)),
                                       table.take(pa.array(pick, mask=pick < 0)), _collapse(data, begin, end, rows, np.cumsum(dropped[:-1]) == 0)], fields=list(FOUND))


def find_periods(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row as ``doc`` and what ``found`` says of its text: ``n_words``, ``runs``, the ``longest`` run and the ``collapsed`` text.

    A run has at least twelve words and two periods. Its ``start`` is a word's number, from 0. The collapsed text keeps the first period of each run
    and all words outside runs, joined by one space. Of equally long runs the first is the longest, null where there is none. A null or
    empty text has no words, no runs and an empty collapsed text. Every row is judged by itself, so repeated rows, an empty table and extra columns need no care.
    """
    def run(texts: pa.Array) -> pa.Array:
        parts = [_periods(part.column("text")) for part in slices(pa.record_batch([texts], ["text"]), "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], FOUND)

    run_type = "struct<start:long,length:long,period:long>"
    found = F.arrow_udf(run, f"struct<n_words:long,runs:array<{run_type}>,longest:{run_type},collapsed:string>")
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), found(F.col(f"`{text}`")).alias("found"))


def digest(found: DataFrame) -> DataFrame:
    """One short row for each of ``find_periods``: the number of runs, the longest one, and hashes of all runs and of the collapsed text."""
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc.*", F.size("found.runs").cast("long").alias("n_runs"), "found.longest.*",
                        F.expr("1000 * found.longest.length div found.longest.period").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
