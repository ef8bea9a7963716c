"""Words of whole texts as 64-bit hashes, computed on Arrow string buffers with numpy.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``. Those bytes never occur inside a
multi-byte UTF-8 character, so the split works on raw bytes and no Python string is built.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16  # bytes or words handled at once, so that temporary arrays stay in the CPU's cache
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEEN_WHOLE = 64  # longer words are hashed one by one
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_LOWER = bytes(k + 32 if 65 <= k <= 90 else k for k in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its rows in them; null rows are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets.astype(np.int64)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the offsets of each row's words in those arrays.

    Positions count from ``offsets[0]``.
    """
    first, n = int(offsets[0]), int(offsets[-1] - offsets[0])
    word = np.zeros(n + 2, bool)  # one position before the first byte and one after the last
    for k in range(0, n, BLOCK):
        part = data[first + k: first + min(n, k + BLOCK)]
        word[k + 1: k + 1 + len(part)] = (part != 32) & ((part - np.uint8(9)) > 4)
    edge = word[1:] != word[:-1]
    cuts = offsets[1:-1] - first  # rows touch without white space between them
    cuts = np.unique(cuts[(cuts > 0) & (cuts < n)])
    cuts = cuts[word[cuts] & word[cuts + 1]]
    bounds = np.flatnonzero(edge)
    if len(cuts):  # there a word ends and the next begins
        bounds = np.sort(np.concatenate([bounds, cuts, cuts]))
    begin, end = bounds[::2], bounds[1::2]
    return begin, end, np.searchsorted(begin, offsets - first)


def hash_words(data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word ``data[begin:end]``, the same wherever the word stands.

    Eight bytes are read at a time. ``fold_case`` takes A-Z for a-z.
    """
    raw = data.tobytes()
    raw = (raw.translate(_LOWER) if fold_case else raw) + bytes(8)
    eight = np.ndarray(len(data) + 1, "<u8", raw, strides=(1,))
    out = np.empty(len(begin), np.uint64)
    for k in range(0, len(begin), BLOCK):
        at, size = begin[k: k + BLOCK], end[k: k + BLOCK] - begin[k: k + BLOCK]
        code = mix((eight[at] & _MASKS[np.minimum(size, 8)]) + size.astype(np.uint64) * _BASE)
        more, done = np.flatnonzero((size > 8) & (size <= _SEEN_WHOLE)), 8
        while len(more):
            rest = size[more] - done
            code[more] = mix(code[more] * _BASE + (eight[at[more] + done] & _MASKS[np.minimum(rest, 8)]))
            more, done = more[rest > 8], done + 8
        for j in np.flatnonzero(size > _SEEN_WHOLE):
            word = raw[at[j]: at[j] + size[j]]
            code[j] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        out[k: k + BLOCK] = code
    return out


def hashed_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string array, and the offsets of each row's words in them."""
    data, offsets = text_buffer(texts)
    begin, end, rows = word_bounds(data, offsets)
    return hash_words(data[int(offsets[0]): int(offsets[-1])], begin, end, fold_case), rows


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words, by the position of its first word.

    Runs that cross from one row to the next are for the caller to leave out.
    """
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(size, np.uint64)
    for at in range(0, size, BLOCK):
        part = out[at: at + BLOCK]
        part[:] = words[at: at + len(part)]
        for k in range(1, n):
            part *= _BASE
            part += words[at + k: at + k + len(part)]
        part[:] = mix(part)
    return out


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20):
    """Cut a batch into runs of rows with at most ``most`` bytes of text, or a single longer row."""
    _, offsets = text_buffer(batch.column(column))
    k = 0
    while k < batch.num_rows:
        m = max(k + 1, int(np.searchsorted(offsets, offsets[k] + most, "right")) - 1)
        yield batch.slice(k, m - k)
        k = m
