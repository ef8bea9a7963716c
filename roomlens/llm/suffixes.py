"""Long repeated passages through sparse suffix arrays.

Only suffixes at minimiser positions are kept. Sorted, equal beginnings stand side by side, so comparing
neighbours tells how far each match reaches to the right; the same is done with the words to the left, read backwards. A
passage repeats where both reaches together make up its length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from roomlens.llm.passages import drop_repeats

WINDOW, GRAM = 50, 12


def _sorted_with_reach(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of equally long rows, and how many leading words each shares with the one before it."""
    order = np.lexsort(rows.T[::-1])
    near = rows[order]
    differ = near[1:] != near[:-1]
    reach = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return order, np.r_[-1, reach]


def match_suffixes(texts: list[np.ndarray], middle: np.ndarray, earliest: np.ndarray, window: int):
    """For each window of each text that spans its anchor, the smallest ``earliest`` among the texts that hold it."""
    size = np.array([len(t) for t in texts])
    words = np.concatenate(texts).astype(np.int64) + 1
    base = np.cumsum(size) - size

    def side(step: int, length: np.ndarray) -> np.ndarray:
        """The words from the anchor on, or those before it from right to left, filled up with 0."""
        k = np.arange(max(1, min(window, int(length.max()))))
        at = (base + middle + (step < 0) * -1)[:, None] + step * k
        return np.where(k < length[:, None], words[np.clip(at, 0, len(words) - 1)], 0)

    right, left = size - middle, middle
    r_order, r_reach = _sorted_with_reach(side(1, right))
    l_order, l_reach = _sorted_with_reach(side(-1, left))
    found = []
    r_class, l_class = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
    for before in range(int(left.max()) + 1):
        fits = np.flatnonzero((left >= before) & (right >= window - before))
        if not len(fits):
            continue
        r_class[r_order] = np.cumsum(r_reach < window - before)  # equal for texts whose first words agree so far
        l_class[l_order] = np.cumsum(l_reach < before)
        _, same = np.unique(r_class[fits] * (len(size) + 1) + l_class[fits], return_inverse=True)
        first = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, same, earliest[fits])
        found.append((fits, middle[fits] - before, first[same]))
    return tuple(np.concatenate(x) for x in zip(*found))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; see ``passages.drop_repeats``."""
    return drop_repeats(docs, window, GRAM, match_suffixes)
