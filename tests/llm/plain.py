"""Plain-Python versions of the text operators, for small inputs."""

import re
from collections import Counter


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words"""
    text, w = text or "", words(text)
    lines = [x for x in text.split("\n") if words(x)]
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    often = Counter(windows)
    covered = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 5)}
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def source_targets(sizes, weights=(5, 2, 1), cap=3):
    """Shares of all words by source; what is over a source's cap goes to the others until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(cap * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        goal = {s: cap * sizes[s] if s in full else rest * weight[s] / free for s in order}
        over = {s for s in order if s not in full and goal[s] > cap * sizes[s]}
        if not over:
            return goal
        full |= over


def near_components(docs, n=4, percent=80):
    """(shingles, component) of each (doc_id, text) by comparing all pairs."""
    sets, up = {}, {}
    for key, text in docs:
        w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets[key] = {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
        up[key] = key

    def top(x):
        while up[x] != x:
            x = up[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                up[y] = x
    return {k: (len(sets[k]), top(k)) for k in keys}


def first_passages(docs, n):
    """Kept words of each (doc_id, text) when words in n-word windows of an earlier document go."""
    first = {}
    for key, text in sorted(docs):
        w = words(text)
        for i in range(len(w) - n + 1):
            first.setdefault(tuple(w[i:i + n]), key)
    out = {}
    for key, text in docs:
        w = words(text)
        gone = {j for i in range(len(w) - n + 1) if first[tuple(w[i:i + n])] < key for j in range(i, i + n)}
        out[key] = [x for j, x in enumerate(w) if j not in gone]
    return out


# Made-up texts: empty, blank, tied, repeated, very long, and with unusual white space.
ODD_TEXTS = [None, "", "  \n\t ", "one", "one", "a b c d e a b c d e f", "é\x0bü\x0cA\x1fb\xa0c", "x y\nx y\n\nx y\n z",
             "Same line here.\n" * 40, "long " * 30000 + "end", "w" * 5000, "a b c d e f g h i j k l m n o p"]
