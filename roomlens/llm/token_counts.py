"""Exact SentencePiece token counts of every prefix of a text, by dynamic programming.

The tokens of a text's first ``i`` characters are those of a shorter prefix and one last piece. That piece is the
only one that BPE leaves apart from the piece before it. So one pass over a word finds the last piece, and
with it the count, of each of its prefixes. No piece crosses words; each distinct word is counted once, and sums over
words answer how long a text is and where a token budget cuts it, without encoding anything again.
"""

from __future__ import annotations

import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.pieces import MARK, Model
from roomlens.llm.words import slices

SHORT = 60  # characters of the longest word that is remembered; its counts fit into bytes
REMEMBERED = 400_000  # words, with some 200 bytes each


class Counter:
    """Token counts of prefixes under one BPE model.

    BPE joins neighbours in the order of their pieces' ranks. So two pieces stay apart unless, at some time before they were whole, their parts
    at the common border made a piece of a better rank than the one that then took one of the parts away. Going back through the
    merges that made both pieces checks that in a few steps.
    """

    def __init__(self, model: Model):
        if not model.bpe:
            raise ValueError("only BPE models are supported")
        self.model, self.known = model, {}
        order = sorted(model.ids.values(), key=lambda i: -model.scores[i])
        self.ranks = {model.pieces[i]: rank for rank, i in enumerate(order)}
        self.halves: dict[str, tuple[str, str]] = {}  # the last two parts of each piece
        self.apart: dict[tuple[str, str], bool] = {}
        for piece, rank in self.ranks.items():
            for k in range(1, len(piece)):
                a, b = piece[:k], piece[k:]
                if self._whole(a, rank) and self._whole(b, rank) and self._stay_apart(a, b, rank):
                    self.halves[piece] = a, b
                    break
        self.usable = {p for p in self.ranks if self._whole(p, len(order))}
        self.reach: dict[str, int] = {}  # the length of the longest piece by its last two characters
        for piece in self.usable:
            self.reach[piece[-2:]] = max(len(piece), self.reach.get(piece[-2:], 1))

    def _whole(self, piece: str, rank: int) -> bool:
        """Whether merges of better ranks than ``rank`` make the piece."""
        return len(piece) == 1 or (piece in self.halves and self.ranks[piece] < rank)

    def _stay_apart(self, a: str, b: str, rank: int) -> bool:
        """Whether no merge of a better rank than ``rank`` crosses the border of two pieces."""
        ranks, halves = self.ranks, self.halves
        while True:
            if ranks.get(a + b, rank) < rank:
                return False
            of_a, of_b = ranks[a] if a in halves else -1, ranks[b] if b in halves else -1
            if of_a < 0 and of_b < 0:
                return True
            if of_a > of_b:  # the later merge is undone first
                rank, a = of_a, halves[a][1]
            else:  # of equal merges the left one comes first, and that is the one across the border
                rank, b = of_b + 1, halves[b][0]

    def prefixes(self, word: str, after: tuple[str, list[int], list[str]] = ("", [0], [""])) -> tuple[str, list[int], list[str]]:
        """The word, the tokens of its first 0, 1, 2, ... characters and the last piece of each of these prefixes.

        What ``after``, another word's result, says about the prefixes that both have is taken from there.
        """
        usable, apart, reach, most = self.usable, self.apart, self.reach, len(self.ranks)
        same = 0
        for x, y in zip(word, after[0]):
            if x != y:
                break
            same += 1
        counts, last = after[1][:same + 1], after[2][:same + 1]
        for end in range(same + 1, len(word) + 1):
            for begin in range(max(0, end - reach.get(word[max(end - 2, 0):end], 1)), end):
                piece = word[begin:end]
                if piece in usable:
                    before = last[begin]
                    if before:
                        fits = apart.get((before, piece))
                        if fits is None:
                            fits = apart[before, piece] = self._stay_apart(before, piece, most)
                        if not fits:
                            continue
                    counts.append(counts[begin] + 1)
                    last.append(piece)
                    break
            else:  # a character without a piece is spelled in bytes, which merge with nothing
                counts.append(counts[end - 1] + len(self.model._spelled(word[end - 1])))
                last.append("")
        return word, counts, last

    def learn(self, texts: list[list[str]]) -> None:
        """Count the new short words of split texts in alphabetic order, in which neighbours begin alike."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        found = self.prefixes("")
        for word in sorted({w for words in texts for w in words if w not in known and len(w) <= SHORT}):
            found = self.prefixes(word, found)
            known[word] = bytes(found[1])

    def _counted(self, word: str) -> bytes | list[int]:
        return self.known.get(word) or self.prefixes(word)[1]

    def _split(self, text: str) -> list[str]:
        return self.model.words.findall((MARK if self.model.dummy_prefix else "") + text.replace(" ", MARK)) if text else []

    def table(self, text: str) -> np.ndarray:
        """Tokens of the first 1, 2, ... characters of a text."""
        parts, total = [], 0
        for word in self._split(text):
            parts.append(np.array(list(self._counted(word)[1:]), np.int32) + total)
            total = parts[-1][-1]
        return np.concatenate(parts)[self.model.dummy_prefix:] if parts else np.zeros(0, np.int32)

    def measure(self, texts: list[str], budget: int) -> list[tuple[int, int]]:
        """Tokens of each text, and characters of its longest prefix that has at most ``budget`` tokens."""
        split = [self._split(t) for t in texts]
        self.learn(split)
        out = []
        for text, words in zip(texts, split):
            ends = [self._counted(w)[-1] for w in words]
            total = sum(ends)
            out.append((total, len(text) if total <= budget else self._cut(words, ends, budget)))
        return out

    def _cut(self, words: list[str], ends: list[int], budget: int) -> int:
        before, chars = 0, -int(self.model.dummy_prefix)
        for word, so_far in zip(words, accumulate(ends)):
            if so_far >= budget:
                break
            before, chars = so_far, chars + len(word)
        return max(0, chars + max(k for k, count in enumerate(self._counted(word)) if before + count <= budget))


def _counters(docs: DataFrame, model_file: str | None):
    """A function that gives each Python worker its own counter, which lasts for the worker's task."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shared, made = docs.sparkSession.sparkContext.broadcast(Model.load(path)), []

    def get() -> Counter:
        if not made:
            made.append(Counter(shared.value))
        return made[0]

    return get


def _with(docs: DataFrame, found, text: str) -> DataFrame:
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), found(F.col(f"`{text}`")).alias("tokens"))


def count_tokens(docs: DataFrame, budget: int = 4096, model_file: str | None = None, text: str = "text") -> DataFrame:
    """Each row as ``doc`` and its ``tokens``: ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars``.

    ``fitting_chars`` is the length of the longest prefix that has at most ``budget`` tokens. ``model_file`` is a SentencePiece BPE model, by
    default the one in the folder that ``TOKENIZER_DIR`` names. A null or empty text has no bytes and no tokens. Every row is counted by
    itself, so repeated rows, an empty table and any extra columns need no care.
    """
    counter = _counters(docs, model_file)
    kind = pa.struct([("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_()), ("fitting_chars", pa.int64())])

    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(pa.record_batch([texts], ["text"]), "text", 4 << 20):
            some = [t or "" for t in part.column("text").to_pylist()]
            total, fitting = zip(*counter().measure(some, budget))
            columns = [[len(t.encode()) for t in some], total, [n > budget for n in total], fitting]
            parts.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return _with(docs, F.arrow_udf(run, "struct<n_bytes:long,n_tokens:long,over_limit:boolean,fitting_chars:long>"), text)


def prefix_counts(docs: DataFrame, model_file: str | None = None, text: str = "text") -> DataFrame:
    """Each row as ``doc`` and its ``tokens``: the counts of its text's first 1, 2, ... characters; none for a null or empty text.

    With this table stored, ``tokens[k - 1]`` says how long any cut of the text is.
    """
    counter = _counters(docs, model_file)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([counter().table(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))

    return _with(docs, F.arrow_udf(run, "array<int>"), text)
