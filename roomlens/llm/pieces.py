"""SentencePiece encoding and decoding in numpy batches.

Texts fall into words that no piece crosses, and each distinct word is encoded once. Words of equal length
advance together: hashes of their substrings are looked up among the sorted hashes of all pieces, and column-wise
maxima choose. A unigram model takes the best path (Viterbi) with stored back-pointers. In a BPE model the pieces'
scores are an order of merges, not probabilities, and the best path gives other pieces than the model means; so there the maxima
choose each word's next merge instead.
"""

from __future__ import annotations

import heapq
import os
import re
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.words import mix, slices

MARK = "▁"  # stands for a space
_STEP = np.uint64(0x9E3779B97F4A7C15)
TOGETHER = 4096  # words of one length encoded at once
LONG = 64  # longer words are merged one by one, with a heap, and not remembered
REMEMBERED = 300_000  # distinct words of at most that length whose pieces a task keeps, some 80 MB
AT_ONCE = 2 << 20  # bytes of text that are split into words at once
UNKNOWN = -1e9


def _hashes(chars: np.ndarray) -> np.ndarray:
    """Hash of each row's first 0, 1, 2, ... characters; a substring's hash follows from two of them."""
    out = np.zeros((chars.shape[0], chars.shape[1] + 1), np.uint64)
    for k in range(chars.shape[1]):
        out[:, k + 1] = out[:, k] * _STEP + mix(chars[:, k].astype(np.uint64))
    return out


@dataclass
class Model:
    """A SentencePiece vocabulary of type unigram or BPE with identity normalisation."""

    pieces: list[str]
    scores: list[float]
    normal: list[bool]  # pieces that text can form; not bytes, controls and the unknown piece
    bytes_at: dict[int, int]
    unknown: int
    bpe: bool
    dummy_prefix: bool
    known: dict[str, list[int]] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> Model:
        from sentencepiece import sentencepiece_model_pb2 as format

        proto = format.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        return cls.of(proto)

    @classmethod
    def of(cls, proto) -> Model:
        rules, kinds = proto.normalizer_spec, [p.type for p in proto.pieces]
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces or proto.trainer_spec.model_type not in (1, 2):
            raise ValueError("only unigram and BPE models without text normalisation are supported")
        pieces = [p.piece for p in proto.pieces]
        return cls(pieces, [p.score for p in proto.pieces], [k in (1, 4) for k in kinds], {int(p[3:5], 16): i for i, p in enumerate(pieces) if kinds[i] == 6},
                   kinds.index(2), proto.trainer_spec.model_type == 2, rules.add_dummy_prefix)

    def __post_init__(self):
        usable = [i for i, n in enumerate(self.normal) if n]
        self.ids = {self.pieces[i]: i for i in usable}
        lengths = {len(self.pieces[i]) for i in usable}
        self.longest = max(lengths)
        keys, values = [], []
        for n in sorted(lengths):
            of = [i for i in usable if len(self.pieces[i]) == n]
            keys.append(_hashes(_chars([self.pieces[i] for i in of], n))[:, -1] + np.uint64(n))
            values += of
        keys, values = np.concatenate(keys), np.array(values)
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.value_scores = np.array(self.scores)[self.values]
        self.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(LONG, _STEP)])
        text = [self.pieces[i] for i in usable]
        inside = any(MARK in p.lstrip(MARK) for p in text)
        lines = "" if any("\n" in p for p in text) else "\n"
        self.words = re.compile(r"(?s).+" if inside else f"{MARK}*[^{MARK}{lines}]+|{MARK}+|\n")
        plain = {i: p.replace(MARK, " ").encode() for i, p in enumerate(self.pieces)}
        self.raw = [bytes([int(p[3:5], 16)]) if i in self.bytes_at.values() else plain[i] if self.normal[i] else b"" for i, p in enumerate(self.pieces)]
        self.raw[self.unknown] = " ⁇ ".encode()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "known"}

    def __setstate__(self, state):
        self.__dict__ = state | {"known": {}}

    def _look_up(self, hashes: np.ndarray, begin, end, size) -> tuple[np.ndarray, np.ndarray]:
        """Number and score of the piece that each row's characters ``begin:end`` form, or -1 and minus infinity."""
        rows = np.arange(len(hashes))
        key = hashes[rows, end] - hashes[rows, begin] * self.powers[size] + np.asarray(size).astype(np.uint64)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = self.keys[at] == key
        return np.where(hit, self.values[at], -1), np.where(hit, self.value_scores[at], -np.inf)

    def _best_paths(self, words: list[str], n: int) -> list[list[int]]:
        """The most probable pieces of words of length ``n``. A character without a piece costs more than any known path."""
        hashes, count = _hashes(_chars(words, n)), len(words)
        best, back, piece = np.zeros((count, n + 1)), np.zeros((count, n + 1), np.int64), np.full((count, n + 1), -1)
        best[:, 1:] = -np.inf
        for end in range(1, n + 1):
            for begin in range(max(0, end - self.longest), end):
                found, score = self._look_up(hashes, np.full(count, begin), np.full(count, end), np.full(count, end - begin))
                if end - begin == 1:
                    score = np.where(found < 0, UNKNOWN, score)
                better = best[:, begin] + score > best[:, end]
                best[better, end], back[better, end], piece[better, end] = (best[:, begin] + score)[better], begin, found[better]
        out = []
        for k, word in enumerate(words):
            ids, end = [], n
            while end:
                begin = back[k, end]
                ids[:0] = [piece[k, end]] if piece[k, end] >= 0 else self._spelled(word[begin:end])
                end = begin
            out.append([int(i) for i in ids])
        return out

    def _merged(self, words: list[str], n: int) -> list[list[int]]:
        """The pieces of words of length ``n`` after all merges, the best-ranked and leftmost first."""
        hashes, count = _hashes(_chars(words, n)), len(words)
        edges = np.tile(np.arange(n + 2), (count, 1))  # part k of a word is edges[k]:edges[k + 1]
        edges[:, n + 1] = n
        parts = np.full(count, n)
        score = np.full((count, n + 1), -np.inf)  # of joining parts k and k + 1
        for k in range(n - 1):
            score[:, k] = self._look_up(hashes, np.full(count, k), np.full(count, k + 2), np.full(count, 2))[1]
        going, columns = np.arange(count), np.arange(n + 2)
        while len(going):
            at = score[going].argmax(1)
            can = score[going, at] > -np.inf
            going, at = going[can], at[can]
            if not len(going):
                break
            shift = np.minimum(columns + (columns > at[:, None]), n + 1)
            edges[going] = np.take_along_axis(edges[going], shift, 1)
            moved = np.take_along_axis(score[going], np.minimum(shift[:, : n + 1], n), 1)
            parts[going] -= 1
            for k in (at - 1, at):
                ok = (k >= 0) & (k + 1 < parts[going])
                some, k = going[ok], k[ok]
                begin, end = edges[some, k], edges[some, k + 2]
                moved[ok, k] = self._look_up(hashes[some], begin, end, end - begin)[1]
            moved[np.arange(len(going)), np.minimum(parts[going] - 1, n)] = -np.inf
            score[going] = moved
        out = []
        for word, cut, m in zip(words, edges.tolist(), parts.tolist()):
            out.append([i for a, b in zip(cut[:m], cut[1: m + 1]) for i in self._spelled(word[a:b])])
        return out

    def _merged_alone(self, word: str) -> list[int]:
        """As ``_merged`` for one long word, in time that grows with its length only."""
        part, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list[tuple[float, int, str, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(part) and (i := self.ids.get(part[a] + part[b])) is not None:
                heapq.heappush(heap, (-self.scores[i], a, part[a], part[b]))

        for k in range(len(word) - 1):
            offer(k, k + 1)
        while heap:
            _, a, x, y = heapq.heappop(heap)
            b = after[a]
            if part[a] != x or b >= len(part) or part[b] != y:
                continue
            part[a], part[b], after[a] = x + y, "", after[b]
            if after[b] < len(part):
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [i for p in part if p for i in self._spelled(p)]

    def _spelled(self, part: str) -> list[int]:
        """The piece itself, or else its bytes, or the unknown piece."""
        if part in self.ids:
            return [self.ids[part]]
        return [self.bytes_at[b] for b in part.encode()] if self.bytes_at else [self.unknown]

    def _encoded(self, words: set[str]) -> dict[str, list[int]]:
        by_length: dict[int, list[str]] = {}
        for w in words:
            by_length.setdefault(len(w), []).append(w)
        out: dict[str, list[int]] = {}
        for n, same in by_length.items():
            for k in range(0, len(same), TOGETHER):
                some = same[k: k + TOGETHER]
                if n > LONG:
                    ids = map(self._merged_alone if self.bpe else self._best_path_alone, some)
                else:
                    ids = self._merged(some, n) if self.bpe else self._best_paths(some, n)
                out.update(zip(some, ids))
        return out

    def _best_path_alone(self, word: str) -> list[int]:
        """As ``_best_paths`` for one long word."""
        best, back = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for begin in range(max(0, end - self.longest), end):
                i = self.ids.get(word[begin:end])
                score = best[begin] + (self.scores[i] if i is not None else UNKNOWN if end - begin == 1 else -np.inf)
                if score > best[end]:
                    best[end], back[end] = score, begin
        cuts = [len(word)]
        while cuts[-1]:
            cuts.append(back[cuts[-1]])
        return [i for a, b in zip(cuts[:0:-1], cuts[-2::-1]) for i in self._spelled(word[a:b])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The piece numbers of each text; none for an empty one, null for null."""
        split = [self.words.findall((MARK if self.dummy_prefix else "") + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = self._encoded({w for s in split for w in s if w not in self.known})
        long = {w: new[w] for w in new if len(w) > LONG}
        self.known.update((w, new[w]) for w in new if w not in long)
        of = (lambda w: long.get(w) or self.known[w]) if long else self.known.__getitem__
        return [None if t is None else np.array(list(chain.from_iterable(map(of, s))), np.int32) for t, s in zip(texts, split)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece numbers; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


def _chars(words: list[str], n: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, n)


def encode(docs: DataFrame, model_file: str | None = None, text: str = "text") -> DataFrame:
    """Add ``pieces`` (``tokens``, ``n_tokens`` and ``round_trip``: whether decoding gives the text again) to each row.

    ``model_file`` is a SentencePiece model, by default the one in the folder that ``TOKENIZER_DIR`` names. The driver reads it and
    ships the vocabulary. A null text has null pieces, an empty one none. The input's columns come back under ``doc``.
    """
    model = Model.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        model, parts = shared.value, []
        kind = pa.struct([("tokens", pa.list_(pa.int32())), ("n_tokens", pa.int64()), ("round_trip", pa.bool_())])
        for part in slices(pa.record_batch([texts], ["text"]), "text", AT_ONCE):
            some = part.column("text").to_pylist()
            ids = model.encode(some)
            same = [i is not None and model.decode(i) == t for i, t in zip(ids, some)]
            parts.append(pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array([None if i is None else len(i) for i in ids], pa.int64()), pa.array(same)],
                                                    fields=list(kind), mask=pa.array([t is None for t in some])))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    pieces = F.arrow_udf(run, "struct<tokens:array<int>,n_tokens:long,round_trip:boolean>")
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), pieces(F.col(f"`{text}`")).alias("pieces"))
