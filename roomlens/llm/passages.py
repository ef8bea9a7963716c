"""Find word windows that occur in earlier documents too, and cut them out.

Comparing every window with every other would move the whole corpus several times. Instead each window is
known by its anchor, the run of a few words in it with the least hash: equal windows have equal anchors, and
neighbouring windows mostly share one. Only anchors found in several documents are followed up. Their surroundings are dealt
to shards by anchor, and a matcher finds the repeated windows within each shard.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.words import grams, hash_words, hashed_words, mix, slices, text_buffer, word_bounds
from roomlens.session import ensure_checkpoint_dir

CROWD = 10000  # an anchor of more documents is matched window by window with Spark's own aggregation
SHARD = 40000  # surroundings that a shard holds on average
SPOTS = "anchor long, doc_id long, row_key long, start int, middle int, words binary"
COVERED = "doc_id long, row_key long, begin int, end int"


def _least(codes: np.ndarray, width: int) -> np.ndarray:
    """Position of the first least value among ``codes[i : i + width]`` for each i."""
    at, reach = np.arange(len(codes)), 1
    while reach < width:
        step = min(reach, width - reach)
        right = at[step:]
        left = at[: len(right)]
        at, reach = np.where(codes[right] < codes[left], right, left), reach + step
    return at


def _anchored(texts: pa.Array, window: int, gram: int):
    """Hashed words, row offsets, and for each window its first word, row, anchor position and anchor."""
    words, rows = hashed_words(texts)
    size = np.maximum(np.diff(rows) - window + 1, 0)
    row = np.repeat(np.arange(len(size)), size)
    first = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + rows[:-1][row]
    if not len(first):
        return words, rows, first, row, first, np.zeros(0, np.int64)
    codes = grams(words, gram)
    at = _least(codes, window - gram + 1)[first]
    return words, rows, first, row, at, codes[at].view(np.int64)


def _anchors(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """The distinct anchors of each document."""
    def find(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                _, _, _, row, at, anchor = _anchored(part.column("text"), window, gram)
                new = np.r_[True, at[1:] != at[:-1]] if len(at) else np.zeros(0, bool)
                row, anchor = row[new], anchor[new]
                order = np.lexsort((anchor, row))
                row, anchor = row[order], anchor[order]
                new = np.r_[True, (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])] if len(row) else new[:0]
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new]), part.column("doc_id").take(pa.array(row[new]))], ["anchor", "doc_id"])

    return docs.mapInArrow(find, "anchor long, doc_id long")


def _runs(part: pa.RecordBatch, window: int, gram: int):
    """Runs of windows of one row that share a wanted anchor: words, first and last window, row, anchor position, anchor."""
    words, rows, first, row, at, anchor = _anchored(part.column("text"), window, gram)
    wanted = part.column("anchors")
    size = np.diff(wanted.offsets.to_numpy())
    pairs = np.unique(mix(wanted.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) + np.repeat(np.arange(len(size)), size).astype(np.uint64))
    head = np.flatnonzero(np.r_[True, at[1:] != at[:-1]] | np.r_[True, row[1:] != row[:-1]]) if len(at) else np.zeros(0, np.int64)
    tail = np.r_[head[1:], len(at)][: len(head)] - 1
    mine = mix(anchor[head].view(np.uint64)) + row[head].astype(np.uint64)
    spot = np.minimum(np.searchsorted(pairs, mine), max(len(pairs) - 1, 0))
    hit = pairs[spot] == mine if len(pairs) else np.zeros(len(head), bool)
    head, tail = head[hit], tail[hit]
    return words, rows, first[head], first[tail], row[head], at[head], anchor[head]


def _surroundings(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """The words around each wanted anchor, as 32-bit codes, as far as its windows reach."""
    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words, rows, first, last, row, at, anchor = _runs(part, window, gram)
                codes = (words >> np.uint64(32)).astype(np.uint32)
                data = [codes[a: b + window].tobytes() for a, b in zip(first.tolist(), last.tolist())]
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), part.column("doc_id").take(take), part.column("row_key").take(take), pa.array((first - rows[row]).astype(np.int32)),
                                                  pa.array((at - first).astype(np.int32)), pa.array(data, pa.binary())], ["anchor", "doc_id", "row_key", "start", "middle", "words"])

    return texts.mapInArrow(cut, SPOTS)


def _single_windows(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Every window of the wanted anchors by its hash."""
    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words, rows, first, last, row, _, _ = _runs(part, window, gram)
                size = last - first + 1
                start = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
                row, code = np.repeat(row, size), grams(words, window)
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays([pa.array(code[start].view(np.int64) if len(start) else start), part.column("doc_id").take(take), part.column("row_key").take(take),
                                                  pa.array((start - rows[row]).astype(np.int32))], ["window", "doc_id", "row_key", "begin"])

    return texts.mapInArrow(cut, "window long, doc_id long, row_key long, begin int")


def covered_words(first: np.ndarray, begin: np.ndarray, doc: np.ndarray, key: np.ndarray, window: int) -> pa.RecordBatch:
    """Windows of ``doc`` starting at word ``begin`` that document ``first`` has too, joined where they touch."""
    hit = np.flatnonzero(first < doc)
    doc, key, begin = doc[hit], key[hit], begin[hit]
    order = np.lexsort((begin, key, doc))
    doc, key, begin = doc[order], key[order], begin[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (begin[1:] > begin[:-1] + window)] if len(doc) else np.zeros(0, bool)
    head = np.flatnonzero(new)
    tail = np.r_[head[1:], len(doc)][: len(head)] - 1
    return pa.RecordBatch.from_arrays([pa.array(doc[head]), pa.array(key[head]), pa.array(begin[head].astype(np.int32)), pa.array((begin[tail] + window).astype(np.int32))], ["doc_id", "row_key", "begin", "end"])


#: From the shard's distinct surroundings, the place of the anchor in each, the smallest document of each and the
#: window length: the surroundings, first word and smallest document of every window.
Matcher = Callable[[list[np.ndarray], np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def search_shard(table: pa.Table, window: int, match: Matcher) -> pa.RecordBatch:
    """The words of a shard's surroundings that earlier documents have too. Equal surroundings are matched once."""
    table = table.combine_chunks()
    kinds: dict[tuple, int] = {}
    kind = np.array([kinds.setdefault(x, len(kinds)) for x in zip(table["words"].to_pylist(), table["middle"].to_pylist())])
    doc, key, start = (table[c].to_numpy() for c in ("doc_id", "row_key", "start"))
    earliest = np.full(len(kinds), np.iinfo(np.int64).max)
    np.minimum.at(earliest, kind, doc)
    of, begin, first = match([np.frombuffer(w, np.uint32) for w, _ in kinds], np.array([m for _, m in kinds]), earliest, window)
    order = np.argsort(of, kind="stable")
    of, begin, first = of[order], begin[order], first[order]
    head, size = np.searchsorted(of, kind), np.bincount(of, minlength=len(kinds))[kind]
    row = np.repeat(np.arange(len(kind)), size)  # each document takes over what was found for its surroundings
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + head[row]
    return covered_words(first[at], begin[at] + start[row], doc[row], key[row], window)


def _repeated(docs: DataFrame, dealt: DataFrame, window: int, gram: int, match: Matcher) -> DataFrame:
    """Stretches of words that an earlier document has too. ``dealt`` are the rows of ``docs`` by doc_id."""
    anchors = _anchors(docs.select("doc_id", "text").where("doc_id is not null"), window, gram)
    shared = anchors.groupBy(F.col("anchor").alias("shared")).agg(F.count("*").alias("crowd")).where("crowd > 1")
    hits = anchors.join(shared, F.col("anchor") == F.col("shared")).groupBy(F.col("doc_id").alias("hit_id")).agg(
        F.collect_list(F.when(F.col("crowd") <= CROWD, F.col("anchor"))).alias("few"),
        F.collect_list(F.when(F.col("crowd") > CROWD, F.col("anchor"))).alias("many")).checkpoint()
    few, many = hits.agg(F.coalesce(F.sum(F.size("few")), F.lit(0)), F.coalesce(F.sum(F.size("many")), F.lit(0))).first()
    near = dealt.join(hits, F.col("doc_id") == F.col("hit_id"), "left")
    wanted = lambda name: near.withColumn("anchors", F.coalesce(name, F.array().cast("array<long>"))).drop("few", "many", "hit_id")
    shard = F.pmod(F.xxhash64("anchor"), F.lit(max(1, -(-few // SHARD))))
    found = _surroundings(wanted("few"), window, gram).groupBy(shard).applyInArrow(
        lambda table: pa.Table.from_batches([search_shard(table, window, match)]), COVERED)
    if many:
        every = _single_windows(wanted("many"), window, gram)
        earliest = every.groupBy(F.col("window").alias("same")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        more = every.join(earliest, F.col("window") == F.col("same")).where("doc_id > first")
        found = found.unionByName(more.select("doc_id", "row_key", "begin", (F.col("begin") + window).alias("end")))
    return found


def _cut(texts: pa.Array, keys: pa.Array, cuts: pa.Array) -> pa.Array:
    """What is left of each text without the words named for its key, the number of its words and of those cut."""
    data, offsets = text_buffer(texts)
    begin, _, rows = word_bounds(data, offsets)
    left, gone = texts.to_pylist(), np.zeros(len(texts), np.int64)
    for i in np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False)):
        key, a, b = keys[i].as_py(), rows[i], rows[i + 1]
        drop = np.zeros(b - a + 1, np.int8)
        for c in cuts[i].as_py():
            if c["row_key"] == key:
                drop[c["begin"]: c["end"]] = 1
        gone[i] = drop.sum()
        if gone[i]:  # a run goes from its first word up to the next word that stays
            place = np.r_[begin[a:b], offsets[i + 1] - offsets[0]] + offsets[0]
            edge = np.flatnonzero(np.diff(np.r_[0, drop]))
            stops = [offsets[i], *place[edge], offsets[i + 1]]
            left[i] = b"".join(data[x:y].tobytes() for x, y in zip(stops[::2], stops[1::2])).decode()
    return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(np.diff(rows)), pa.array(gone)], ["text", "n_words", "n_removed"])


def drop_repeats(docs: DataFrame, window: int, gram: int, match: Matcher, text: str = "text") -> DataFrame:
    """Cut every word that lies in a ``window``-word run which a document with a smaller doc_id has too.

    Returns ``doc`` (the input row, with what is left of its text), ``n_words`` and ``n_removed``. Runs are judged on
    the input. A null text has no words and stays null; texts shorter than the window stay whole. Rows that
    repeat a doc_id do not count as earlier than one another; rows without a doc_id lose nothing and take nothing away.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "doc_id")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{text}`").alias("row_key"),
                       *([F.struct(*rest).alias("rest")] if rest else []))
    dealt = rows.repartition("doc_id")  # this one shuffle of the texts serves both joins
    cuts = _repeated(rows, dealt, window, gram, match).groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list(F.struct("row_key", "begin", "end")).alias("cuts"))
    cut = F.arrow_udf(_cut, "struct<text:string,n_words:long,n_removed:long>")
    done = dealt.join(cuts, F.col("doc_id") == F.col("cut_id"), "left").withColumn("left", cut("text", "row_key", "cuts"))
    place = {"doc_id": F.col("doc_id"), text: F.col("left.text")}
    return done.select(F.struct(*(place.get(c, F.col("rest")[c] if rest else None).alias(c) for c in docs.columns)).alias("doc"), "left.n_words", "left.n_removed")
