"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

One permutation scatters the shingles over a circle, a second one, shifted by 0, 1, 2, ... places, gives every
signature coordinate: coordinate k of a set is the least ``PI[place + k]`` over its shingles. So one look-up
of neighbouring cells yields a shingle's part in the whole signature. Documents that agree in a band of the signature are
compared on their full shingle sets.

Equal sets form one class. A class is first compared with leaders of its buckets, which joins most of a
group with one comparison for each class; then the classes that are still apart meet one another.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.llm.steps import settled
from roomlens.llm.words import grams, hashed_words, mix, slices

BANDS, ROWS = 64, 8  # two sets at 0.8 share no band once in 130,000 times, at 0.85 once in 700 million
CIRCLE = 1 << 18
FRUITFUL = 5  # one in so many comparisons with leaders must join two groups for another round
LONGS = 8  # 64-bit numbers in a set's bits
CROWDED = 400  # pairs still apart in a bucket, counted both ways, beyond which rare shingles decide who meets
_tables: dict[int, np.ndarray] = {}


def _shifted(width: int) -> np.ndarray:
    """Row p holds the second permutation's values at places p, p + 1, ..., p + width - 1 around the circle."""
    if width not in _tables:
        ring = np.random.default_rng(20240301).permutation(CIRCLE).astype(np.int32)
        _tables[width] = np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[:width]]), width)
    return _tables[width]


def signature(shingles: np.ndarray, width: int = BANDS * ROWS) -> np.ndarray:
    """``width`` coordinates of a set of 64-bit shingle hashes."""
    table, least = _shifted(width), np.full(width, CIRCLE, np.int32)
    places = (mix(shingles) % np.uint64(CIRCLE)).astype(np.int64)  # the first permutation
    for k in range(0, len(places), 256):
        np.minimum(least, table[places[k: k + 256]].min(axis=0), out=least)
    return least


def shingle_sets(texts: pa.Array, n: int):
    """The sorted distinct hashes of each text's ``n``-word shingles; a shorter text is one shingle.

    A-Z count as a-z. Texts without words have an empty set.
    """
    words, rows = hashed_words(texts, fold_case=True)
    runs = grams(words, n)
    for a, b in zip(rows[:-1], rows[1:]):
        if b - a >= n:
            yield np.unique(runs[a: b - n + 1])
        else:
            yield grams(words[a:b], int(b - a)) if b > a else words[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets, null for empty ones) and ``bands``."""
    def sketch(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                count, ids, bands = [], [], []
                seen: dict[int, np.ndarray] = {}
                for s in shingle_sets(part.column("text"), n):
                    key = _set_id(s) if len(s) else None
                    if len(s) and key not in seen:
                        keys = signature(s).astype(np.uint64).reshape(BANDS, ROWS)
                        code = np.arange(BANDS, dtype=np.uint64)
                        for k in range(ROWS):
                            code = mix(code * np.uint64(31) + keys[:, k] + np.uint64(1))
                        seen[key] = code.astype(np.int64)
                    count.append(len(s))
                    ids.append(key)
                    bands.append(seen.get(key))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(count, pa.int64()), pa.array(ids, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                                                 ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_id long, bands array<long>")


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """``set_id``, the set itself and its ``bits`` for each text: the places, out of ``64 * LONGS``, on which its shingles fall."""
    def build(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                sets = [s for s in shingle_sets(part.column("text"), n) if len(s)]
                bits = np.zeros((len(sets), 64 * LONGS), bool)
                for k, s in enumerate(sets):
                    bits[k, (mix(s) >> np.uint64(17)).astype(np.int64) % (64 * LONGS)] = True
                packed = np.packbits(bits, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                                                  pa.array(list(packed), pa.list_(pa.int64()))], ["set_id", "shingles", "bits"])

    return docs.select("text").mapInArrow(build, "set_id long, shingles array<long>, bits array<long>")


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, from ``node`` rows and ``a``, ``b`` links.

    Each step takes the smallest root among a node's neighbours and then that root's own root, so chains halve.
    """
    both = settled(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    at = settled(nodes.select("node", F.col("node").alias("root")))
    while True:
        near = both.join(at.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        step = at.join(near, "node", "left").select("node", "root", F.least("root", F.coalesce("near", "root")).alias("new"))
        # a node's old root follows it to the new one
        moved = step.where("new < root").groupBy(F.col("root").alias("node")).agg(F.min("new").alias("pull"))
        step = step.join(moved, "node", "left").select("node", "root", F.least("new", F.coalesce("pull", "new")).alias("new"))
        jump = step.select(F.col("node").alias("new"), F.col("new").alias("far"))
        step = settled(step.join(jump, "new", "left").select("node", F.least("new", "far").alias("root"), (F.least("new", "far") < F.col("root")).alias("changed")))
        at = step.select("node", "root")
        if not step.where("changed").limit(1).count():
            return at


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` with 100 * intersection >= percent * union."""
    one = pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb")), "b")
    two = one.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa")), "a")
    both = F.size(F.array_intersect("sa", "sb"))
    return two.where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b")


def _close(percent: int) -> Column:
    """Sets of ``n`` and ``m`` shingles can overlap enough."""
    return (F.col("n") * 100 >= F.col("m") * percent) & (F.col("m") * 100 >= F.col("n") * percent)


def _may_overlap(percent: int) -> Column:
    """The bits of two sets allow for enough overlap: each place that only the first has stands for a shingle that the other lacks."""
    only = sum((F.bit_count(F.col("bits")[k].bitwiseAND(F.bitwise_not(F.col("far_bits")[k]))) for k in range(LONGS)), F.lit(0))
    return (F.col("n") - only) * (100 + percent) >= percent * (F.col("n") + F.col("m"))


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members, with their groups' roots, of buckets that hold more than one group."""
    placed = members.join(roots.select(F.col("node").alias("set_id"), "root"), "set_id")
    several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    return placed.join(several, "band", "left_semi")


def _meet(rows: DataFrame, key: str, fits: Column) -> DataFrame:
    """Pairs ``set_id``, ``other`` of different groups that share a ``key`` and meet the condition ``fits``,
    which may use the ``n``, ``mark`` and ``bits`` of the one, and the ``m``, ``far_mark`` and ``far_bits`` of the other.

    The group that most of a key's rows belong to only meets the others, so its own members never face each other.
    """
    count = rows.groupBy(key, "root").count().groupBy(key).agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("groups"))
    few = rows.join(count.where("groups > 1").select(key, "main"), key).where("root <> main")
    other = rows.select(key, F.col("set_id").alias("other"), F.col("n").alias("m"), F.col("root").alias("far"), F.col("mark").alias("far_mark"), F.col("bits").alias("far_bits"))
    once = (F.col("far") == F.col("main")) | (F.col("set_id") < F.col("other"))
    pairs = few.join(other, key).where((F.col("root") != F.col("far")) & once & fits)
    return pairs.select("set_id", "other")


def _remaining(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``set_id``, ``other`` of different groups that may be near-duplicates, from members of shared buckets.

    Sets from buckets with many such pairs must also share a rare shingle with each other. Close sets of ``n`` and ``m`` shingles have
    at least ``o = percent * (n + m) / (100 + percent)`` in common. So in any common order, here the rarest first, their
    first common shingle is among the first ``n - o + 1`` of the one and the first ``m - o + 1`` of the other.
    """
    placed = placed.join(sets.select("set_id", "bits"), "set_id")
    sizes = placed.groupBy("band", "root").count().groupBy("band").agg((F.pow(F.sum("count"), 2) - F.sum(F.pow("count", 2))).alias("pairs"))
    crowded = sizes.where(F.col("pairs") > CROWDED).select("band")
    some = settled(placed.join(crowded, "band", "left_semi").select("set_id", "n", "root").distinct())
    marked = placed.join(crowded, "band", "left_anti").join(some.select("set_id", F.lit(True).alias("busy")), "set_id", "left").withColumn("mark", F.col("busy").isNotNull())
    calm = _meet(marked, "band", _close(percent) & ~(F.col("mark") & F.col("far_mark")) & _may_overlap(percent))
    spread = sets.join(some, "set_id").select("set_id", "n", "root", F.explode("shingles").alias("shingle"))
    common = spread.groupBy(F.col("shingle").alias("code")).count()
    ordered = spread.join(common, F.col("shingle") == F.col("code")).groupBy("set_id", "n", "root").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("rare"))
    most = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1  # for the smallest partner that fits
    rare = settled(ordered.select("set_id", "n", "root", F.posexplode(F.slice("rare", F.lit(1), most.cast("int"))).alias("mark", "r")).select("set_id", "n", "root", "mark", "r.shingle").join(sets.select("set_id", "bits"), "set_id"))
    shared = percent * (F.col("n") + F.col("m"))
    early = ((F.col("n") - F.col("mark")) * (100 + percent) >= shared) & ((F.col("m") - F.col("far_mark")) * (100 + percent) >= shared)
    return calm.unionByName(_meet(rare, "shingle", _close(percent) & early & _may_overlap(percent)))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``n``-word shingles overlap by ``percent`` of their union;
    ``component_id`` is the smallest doc_id that links lead to, and that document is kept. Texts without words are
    linked with nothing and kept. Rows that repeat a doc_id are judged each by its own text. Rows without a doc_id join
    a group only by a text that a document with a doc_id has too.
    """
    rows = settled(_sketches(docs, n))  # the one pass over all texts
    full = rows.where("set_id is not null")
    classes = full.groupBy("set_id").agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    spread = classes.select("set_id", "n", F.explode("bands").alias("band"))
    crowds = spread.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    # the members that share the fullest buckets are in the middle of their groups and have the most links
    central = spread.join(crowds, "band").groupBy("set_id").agg(F.sum("crowd").alias("central"))
    members = settled(spread.join(crowds, "band", "left_semi").join(central, "set_id"))
    involved = settled(members.select("set_id").distinct())
    one_text = full.join(involved, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(one_text, "doc_id", "left_semi")
    sets = settled(_sets(texts, n).dropDuplicates(["set_id"]))

    # Few comparisons join most of a group: each class meets the leader that most of its buckets have in common, first
    # the most central one and then others by chance, as long as many of the comparisons join groups. Only classes in buckets with several groups go on.
    pair = (F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b"))
    roots = nodes = involved.select(F.col("set_id").alias("node"), F.col("set_id").alias("root"))
    links = met = None
    order = lambda turn: -F.col("central") * (1 + turn * (F.xxhash64("set_id", F.lit(turn)) % 1000 + 1000) / 1000)
    for turn in count():
        placed = _apart(members, roots)
        leaders = placed.groupBy("band").agg(F.min(F.struct(order(turn).alias("order"), F.col("set_id").alias("other"), F.col("n").alias("m"), F.col("root").alias("far"))).alias("lead"))
        asked = placed.join(leaders, "band").select("set_id", "n", "root", "lead.*").where("root <> far").where(_close(percent)).groupBy("set_id", "other").count()
        pairs = asked.groupBy("set_id").agg(F.max(F.struct("count", "other")).alias("best")).select("set_id", "best.other").select(*pair).distinct()
        pairs = settled(pairs.join(met, ["a", "b"], "left_anti") if met else pairs)
        found = settled(_confirm(pairs, sets, percent))
        links, met = (links.unionByName(found), met.unionByName(pairs)) if met else (found, pairs)
        roots = components(nodes, links)
        if found.count() * FRUITFUL <= pairs.count():
            break
    # Then all that share a bucket and are still apart are compared.
    pairs = _remaining(settled(_apart(members, roots)), sets, percent).select(*pair).distinct()
    links = links.unionByName(_confirm(pairs.join(met, ["a", "b"], "left_anti"), sets, percent))
    # Documents hang on their classes; the smallest doc_id names the group.
    roots = components(nodes, links).withColumnRenamed("node", "set_id")
    grouped = rows.join(roots, "set_id", "left").withColumn("group", F.coalesce("root", "set_id"))
    first = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    out = grouped.select("doc_id", "n_shingles", "group").join(first, "group", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
