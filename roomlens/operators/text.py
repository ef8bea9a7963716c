"""Text analytics: lexicon segmentation, hot words, keywords and collocations.

Segmentation:

1. Text splits into Han runs and other non-space runs (``regexp_extract_all``).
2. Each Han run is cut left to right, taking the longest lexicon word at each
   position (else one character). All positions of an Arrow batch look for
   their longest word together, in a trie that the workers of an executor
   share; the lexicon may have any size.

Messages are segmented where they are read; only counts and graph edges are
shuffled.

Word counts, the co-occurrence graph, TextRank and TF-IDF are then ordinary
aggregations and joins over the tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions.columns import DAY_KEYS, HAN, MONTH_KEYS, WHITE
from roomlens.functions.lexicon import Trie, publish
from roomlens.functions.ranking import top_k
from roomlens.functions.sizing import broadcast_if_small
from roomlens.session import ensure_checkpoint_dir

# Maximal runs of Han characters, or of other non-white-space characters.
RUN_PATTERN = rf"{HAN}+|[^{HAN}{WHITE}]+"

# Part-of-speech tags and words removed before counting hot words.
STOP_TAGS = ("a", "b", "c", "d", "f", "df", "p", "r", "rr", "s", "t", "u", "ule", "ude1", "v", "z", "x", "y", "e")
STOP_WORDS = ("了", "的", "吧", "吗", "个", "人", "部", "1", "2", "3", "4", "一")

# Tags allowed as keyword-graph vertices.
KEYWORD_TAGS = ("ns", "n", "v", "nv")
UNKNOWN_TAG = "unk"

MSG_KEYS = ("room_id", "day", "seq")


TOKENS_TYPE = "array<struct<word:string,tag:string>>"

TOKENS = pa.list_(pa.struct([("word", pa.string()), ("tag", pa.string())]))


def _cut(trie: Trie, runs: pa.ListArray, han: pa.ListArray) -> pa.Array:
    """The (word, tag) tokens of each row's runs; a run that is not Han is one token."""
    rows = runs.offsets.to_numpy().astype(np.int64)
    own = runs.flatten()
    raw = "".join(own.to_pylist())
    chars = np.frombuffer(raw.encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(own).to_numpy().astype(np.int64)
    bounds = np.r_[0, np.cumsum(sizes)]
    whole = ~np.repeat(han.flatten().to_numpy(zero_copy_only=False).astype(bool), sizes)
    ends = np.repeat(bounds[1:], sizes)
    inner = whole & (np.arange(len(chars)) != np.repeat(bounds[:-1], sizes))  # no word begins inside such a run
    places = np.flatnonzero(~inner)
    length, tag = trie.longest(chars, places, ends, whole)
    step = np.where(whole, ends - np.arange(len(chars)), np.maximum(length, 1)).tolist()
    starts, k = [], 0
    while k < len(step):
        starts.append(k)
        k += step[k]
    starts = np.array(starts, np.int64)
    width = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
    at = np.r_[0, np.cumsum(width)][np.r_[starts, len(chars)]].astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(at.tobytes()), pa.py_buffer(raw.encode()))
    tags = pa.array([UNKNOWN_TAG, *trie.tags[1:]], pa.string()).take(pa.array(tag[starts]))
    offsets = np.searchsorted(starts, bounds[rows - rows[0]]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([words, tags], fields=list(TOKENS.value_type)))


def _segmenter(lexicon: DataFrame):
    """Vectorised UDF: (runs, is_han) arrays to (word, tag) tokens, greedy longest match."""
    name, files = publish(lexicon)

    def segment(runs: pa.Array, han: pa.Array) -> pa.Array:
        return _cut(Trie.open(name, files), runs, han).cast(TOKENS)

    # Marked non-deterministic only to keep the optimizer from running it once more
    # for filters that it infers from explode() on its output.
    return F.arrow_udf(segment, TOKENS_TYPE).asNondeterministic()


def _spread(chat: DataFrame) -> DataFrame:
    """Deal the rows out again where they come in fewer parts than there are cores, as from one small file."""
    cores = chat.sparkSession.sparkContext.defaultParallelism
    return chat.repartition(cores) if chat.rdd.getNumPartitions() < cores else chat


def segment_messages(chat: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per message: room_id, day, seq and ``tokens`` (array of word, tag).

    ``chat`` needs room_id, day, seq and text; a null text has no tokens. Runs are split by Spark and cut by an
    Arrow UDF in the task that reads the messages.
    """
    segment = _segmenter(lexicon)
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(RUN_PATTERN), F.lit(0))
    msgs = _spread(chat.select("room_id", "day", "seq", "text")).select("room_id", "day", "seq", runs.alias("runs"))
    return msgs.select("room_id", "day", "seq", segment("runs", F.transform("runs", lambda r: r.rlike(f"^{HAN}"))).alias("tokens"))


def tag_tokens(chat: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per token: (room_id, day, seq, pos, word, tag)."""
    return (segment_messages(chat, lexicon).select("room_id", "day", "seq", F.posexplode("tokens").alias("pos", "t"))
            .select("room_id", "day", "seq", F.col("pos").cast("int").alias("pos"),
                    F.col("t.word").alias("word"), F.col("t.tag").alias("tag")))


def is_content(word: Column, tag: Column, stop_tags: Sequence[str] = STOP_TAGS,
               stop_words: Sequence[str] = STOP_WORDS) -> Column:
    return ~tag.isin(*stop_tags) & ~word.isin(*stop_words)


def content_tokens(tokens: DataFrame, stop_tags: Sequence[str] = STOP_TAGS,
                   stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Drop function-word tags and stop words, by exact match."""
    return tokens.filter(is_content(F.col("word"), F.col("tag"), stop_tags, stop_words))


def hot_words(tokens: DataFrame, n: int = 50, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Most frequent content words; every occurrence counts."""
    counts = content_tokens(tokens).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, keys, [F.desc("n"), F.asc("word")], n).select(*keys, "rank", "word", "n")


def word_weights(hot: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Word-cloud weights: each count over the group's highest count."""
    return hot.select(*keys, "word", "n",
                      (F.col("n") / F.max("n").over(Window.partitionBy(*keys))).alias("weight"))


def word_cooccurrence(segmented: DataFrame, span: int = 5, tags: Sequence[str] = KEYWORD_TAGS,
                      keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Undirected edge weights between allowed words at most ``span - 1`` tokens apart.

    Each allowed token looks up those that follow it in the message, in
    generated code; the only shuffle is the final map-side-combined sum.
    """
    def ok(t: Column) -> Column:
        return t["tag"].isin(*tags) & (F.length(t["word"]) >= 2)

    first = segmented.select(*keys, "tokens", F.posexplode("tokens").alias("i", "a")).filter(ok(F.col("a")))
    following = F.array(*[F.get("tokens", F.col("i") + k) for k in range(1, span)])
    pairs = first.select(*keys, F.col("a.word").alias("a"), F.explode(following).alias("b")).filter(ok(F.col("b")) & (F.col("a") != F.col("b.word")))
    edges = pairs.select(*keys, F.least("a", "b.word").alias("src"), F.greatest("a", "b.word").alias("dst"))
    return edges.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def textrank_scores(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
                    keys: Sequence[str] = DAY_KEYS, checkpoint_every: int = 3) -> DataFrame:
    """TextRank over undirected weighted edges, all groups at once.

    score(v) = (1 - d) + d * sum_u w(u,v) / out(u) * score(u), from 1, with
    synchronous updates. The normalised edge list is hash-partitioned by
    (group, u) and cached; scores are aggregated into the same partitioning,
    so each iteration shuffles only sums of contributions, added up in each
    task first, and never the graph. Vertex scores are checkpointed to the shared folder
    every few iterations and at the end, which keeps plans short, before the
    cache is released.
    """
    keys = list(keys)
    ensure_checkpoint_dir(edges.sparkSession)
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both directions of every edge in one pass, hash-partitioned by (group, u);
    # out(u) is a window sum inside those partitions, so no join is needed.
    directed = edges.select(*keys, F.explode(F.array(
        F.struct(F.col("src").alias("u"), F.col("dst").alias("v"), F.col("weight").alias("w")),
        F.struct(F.col("dst").alias("u"), F.col("src").alias("v"), F.col("weight").alias("w")))).alias("e"))
    directed = directed.select(*keys, "e.u", "e.v", "e.w").repartition(parts, *keys, "u")
    norm = directed.select(*keys, "u", "v", (F.col("w") / F.sum("w").over(Window.partitionBy(*keys, "u")))
                           .alias("p")).cache()
    scores = norm.select(*keys, "u", F.lit(1.0).alias("score")).dropDuplicates([*keys, "u"])
    for it in range(1, iterations + 1):
        # Both sides are already hash-partitioned by (group, u): a shuffled hash
        # join on them moves no data (a broadcast would collect scores instead).
        contrib = norm.join(scores.hint("shuffle_hash"), [*keys, "u"]).select(*keys, F.col("v").alias("u"),
                                                          (F.col("p") * F.col("score")).alias("c"))
        scores = (contrib.groupBy(*keys, "u")
                  .agg((F.lit(1.0 - damping) + F.lit(damping) * F.sum("c")).alias("score")))
        if checkpoint_every and it % checkpoint_every == 0 and it < iterations:
            # Vertex scores only (small next to the graph); keeps plans short.
            scores = scores.checkpoint()
    result = scores.withColumnRenamed("u", "word").checkpoint()
    norm.unpersist()
    return result


def textrank_keywords(edges: DataFrame, n: int = 20, iterations: int = 10,
                      keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Top n words by TextRank score rounded to 6 decimals, ties by word."""
    scores = textrank_scores(edges, iterations, keys=keys)
    return top_k(scores, keys, [F.desc(F.round("score", 6)), F.asc("word")], n).select(
        *keys, "rank", "word", "score")


def tfidf_keywords(tokens: DataFrame, n: int = 20, min_len: int = 2,
                   keys: Sequence[str] = DAY_KEYS, idf: DataFrame | None = None) -> DataFrame:
    """TF-IDF with each group (room-day) as one document; top n per document.

    ``idf`` (word, idf), when given, replaces the IDF computed over the groups;
    words missing from it are skipped.
    """
    keys = list(keys)
    counted = content_tokens(tokens).filter(F.length("word") >= min_len)
    tf = counted.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("c"))
    ensure_checkpoint_dir(tokens.sparkSession)
    # Counts only; the steps below read them several times.
    tf = tf.checkpoint().withColumn("total", F.sum("c").over(Window.partitionBy(*keys)))
    if idf is None:
        df_ = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
        # One row: the number of documents.
        n_docs = tf.select(*keys).distinct().agg(F.count(F.lit(1)).alias("D"))
        weights = df_.crossJoin(F.broadcast(n_docs)).select("word", F.log(F.col("D") / F.col("df")).alias("idf"))
    else:
        weights = idf.select("word", F.col("idf").cast("double"))
    scored = tf.join(weights, "word").withColumn("score", (F.col("c") / F.col("total")) * F.col("idf"))
    # Rank on 12 significant digits so that summation order cannot reorder ties.
    rounded = F.format_string("%.11e", F.col("score")).cast("double")
    return top_k(scored, keys, [F.desc(rounded), F.asc("word")], n).select(*keys, "rank", "word", "score")


def search_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each token, plus the 2- and 3-character lexicon words inside longer tokens."""
    size = F.length("word")

    def inside(width: int) -> Column:
        """All stretches of ``width`` characters of a longer word."""
        cut = lambda k: F.struct(k.alias("offset"), F.substring("word", k + 1, width).alias("word"), F.lit(False).alias("whole"))
        return F.when(size > width, F.transform(F.sequence(F.lit(0), size - width), cut)).otherwise(F.array())

    parts = F.concat(F.array(F.struct(F.lit(0).alias("offset"), "word", F.lit(True).alias("whole"))), inside(2), inside(3))
    found = tokens.select("room_id", "day", "seq", "pos", F.explode(parts).alias("t")).select("room_id", "day", "seq", "pos", "t.*")
    listed = broadcast_if_small(lexicon.select(F.col("word").alias("listed")).distinct())
    return (found.join(listed, F.col("listed") == F.when(~F.col("whole"), F.col("word")), "left")
            .where(F.col("whole") | F.col("listed").isNotNull())
            .select("room_id", "day", "seq", "pos", F.col("offset").cast("int").alias("offset"), "word"))


def chat_transcript(chat: DataFrame, sep: str = " ", keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Each group's texts in seq order joined by ``sep`` (an export: one value per group)."""
    return chat.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "text"))), lambda x: x["text"]),
                     sep).alias("transcript"))


# Word-cloud terms: a word character then one or more word characters or
# apostrophes, on lower-cased text.
TERM_PATTERN = r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_']+"


def message_terms(messages: DataFrame) -> DataFrame:
    return messages.withColumn("terms", F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0))


def top_chatter_terms(messages: DataFrame, n: int = 200, keys: Sequence[str] = MONTH_KEYS,
                      stop_words: Sequence[str] = ()) -> DataFrame:
    """Term weights over the given messages: top n terms, weight = count / largest count."""
    terms = message_terms(messages).select(*keys, F.explode("terms").alias("term"))
    if stop_words:
        terms = terms.filter(~F.col("term").isin(*stop_words))
    counts = terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, keys, [F.desc("n"), F.asc("term")], n)
    return top.select(*keys, "term", "n", (F.col("n") / F.max("n").over(Window.partitionBy(*keys))).alias("weight"))


def _llr_part(k: Column, m: Column, x: Column) -> Column:
    x = F.least(F.greatest(x, F.lit(1e-10)), F.lit(1 - 1e-10))
    return k * F.log(x) + (m - k) * F.log(1 - x)


def top_chatter_phrases(messages: DataFrame, min_score: float = 30.0, keys: Sequence[str] = MONTH_KEYS) -> DataFrame:
    """Two-term collocations scored by Dunning's log-likelihood ratio."""
    keys = list(keys)
    terms = message_terms(messages)
    uni = terms.select(*keys, F.explode("terms").alias("term")).groupBy(*keys, "term").agg(
        F.count(F.lit(1)).alias("c"))
    total = uni.groupBy(*keys).agg(F.sum("c").alias("N"))
    bigrams = terms.select(*keys, F.explode(F.arrays_zip(
        F.slice("terms", 1, F.greatest(F.size("terms") - 1, F.lit(0))),
        F.slice("terms", 2, F.greatest(F.size("terms") - 1, F.lit(0))))).alias("bg")).select(
        *keys, F.col("bg.0").alias("a"), F.col("bg.1").alias("b"))
    bc = bigrams.groupBy(*keys, "a", "b").agg(F.count(F.lit(1)).alias("cab"))
    ua = uni.select(*keys, F.col("term").alias("a"), F.col("c").alias("ca"))
    ub = uni.select(*keys, F.col("term").alias("b"), F.col("c").alias("cb"))
    j = bc.join(ua, [*keys, "a"]).join(ub, [*keys, "b"]).join(total, keys)
    cab, ca, cb, N = (F.col(c).cast("double") for c in ("cab", "ca", "cb", "N"))
    p = cb / N
    p1 = cab / ca
    p2 = F.coalesce(F.try_divide(cb - cab, N - ca), F.lit(0.0))
    score = F.lit(-2.0) * (_llr_part(cab, ca, p) + _llr_part(cb - cab, N - ca, p)
                           - _llr_part(cab, ca, p1) - _llr_part(cb - cab, N - ca, p2))
    return (j.select(*keys, F.concat_ws(" ", "a", "b").alias("phrase"), F.col("cab").alias("n"), score.alias("score"))
            .filter(F.col("score") > min_score))


CHAT_TRANSCRIPT_SQL = """
SELECT room_id, day, string_agg(text, ' ' ORDER BY seq) AS transcript FROM chat_messages GROUP BY room_id, day
"""
