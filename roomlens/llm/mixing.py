"""Mix sources to target weights with a low-discrepancy schedule of equal-sized blocks.

Every source's documents are put in a fixed random order and cut into blocks of equally many
words. Golden-ratio points, mapped through the cumulative target weights, give each slot of the
mix a source, so that any stretch of the mix holds the sources in nearly the wanted shares. A
source's n-th slot takes its n-th block, beginning again when the blocks run out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.session import ensure_checkpoint_dir

GOLDEN = 0.6180339887498949
CAP = 3  # times its own size that a source, and so a document, may be used
BLOCK_WORDS = 256
SPAN = 65536  # rows that one sorted group holds on average


def sizes(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words of the text) of each row."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return docs.select("doc_id", F.col(source).alias("source"), F.size(words).cast("long").alias("size"))


def targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: int = CAP) -> DataFrame:
    """One row for each source: ``source``, ``source_size``, ``target`` (words) and ``first``, its place on the scale.

    Sources weigh ``weights`` in turn, by code point with null last, and share all words. A target stops at
    ``cap`` times the source's size; what is over goes to the others by weight. Sources fill up in the order of
    size for each weight, so the running sums below find the level at which the rest of them share.
    """
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (order % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * cap
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", F.greatest(rest / open_weight, F.lit(0.0))).withColumn("full", limit <= F.col("level") * F.col("weight"))
    # the first source that does not fill up sets the level of all that follow it
    level = F.min(F.when(~F.col("full"), F.struct((limit / F.col("weight")).alias("at"), "level"))).over(every)["level"]
    rows = rows.withColumn("target", F.when(F.col("full"), limit.cast("double")).otherwise(level * F.col("weight")))
    scale = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("source", "source_size", "target", F.coalesce(F.sum("target").over(scale), F.lit(0.0)).alias("first"))


def _running(rows: DataFrame, keys: list[str], order: list[str], group: str, amount: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over earlier rows of the same ``keys``.

    ``group`` cuts each key's rows into ordered runs. Only a run is sorted in one task; the runs' totals are added up apart.
    """
    total = rows.groupBy(*keys, group).agg(F.sum(amount).alias("_total"))
    ahead = Window.partitionBy(*keys).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    total = total.select(*(F.col(k).alias(f"_{k}") for k in (*keys, group)), F.coalesce(F.sum("_total").over(ahead), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy(*keys, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, group)]
    return rows.join(total, same).withColumn(name, F.col("_ahead") + F.col("_inside")).drop("_ahead", "_inside", *(f"_{k}" for k in (*keys, group)))


def schedule(goals: DataFrame, slots: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: ``slot``, ``source``, ``block`` and ``words`` (how many of the block's words it takes).

    ``goals`` are the rows of ``targets``. Golden-ratio points may give a source a few slots more or less than
    its target needs; the surplus is left out and what lacks follows at the end, so that each source takes its
    target to the word.
    """
    spark = goals.sparkSession
    total = goals.agg(F.sum("target").alias("_sum"))
    spots = goals.where("target > 0").crossJoin(total).select(
        F.col("source"), "source_size", F.round("target").cast("long").alias("goal"),
        (F.col("first") / F.col("_sum")).alias("low"), ((F.col("first") + F.col("target")) / F.col("_sum")).alias("high"))
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1.0).alias("u"))
    dealt = points.join(spots, (points.u >= spots.low) & (points.u < spots.high)).select(
        "slot", "source", F.expr(f"slot div {SPAN}").alias("run"), F.lit(1).alias("one"))
    ranked = _running(dealt, ["source"], ["slot"], "run", "one", "turn").select("slot", "source", "turn")
    needs = spots.withColumn("turns", F.ceil(F.col("goal") / block_words))
    counted = ranked.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("have"))
    lacking = needs.join(counted, F.col("source").eqNullSafe(F.col("_source")), "left").where(F.coalesce("have", F.lit(0)) < F.col("turns"))
    extra = lacking.select(F.lit(slots).cast("long").alias("slot"), "source",
                           F.explode(F.sequence(F.coalesce("have", F.lit(0)), F.col("turns") - 1)).alias("turn"))
    every = ranked.unionByName(extra).withColumnRenamed("source", "_source")
    taken = every.join(needs, F.col("source").eqNullSafe(F.col("_source"))).where("turn < turns")
    # The n-th slot covers this stretch of the source's words, laid end to end again and again.
    return taken.select("slot", "source", "source_size", (F.col("turn") * block_words).alias("begin"),
                        F.least((F.col("turn") + 1) * block_words, F.col("goal")).alias("end"))


def pieces(sized: DataFrame, runs: int, seed: int = 11) -> DataFrame:
    """Each document's place ``[at, at + size)`` among its source's words, in a fixed random order."""
    rows = sized.withColumn("_key", F.xxhash64("doc_id", F.lit(seed))).withColumn("_run", F.pmod(F.shiftright("_key", 20), F.lit(runs)))
    return _running(rows, ["source"], ["_key", "doc_id", "size"], "_run", "size", "at").drop("_key", "_run")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), block_words: int = BLOCK_WORDS, text: str = "text", source: str = "source") -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    Sizes are words. A null text has none and is never taken. A null source is a source of its own. Reruns over
    the same rows agree. Rows that repeat a doc_id are taken as documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = sizes(docs, text, source).checkpoint()  # the texts are read once
    goals = targets(sized, weights).checkpoint()
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    slots = schedule(goals, -(-words // block_words), block_words)
    placed = pieces(sized, max(1, rows // SPAN))
    # A document's words are spread over the blocks it touches; slots may cross the end of the source and begin again.
    spread = placed.where("size > 0").select(
        F.monotonically_increasing_id().alias("_row"), "doc_id", "source", "size", "at",
        F.explode(F.sequence(F.expr(f"at div {block_words}"), F.expr(f"(at + size - 1) div {block_words}"))).alias("_block"))
    lap = F.expr("begin div source_size")
    parts = slots.select(
        F.col("source").alias("_source"),
        F.explode(F.transform(F.sequence(lap, F.expr("(end - 1) div source_size")), lambda k: F.struct(
            F.greatest(F.col("begin") - k * F.col("source_size"), F.lit(0)).alias("from"),
            F.least(F.col("end") - k * F.col("source_size"), F.col("source_size")).alias("to")))).alias("_part"))
    parts = parts.select("_source", "_part.*").select("*", F.explode(F.sequence(F.expr(f"`from` div {block_words}"), F.expr(f"(`to` - 1) div {block_words}"))).alias("_at"))
    parts = parts.groupBy("_source", "_at", "from", "to").count()
    meet = spread.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_at")))
    low, high = F.greatest("at", "from", F.col("_block") * block_words), F.least(F.col("at") + F.col("size"), "to", (F.col("_block") + 1) * block_words)
    took = meet.groupBy("doc_id", "source", "at").agg(F.sum(F.greatest(high - low, F.lit(0)) * F.col("count")).alias("_taken")) \
        .select(F.col("doc_id").alias("_doc"), F.col("source").alias("_src"), F.col("at").alias("_pos"), "_taken")
    placed = placed.join(took, F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_src")) & (F.col("at") == F.col("_pos")) & (F.col("size") > 0), "left")
    goals = goals.select(F.col("source").alias("_source"), "source_size", "target")
    return placed.join(goals, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"))


def apply_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their own columns.

    Of a document that the mix takes in part, the last copy comes with the chance of that part, fixed by its doc_id.
    Documents without words are left out.
    """
    share = mix(docs, weights, text=text, source=source).where("taken > 0")
    chance = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / (1 << 30)
    times = share.select(F.col("doc_id").alias("_id"), F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("_times")).where("_times > 0")
    times = times.groupBy("_id").agg(F.max("_times").alias("_times"))  # rows that repeat a doc_id are taken alike
    names = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*names).alias("_row"), F.col("doc_id").alias("_doc")).join(times, F.col("_doc").eqNullSafe(F.col("_id")))
    return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy")).select("_row.*")
