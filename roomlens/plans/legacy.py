"""Runs over legacy text files: daily report, period leaderboard and summary clustering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.functions.columns import DAY_KEYS
from roomlens.functions.ranking import top_k
from roomlens.operators import clustering, text
from roomlens.plans import reports
from roomlens.session import ensure_checkpoint_dir
from roomlens.sources import logs, store, writers

TERM_TYPE = "array<struct<term:string,n:bigint,weight:double>>"


def period_leaderboard(legacy_chat: DataFrame, n: int = 10, terms: int = 200) -> DataFrame:
    """Top chatters over each room's undated numbered logs, with the leader's term weights."""
    undated = legacy_chat.filter(F.col("day").isNull() & F.col("file_name").rlike(logs.CHAT_UNDATED))
    counts = undated.groupBy("room_id", "uid", "nickname").agg(F.count(F.lit(1)).alias("messages"))
    board = top_k(counts, ["room_id"], [F.desc("messages"), F.asc("uid"), F.asc("nickname")], n)
    leader = board.filter(F.col("rank") == 1).select("room_id", "nickname")
    msgs = undated.join(leader, ["room_id", "nickname"], "left_semi")
    weights = text.top_chatter_terms(msgs, terms, keys=["room_id"])
    arr = weights.groupBy("room_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("n")).alias("_n"), "term", "n", "weight"))).alias("_a")).select(
        "room_id", F.lit(1).alias("rank"),
        F.transform("_a", lambda s: F.struct(s["term"].alias("term"), s["n"].alias("n"),
                                             s["weight"].alias("weight"))).alias("top_terms"))
    return board.join(arr, ["room_id", "rank"], "left").select(
        "room_id", F.col("rank").cast("int").alias("rank"), "uid", "nickname", "messages",
        F.coalesce("top_terms", F.array().cast(TERM_TYPE)).alias("top_terms"))


def _room_days(lines: DataFrame) -> DataFrame:
    """The room and day of each dated chat, gift and room file."""
    return (logs.classify(lines.select("file_name").distinct().withColumn("line", F.lit("")))
            .filter(F.col("kind").isin("chat", "gift", "room") & F.col("day").isNotNull())
            .select("room_id", "day"))


def log_report(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Daily report over dated chat, gift and room logs.

    Gift logs are already tracked and named. A room-day gets a row when it
    has any chat, gift or room file.
    """
    # Every measure reads these rows, so each line is parsed once and kept.
    ensure_checkpoint_dir(lines.sparkSession)
    chat = logs.legacy_chat(lines).filter(F.col("day").isNotNull()).withColumn("seq", F.col("line_no")).checkpoint()
    gifts = logs.read_gift_log(lines).withColumn("seq", F.col("line_no")).checkpoint()
    return reports.daily_report(chat, gifts, logs.read_room_log(lines).checkpoint(), lexicon, gift_events=_room_days(lines))


def legacy_daily_report(lines: DataFrame, lexicon: DataFrame, out_root: str) -> DataFrame:
    """``log_report``; rejected chat lines go to ``out_root/rejects``."""
    logs.rejected_log_lines(lines).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/rejects")
    return log_report(lines, lexicon)


def report_log_folder(folder: str, place: str, lexicon: DataFrame, rooms: Iterable[int] = (), day_from: date | None = None, day_to: date | None = None) -> None:
    """Report on the logs in ``folder`` of the given rooms (none: all) and inclusive days, and keep the results at ``place``.

    ``place`` holds all reports so far: ``reports``, the same as labelled ``lines`` of text, and ``rejects``, the lines that could not be read. The run replaces
    what its room-days had there and leaves the others alone. Where it has no file to read, it changes nothing.
    """
    spark, place = lexicon.sparkSession, place.rstrip("/")
    ensure_checkpoint_dir(spark)
    lines = logs.read_log_folder(spark, folder, rooms, day_from, day_to).checkpoint()  # opens each file once
    report = log_report(lines, lexicon).checkpoint()
    covered = report.select("room_id", "day")
    rejects = logs.rejected_log_lines(lines).withColumn("file_name", F.col("ref"))
    rejects = logs.classify(rejects).select("room_id", "day", "source", "ref", "pos", "reason")
    store.replace(rejects, f"{place}/rejects", DAY_KEYS, covered=covered)
    store.replace(writers.one_file_each(writers.report_lines(report)), f"{place}/lines", DAY_KEYS, format="text", covered=covered)
    reports.write_daily_report(report, f"{place}/reports")


def read_reports(spark: SparkSession, place: str) -> DataFrame:
    """All reports that ``report_log_folder`` has kept at ``place``."""
    return store.read(spark, f"{place.rstrip('/')}/reports", reports.REPORT_SCHEMA, DAY_KEYS)


AUDITED = ("messages", "follower_growth", "revenue", "chatters", "median_heat")


def audit_summaries(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Each recorded broadcast summary beside the same measures taken from the logs of its day, one row per measure.

    A label names no year: the room's latest day that fits counts. ``logged`` and ``agrees`` are null where the logs are missing.
    """
    keys = list(DAY_KEYS)
    chat = logs.legacy_chat(lines).filter(F.col("day").isNotNull())
    samples = logs.read_room_log(lines).groupBy(*keys).agg(
        (F.max_by("followers", "seq") - F.min_by("followers", "seq")).alias("follower_growth"), F.bround(F.median("heat"), 0).alias("median_heat"))
    revenue = logs.read_gift_log(lines).join(prices.select("gift_name", "price"), "gift_name", "left").groupBy(*keys).agg(
        F.sum(F.coalesce("price", F.lit(0))).alias("revenue"))
    volume = chat.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("uid").alias("chatters"))
    days = _room_days(lines).withColumn("label", F.date_format("day", "MM_dd")).groupBy("room_id", "label").agg(F.max("day").alias("day"))
    logged = days
    for part in (volume, samples, revenue):
        logged = logged.join(part, keys, "left")
    logged = logged.select("room_id", "label", "day", F.struct(*[F.col(c).cast("double").alias(c) for c in AUDITED]).alias("logged"))
    recorded = logs.read_broadcast_summaries(lines).join(logged, ["room_id", "label"], "left")
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("recorded"), F.col(f"logged.{c}").alias("logged")) for c in AUDITED])).alias("m")
    return recorded.select("file_name", "line_no", "room_id", "label", "day", each).select(
        "file_name", "line_no", "m.measure", "room_id", "label", "day", "m.recorded", "m.logged", (F.col("m.recorded") == F.col("m.logged")).alias("agrees"))


def save_fit(fit: DataFrame, path: str, group: Sequence[str]) -> None:
    """Save a k-means fit (centres and assignments), partitioned by its group columns."""
    fit.write.mode("overwrite").partitionBy(*group).parquet(path)


def load_fit(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    if "room_id" in df.columns:
        df = df.withColumn("room_id", F.col("room_id").cast("bigint"))
    return df


def summary_clusters(lines: DataFrame, model_path: str) -> DataFrame:
    """Per summary file: per-minute rates, min-max scaling and k-means; centres saved per file."""
    s = logs.read_broadcast_summaries(lines)
    rates = clustering.per_minute_rates(s, ids=("file_name", "line_no", "label"))
    feats = clustering.scaled_features(rates, group=("file_name",), ids=("line_no", "label"))
    fit = clustering.fit_kmeans(feats, ["file_name"], ["line_no", "label"])
    save_fit(fit, model_path, ["file_name"])
    return (load_fit(lines.sparkSession, model_path).filter(F.col("kind") == "point")
            .select("file_name", "line_no", "label", *clustering.FEATURES, "cluster"))
