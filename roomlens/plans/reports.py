"""Report tables: the daily report, broadcast summaries, the period report and room snapshots.

Each measure is first aggregated to one row per key, then the small
per-key tables are joined. Leaderboards become sorted ``ARRAY<STRUCT>``
columns; their length is bounded by the top-k size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.functions.columns import DAY_KEYS, MONTH_KEYS, month_of
from roomlens.functions.ranking import sorted_struct_list
from roomlens.operators import audience, badges, gifts, period, room, text
from roomlens.session import ensure_checkpoint_dir
from roomlens.sources import store
from roomlens.sources.roominfo import extract_host_names, extract_room_samples, tracked_catalog


def _empty(type_: str) -> Column:
    return F.array().cast(type_)


def _keys_of(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    out = None
    for df in dfs:
        k = df.select(*keys).distinct()
        out = k if out is None else out.unionByName(k)
    return out.distinct()


def _array_col(df: DataFrame, keys: Sequence[str], value: Column, name: str, order: str = "rank") -> DataFrame:
    return df.groupBy(*keys).agg(sorted_struct_list(F.struct(F.col(order).alias("_o"), value.alias("v")), "_o")
                                 .alias("_a")).select(*keys, F.transform("_a", lambda s: s["v"]).alias(name))


TOP_CHATTER_TYPE = "array<struct<uid:bigint,nickname:string,messages:bigint>>"
HOT_WORD_TYPE = "array<struct<word:string,n:bigint>>"
GIFT_COUNT_TYPE = "array<struct<gift_name:string,n:bigint>>"
TOP_GIFTER_TYPE = "array<struct<nickname:string,gift_name:string,n:bigint>>"

REPORT_SCHEMA = (
    f"room_id bigint, day date, messages bigint, chatters bigint, top_chatters {TOP_CHATTER_TYPE}, median_level int, leading_badge string, "
    f"leading_badge_wearers bigint, mean_badge_level double, hot_words {HOT_WORD_TYPE}, keywords array<string>, follower_growth bigint, "
    f"peak_heat bigint, median_heat bigint, gift_counts {GIFT_COUNT_TYPE}, top_gifters {TOP_GIFTER_TYPE}")


def daily_report(chat: DataFrame, tracked: DataFrame, samples: DataFrame, lexicon: DataFrame,
                 keys: Sequence[str] = DAY_KEYS, gift_events: DataFrame | None = None) -> DataFrame:
    """One row per key present in any input, measures in a fixed order.

    ``chat``: room_id, day, seq, uid, nickname, level, text, badge, badge_level.
    ``tracked``: tracked gifts with nickname and gift_name. ``samples``: seq, heat, followers.
    ``gift_events``: all received gifts, tracked or not; their keys get a row too
    (defaults to ``tracked``).
    """
    keys = list(keys)
    volume = chat.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("uid").alias("chatters"))
    tops = _array_col(audience.top_chatters(chat, 5, keys), keys,
                      F.struct("uid", "nickname", "messages"), "top_chatters")
    levels = audience.median_chatter_level(chat, keys)
    lead = badges.leading_badge(chat, keys).select(*keys, F.col("badge").alias("leading_badge"),
                                                    F.col("wearers").alias("leading_badge_wearers"))
    mean_badge = badges.mean_badge_level(chat, keys)
    # Segment once and checkpoint: hot words and the keyword graph both read it.
    ensure_checkpoint_dir(chat.sparkSession)
    seg = text.segment_messages(chat.select("room_id", "day", "seq", "text"), lexicon).checkpoint()
    tokens = seg.select(*keys, F.explode("tokens").alias("t")).select(*keys, "t.word", "t.tag")
    hot = _array_col(text.hot_words(tokens, 50, keys), keys, F.struct("word", "n"), "hot_words")
    kw = _array_col(text.textrank_keywords(text.word_cooccurrence(seg, keys=keys), 20, keys=keys), keys,
                    F.col("word"), "keywords")
    growth = room.follower_growth(samples, keys)
    sample_stats = samples.groupBy(*keys).agg(
        F.max("heat").alias("peak_heat"), F.bround(F.median("heat"), 0).cast("bigint").alias("median_heat"))
    gc = gifts.gift_counts(tracked, keys)
    gift_arr = gc.groupBy(*keys).agg(F.sort_array(F.collect_list(
        F.struct((-F.col("n")).alias("_n"), F.col("gift_name"), F.col("n")))).alias("_a")).select(
        *keys, F.transform("_a", lambda s: F.struct(s["gift_name"].alias("gift_name"), s["n"].alias("n")))
        .alias("gift_counts"))
    gifters = _array_col(gifts.top_gifters(tracked, 5, keys), keys, F.struct("nickname", "gift_name", "n"),
                         "top_gifters")

    # Keys from the per-key aggregates already computed, plus days with gifts.
    out = _keys_of(keys, volume, tracked if gift_events is None else gift_events, sample_stats)
    for part in (volume, tops, levels, lead, mean_badge, hot, kw, growth, sample_stats, gift_arr, gifters):
        out = out.join(part, keys, "left")
    return out.select(
        *keys, "messages", "chatters",
        F.coalesce("top_chatters", _empty(TOP_CHATTER_TYPE)).alias("top_chatters"),
        "median_level", "leading_badge", "leading_badge_wearers", "mean_badge_level",
        F.coalesce("hot_words", _empty(HOT_WORD_TYPE)).alias("hot_words"),
        F.coalesce("keywords", _empty("array<string>")).alias("keywords"),
        "follower_growth", "peak_heat", "median_heat",
        F.coalesce("gift_counts", _empty(GIFT_COUNT_TYPE)).alias("gift_counts"),
        F.coalesce("top_gifters", _empty(TOP_GIFTER_TYPE)).alias("top_gifters"))


def write_daily_report(report: DataFrame, place: str) -> None:
    """Keep the report at ``place`` by room and day; a rerun replaces its own days as a whole and leaves the others alone."""
    parts = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # by number, else one task writes the files of all days
    store.replace(report.repartition(parts, *DAY_KEYS), place, DAY_KEYS)


def read_daily_report(spark, place: str) -> DataFrame:
    """All days that runs have kept at ``place``."""
    return store.read(spark, place, REPORT_SCHEMA, DAY_KEYS)


SUMMARY_COLUMNS = ("messages", "follower_growth", "revenue", "chatters", "median_heat", "minutes")


def broadcast_summary(chat: DataFrame, tracked: DataFrame, samples: DataFrame, prices: DataFrame,
                      keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Six measures per (room, day) with chat: the clustering input, labelled MM_dd."""
    keys = list(keys)
    volume = chat.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("uid").alias("chatters"))
    stats = samples.groupBy(*keys).agg(
        (F.max_by("followers", "seq") - F.min_by("followers", "seq")).alias("follower_growth"),
        F.bround(F.median("heat"), 0).alias("median_heat"),
        (F.lit(room.SAMPLE_INTERVAL_MIN) * F.count_if(F.col("heat") > 0)).alias("minutes"))
    revenue = gifts.gift_revenue(tracked, prices, keys).select(*keys, "revenue")
    out = volume.join(stats, keys, "left").join(revenue, keys, "left")
    return out.select(
        *keys,
        *[(F.coalesce(F.col(c), F.lit(0)) if c == "revenue" else F.col(c)).cast("double").alias(c)
          for c in SUMMARY_COLUMNS],
        F.date_format("day", "MM_dd").alias("label"))


def summary_lines(summary: DataFrame) -> DataFrame:
    """Summary rows as log lines ``messages|growth|revenue|chatters|median_heat|minutes|MM_dd``."""
    fields = [F.coalesce(F.col(c).cast("bigint").cast("string"), F.lit("")) for c in SUMMARY_COLUMNS]
    return summary.select("room_id", "day", F.concat_ws("|", *fields, F.col("label")).alias("line"))


def write_summary_lines(summary: DataFrame, path: str) -> None:
    """One text file per room, lines in day order."""
    lines = summary_lines(summary)
    (lines.repartition("room_id").sortWithinPartitions("room_id", "day").select("room_id", "line")
     .write.mode("overwrite").partitionBy("room_id").text(path))


def period_report(chat: DataFrame, tracked: DataFrame, samples: DataFrame, prices: DataFrame,
                  keys: Sequence[str] = MONTH_KEYS, gift_events: DataFrame | None = None) -> DataFrame:
    """Monthly totals recomputed from events (distinct counts and medians over the month).

    A month gets a row when it has any chat, gift event (tracked or not) or sample.
    """
    keys = list(keys)
    gifts_all = tracked if gift_events is None else gift_events
    chat_m, tracked_m, samples_m = (df.withColumn("month", month_of("day")) for df in (chat, gifts_all, samples))
    volume = chat_m.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("uid").alias("chatters"))
    stats = samples_m.groupBy(*keys).agg(
        (F.max_by("followers", "seq") - F.min_by("followers", "seq")).cast("bigint").alias("follower_growth"),
        F.max("heat").alias("peak_heat"),
        F.bround(F.median("heat"), 0).cast("bigint").alias("median_heat"))
    daily_rev = gifts.gift_revenue(tracked, prices, DAY_KEYS).withColumn("month", month_of("day"))
    revenue = daily_rev.groupBy(*keys).agg(F.sum("revenue").cast("bigint").alias("revenue"))
    tops = _array_col(period.period_top_chatters(chat, 10, keys), keys,
                      F.struct("uid", "nickname", "messages"), "top_chatters")
    out = _keys_of(keys, volume, tracked_m, stats)
    for part in (volume, stats, revenue, tops):
        out = out.join(part, keys, "left")
    return out.select(*keys, "messages", "chatters", "follower_growth", "peak_heat", "median_heat", "revenue",
                      F.coalesce("top_chatters", _empty(TOP_CHATTER_TYPE)).alias("top_chatters"))


def yearly_report(chat: DataFrame, tracked: DataFrame, samples: DataFrame, prices: DataFrame, gift_events: DataFrame) -> DataFrame:
    """Yearly totals recomputed from events, the course of the months, the leaderboard and its leader's terms.

    A year gets a row when it has any chat, gift event (tracked or not) or sample.
    """
    keys, months = ["room_id", "year"], ["room_id", "year", "month"]
    chat, tracked, samples, gift_events = (df.withColumns({"year": F.trunc("day", "year"), "month": month_of("day")})
                                           for df in (chat, tracked, samples, gift_events))
    volume = lambda by: chat.groupBy(*by).agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("uid").alias("chatters"))
    revenue = lambda by: gifts.gift_revenue(tracked, prices, by).select(*by, "revenue")
    none = F.lit(0).cast("bigint")
    course = _keys_of(months, chat, gift_events, samples).join(volume(months), months, "left").join(revenue(months), months, "left")
    course = course.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        "month", *[F.coalesce(c, none).alias(c) for c in ("messages", "chatters", "revenue")]))).alias("months"))
    stats = samples.groupBy(*keys).agg(
        (F.max_by("followers", "seq") - F.min_by("followers", "seq")).cast("bigint").alias("follower_growth"),
        F.max("heat").cast("bigint").alias("peak_heat"), F.bround(F.median("heat"), 0).cast("bigint").alias("median_heat"))
    tops = _array_col(period.period_top_chatters(chat, 10, keys), keys, F.struct("uid", "nickname", "messages"), "top_chatters")
    terms = text.top_chatter_terms(period.top_chatter_messages(chat, keys=keys), keys=keys).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("o"), "term", "n", "weight"))).alias("t"))
    terms = terms.select(*keys, F.transform("t", lambda x: F.struct(x["term"].alias("term"), x["n"].alias("n"), x["weight"].alias("weight"))).alias("top_terms"))
    out = course
    for part in (volume(keys), revenue(keys), stats, tops, terms):
        out = out.join(part, keys, "left")
    return out.select(*keys, "messages", "chatters", "follower_growth", "peak_heat", "median_heat", F.coalesce("revenue", none).alias("revenue"),
                      F.coalesce("top_chatters", _empty(TOP_CHATTER_TYPE)).alias("top_chatters"),
                      F.coalesce("top_terms", _empty("array<struct<term:string,n:bigint,weight:double>>")).alias("top_terms"), "months")


def room_snapshot(pages: DataFrame, room_info: DataFrame, catalog: DataFrame, first_n: int = 4) -> DataFrame:
    """Per room: host name, latest counters, the tracked gift names and the catalogue size."""
    hosts = (extract_host_names(pages).filter(F.col("host_name").isNotNull())
             .groupBy("room_id").agg(F.max_by("host_name", F.struct("fetched_at", "page_id")).alias("host_name")))
    latest = extract_room_samples(room_info).groupBy("room_id").agg(
        F.max_by(F.struct("heat", "followers"), "fetched_at").alias("s"))
    tracked = (tracked_catalog(catalog, first_n).groupBy("room_id")
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "gift_name"))), lambda s: s["gift_name"])
                    .alias("tracked")))
    size = catalog.groupBy("room_id").agg(F.count(F.lit(1)).cast("int").alias("catalogue_size"))
    rooms = pages.select("room_id").unionByName(room_info.select("room_id")).distinct()
    out = rooms.join(hosts, "room_id", "left").join(latest, "room_id", "left").join(tracked, "room_id", "left") \
        .join(size, "room_id", "left")
    return out.select("room_id", "host_name", F.col("s.heat").alias("heat"), F.col("s.followers").alias("followers"),
                      F.coalesce("tracked", _empty("array<string>")).alias("tracked"),
                      F.coalesce("catalogue_size", F.lit(0)).cast("int").alias("catalogue_size"))
