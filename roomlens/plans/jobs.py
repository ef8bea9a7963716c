"""One job per report, each a function of ``(spark, root)``.

``root`` is the folder holding the landed Parquet tables. Every job reads
only the tables (and columns) it needs and returns a lazy DataFrame; the
caller decides whether to collect, write or stream it. Jobs that write take
a ``place``, where a rerun replaces its own days; without one they write to a
new folder of the shared scratch area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.operators import audience, badges, clustering, community, gifts, period, room, shows, text
from roomlens.plans import legacy, register, reports
from roomlens.session import ensure_checkpoint_dir, new_run_dir
from roomlens.sources import feed, logs, roominfo, writers
from roomlens.sources import tables as t
from roomlens.streaming import delay

_CHAT_COLS = ("room_id", "day", "seq", "uid", "nickname", "level", "text", "badge", "badge_level")


def _cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint()


def _chat(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return t.chat(spark, root).select(*(cols or _CHAT_COLS))


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return t.room_samples(spark, root).select("room_id", "day", "seq", "heat", "followers")


def catalog_of(spark: SparkSession, root: str) -> DataFrame:
    """Gift catalogue per room (latest valid response) with prices."""
    return roominfo.extract_gift_catalog(t.room_info(spark, root), t.gift_prices(spark, root))


def tracked_gifts_of(spark: SparkSession, root: str) -> DataFrame:
    """Gift events among each room's first four catalogue entries."""
    events = t.gift_events(spark, root).select("room_id", "day", "seq", "gift_id", "nickname")
    return gifts.tracked_gifts(events, catalog_of(spark, root))


# chat volume and audience

def message_count(spark: SparkSession, root: str) -> DataFrame:
    """Chat messages per room and day, repeats included."""
    return audience.message_count(_chat(spark, root, "room_id", "day"))


def chatter_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct chatters (uids) per room and day."""
    return audience.chatter_count(_chat(spark, root, "room_id", "day", "uid"))


def chatter_activity(spark: SparkSession, root: str) -> DataFrame:
    """Messages per (uid, exact nickname) per room and day."""
    return audience.chatter_activity(_chat(spark, root, "room_id", "day", "uid", "nickname"))


def top_chatters(spark: SparkSession, root: str) -> DataFrame:
    """The five most active chatter identities per room and day."""
    return audience.top_chatters(_chat(spark, root, "room_id", "day", "uid", "nickname"))


def chatter_levels(spark: SparkSession, root: str) -> DataFrame:
    """Per chatter and day, the ceiling of the median user level over their messages."""
    return audience.chatter_levels(_chat(spark, root, "room_id", "day", "uid", "level"))


def median_chatter_level(spark: SparkSession, root: str) -> DataFrame:
    """Median of the per-chatter levels per room and day, truncated."""
    return audience.median_chatter_level(_chat(spark, root, "room_id", "day", "uid", "level"))


def level_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per-chatter levels in bins of two from the day's lowest level, empty bins included."""
    return audience.level_histogram(_chat(spark, root, "room_id", "day", "uid", "level"))


def noble_message_count(spark: SparkSession, root: str) -> DataFrame:
    """Messages from noble (VIP) accounts per room and day."""
    return audience.noble_message_count(t.chat(spark, root).select("room_id", "day", "is_noble"))


def top_nobles(spark: SparkSession, root: str) -> DataFrame:
    """The five most active nobles per room and day, by nickname."""
    return audience.top_nobles(t.chat(spark, root).select("room_id", "day", "nickname", "is_noble"))


def color_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Messages per colour and each colour's share of coloured messages."""
    return audience.color_breakdown(t.chat(spark, root).select("room_id", "day", "color"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Chat text without replacement characters and outer Unicode white space."""
    return audience.clean_text(_chat(spark, root, "room_id", "day", "seq", "nickname", "text"))


# badges

def normalize_badges(spark: SparkSession, root: str) -> DataFrame:
    """Chat badges with level 0, null or NONE turned into no badge."""
    return badges.normalize_badges(_chat(spark, root))


def badged_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages sent while wearing a fan badge."""
    return badges.badged_messages(_chat(spark, root))


def badge_wearers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct wearers per badge per room and day."""
    return badges.badge_wearers(_chat(spark, root, "room_id", "day", "uid", "badge", "badge_level"))


def top_badges(spark: SparkSession, root: str) -> DataFrame:
    """The five most-worn badges per room and day."""
    return badges.top_badges(_chat(spark, root, "room_id", "day", "uid", "badge", "badge_level"))


def leading_badge(spark: SparkSession, root: str) -> DataFrame:
    """The most-worn badge per room and day."""
    return badges.leading_badge(_chat(spark, root, "room_id", "day", "uid", "badge", "badge_level"))


def top_badge_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each top-five badge's share of the top five's wearers."""
    return badges.top_badge_shares(_chat(spark, root, "room_id", "day", "uid", "badge", "badge_level"))


def top_badge_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages worn with the day's leading badge."""
    return badges.top_badge_messages(_chat(spark, root))


def top_badge_levels(spark: SparkSession, root: str) -> DataFrame:
    """Per wearer of the leading badge, the ceiling of the median badge level."""
    return badges.top_badge_levels(_chat(spark, root))


def mean_badge_level(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-wearer level of the leading badge."""
    return badges.mean_badge_level(_chat(spark, root))


def badge_level_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Leading-badge levels in bins of one, every wearer counted."""
    return badges.badge_level_histogram(_chat(spark, root))


# room counters

def follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """Last minus first follower count per room and day, by arrival order."""
    return room.follower_growth(_samples(spark, root))


def peak_heat(spark: SparkSession, root: str) -> DataFrame:
    """Highest heat per room and day."""
    return room.peak_heat(_samples(spark, root))


def median_heat(spark: SparkSession, root: str) -> DataFrame:
    """Median heat per room and day, zeros included, rounded half to even."""
    return room.median_heat(_samples(spark, root))


def broadcast_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes on air per room and day: five per sample with positive heat."""
    return room.broadcast_minutes(_samples(spark, root))


def room_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Heat and followers by sample index on a five-minute clock."""
    return room.room_timeline(_samples(spark, root))


# gifts

def extract_gift_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each room's latest gift catalogue in order, with known prices."""
    return catalog_of(spark, root)


def tracked_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Gift events among the room's first four catalogue entries, named."""
    return tracked_gifts_of(spark, root)


def gift_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tracked gifts per gift name per room and day."""
    return gifts.gift_counts(tracked_gifts_of(spark, root))


def gift_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of tracked gifts per room and day, and gifts without a price."""
    return gifts.gift_revenue(tracked_gifts_of(spark, root), t.gift_prices(spark, root))


def top_gifters(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent (sender, gift) pairs per room and day."""
    return gifts.top_gifters(tracked_gifts_of(spark, root))


# stored responses and pages

def extract_room_samples(spark: SparkSession, root: str) -> DataFrame:
    """Heat and followers from valid stored room-info responses."""
    return roominfo.extract_room_samples(t.room_info(spark, root))


def extract_host_names(spark: SparkSession, root: str) -> DataFrame:
    """Host name of each stored room page."""
    return roominfo.extract_host_names(t.room_pages(spark, root))


# periods

def period_top_chatters(spark: SparkSession, root: str) -> DataFrame:
    """Monthly top ten chatter identities per room."""
    return period.period_top_chatters(_chat(spark, root, "room_id", "day", "uid", "nickname"))


def heavy_chatters(spark: SparkSession, root: str) -> DataFrame:
    """Chatter identities with at least 1,000 messages in a room and month."""
    return period.heavy_chatters(_chat(spark, root, "room_id", "day", "uid", "nickname"))


def top_chatter_messages(spark: SparkSession, root: str) -> DataFrame:
    """All messages of each month's top chatter, matched by nickname."""
    return period.top_chatter_messages(_chat(spark, root, "room_id", "day", "seq", "uid", "nickname", "text"))


# text

def _segmented(spark: SparkSession, root: str) -> DataFrame:
    return text.segment_messages(_chat(spark, root, "room_id", "day", "seq", "text"), t.lexicon(spark, root))


def tag_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Chat segmented into lexicon words with part-of-speech tags."""
    return text.tag_tokens(_chat(spark, root, "room_id", "day", "seq", "text"), t.lexicon(spark, root))


def content_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens without function-word tags and stop words."""
    return text.content_tokens(tag_tokens(spark, root))


def hot_words(spark: SparkSession, root: str) -> DataFrame:
    """The fifty most frequent content words per room and day."""
    return text.hot_words(tag_tokens(spark, root))


def word_weights(spark: SparkSession, root: str) -> DataFrame:
    """Hot-word weights relative to the day's top word."""
    return text.word_weights(text.hot_words(tag_tokens(spark, root)))


def word_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Weighted co-occurrence graph of nearby nouns and verbs per room and day."""
    return text.word_cooccurrence(_segmented(spark, root))


def textrank_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty TextRank keywords per room and day."""
    return text.textrank_keywords(text.word_cooccurrence(_segmented(spark, root)))


def tfidf_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Top twenty TF-IDF keywords per room and day, each day one document."""
    return text.tfidf_keywords(tag_tokens(spark, root))


def search_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens plus the two- and three-character lexicon words inside them."""
    return text.search_tokens(tag_tokens(spark, root), t.lexicon(spark, root))


def chat_transcript(spark: SparkSession, root: str) -> DataFrame:
    """Each room-day's chat texts joined in arrival order."""
    return text.chat_transcript(_chat(spark, root, "room_id", "day", "seq", "text"))


def top_chatter_terms(spark: SparkSession, root: str) -> DataFrame:
    """Term weights of each month's top chatter, without segmentation."""
    return text.top_chatter_terms(top_chatter_messages(spark, root))


def top_chatter_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Two-term collocations of each month's top chatter, by log-likelihood ratio."""
    return text.top_chatter_phrases(top_chatter_messages(spark, root))


# legacy logs

def read_chat_log(spark: SparkSession, root: str) -> DataFrame:
    """Every chat-log line parsed into chat fields."""
    return logs.read_chat_log(t.log_lines(spark, root))


def read_gift_log(spark: SparkSession, root: str) -> DataFrame:
    """Gift-log lines as (nickname, gift name)."""
    return logs.read_gift_log(t.log_lines(spark, root))


def read_room_log(spark: SparkSession, root: str) -> DataFrame:
    """Room-log lines as ordered (heat, followers) samples."""
    return logs.read_room_log(t.log_lines(spark, root))


def read_broadcast_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Broadcast summary lines: six measures and a date label."""
    return logs.read_broadcast_summaries(t.log_lines(spark, root))


def scan_logs(spark: SparkSession, root: str) -> DataFrame:
    """Chat log lines of all rooms from 2024-03-10 to 2024-03-20, selected by file name."""
    return logs.scan_logs(t.log_lines(spark, root), "chat", (), "2024-03-10", "2024-03-20")


def import_legacy_logs(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Write the import tables under a fresh folder of the shared scratch area; return the chat table."""
    out = place or new_run_dir(spark, "legacy-import")
    paths = logs.import_legacy_logs(t.log_lines(spark, root), out)
    return logs.read_imported_chat(spark, paths["chat"])


def union_chat_logs(spark: SparkSession, root: str) -> DataFrame:
    """Landed chat and accepted legacy chat as one set."""
    landed = t.chat(spark, root).withColumn("source", F.lit("landed"))
    legacy = logs.legacy_chat(t.log_lines(spark, root)).withColumn("source", F.lit("legacy"))
    cols = ["source", "room_id", "day", "seq", "file_name", "line_no", "uid", "nickname", "level", "text",
            "badge", "badge_level", "color", "is_noble"]
    return logs.union_chats(landed.drop("ts"), legacy).select(*cols)


# raw feed

def _records(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_records(t.feed_chunks(spark, root))


def extract_chat(spark: SparkSession, root: str) -> DataFrame:
    """Chat rows decoded from raw feed bytes."""
    return feed.extract_chat(_records(spark, root))


def extract_gifts(spark: SparkSession, root: str) -> DataFrame:
    """(gift id, sender) decoded from raw feed bytes."""
    return feed.extract_gifts(_records(spark, root))


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """Chat-log lines and feed records that cannot be decoded, with a reason."""
    return logs.rejected_log_lines(t.log_lines(spark, root)).unionByName(
        feed.rejected_feed_records(_records(spark, root)))


# reports

def _chat_all(spark: SparkSession, root: str) -> DataFrame:
    return _chat(spark, root)


def _gift_keys(spark: SparkSession, root: str) -> DataFrame:
    return t.gift_events(spark, root).select("room_id", "day")


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_report(_chat_all(spark, root), tracked_gifts_of(spark, root), _samples(spark, root),
                                t.lexicon(spark, root), gift_events=_gift_keys(spark, root))


def daily_report(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Compute the report, write it per room and day, and return the written table."""
    report = _daily(spark, root)
    out = place or new_run_dir(spark, "daily-report")
    reports.write_daily_report(report, out)
    return reports.read_daily_report(spark, out)


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.broadcast_summary(_chat(spark, root, "room_id", "day", "uid"), tracked_gifts_of(spark, root),
                                     _samples(spark, root), t.gift_prices(spark, root))


def broadcast_summary(spark: SparkSession, root: str) -> DataFrame:
    """Compute the summaries, write them as pipe-separated log lines per room, and return them."""
    summary = _cut(spark, _summary(spark, root))
    reports.write_summary_lines(summary, new_run_dir(spark, "broadcast-summary"))
    return summary


def period_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly per-room totals and leaderboard, written per room and month; returns the table."""
    report = reports.period_report(_chat(spark, root, "room_id", "day", "uid", "nickname"),
                                   tracked_gifts_of(spark, root), _samples(spark, root), t.gift_prices(spark, root),
                                   gift_events=_gift_keys(spark, root))
    out = new_run_dir(spark, "period-report")
    report.write.mode("overwrite").partitionBy("room_id", "month").parquet(out)
    return spark.read.parquet(out).select(
        F.col("room_id").cast("bigint"), F.col("month").cast("date"), "messages", "chatters", "follower_growth",
        "peak_heat", "median_heat", "revenue", "top_chatters")


def yearly_report(spark: SparkSession, root: str) -> DataFrame:
    """Yearly totals, months, leaderboard and the top chatter's terms, written per room and year; returns the table."""
    report = reports.yearly_report(_chat(spark, root, "room_id", "day", "seq", "uid", "nickname", "text"),
                                   tracked_gifts_of(spark, root), _samples(spark, root), t.gift_prices(spark, root),
                                   gift_events=_gift_keys(spark, root))
    out = new_run_dir(spark, "yearly-report")
    report.write.partitionBy("room_id", "year").parquet(out)
    return spark.read.parquet(out).withColumns({"room_id": F.col("room_id").cast("bigint"), "year": F.col("year").cast("date")}).select(*report.columns)


def room_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per room: host name, latest counters, tracked gifts and catalogue size."""
    return reports.room_snapshot(t.room_pages(spark, root), t.room_info(spark, root), catalog_of(spark, root))


# exports

def write_chat_log(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Export landed chat as legacy log files per room and day; returns the lines."""
    lines = writers.chat_log_lines(_chat(spark, root))
    writers.write_lines(lines, place or new_run_dir(spark, "chat-log"))
    return lines


def write_gift_log(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Export tracked gifts as legacy gift logs per room and day; returns the lines."""
    lines = writers.gift_log_lines(tracked_gifts_of(spark, root))
    writers.write_lines(lines, place or new_run_dir(spark, "gift-log"))
    return lines


def write_room_log(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Export room samples as legacy room logs per room and day; returns the lines."""
    lines = writers.room_log_lines(_samples(spark, root))
    writers.write_lines(lines, place or new_run_dir(spark, "room-log"))
    return lines


def write_report(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Write the daily report as labelled measure lines per room and day; returns them."""
    report = _cut(spark, _daily(spark, root))
    lines = writers.report_lines(report)
    writers.write_report_lines(lines, place or new_run_dir(spark, "report-lines"))
    return lines


# legacy runs

def legacy_daily_report(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """The daily report from each room-day's chat, gift and room log files.

    Files are routed by kind, room and date from their names; malformed chat
    lines are written aside with a reason; report lines are written per room
    and day (a rerun overwrites them).
    """
    out = place or new_run_dir(spark, "legacy-report")
    report = _cut(spark, legacy.legacy_daily_report(t.log_lines(spark, root), t.lexicon(spark, root), out))
    writers.write_report_lines(writers.report_lines(report), f"{out}/report")
    return report


def legacy_period_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard over undated numbered chat logs, with the leader's term weights."""
    return legacy.period_leaderboard(logs.legacy_chat(t.log_lines(spark, root)))


# clustering

def _features(spark: SparkSession, root: str) -> DataFrame:
    rates = clustering.per_minute_rates(_summary(spark, root))
    return _cut(spark, clustering.scaled_features(rates))


def per_minute_rates(spark: SparkSession, root: str) -> DataFrame:
    """Broadcast summaries as per-minute rates."""
    return clustering.per_minute_rates(_summary(spark, root))


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-room min-max scaled broadcast features."""
    return _features(spark, root)


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Nearest stand-in centre per broadcast (first five broadcasts of the room)."""
    f = _features(spark, root)
    return clustering.assign_clusters(f, clustering.standin_centers(f)).select(
        "room_id", "day", "label", "cluster", "distance")


def clustering_cost(spark: SparkSession, root: str) -> DataFrame:
    """Sum of squared distances to the nearest stand-in centre per room."""
    f = _features(spark, root)
    return clustering.clustering_cost(clustering.assign_clusters(f, clustering.standin_centers(f)))


def feature_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Scatter data of broadcasts and stand-in centres on the ten feature pairs."""
    f = _features(spark, root)
    c = clustering.standin_centers(f)
    return clustering.feature_pairs(clustering.assign_clusters(f, c), c)


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Radar data of the stand-in centres."""
    return clustering.cluster_profiles(clustering.standin_centers(_features(spark, root)))


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Broadcasts projected on each room's first two principal components."""
    return clustering.pca_projection(_features(spark, root))


def _room_fits(spark: SparkSession, root: str) -> DataFrame:
    """Fit k-means per room, save the fit (centres and assignments) per room, and reload it."""
    fit = clustering.fit_kmeans(_features(spark, root), ["room_id"], ["day", "label"])
    path = new_run_dir(spark, "kmeans-rooms")
    legacy.save_fit(fit, path, ["room_id"])
    return legacy.load_fit(spark, path)


def cluster_broadcasts(spark: SparkSession, root: str) -> DataFrame:
    """Per-room k-means fit summary: clusters, cost, iterations."""
    fit = _room_fits(spark, root)
    return (fit.filter(F.col("kind") == "centre").groupBy("room_id")
            .agg(F.count(F.lit(1)).cast("int").alias("clusters"), F.first("cost").alias("cost"),
                 F.first("iterations").alias("iterations")))


def cluster_centers(spark: SparkSession, root: str) -> DataFrame:
    """Per-room k-means centres, numbered by sorted centre, with sizes."""
    fit = _room_fits(spark, root)
    return fit.filter(F.col("kind") == "centre").select("room_id", "cluster", *clustering.FEATURES, "size")


def broadcast_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster each room's broadcasts; write the assignments per room and month."""
    fit = _room_fits(spark, root)
    points = fit.filter(F.col("kind") == "point").select("room_id", "day", "label", *clustering.FEATURES, "cluster")
    out = new_run_dir(spark, "broadcast-clusters")
    points.withColumn("month", F.trunc("day", "month")).write.partitionBy("room_id", "month").parquet(out)
    return points


def summary_clusters(spark: SparkSession, root: str) -> DataFrame:
    """k-means over each broadcast summary file; centres saved per file."""
    return legacy.summary_clusters(t.log_lines(spark, root), new_run_dir(spark, "kmeans-summaries"))


# audience extras

def chatter_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per room and day, the share of chatters who chat in the room again within seven days."""
    return audience.chatter_retention(_chat(spark, root, "room_id", "day", "uid"))


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct chatters per room and UTC hour."""
    return audience.hourly_activity(t.chat(spark, root).select("room_id", "ts", "uid"))


def gift_combos(spark: SparkSession, root: str) -> DataFrame:
    """Combo runs of one sender and gift within ten seconds per room and day."""
    return gifts.gift_combos(t.gift_events(spark, root).select("room_id", "day", "seq", "ts", "gift_id", "nickname"))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Common chatters of every pair of rooms."""
    return community.audience_overlap(_chat(spark, root, "room_id", "uid"))


def supporter_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per room and chatter, messages written and gifts given."""
    return community.supporter_profiles(_chat(spark, root, "room_id", "day", "seq", "uid", "nickname"),
                                        tracked_gifts_of(spark, root), t.gift_prices(spark, root))


def _timed_gifts(spark: SparkSession, root: str) -> DataFrame:
    events = t.gift_events(spark, root).select("room_id", "ts", "gift_id")
    return gifts.tracked_gifts(events, catalog_of(spark, root), columns=("room_id", "ts", "gift_name"))


def show_report(spark: SparkSession, root: str) -> DataFrame:
    """Chat, audience, counters and revenue of each live show, also across midnight."""
    return shows.show_report(t.room_samples(spark, root), t.chat(spark, root), _timed_gifts(spark, root), t.gift_prices(spark, root))


def highlight_moments(spark: SparkSession, root: str) -> DataFrame:
    """The five liveliest five-minute moments of each room's day, with their words and gifts."""
    return shows.highlight_moments(t.chat(spark, root), _timed_gifts(spark, root), t.lexicon(spark, root))


def watermark_delay(spark: SparkSession, root: str) -> DataFrame:
    """The watermark that keeps a wanted share of chat, from how late chat has arrived."""
    return delay.watermark_delay(t.chat(spark, root).select("seq", "ts"))


def audience_hours(spark: SparkSession, root: str) -> DataFrame:
    """The weekdays and hours at which each room's audience is online."""
    return community.audience_hours(t.chat(spark, root).select("room_id", "uid", "ts"))


def collection_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of shows for which counters are missing."""
    return shows.collection_gaps(t.room_samples(spark, root), t.chat(spark, root), t.gift_events(spark, root))


def audit_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Recorded broadcast summaries checked against the logs of their days."""
    return legacy.audit_summaries(t.log_lines(spark, root), t.gift_prices(spark, root))


def chatter_register(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Bring the register of nicknames at ``place`` up to date with all landed chat, and return it."""
    place = place or new_run_dir(spark, "register")
    register.update(t.chat(spark, root), place)
    return register.read(spark, place)
