"""Chat volume, chatters, leaderboards and user levels per room and day.

Every function takes the chat DataFrame (columns as in ``chat_messages``)
and groups by ``keys`` (room and day by default), so the same code serves
daily and monthly reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions.columns import (
    DAY_KEYS,
    ceil_int,
    drop_replacement_chars,
    exact_median,
    floor_int,
    strip_unicode,
    utc_hour,
)
from roomlens.functions.histogram import histogram
from roomlens.functions.ranking import top_k
from roomlens.functions.sizing import broadcast_if_small


def message_count(chat: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Rows per group, repeats and empty texts included."""
    return chat.groupBy(*keys).agg(F.count(F.lit(1)).alias("messages"))


def chatter_count(chat: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Exact distinct uids per group (Spark expands this into a two-level aggregate)."""
    return chat.groupBy(*keys).agg(F.count_distinct("uid").alias("chatters"))


def chatter_activity(chat: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Messages per (uid, exact nickname): a rename splits the count."""
    return chat.groupBy(*keys, "uid", "nickname").agg(F.count(F.lit(1)).alias("messages"))


def top_chatters(chat: DataFrame, n: int = 5, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """The n most active identities; ties by uid, then nickname."""
    ranked = top_k(chatter_activity(chat, keys), keys,
                   [F.desc("messages"), F.asc("uid"), F.asc("nickname")], n)
    return ranked.select(*keys, "rank", "uid", "nickname", "messages")


def chatter_levels(chat: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """One level per uid: the ceiling of the median level over its messages."""
    return chat.groupBy(*keys, "uid").agg(ceil_int(exact_median("level")).alias("level"))


def median_chatter_level(chat: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Median of the per-uid levels, truncated; heavy chatters weigh as one."""
    return (chatter_levels(chat, keys).groupBy(*keys)
            .agg(floor_int(exact_median("level")).alias("median_level")))


def level_histogram(chat: DataFrame, width: int = 2, keys: Sequence[str] = DAY_KEYS,
                    drop_tail: bool = False) -> DataFrame:
    """Per-uid levels in bins of ``width`` from the group's lowest level; all chatters counted
    unless ``drop_tail`` asks for bin edges that stop before the maximum (see ``histogram``)."""
    return histogram(chatter_levels(chat, keys), keys, "level", width, "chatters", drop_tail)


def noble_message_count(chat: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Messages from noble accounts; a null flag counts as not noble."""
    return chat.groupBy(*keys).agg(
        F.sum(F.when(F.col("is_noble"), 1).otherwise(0)).cast("bigint").alias("noble_messages"))


def top_nobles(chat: DataFrame, n: int = 5, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Most active nobles, identified by nickname alone."""
    counts = (chat.filter(F.col("is_noble")).groupBy(*keys, "nickname")
              .agg(F.count(F.lit(1)).alias("messages")))
    return top_k(counts, keys, [F.desc("messages"), F.asc("nickname")], n).select(
        *keys, "rank", "nickname", "messages")


def color_breakdown(chat: DataFrame, keys: Sequence[str] = DAY_KEYS,
                    color_names: DataFrame | None = None) -> DataFrame:
    """Messages per colour (null is plain, 0) and each colour's share of coloured messages.

    ``color_names`` (color, color_name), when given, adds the colour's name.
    """
    per_color = (chat.withColumn("color", F.coalesce(F.col("color"), F.lit(0)).cast("int"))
                 .groupBy(*keys, "color").agg(F.count(F.lit(1)).alias("messages")))
    coloured = F.sum(F.when(F.col("color") >= 1, F.col("messages")).otherwise(0)).over(
        Window.partitionBy(*keys))
    out = per_color.select(
        *keys, "color", "messages",
        F.when(F.col("color") >= 1, F.col("messages") / coloured).alias("share"))
    if color_names is not None:
        out = out.join(broadcast_if_small(color_names.select("color", "color_name")), "color", "left")
    return out


def clean_text(chat: DataFrame) -> DataFrame:
    """Drop U+FFFD from nickname and text, then strip Unicode white space off the text."""
    return chat.select(
        "room_id", "day", "seq",
        drop_replacement_chars("nickname").alias("nickname"),
        strip_unicode(drop_replacement_chars("text")).alias("text"),
    )


MESSAGE_COUNT_SQL = """
SELECT room_id, day, count(*) AS messages FROM chat_messages GROUP BY room_id, day
"""

CHATTER_COUNT_SQL = """
SELECT room_id, day, count(DISTINCT uid) AS chatters FROM chat_messages GROUP BY room_id, day
"""

CHATTER_ACTIVITY_SQL = """
SELECT room_id, day, uid, nickname, count(*) AS messages
FROM chat_messages GROUP BY room_id, day, uid, nickname
"""

TOP_CHATTERS_SQL = """
SELECT room_id, day, rank, uid, nickname, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id, day ORDER BY messages DESC, uid, nickname) AS rank
  FROM (SELECT room_id, day, uid, nickname, count(*) AS messages
        FROM chat_messages GROUP BY room_id, day, uid, nickname))
WHERE rank <= 5
"""

CHATTER_LEVELS_SQL = """
SELECT room_id, day, uid, CAST(ceil(median(level)) AS INTEGER) AS level
FROM chat_messages GROUP BY room_id, day, uid
"""

MEDIAN_CHATTER_LEVEL_SQL = """
SELECT room_id, day, CAST(floor(median(level)) AS INTEGER) AS median_level FROM (
  SELECT room_id, day, uid, ceil(median(level)) AS level
  FROM chat_messages GROUP BY room_id, day, uid)
GROUP BY room_id, day
"""

LEVEL_HISTOGRAM_SQL = """
WITH lv AS (
  SELECT room_id, day, uid, CAST(ceil(median(level)) AS INTEGER) AS level
  FROM chat_messages GROUP BY room_id, day, uid),
b AS (SELECT room_id, day, min(level) AS lo, max(level) AS hi FROM lv GROUP BY room_id, day),
bins AS (SELECT room_id, day, lo, unnest(range(0, CAST(floor((hi - lo) / 2) AS INTEGER) + 1)) AS bin FROM b),
cnt AS (SELECT lv.room_id, lv.day, CAST(floor((level - lo) / 2) AS INTEGER) AS bin, count(*) AS n
        FROM lv JOIN b USING (room_id, day) GROUP BY ALL)
SELECT bins.room_id, bins.day, CAST(bin AS INTEGER) AS bin, CAST(lo + 2 * bin AS INTEGER) AS bin_start,
       CAST(lo + 2 * bin + 2 AS INTEGER) AS bin_end, coalesce(n, 0) AS chatters
FROM bins LEFT JOIN cnt USING (room_id, day, bin)
"""

NOBLE_MESSAGE_COUNT_SQL = """
SELECT room_id, day, count(*) FILTER (WHERE is_noble) AS noble_messages
FROM chat_messages GROUP BY room_id, day
"""

TOP_NOBLES_SQL = """
SELECT room_id, day, rank, nickname, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id, day ORDER BY messages DESC, nickname) AS rank
  FROM (SELECT room_id, day, nickname, count(*) AS messages
        FROM chat_messages WHERE is_noble GROUP BY room_id, day, nickname))
WHERE rank <= 5
"""

COLOR_BREAKDOWN_SQL = """
SELECT room_id, day, color, messages,
       CASE WHEN color >= 1 THEN messages / sum(CASE WHEN color >= 1 THEN messages ELSE 0 END)
                                 OVER (PARTITION BY room_id, day) END AS share
FROM (SELECT room_id, day, CAST(coalesce(color, 0) AS INTEGER) AS color, count(*) AS messages
      FROM chat_messages GROUP BY ALL)
"""


RETENTION_DAYS = 7


def chatter_retention(chat: DataFrame, within_days: int = RETENTION_DAYS) -> DataFrame:
    """Per room and day: chatters, those who chat in the room again within ``within_days``, and the share.

    The share is null on days that the data do not follow for that long.
    Works on distinct (room, uid, day); the window per (room, uid) holds one
    row per active day, so a heavy chatter costs no more than a light one.
    """
    days = chat.select("room_id", "uid", "day").distinct()
    nxt = F.lead("day").over(Window.partitionBy("room_id", "uid").orderBy("day"))
    flagged = days.withColumn("back", nxt.isNotNull() & (F.datediff(nxt, F.col("day")) <= within_days))
    per_day = flagged.groupBy("room_id", "day").agg(F.count(F.lit(1)).alias("chatters"), F.count_if("back").alias("returning"))
    known = F.col("day") <= F.date_sub("_last", within_days)
    return (per_day.crossJoin(chat.agg(F.max("day").alias("_last")))  # one row
            .withColumn("share", F.when(known, F.col("returning") / F.col("chatters"))).drop("_last"))


def hourly_activity(chat: DataFrame) -> DataFrame:
    """Messages and distinct chatters per room and UTC hour of the sender's timestamp."""
    return (chat.filter(F.col("ts").isNotNull())
            .groupBy("room_id", utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("uid").alias("chatters")))


CHATTER_RETENTION_SQL = """
SELECT room_id, day, count(*) AS chatters, count(*) FILTER (WHERE back) AS returning,
       CASE WHEN day <= (SELECT max(day) FROM chat_messages) - 7 THEN count(*) FILTER (WHERE back) / count(*) END AS share
FROM (SELECT room_id, uid, day,
             coalesce(lead(day) OVER (PARTITION BY room_id, uid ORDER BY day) - day <= 7, false) AS back
      FROM (SELECT DISTINCT room_id, uid, day FROM chat_messages))
GROUP BY room_id, day
"""

HOURLY_ACTIVITY_SQL = """
SELECT room_id, date_trunc('hour', ts) AS hour, count(*) AS messages, count(DISTINCT uid) AS chatters
FROM chat_messages WHERE ts IS NOT NULL GROUP BY ALL
"""
