"""Audiences across rooms, and the chatters behind the gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.functions.columns import utc_date
from roomlens.operators.gifts import TRACKED_GIFTS_SQL


def audience_overlap(chat: DataFrame) -> DataFrame:
    """Common chatters of every pair of rooms that has any, and their share of both audiences.

    Chatters who visit the same set of rooms are counted together first, so pairs are formed once for
    each set of rooms and not for each chatter.
    """
    audience = chat.filter(F.col("uid").isNotNull()).select("room_id", "uid").distinct()
    size = audience.groupBy("room_id").agg(F.count(F.lit(1)).alias("n"))
    visits = (audience.groupBy("uid").agg(F.sort_array(F.collect_list("room_id")).alias("rooms"))
              .groupBy("rooms").agg(F.count(F.lit(1)).alias("n")).filter(F.size("rooms") > 1))
    firsts = visits.select("n", "rooms", F.posexplode("rooms").alias("pos", "room_a"))
    pairs = firsts.select("room_a", "n", F.explode(F.slice("rooms", F.col("pos") + 2, F.size("rooms"))).alias("room_b"))
    common = pairs.groupBy("room_a", "room_b").agg(F.sum("n").alias("common"))
    out = (common.join(size.select(F.col("room_id").alias("room_a"), F.col("n").alias("chatters_a")), "room_a")
           .join(size.select(F.col("room_id").alias("room_b"), F.col("n").alias("chatters_b")), "room_b"))
    union = F.col("chatters_a") + F.col("chatters_b") - F.col("common")
    return out.select("room_a", "room_b", "common", "chatters_a", "chatters_b", (F.col("common") / union).alias("overlap"))


def supporter_profiles(chat: DataFrame, gifts: DataFrame, prices: DataFrame) -> DataFrame:
    """What each chatter of a room writes and gives.

    Gifts carry only a nickname. They go to the one chatter of the room who uses it, under any name that chatter
    had; gifts whose nickname nobody or several chatters use stay together in a row without a uid.
    """
    chatters = chat.groupBy("room_id", "uid").agg(
        F.max_by("nickname", F.struct("seq", "nickname")).alias("nickname"), F.count(F.lit(1)).alias("messages"),
        F.count_distinct("day").alias("active_days"))
    owners = (chat.groupBy("room_id", "nickname").agg(F.min("uid").alias("uid"), F.max("uid").alias("_last"))
              .filter(F.col("uid") == F.col("_last")).drop("_last"))
    given = (gifts.groupBy("room_id", "nickname", "gift_name").agg(F.count(F.lit(1)).alias("n"))
             .join(prices.select("gift_name", "price"), "gift_name", "left")
             .groupBy("room_id", "nickname").agg(F.sum("n").alias("gifts"), F.sum(F.col("n") * F.col("price")).alias("spend"))
             .join(owners, ["room_id", "nickname"], "left"))
    none = F.lit(0).cast("bigint")
    rows = chatters.select("*", none.alias("gifts"), none.alias("spend")).unionByName(
        given.select("room_id", "uid", F.lit(None).cast("string").alias("nickname"), none.alias("messages"),
                     none.alias("active_days"), "gifts", F.coalesce("spend", none).alias("spend")))
    return rows.groupBy("room_id", "uid").agg(
        F.max("nickname").alias("nickname"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("messages", "active_days", "gifts", "spend")])


AUDIENCE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT room_id, uid FROM chat_messages WHERE uid IS NOT NULL),
s AS (SELECT room_id, count(*) AS n FROM a GROUP BY room_id),
p AS (SELECT x.room_id AS room_a, y.room_id AS room_b, count(*) AS common
      FROM a x JOIN a y ON x.uid = y.uid AND x.room_id < y.room_id GROUP BY ALL)
SELECT room_a, room_b, common, sa.n AS chatters_a, sb.n AS chatters_b, common / (sa.n + sb.n - common) AS overlap
FROM p JOIN s sa ON sa.room_id = room_a JOIN s sb ON sb.room_id = room_b
"""

SUPPORTER_PROFILES_SQL = f"""
WITH owner AS (SELECT room_id, nickname, min(uid) AS uid FROM chat_messages
               GROUP BY ALL HAVING count(DISTINCT uid) = 1),
g AS (SELECT t.room_id, o.uid, count(*) AS gifts, coalesce(sum(p.price), 0) AS spend
      FROM ({TRACKED_GIFTS_SQL}) t LEFT JOIN gift_prices p USING (gift_name)
      LEFT JOIN owner o ON o.room_id = t.room_id AND o.nickname = t.nickname GROUP BY ALL),
c AS (SELECT room_id, uid, arg_max(nickname, seq) AS nickname, count(*) AS messages, count(DISTINCT day) AS active_days
      FROM chat_messages GROUP BY room_id, uid)
SELECT c.room_id, c.uid, nickname, messages, active_days, coalesce(gifts, 0), CAST(coalesce(spend, 0) AS BIGINT)
FROM c LEFT JOIN g USING (room_id, uid)
UNION ALL SELECT room_id, NULL, NULL, 0, 0, gifts, CAST(spend AS BIGINT) FROM g WHERE uid IS NULL
"""


def audience_hours(chat: DataFrame) -> DataFrame:
    """How much of each room's audience is online by weekday (1 = Monday) and hour (UTC), in any room and in this one.

    ``chat`` has room_id, uid and ts. The audience of a room is everyone who ever wrote there. A person counts once for each date. Dates are
    summed up for each person before people meet their rooms, so a person brings at most 168 rows to a room.
    """
    slot = ["weekday", "hour"]
    date = utc_date("ts")
    hour = F.pmod(F.floor(F.unix_micros("ts") / 3_600_000_000), F.lit(24)).cast("int")
    seen = chat.filter(F.col("ts").isNotNull()).select("room_id", "uid", date.alias("date"), hour.alias("hour")).distinct()
    seen = seen.withColumn("weekday", F.weekday("date") + 1)
    dates = seen.groupBy("uid", *slot).agg(F.count_distinct("date").alias("dates"))
    online = chat.select("room_id", "uid").distinct().join(dates, "uid").groupBy("room_id", *slot).agg(F.sum("dates").alias("online"))
    here = seen.groupBy("room_id", *slot).agg(F.count(F.lit(1)).alias("in_room"))
    return online.join(here, ["room_id", *slot], "left").select("room_id", *slot, "online", F.coalesce("in_room", F.lit(0)).cast("bigint").alias("in_room"))


AUDIENCE_HOURS_SQL = """
WITH seen AS (SELECT DISTINCT room_id, uid, CAST(ts AS DATE) AS d, CAST(hour(ts) AS INTEGER) AS h FROM chat_messages WHERE ts IS NOT NULL),
fans AS (SELECT DISTINCT room_id, uid FROM chat_messages)
SELECT f.room_id, CAST(isodow(d) AS INTEGER) AS weekday, h, count(DISTINCT (s.uid, d)),
       count(DISTINCT (s.uid, d)) FILTER (WHERE s.room_id = f.room_id)
FROM fans f JOIN seen s USING (uid) GROUP BY ALL
"""
