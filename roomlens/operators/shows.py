"""Live shows by the clock: each show as a whole, and its liveliest moments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions.columns import exact_median, round_half_even_long, utc_date, utc_hour
from roomlens.functions.ranking import top_k
from roomlens.operators import text
from roomlens.operators.gifts import TRACKED_GIFTS_SQL

MAX_GAP_HOURS = 3
MARGIN_MINUTES = 5
MOMENT_MINUTES = 5
SILENCE_MINUTES = 15

_MINUTE = 60_000_000


def shows(samples: DataFrame, max_gap_hours: int = MAX_GAP_HOURS, margin_minutes: int = MARGIN_MINUTES) -> DataFrame:
    """Start and end of each room's shows, numbered by time: stretches of positive heat without a longer gap.

    A window partition holds one room's samples, one for each few minutes on air.
    """
    live = samples.filter((F.col("heat") > 0) & F.col("ts").isNotNull()).select("room_id", F.unix_micros("ts").alias("at")).distinct()
    order = Window.partitionBy("room_id").orderBy("at")
    first = F.coalesce(F.col("at") - F.lag("at").over(order) > max_gap_hours * 60 * _MINUTE, F.lit(True))
    numbered = live.withColumn("first", first.cast("int")).withColumn("show_no", F.sum("first").over(order).cast("int"))
    return numbered.groupBy("room_id", "show_no").agg(
        F.timestamp_micros(F.min("at") - margin_minutes * _MINUTE).alias("show_start"),
        F.timestamp_micros(F.max("at") + margin_minutes * _MINUTE).alias("show_end"))


def with_show(rows: DataFrame, shows: DataFrame) -> DataFrame:
    """Add ``show_no`` to rows with a room and a time; 0 outside every show.

    Rows meet the shows by room and hour. Shows lie hours apart, so an hour holds one show at most.
    """
    hours = F.sequence(utc_hour("show_start"), utc_hour("show_end"), F.expr("INTERVAL 1 HOUR"))
    by_hour = shows.select("room_id", "show_no", "show_start", "show_end", F.explode(hours).alias("_hour"))
    placed = rows.withColumn("_hour", utc_hour("ts")).join(by_hour, ["room_id", "_hour"], "left")
    inside = F.col("ts").between(F.col("show_start"), F.col("show_end"))
    return placed.withColumn("show_no", F.when(inside, F.col("show_no")).otherwise(0)).drop("_hour", "show_start", "show_end")


def show_report(samples: DataFrame, chat: DataFrame, gifts: DataFrame, prices: DataFrame) -> DataFrame:
    """Chat, audience, heat, followers and revenue of each show, also of shows that run past midnight.

    Chat and gifts outside every show are summed up in a row with ``show_no`` 0.
    """
    keys = ["room_id", "show_no"]
    found = shows(samples)
    volume = with_show(chat.select("room_id", "ts", "uid"), found).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("uid").alias("chatters"))
    revenue = with_show(gifts.select("room_id", "ts", "gift_name"), found).join(
        prices.select("gift_name", "price"), "gift_name", "left").groupBy(*keys).agg(F.coalesce(F.sum("price"), F.lit(0)).alias("revenue"))
    room = with_show(samples.select("room_id", "ts", "seq", "heat", "followers"), found).filter("show_no > 0").groupBy(*keys).agg(
        (F.max_by("followers", "seq") - F.min_by("followers", "seq")).cast("bigint").alias("follower_growth"),
        F.max("heat").cast("bigint").alias("peak_heat"), round_half_even_long(exact_median("heat")).alias("median_heat"))
    out = volume.join(revenue, keys, "full").join(room, keys, "full").join(found, keys, "full")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return out.select(*keys, "show_start", "show_end", count("messages"), count("chatters"), "follower_growth", "peak_heat",
                      "median_heat", count("revenue"))


def _within(rows: DataFrame, gaps: DataFrame, name: str) -> DataFrame:
    """Rows of a room strictly between the ends of each gap; they meet by room and hour."""
    hours = F.explode(F.sequence(utc_hour("gap_start"), utc_hour("gap_end"), F.expr("INTERVAL 1 HOUR"))).alias("_hour")
    spread = gaps.select("room_id", "gap_start", "gap_end", hours)
    timed = rows.filter(F.col("ts").isNotNull()).select("room_id", "ts", utc_hour("ts").alias("_hour"))
    inside = timed.join(spread, ["room_id", "_hour"]).filter((F.col("ts") > F.col("gap_start")) & (F.col("ts") < F.col("gap_end")))
    return inside.groupBy("room_id", "gap_start").agg(F.count(F.lit(1)).alias(name))


def collection_gaps(samples: DataFrame, chat: DataFrame, gifts: DataFrame, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Stretches of a show without counters for more than ``minutes``, with the chat and gifts that still came in.

    No messages and no gifts mean that the whole collection had stopped. Time between shows is no gap.
    """
    during = with_show(samples.filter(F.col("ts").isNotNull()).select("room_id", "ts", "seq", "followers"), shows(samples)).filter("show_no > 0")
    order = Window.partitionBy("room_id", "show_no").orderBy("ts", "seq")
    pairs = during.select("room_id", "show_no", F.lag("ts").over(order).alias("gap_start"), F.col("ts").alias("gap_end"),
                          (F.col("followers") - F.lag("followers").over(order)).alias("follower_change"))
    gaps = pairs.filter(F.unix_micros("gap_end") - F.unix_micros("gap_start") > minutes * _MINUTE)
    out = gaps.join(_within(chat, gaps, "messages"), ["room_id", "gap_start"], "left").join(_within(gifts, gaps, "gifts"), ["room_id", "gap_start"], "left")
    return out.select("room_id", "show_no", "gap_start", "gap_end", "follower_change", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("messages", "gifts")])


def _moment(ts: str, minutes: int) -> Column:
    size = minutes * _MINUTE
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(size)))


def highlight_moments(chat: DataFrame, gifts: DataFrame, lexicon: DataFrame, n: int = 5, n_words: int = 5,
                      minutes: int = MOMENT_MINUTES) -> DataFrame:
    """The moments of each room's day with the most chatters, with their gifts and most frequent words.

    Only the messages of these moments are cut into words.
    """
    keys = ["room_id", "moment"]
    timed = chat.filter(F.col("ts").isNotNull()).withColumn("moment", _moment("ts", minutes))
    lively = timed.groupBy(*keys).agg(F.count_distinct("uid").alias("chatters"), F.count(F.lit(1)).alias("messages"))
    top = top_k(lively.withColumn("event_day", utc_date("moment")), ["room_id", "event_day"],
                [F.desc("chatters"), F.desc("messages"), F.asc("moment")], n)
    given = gifts.filter(F.col("ts").isNotNull()).groupBy("room_id", _moment("ts", minutes).alias("moment")).agg(F.count(F.lit(1)).alias("gifts"))
    said = timed.join(top.select(*keys), keys, "left_semi").select("room_id", F.col("moment").alias("day"), "seq", "text")
    words = text.hot_words(text.tag_tokens(said, lexicon), n_words).groupBy("room_id", F.col("day").alias("moment")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("w"))
    words = words.select(*keys, F.transform("w", lambda w: F.struct(w["word"].alias("word"), w["n"].alias("n"))).alias("words"))
    out = top.join(given, keys, "left").join(words, keys, "left")
    return out.select("room_id", "event_day", "rank", "moment", "chatters", "messages", F.coalesce("gifts", F.lit(0)).cast("bigint").alias("gifts"),
                      F.coalesce("words", F.array().cast("array<struct<word:string,n:bigint>>")).alias("words"))


SHOW_REPORT_SQL = f"""
WITH live AS (SELECT room_id, ts, coalesce(ts - lag(ts) OVER w > INTERVAL 3 HOUR, true) AS first
              FROM room_samples WHERE heat > 0 AND ts IS NOT NULL WINDOW w AS (PARTITION BY room_id ORDER BY ts)),
no AS (SELECT room_id, ts, sum(first::INT) OVER (PARTITION BY room_id ORDER BY ts) AS show_no FROM live),
s AS (SELECT room_id, CAST(show_no AS INTEGER) AS show_no, min(ts) - INTERVAL 5 MINUTE AS a, max(ts) + INTERVAL 5 MINUTE AS b FROM no GROUP BY ALL),
c AS (SELECT m.room_id, coalesce(show_no, 0) AS show_no, count(*) AS messages, count(DISTINCT uid) AS chatters
      FROM chat_messages m LEFT JOIN s ON m.room_id = s.room_id AND ts BETWEEN a AND b GROUP BY ALL),
named AS (SELECT DISTINCT room_id, gift_id, gift_name FROM ({TRACKED_GIFTS_SQL})),
g AS (SELECT e.room_id, coalesce(show_no, 0) AS show_no, coalesce(sum(price), 0) AS revenue
      FROM gift_events e JOIN named USING (room_id, gift_id) LEFT JOIN gift_prices USING (gift_name)
      LEFT JOIN s ON e.room_id = s.room_id AND ts BETWEEN a AND b GROUP BY ALL),
r AS (SELECT m.room_id, show_no, arg_max(followers, seq) - arg_min(followers, seq) AS growth, max(heat) AS peak,
             CAST(round_even(median(heat), 0) AS BIGINT) AS mid
      FROM room_samples m JOIN s ON m.room_id = s.room_id AND ts BETWEEN a AND b GROUP BY ALL)
SELECT room_id, show_no, a, b, coalesce(messages, 0), coalesce(chatters, 0), growth, peak, mid, CAST(coalesce(revenue, 0) AS BIGINT)
FROM c FULL JOIN g USING (room_id, show_no) FULL JOIN r USING (room_id, show_no) FULL JOIN s USING (room_id, show_no)
"""

COLLECTION_GAPS_SQL = """
WITH live AS (SELECT room_id, ts, coalesce(ts - lag(ts) OVER w > INTERVAL 3 HOUR, true) AS first
              FROM room_samples WHERE heat > 0 AND ts IS NOT NULL WINDOW w AS (PARTITION BY room_id ORDER BY ts)),
no AS (SELECT room_id, ts, sum(first::INT) OVER (PARTITION BY room_id ORDER BY ts) AS show_no FROM live),
s AS (SELECT room_id, CAST(show_no AS INTEGER) AS show_no, min(ts) - INTERVAL 5 MINUTE AS a, max(ts) + INTERVAL 5 MINUTE AS b FROM no GROUP BY ALL),
p AS (SELECT m.room_id, show_no, lag(ts) OVER w AS a, ts AS b, followers - lag(followers) OVER w AS change
      FROM room_samples m JOIN s ON m.room_id = s.room_id AND ts BETWEEN s.a AND s.b WINDOW w AS (PARTITION BY m.room_id, show_no ORDER BY ts, seq))
SELECT room_id, show_no, a, b, change,
       (SELECT count(*) FROM chat_messages c WHERE c.room_id = p.room_id AND c.ts > p.a AND c.ts < p.b),
       (SELECT count(*) FROM gift_events g WHERE g.room_id = p.room_id AND g.ts > p.a AND g.ts < p.b)
FROM p WHERE b - a > INTERVAL 15 MINUTE
"""

MOMENTS_SQL = """
SELECT room_id, event_day, rank, moment, chatters, messages FROM (
  SELECT *, CAST(moment AS DATE) AS event_day,
         row_number() OVER (PARTITION BY room_id, CAST(moment AS DATE) ORDER BY chatters DESC, messages DESC, moment) AS rank
  FROM (SELECT room_id, time_bucket(INTERVAL 5 MINUTE, ts) AS moment, count(DISTINCT uid) AS chatters, count(*) AS messages
        FROM chat_messages WHERE ts IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""
