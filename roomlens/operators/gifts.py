"""Gifts: tracking against the room catalogue, counts, revenue and gifter ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions.columns import DAY_KEYS
from roomlens.functions.ranking import top_k
from roomlens.functions.sizing import broadcast_if_small
from roomlens.sources.roominfo import tracked_catalog

TRACKED_FIRST_N = 4


TRACKED_COLUMNS = ("room_id", "day", "seq", "nickname", "gift_id", "gift_name")


def tracked_gifts(gift_events: DataFrame, catalog: DataFrame, first_n: int = TRACKED_FIRST_N,
                  columns: tuple[str, ...] = TRACKED_COLUMNS) -> DataFrame:
    """Gift events whose id is among the room's first ``first_n`` catalogue entries, named.

    The tracked table holds at most ``first_n`` rows per room; adaptive
    execution broadcasts it at runtime when it is small.
    """
    tracked = tracked_catalog(catalog, first_n).select("room_id", "gift_id", "gift_name")
    return gift_events.join(tracked, ["room_id", "gift_id"]).select(*columns)


def gift_counts(gifts: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Tracked gifts per gift name."""
    return gifts.groupBy(*keys, "gift_name").agg(F.count(F.lit(1)).alias("n"))


def gift_revenue(gifts: DataFrame, prices: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Sum of known prices (exact name match) and the number of gifts without a price."""
    price_dim = broadcast_if_small(prices.select("gift_name", "price"))
    priced = gifts.join(price_dim, "gift_name", "left")
    return priced.groupBy(*keys).agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count_if(F.col("price").isNull()).cast("bigint").alias("unpriced"))


def top_gifters(gifts: DataFrame, n: int = 5, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Most frequent (nickname, gift) pairs; a sender may appear once per gift."""
    counts = gifts.groupBy(*keys, "nickname", "gift_name").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, keys, [F.desc("n"), F.asc("nickname"), F.asc("gift_name")], n).select(
        *keys, "rank", "nickname", "gift_name", "n")


GIFT_CATALOG_SQL = """
WITH valid AS (
  SELECT room_id, fetched_at, body FROM room_info
  WHERE json_valid(body) AND json_extract_string(body, '$.error') = '0'
    AND json_type(body, '$.data') = 'OBJECT' AND json_type(body, '$.data.gift') = 'ARRAY'
    AND json_array_length(body, '$.data.gift') > 0),
latest AS (SELECT room_id, arg_max(body, fetched_at) AS body FROM valid GROUP BY room_id),
arrs AS (SELECT room_id, CAST(json_extract(body, '$.data.gift') AS JSON[]) AS arr FROM latest),
entries AS (SELECT room_id, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos FROM arrs),
cat AS (SELECT room_id, json_extract_string(e, '$.id') AS gift_id,
               CAST(min(pos) AS INTEGER) AS pos, arg_max(json_extract_string(e, '$.name'), pos) AS gift_name
        FROM entries GROUP BY ALL)
SELECT room_id, pos, gift_id, gift_name, p.price FROM cat LEFT JOIN gift_prices p USING (gift_name)
"""

TRACKED_GIFTS_SQL = f"""
WITH cat AS ({GIFT_CATALOG_SQL}),
tr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY pos) AS r FROM cat) WHERE r <= 4)
SELECT g.room_id, g.day, g.seq, g.nickname, g.gift_id, tr.gift_name
FROM gift_events g JOIN tr ON g.room_id = tr.room_id AND g.gift_id = tr.gift_id
"""

GIFT_COUNTS_SQL = f"""
SELECT room_id, day, gift_name, count(*) AS n FROM ({TRACKED_GIFTS_SQL}) GROUP BY ALL
"""

GIFT_REVENUE_SQL = f"""
SELECT room_id, day, CAST(coalesce(sum(p.price), 0) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE p.price IS NULL) AS unpriced
FROM ({TRACKED_GIFTS_SQL}) t LEFT JOIN gift_prices p USING (gift_name) GROUP BY room_id, day
"""

TOP_GIFTERS_SQL = f"""
SELECT room_id, day, rank, nickname, gift_name, n FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id, day ORDER BY n DESC, nickname, gift_name) AS rank
  FROM (SELECT room_id, day, nickname, gift_name, count(*) AS n FROM ({TRACKED_GIFTS_SQL}) GROUP BY ALL))
WHERE rank <= 5
"""


COMBO_GAP_SECONDS = 10


def gift_combos(gift_events: DataFrame, gap_seconds: int = COMBO_GAP_SECONDS,
                keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Combo runs: a sender's gifts of one id, each within ``gap_seconds`` of the previous one.

    Gaps and islands over each (room, day, nickname, gift_id) ordered by seq:
    a run breaks when the time gap exceeds the limit either way (a late gift has
    an earlier time) or a timestamp is missing. One row per run of two or more gifts. Window partitions hold one
    sender's gifts of one kind in a day, however busy the room.
    """
    part = [*keys, "nickname", "gift_id"]
    w = Window.partitionBy(*part).orderBy("seq")
    prev = F.lag("ts").over(w)
    gap = F.unix_micros("ts") - F.unix_micros(prev)
    new_run = prev.isNull() | F.col("ts").isNull() | (F.abs(gap) > gap_seconds * 1_000_000)
    marked = gift_events.select(*part, "seq", "ts").withColumn("_new", new_run.cast("int"))
    marked = marked.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = marked.groupBy(*part, "_run").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("gifts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return runs.filter(F.col("gifts") >= 2).select(*part, "first_seq", "gifts", "first_ts", "last_ts")


GIFT_COMBOS_SQL = """
WITH m AS (
  SELECT room_id, day, nickname, gift_id, seq, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR ts IS NULL
                   OR abs(epoch_us(ts) - epoch_us(lag(ts) OVER w)) > 10000000 THEN 1 ELSE 0 END AS new_run
  FROM gift_events
  WINDOW w AS (PARTITION BY room_id, day, nickname, gift_id ORDER BY seq)),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY room_id, day, nickname, gift_id ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m)
SELECT room_id, day, nickname, gift_id, min(seq) AS first_seq, count(*) AS gifts, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM r GROUP BY room_id, day, nickname, gift_id, run HAVING count(*) >= 2
"""
