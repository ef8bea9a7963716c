"""Period (monthly) leaderboards and the top chatter's messages.

Counts are recomputed from events over the whole month; daily top lists are
never merged, since a chatter outside every daily top five can still lead
the month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.functions.columns import MONTH_KEYS, month_of
from roomlens.functions.ranking import top_k
from roomlens.operators.audience import chatter_activity

HEAVY_MIN_MESSAGES = 1000


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_of("day"))


def period_top_chatters(chat: DataFrame, n: int = 10, keys: Sequence[str] = MONTH_KEYS) -> DataFrame:
    """Leaderboard of the n most active (uid, nickname) identities per room and month."""
    counts = chatter_activity(with_month(chat), keys)
    return top_k(counts, keys, [F.desc("messages"), F.asc("uid"), F.asc("nickname")], n).select(
        *keys, "rank", "uid", "nickname", "messages")


def heavy_chatters(chat: DataFrame, min_messages: int = HEAVY_MIN_MESSAGES,
                   keys: Sequence[str] = MONTH_KEYS) -> DataFrame:
    """Identities with at least ``min_messages`` messages in the period."""
    return (chatter_activity(with_month(chat), keys)
            .filter(F.col("messages") >= min_messages)
            .select(*keys, "uid", "nickname", "messages"))


def top_chatter_messages(chat: DataFrame, match: str = "nickname",
                         keys: Sequence[str] = MONTH_KEYS) -> DataFrame:
    """Every message of the period's top chatter, matched by nickname (or by uid).

    Semi join against one winner per period; the winner side is tiny, so
    adaptive execution broadcasts it.
    """
    winner = period_top_chatters(chat, 1, keys).select(*keys, match)
    monthly = with_month(chat)
    return monthly.join(winner, [*keys, match], "left_semi").select(
        *keys, "seq", "uid", "nickname", "text")


PERIOD_TOP_CHATTERS_SQL = """
SELECT room_id, month, rank, uid, nickname, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY room_id, month ORDER BY messages DESC, uid, nickname) AS rank
  FROM (SELECT room_id, CAST(date_trunc('month', day) AS DATE) AS month, uid, nickname, count(*) AS messages
        FROM chat_messages GROUP BY ALL))
WHERE rank <= 10
"""

HEAVY_CHATTERS_SQL = """
SELECT room_id, CAST(date_trunc('month', day) AS DATE) AS month, uid, nickname, count(*) AS messages
FROM chat_messages GROUP BY ALL HAVING count(*) >= 1000
"""

TOP_CHATTER_MESSAGES_SQL = f"""
SELECT c.room_id, CAST(date_trunc('month', c.day) AS DATE) AS month, c.seq, c.uid, c.nickname, c.text
FROM chat_messages c JOIN ({PERIOD_TOP_CHATTERS_SQL}) t
  ON t.rank = 1 AND c.room_id = t.room_id AND CAST(date_trunc('month', c.day) AS DATE) = t.month
 AND c.nickname = t.nickname
"""
