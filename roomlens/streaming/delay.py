"""Size a stream's watermark from rows that have already arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEPT_PERMILLE = (900, 950, 990, 999, 1000)
BLOCK = 1 << 18  # arrival numbers that one window partition spans
_MINUTE = 60_000_000


def block_levels(tops: DataFrame, block: int = BLOCK) -> list[DataFrame]:
    """``tops`` (block, top) and the same for ever larger blocks, each of which holds ``block`` of the level below.

    However far arrival numbers are spread, the last level has no more than 2 * ``block`` rows.
    """
    levels, spread = [tops], (1 << 64) // block
    while spread > 2 * block:
        levels.append(levels[-1].groupBy(F.expr(f"block div {block}").alias("block")).agg(F.max("top").alias("top")))
        spread //= block
    return levels


def _carried(tops: DataFrame, block: int) -> DataFrame:
    """For each block the newest time in all blocks before it."""
    *lower, last = block_levels(tops, block)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("block", F.max("top").over(before).alias("carried"))
    for level in reversed(lower):
        inside = Window.partitionBy("above").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        level = level.withColumn("above", F.expr(f"block div {block}")).withColumn("inside", F.max("top").over(inside))
        carried = level.join(carried.withColumnRenamed("block", "above"), "above").select("block", F.greatest("inside", "carried").alias("carried"))
    return carried


def watermark_delay(rows: DataFrame, kept_permille: Sequence[int] = KEPT_PERMILLE, block: int = BLOCK) -> DataFrame:
    """The delay in whole minutes that keeps a share of the rows, and the rows that are later still.

    ``rows`` arrive in the order of ``seq``. A row's lag is the newest ``ts`` that arrived before it, less its own. The newest
    time so far is found within blocks of arrival numbers, and carried over from the blocks before, which are taken in larger blocks in turn.
    """
    timed = rows.filter(F.col("ts").isNotNull()).select("seq", F.unix_micros("ts").alias("at")).withColumn("block", F.expr(f"seq div {block}"))
    carried = _carried(timed.groupBy("block").agg(F.max("at").alias("top")), block)
    earlier = Window.partitionBy("block").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.max("at").over(earlier), F.col("carried"))
    lag = F.greatest(F.coalesce(newest - F.col("at"), F.lit(0)), F.lit(0))
    minutes = timed.join(carried, "block").select(F.ceil(lag / _MINUTE).alias("minutes")).groupBy("minutes").agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)  # one row for each minute of delay
    everything = Window.partitionBy(F.lit(1))
    counted = minutes.select("minutes", F.sum("n").over(so_far).alias("kept"), F.sum("n").over(everything).alias("total"))
    wanted = counted.withColumn("kept_permille", F.explode(F.array(*[F.lit(p) for p in kept_permille])))
    return (wanted.filter(F.col("kept") * 1000 >= F.col("total") * F.col("kept_permille"))
            .groupBy("kept_permille").agg(F.min(F.struct("minutes", (F.col("total") - F.col("kept")).alias("lost"))).alias("d"))
            .select("kept_permille", F.col("d.minutes").alias("delay_minutes"), "d.lost"))


WATERMARK_DELAY_SQL = """
WITH l AS (SELECT greatest(coalesce(max(epoch_us(ts)) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                                    - epoch_us(ts), 0), 0) AS lag
           FROM chat_messages WHERE ts IS NOT NULL),
m AS (SELECT (lag + 59999999) // 60000000 AS minutes, count(*) AS n FROM l GROUP BY ALL),
c AS (SELECT minutes, sum(n) OVER (ORDER BY minutes) AS kept, sum(n) OVER () AS total FROM m)
SELECT p AS kept_permille, min(minutes) AS delay_minutes, CAST(min(total - kept) FILTER (WHERE minutes = least_minutes) AS BIGINT) AS lost
FROM (SELECT p, minutes, kept, total, min(minutes) OVER (PARTITION BY p) AS least_minutes
      FROM c, (SELECT unnest([900, 950, 990, 999, 1000]) AS p) WHERE kept * 1000 >= total * p)
GROUP BY p
"""
