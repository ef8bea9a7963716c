"""Room counters: follower growth, heat and time on air from ordered samples.

Sample order is ``seq`` (arrival order), never storage order or ``ts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.functions.columns import DAY_KEYS, exact_median, round_half_even_long

SAMPLE_INTERVAL_MIN = 5


def follower_growth(samples: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Followers of the last sample minus those of the first, by seq (can be negative)."""
    return samples.groupBy(*keys).agg(
        (F.max_by("followers", "seq") - F.min_by("followers", "seq")).cast("bigint").alias("follower_growth"))


def peak_heat(samples: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    return samples.groupBy(*keys).agg(F.max("heat").alias("peak_heat"))


def median_heat(samples: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Median heat with zero samples included, rounded half to even."""
    return samples.groupBy(*keys).agg(round_half_even_long(exact_median("heat")).alias("median_heat"))


def broadcast_minutes(samples: DataFrame, interval_min: int = SAMPLE_INTERVAL_MIN,
                      keys: Sequence[str] = DAY_KEYS, supplied: DataFrame | None = None) -> DataFrame:
    """Minutes on air estimated as interval x samples with positive heat.

    ``supplied`` (keys, minutes), when given, wins over the estimate where it
    has a value; keys only in ``supplied`` are kept too.
    """
    est = samples.groupBy(*keys).agg(
        (F.lit(interval_min) * F.count_if(F.col("heat") > 0)).cast("bigint").alias("minutes"))
    if supplied is None:
        return est
    given = supplied.select(*keys, F.col("minutes").cast("bigint").alias("_given"))
    return est.join(given, list(keys), "full").select(
        *keys, F.coalesce("_given", "minutes").alias("minutes"))


def room_timeline(samples: DataFrame, step_min: int = SAMPLE_INTERVAL_MIN,
                  keys: Sequence[str] = DAY_KEYS, start: str | None = None) -> DataFrame:
    """Heat and followers by 0-based sample index, on a step-minute clock.

    With ``start`` (a column holding each group's first sample time), a
    ``at`` timestamp column puts the samples on that clock. A room-day holds
    one sample per interval (at most 288), so the window partition stays small.
    """
    idx = (F.row_number().over(Window.partitionBy(*keys).orderBy("seq")) - 1).cast("int")
    extra = [start] if start else []
    out = samples.select(*keys, *extra, idx.alias("idx"), "heat", "followers").select(
        *keys, *extra, "idx", (F.col("idx") * step_min).cast("int").alias("minute"), "heat", "followers")
    if start:
        out = out.withColumn("at", F.timestamp_add("MINUTE", F.col("minute"), F.col(start))).drop(start)
    return out


FOLLOWER_GROWTH_SQL = """
SELECT room_id, day, arg_max(followers, seq) - arg_min(followers, seq) AS follower_growth
FROM room_samples GROUP BY room_id, day
"""

PEAK_HEAT_SQL = "SELECT room_id, day, max(heat) AS peak_heat FROM room_samples GROUP BY room_id, day"

MEDIAN_HEAT_SQL = """
SELECT room_id, day, CAST(round_even(median(heat), 0) AS BIGINT) AS median_heat
FROM room_samples GROUP BY room_id, day
"""

BROADCAST_MINUTES_SQL = """
SELECT room_id, day, 5 * count(*) FILTER (WHERE heat > 0) AS minutes
FROM room_samples GROUP BY room_id, day
"""

ROOM_TIMELINE_SQL = """
SELECT room_id, day, CAST(idx AS INTEGER) AS idx, CAST(5 * idx AS INTEGER) AS minute, heat, followers
FROM (SELECT *, row_number() OVER (PARTITION BY room_id, day ORDER BY seq) - 1 AS idx FROM room_samples)
"""
