"""Event-time streaming aggregates: daily chat totals and five-minute room samples.

Both run in append mode behind a 10-minute watermark, so each day (or
five-minute window) is written once, when the watermark passes its end.
Sinks are Parquet file sinks with a checkpoint: a restart resumes from the
committed offsets and never writes a window twice.

A window that is still open waits for later rows. Where a source has ended for good, ``end_marker`` makes the row to
send last: it belongs to no room and only moves the watermark past all windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.functions.columns import utc_date
from roomlens.functions.sizing import broadcast_if_small
from roomlens.session import ensure_checkpoint_dir
from roomlens.sources.roominfo import parse_responses, tracked_catalog, valid_samples

WATERMARK = "10 minutes"
SAMPLE_WINDOW = "5 minutes"


def end_marker(rows: DataFrame, time: str, after: str = "2 days") -> DataFrame:
    """The last row of a stream of ``rows``: null but for ``time``, which lies ``after`` the latest one.

    It closes all windows up to there; rows of these days that come later are left out.
    """
    last = rows.agg((F.max(time) + F.expr(f"INTERVAL {after}")).alias("_last"))
    return last.select(*[(F.col("_last") if f.name == time else F.lit(None)).cast(f.dataType).alias(f.name) for f in rows.schema.fields])


def daily_totals(chat_stream: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Messages and distinct chatters per room and UTC day of ``ts``.

    Distinct counts are not allowed on streams, so rows are first counted
    per (room, day window, uid) and the windows are then aggregated again;
    both stateful steps evict on the same watermark.
    """
    per_uid = (chat_stream.filter(F.col("ts").isNotNull())
               .withWatermark("ts", watermark)
               .groupBy("room_id", F.window("ts", "1 day").alias("w"), "uid")
               .agg(F.count("room_id").alias("n")))
    per_day = per_uid.groupBy("room_id", "w").agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("chatters")).filter("messages > 0")
    return per_day.select("room_id", utc_date(F.col("w.start")).alias("event_day"),
                          F.col("messages").cast("bigint"), F.col("chatters").cast("bigint"))


def daily_totals_batch(chat: DataFrame) -> DataFrame:
    """The same totals over a static table (every row counted)."""
    return (chat.filter(F.col("ts").isNotNull())
            .groupBy("room_id", utc_date("ts").alias("event_day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("uid").alias("chatters")))


def room_samples_stream(room_info_stream: DataFrame, watermark: str = WATERMARK,
                        every: str = SAMPLE_WINDOW) -> DataFrame:
    """Latest valid (heat, followers) per room and five-minute window of ``fetched_at``."""
    # Filters would run before the watermark and hide rows from it, so invalid responses are passed over within each window.
    counters = F.struct("resp.heat", "resp.followers")
    fine = F.col("room_id").isNotNull() & F.col("resp.heat").isNotNull() & F.col("resp.followers").isNotNull()
    agg = (parse_responses(room_info_stream.select("room_id", "fetched_at", "body")).withWatermark("fetched_at", watermark)
           .groupBy("room_id", F.window("fetched_at", every).alias("w"))
           .agg(F.max_by(counters, F.when(fine, F.col("fetched_at"))).alias("s")).filter("s IS NOT NULL"))
    return agg.select("room_id", F.col("w.start").alias("window_start"), F.col("s.heat").alias("heat"),
                      F.col("s.followers").alias("followers"))


def room_samples_batch(room_info: DataFrame, every: str = SAMPLE_WINDOW) -> DataFrame:
    agg = valid_samples(room_info).groupBy("room_id", F.window("fetched_at", every).alias("w")).agg(
        F.max_by(F.struct("heat", "followers"), "fetched_at").alias("s"))
    return agg.select("room_id", F.col("w.start").alias("window_start"), F.col("s.heat").alias("heat"),
                      F.col("s.followers").alias("followers"))


COUNTERS = "struct<ts:timestamp,seq:bigint,heat:bigint,followers:bigint>"


def _board_rows(rows: DataFrame, uid: Column, messages: Column, gifts: Column, counters: Column) -> DataFrame:
    return rows.select("room_id", "ts", uid.cast("bigint").alias("uid"), messages.cast("int").alias("messages"), gifts.cast("int").alias("gifts"), counters.cast(COUNTERS).alias("counters"))


def live_board(chat: DataFrame, gifts: DataFrame, samples: DataFrame, catalog: DataFrame, watermark: str = WATERMARK, every: str = SAMPLE_WINDOW) -> DataFrame:
    """Messages, chatters, tracked gifts and the last counters per room and five-minute window of ``ts``, from three streams.

    ``catalog`` is a fixed table. Each stream has its own watermark and the slowest one counts (Spark's default policy), so
    a stream that runs ahead makes no row of another late. Rows without ``ts`` are ignored. Works on fixed tables too.
    """
    none, zero, one = F.lit(None), F.lit(0), F.lit(1)
    timed = [s.filter(F.col("ts").isNotNull()).withWatermark("ts", watermark) for s in (chat, gifts, samples)]
    # Every micro-batch reads the tracked gifts: materialise them once.
    ensure_checkpoint_dir(catalog.sparkSession)
    tracked = broadcast_if_small(tracked_catalog(catalog).select("room_id", "gift_id", F.lit(1).alias("tracked")).checkpoint())
    # A left join: an inner one would drop rows before the watermark sees them.
    given = timed[1].join(tracked, ["room_id", "gift_id"], "left")
    rows = (_board_rows(timed[0], F.col("uid"), one, zero, none)
            .unionByName(_board_rows(given, none, zero, F.coalesce("tracked", zero), none))
            .unionByName(_board_rows(timed[2], none, zero, zero, F.struct("ts", "seq", "heat", "followers"))))
    per_uid = rows.groupBy("room_id", F.window("ts", every).alias("w"), "uid").agg(
        F.sum("messages").alias("messages"), F.sum("gifts").alias("gifts"), F.max("counters").alias("counters"), F.count("room_id").alias("n"))
    board = per_uid.groupBy("room_id", "w").agg(F.sum("messages").alias("messages"), F.count("uid").alias("chatters"), F.sum("gifts").alias("gifts"),
                                                F.max("counters").alias("counters"), F.sum("n").alias("n"))
    return board.filter("n > 0 AND (messages > 0 OR gifts > 0 OR counters IS NOT NULL)").select(
        "room_id", F.col("w.start").alias("window_start"), "messages", "chatters", "gifts", F.col("counters.heat").alias("heat"), F.col("counters.followers").alias("followers"))


def run_to_table(stream_df: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append a streaming aggregate to a Parquet table, checkpointed."""
    w = (stream_df.writeStream.format("parquet").outputMode("append")
         .option("path", out).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
