"""Streams against batch results across restarts, and the text exports."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from roomlens.plans import reports
from roomlens.sources import feed, roominfo
from roomlens.streaming import ingest, totals

from collected import rows


def _land(df, order, dest, slices):
    ranged = df.repartitionByRange(slices, order).withColumn("_s", F.spark_partition_id()).cache()
    for i in range(slices):
        ranged.filter(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(dest)
    ranged.unpersist()


def test_ingest_stream_restart_equals_batch(spark, sf001, scratch):
    chunks = spark.read.parquet(f"{sf001}/feed_chunks.parquet")
    first, second = chunks.filter(F.col("chunk_id") <= 150), chunks.filter(F.col("chunk_id") > 150)
    landed = os.path.join(scratch, "landed")
    catalog = roominfo.extract_gift_catalog(spark.read.parquet(f"{sf001}/room_info.parquet"))
    _land(first, "chunk_id", landed, 3)
    ingest.start_ingest_stream(spark, landed, catalog, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    ingest.start_ingest_stream(spark, landed, catalog, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    _land(second, "chunk_id", landed, 3)
    ingest.start_ingest_stream(spark, landed, catalog, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = rows(ingest.read_landed_chat(spark, f"{scratch}/out"))
    want = rows(feed.extract_chat(feed.feed_records(chunks), with_day=True).select(*ingest.CHAT_COLUMNS))
    assert got == want
    ingest.ingest_batch(chunks, catalog, f"{scratch}/batch")
    assert rows(ingest.read_landed_chat(spark, f"{scratch}/batch")) == got
    rejects = rows(ingest.read_stream_rejects(spark, f"{scratch}/out"))
    assert rejects and rejects == rows(spark.read.parquet(f"{scratch}/batch/rejects"))
    gift_cols = ("room_id", "chunk_id", "rec_no", "day", "gift_id", "nickname", "gift_name")
    streamed = spark.read.option("basePath", f"{scratch}/out/gifts").parquet(f"{scratch}/out/gifts")
    batched = spark.read.parquet(f"{scratch}/batch/gifts")
    assert rows(streamed, *gift_cols) == rows(batched, *gift_cols)


def _follow(spark, df, folder):
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_daily_totals_stream_restart(spark, sf001, scratch):
    chat = spark.read.parquet(f"{sf001}/chat_messages.parquet")
    landed, seen = os.path.join(scratch, "landed"), []
    _land(chat.filter(F.col("day") < "2024-04-01"), "seq", landed, 2)
    for step in range(4):
        if step == 2:
            _land(chat.filter(F.col("day") >= "2024-04-01"), "seq", landed, 2)
        if step == 3:
            totals.end_marker(chat, "ts").coalesce(1).write.mode("append").parquet(landed)
        totals.run_to_table(totals.daily_totals(_follow(spark, chat, landed)), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        seen.append(rows(spark.read.parquet(f"{scratch}/out")))
    assert 0 < len(seen[0]) == len(seen[1]) < len(seen[2]) < len(seen[3])
    _check_totals(seen[3], chat, "1 day", ["messages", "chatters"])


def _check_totals(got, chat, window, names):
    """Each count lies between the one over all rows that are on time and the one over all rows."""
    before = Window.orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    timed = chat.filter("ts IS NOT NULL").withColumn("late", F.coalesce(F.col("ts") < F.max("ts").over(before) - F.expr("INTERVAL 10 MINUTES"), F.lit(False)))
    count = lambda df: {(r.room_id, r.at): (r.n, r.u) for r in df.groupBy("room_id", F.window("ts", window).start.alias("at")).agg(F.count("*").alias("n"), F.count_distinct("uid").alias("u")).collect()}
    most, least = count(timed), count(timed.filter("NOT late"))
    found = {(r[0], dt.datetime.combine(r[1], dt.time()) if not isinstance(r[1], dt.datetime) else r[1]): r[2:4] for r in got if r[2]}
    assert len(found) == len([r for r in got if r[2]]) and set(least) <= set(found) <= set(most)
    for key, pair in found.items():
        assert all(a <= x <= b for a, x, b in zip(least.get(key, (0, 0)), pair, most[key])), (names, key)


def test_room_samples_stream(spark, sf001, scratch):
    info = spark.read.parquet(f"{sf001}/room_info.parquet")
    landed = os.path.join(scratch, "landed")
    _land(info, "fetched_at", landed, 4)
    totals.end_marker(info, "fetched_at").coalesce(1).write.mode("append").parquet(landed)
    totals.run_to_table(totals.room_samples_stream(_follow(spark, info, landed)), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(totals.room_samples_batch(info))


def test_live_board_from_three_streams(spark, sf001, scratch):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    tables = {name: read(name) for name in ("chat_messages", "gift_events", "room_samples")}
    catalog = roominfo.extract_gift_catalog(read("room_info"))
    for n, (name, df) in enumerate(tables.items()):
        _land(df, "seq", f"{scratch}/{name}", n + 2)  # streams at different speeds
    for ended in (False, True):
        if ended:
            for name, df in tables.items():
                totals.end_marker(df, "ts").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        board = totals.live_board(*[_follow(spark, df, f"{scratch}/{name}") for name, df in tables.items()], catalog)
        totals.run_to_table(board, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got, whole = rows(spark.read.parquet(f"{scratch}/out")), {r[:2]: r for r in rows(totals.live_board(*tables.values(), catalog))}
    assert len({r[:2] for r in got}) == len(got) > 0.9 * len(whole)
    assert sum(r == whole[r[:2]] for r in got) > 0.9 * len(whole)
    assert all(x <= y for r in got for x, y in zip(r[2:5], whole[r[:2]][2:5]))
    _check_totals(got, tables["chat_messages"], "5 minutes", ["messages", "chatters"])


def test_live_board_reads_the_catalog_once(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    board = totals.live_board(read("chat_messages"), read("gift_events"), read("room_samples"), roominfo.extract_gift_catalog(read("room_info")))
    assert sorted(os.path.basename(f) for f in board.inputFiles()) == ["chat_messages.parquet", "gift_events.parquet", "room_samples.parquet"]


def test_summary_lines(spark):
    d = dt.date(2024, 3, 7)
    s = spark.createDataFrame([(1, d, 10.0, -2.0, 0.0, 4.0, None, 300.0, "03_07")],
                              "room_id bigint, day date, messages double, follower_growth double, revenue double, "
                              "chatters double, median_heat double, minutes double, label string")
    assert rows(reports.summary_lines(s), "line") == [("10|-2|0|4||300|03_07",)]


def test_ingest_writes_one_file_for_each_room_and_day(spark, scratch):
    # Chat records made up for the test, one in each chunk.
    at = lambda k: dt.datetime(2024, 3, 1 + k % 2, 12)
    chunks = spark.createDataFrame([(k, k % 3, at(k), bytearray(f"type@=chatmsg/uid@={k}/nn@=ann/txt@=hi/level@=3/bnn@=/bl@=0/\0".encode())) for k in range(60)], ingest.CHUNK_SCHEMA)
    catalog = spark.createDataFrame([], "room_id bigint, pos int, gift_id string, gift_name string, price bigint")
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        ingest.ingest_batch(chunks, catalog, scratch)
    finally:
        spark.conf.set(merged, before)
    files = [[f for f in names if f.endswith(".parquet")] for _, _, names in os.walk(f"{scratch}/chat")]
    assert sorted(len(f) for f in files if f) == [1] * 6
    assert ingest.read_landed_chat(spark, scratch).count() == 60
