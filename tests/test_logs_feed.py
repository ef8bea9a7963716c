"""Legacy log parsing and the raw feed parser."""

import datetime as dt

from pyspark.sql import functions as F

from roomlens.sources import feed

from collected import rows


def _lines(spark, items):
    return spark.createDataFrame(items, "file_name string, line_no bigint, line string")


def _msg(body: bytes) -> bytes:
    # 12-byte header: two little-endian lengths, code 690, two zero bytes.
    n = (len(body) + 9).to_bytes(4, "little")
    return n + n + (690).to_bytes(2, "little") + b"\x00\x00" + body + b"\x00"


def test_feed_records_across_chunks(spark):
    # Made-up chat socket records.
    chat = _msg(b"type@=chatmsg/rid@=1/uid@=7/nn@=ann/txt@= hi /cid@=c/level@=9/sahf@=0/bnn@=owl/bl@=0/brid@=0/")
    gift = _msg(b"type@=dgb/rid@=1/gfid@=9/gs@=1/nn@=bob/level@=3/")
    bad = _msg("type@=chatmsg/uid@=8/nn@=x\xff/txt@=a\xffb/level@=2/bnn@=/bl@=0/".encode("latin-1"))
    short = _msg(b"type@=chatmsg/uid@=8/nn@=x/txt@=y/")
    tail = b"\x10\x00\x00\x00\x10\x00\x00\x00\xb2\x02\x00\x00type@=chatmsg/uid@=1"
    stream = chat + gift + bad + short + tail
    cuts = [0, 20, 21, 90, 200, len(stream) - 5, len(stream)]
    chunks = spark.createDataFrame(
        [(i + 1, 1, dt.datetime(2024, 3, 1, 0, i), stream[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))],
        "chunk_id bigint, room_id bigint, recv_ts timestamp, payload binary")
    recs = feed.feed_records(chunks)
    got = rows(feed.extract_chat(recs), "uid", "nickname", "level", "text", "badge", "badge_level", "color")
    assert got == [(7, "ann", 9, "hi", None, 0, None), (8, "x", 2, "ab", None, 0, None)]
    assert rows(feed.extract_gifts(recs), "gift_id", "nickname") == [("9", "bob")]
    assert sorted(r[3] for r in rows(feed.rejected_feed_records(recs))) == ["incomplete", "missing_field"]
    starts = rows(recs, "chunk_id", "rec_no")
    assert starts[0] == (1, 0)


def test_open_tail_keeps_unfinished_records(spark):
    chunks = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), b"a\x00b"), (2, 1, dt.datetime(2024, 1, 1), b"c"),
                                    (3, 2, dt.datetime(2024, 1, 1), b"d")],
                                   "chunk_id bigint, room_id bigint, recv_ts timestamp, payload binary")
    assert rows(feed.open_tail_chunks(chunks), "chunk_id") == [(1,), (2,), (3,)]
    assert feed.open_tail_chunks(chunks.filter(F.col("chunk_id") == 1)).count() == 1
    closed = spark.createDataFrame([(4, 3, dt.datetime(2024, 1, 1), b"x\x00")],
                                   "chunk_id bigint, room_id bigint, recv_ts timestamp, payload binary")
    assert feed.open_tail_chunks(closed).count() == 0
