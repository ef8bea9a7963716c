"""Small cases at the edges: stray bytes, line ends, late gifts, the last week of data."""

import datetime as dt

from pyspark.sql import functions as F

from roomlens.functions.columns import int_or_null, strip_one_cr
from roomlens.operators.audience import chatter_retention
from roomlens.operators.gifts import gift_combos
from roomlens.sources.feed import utf8_dropping_invalid


def test_any_stray_byte_is_deleted(spark):
    raw = [b"a" + bytes([b]) + "\u00e9\u4e2d".encode() for b in range(0x80, 0x100)]
    df = spark.createDataFrame([(bytearray(x),) for x in raw], "b binary")
    got = df.select(utf8_dropping_invalid(F.decode("b", "ISO-8859-1")).alias("t")).collect()
    assert {r.t for r in got} == {"a\u00e9\u4e2d"}


def test_one_line_end_goes_and_numbers_are_whole(spark):
    df = spark.createDataFrame([("x->3\r\r",), ("7\r",), ("7",)], "s string")
    assert [tuple(r) for r in df.select(strip_one_cr("s"), int_or_null("s")).collect()] == [("x->3\r", None), ("7", None), ("7", 7)]


def test_late_gift_breaks_a_combo(spark):
    at = lambda s: dt.datetime(2024, 3, 1, 12, 0, s)
    rows = [(1, dt.date(2024, 3, 1), i, at(s), "n", "g") for i, s in enumerate([40, 45, 5, 10])]
    got = gift_combos(spark.createDataFrame(rows, "room_id long, day date, seq long, ts timestamp, nickname string, gift_id string")).collect()
    assert sorted((r.first_seq, r.gifts) for r in got) == [(0, 2), (2, 2)]


def test_last_week_has_no_share(spark):
    rows = [(1, 5, dt.date(2024, 3, d)) for d in (1, 2, 9, 10)]
    got = {r.day.day: r.share for r in chatter_retention(spark.createDataFrame(rows, "room_id long, uid long, day date")).collect()}
    assert got == {1: 1.0, 2: 1.0, 9: None, 10: None}
