"""Room counters, gift tracking and the room-info catalogue."""

import datetime as dt
import json

from roomlens.operators import gifts, room
from roomlens.sources import roominfo

from collected import rows

D = dt.date(2024, 3, 1)


def test_counters_follow_seq_not_storage_order(spark):
    # (heat, followers) samples stored out of order.
    df = spark.createDataFrame([(1, D, 3, 3, 110), (1, D, 1, 0, 100), (1, D, 4, 9, 105), (1, D, 2, 2, 98)],
                               "room_id bigint, day date, seq bigint, heat bigint, followers bigint")
    assert rows(room.follower_growth(df), "follower_growth") == [(5,)]
    assert rows(room.peak_heat(df), "peak_heat") == [(9,)]
    assert rows(room.median_heat(df), "median_heat") == [(2,)]
    assert rows(room.broadcast_minutes(df), "minutes") == [(15,)]
    assert rows(room.room_timeline(df), "idx", "minute", "heat") == [(0, 0, 0), (1, 5, 2), (2, 10, 3), (3, 15, 9)]


def test_median_heat_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, D, i, h, 0) for i, h in enumerate([1, 2, 4, 5])] +
                               [(2, D, i, h, 0) for i, h in enumerate([1, 2, 3, 6])],
                               "room_id bigint, day date, seq bigint, heat bigint, followers bigint")
    assert rows(room.median_heat(df), "room_id", "median_heat") == [(1, 3), (2, 2)]


def _body(ids, names=None, error=0):
    names = names or [f"g{i}" for i in ids]
    return json.dumps({"error": error, "data": {"hn": "5", "fans_num": 7,
                                                "gift": [{"id": i, "name": n} for i, n in zip(ids, names)]}})


def test_catalogue_and_tracking(spark):
    ts = dt.datetime(2024, 3, 1, 10, 0)
    info = spark.createDataFrame([
        (1, ts, _body(["1", "3"])),
        (1, ts + dt.timedelta(minutes=10), _body(["9", "7", "5", "3", "1", "7"], ["a", "b", "c", "d", "e", "bb"])),
        (1, ts + dt.timedelta(minutes=20), '{"error":0,"data":{"hn":"5","gift":[{"id":"4"'),
        (1, ts + dt.timedelta(minutes=30), '{"error":101,"data":"busy"}'),
    ], "room_id bigint, fetched_at timestamp, body string")
    prices = spark.createDataFrame([("a", 100), ("d", 5)], "gift_name string, price bigint")
    cat = roominfo.extract_gift_catalog(info, prices)
    assert rows(cat, "pos", "gift_id", "gift_name", "price") == [
        (0, "9", "a", 100), (1, "7", "bb", None), (2, "5", "c", None), (3, "3", "d", 5), (4, "1", "e", None)]
    events = spark.createDataFrame([(1, D, s, g, "ann") for s, g in enumerate(["9", "3", "1", "8", "9"])],
                                   "room_id bigint, day date, seq bigint, gift_id string, nickname string")
    tracked = gifts.tracked_gifts(events, cat)
    assert rows(tracked, "seq", "gift_id") == [(0, "9"), (1, "3"), (4, "9")]
    assert rows(gifts.gift_revenue(tracked, prices), "revenue", "unpriced") == [(205, 0)]
    samples = roominfo.extract_room_samples(info)
    assert rows(samples, "heat", "followers") == [(5, 7), (5, 7)]


def test_gift_counts_and_gifters(spark):
    df = spark.createDataFrame([(1, D, 1, "ann", "plane"), (1, D, 2, "ann", "plane"), (1, D, 3, "ann", "card"),
                                (1, D, 4, "bob", "card")],
                               "room_id bigint, day date, seq bigint, nickname string, gift_name string")
    assert rows(gifts.gift_counts(df), "gift_name", "n") == [("card", 2), ("plane", 2)]
    assert rows(gifts.top_gifters(df), "rank", "nickname", "gift_name", "n") == [
        (1, "ann", "plane", 2), (2, "ann", "card", 1), (3, "bob", "card", 1)]


def test_host_names(spark):
    # Made-up page fragments.
    pages = spark.createDataFrame([
        (1, 1, dt.datetime(2024, 1, 1), '<div class="zb-name">no</div><a class="x zb-name y" href="/1">\n  A &amp; B </a>'),
        (2, 1, dt.datetime(2024, 1, 1), "<a class='zb-name'>first</a><a class='zb-name'>second</a>"),
        (3, 1, dt.datetime(2024, 1, 1), '<a class="zb-names">no</a>'),
    ], "page_id bigint, room_id bigint, fetched_at timestamp, html string")
    assert rows(roominfo.extract_host_names(pages), "page_id", "host_name") == [(1, "A & B"), (2, "first"), (3, None)]


def test_gift_combos(spark):
    t0 = dt.datetime(2024, 3, 1, 12)
    rows_in = [(1, D, 1, t0, "9", "ann"), (1, D, 2, t0 + dt.timedelta(seconds=3), "9", "ann"),
               (1, D, 3, t0 + dt.timedelta(seconds=5), "7", "ann"), (1, D, 4, t0 + dt.timedelta(seconds=8), "9", "ann"),
               (1, D, 5, t0 + dt.timedelta(seconds=60), "9", "ann"), (1, D, 6, None, "9", "ann"),
               (1, D, 7, t0 + dt.timedelta(seconds=61), "9", "ann"), (1, D, 8, t0, "9", "bob")]
    df = spark.createDataFrame(rows_in, "room_id bigint, day date, seq bigint, ts timestamp, gift_id string, "
                                        "nickname string")
    assert rows(gifts.gift_combos(df), "nickname", "gift_id", "first_seq", "gifts") == [("ann", "9", 1, 3)]


def test_host_names_other_tag_and_supplied_minutes(spark):
    pages = spark.createDataFrame([(1, '<div class="ad">promo &lt;1&gt;</div><a class="ad">no</a>')],
                                  "page_id bigint, html string")
    assert rows(roominfo.extract_host_names(pages, tag="div", css_class="ad"), "host_name") == [("promo <1>",)]
    samples = spark.createDataFrame([(1, D, 1, 5, 0), (1, D, 2, 0, 0), (2, D, 1, 3, 0)],
                                    "room_id bigint, day date, seq bigint, heat bigint, followers bigint")
    given = spark.createDataFrame([(2, D, 99), (3, D, 7)], "room_id bigint, day date, minutes bigint")
    got = rows(room.broadcast_minutes(samples, supplied=given), "room_id", "minutes")
    assert got == [(1, 5), (2, 99), (3, 7)]


def test_host_names_in_odd_markup(spark):
    """Links in comments, other letter case, ``>`` within attributes and quoted markup, all made up."""
    pages = spark.createDataFrame([
        (1, '<!-- <a class="zb-name">old</a> --><a class="zb-name">new</a>'),
        (2, '<a class="ZB-NAME">no</a>'),
        (3, '<a title="x > y" class="zb-name">an <b>owl</b> &lt;3</a> later'),
        (4, """<div data-x="<a class='zb-name'>no</a>"></div><a title="class='zb-name'">no</a><A CLASS='a zb-name'>1 < 2</A>"""),
        (5, "")], "page_id bigint, html string")
    assert rows(roominfo.extract_host_names(pages), "page_id", "host_name") == [(1, "new"), (2, None), (3, "an owl <3"), (4, "1 < 2"), (5, None)]


def test_room_info_takes_only_valid_counters(spark):
    body = lambda hn, more="": f'{{"error":0,"data":{{"hn":{hn},"fans_num":"12"}}}}{more}'
    bodies = [body(5), body('"6"'), body(-7), body('"-7"'), body('"+7"'), body(1.5), body(8, " x"), body(8, "{}"), body("true"), body("null"), body(9, " \n"),
              '{"error":0,"data":[1]}', '{"error":101,"data":"x"}', '{"error":0', ""]
    info = spark.createDataFrame([(k, dt.datetime(2024, 1, 1), b) for k, b in enumerate(bodies)], "room_id bigint, fetched_at timestamp, body string")
    assert rows(roominfo.extract_room_samples(info), "room_id", "heat", "followers") == [(0, 5, 12), (1, 6, 12), (2, -7, 12), (10, 9, 12)]
