"""Reports agree with the queries they are assembled from."""

import datetime as dt

from pyspark.sql import functions as F

from roomlens.plans import jobs, reports
from roomlens.sources import tables as t

from collected import rows


def test_daily_report_agrees_with_parts(spark, sf001):
    chat = t.chat(spark, sf001).select("room_id", "day", "seq", "uid", "nickname", "level", "text", "badge",
                                       "badge_level")
    tracked = jobs.tracked_gifts_of(spark, sf001)
    samples = t.room_samples(spark, sf001).select("room_id", "day", "seq", "heat", "followers")
    rep = {(r["room_id"], r["day"]): r for r in
           reports.daily_report(chat, tracked, samples, t.lexicon(spark, sf001)).collect()}
    for r in jobs.message_count(spark, sf001).collect():
        assert rep[(r["room_id"], r["day"])]["messages"] == r["messages"]
    for r in jobs.median_heat(spark, sf001).collect():
        assert rep[(r["room_id"], r["day"])]["median_heat"] == r["median_heat"]
    for r in jobs.leading_badge(spark, sf001).collect():
        assert rep[(r["room_id"], r["day"])]["leading_badge"] == r["badge"]
    tops = {}
    for r in jobs.top_chatters(spark, sf001).collect():
        tops.setdefault((r["room_id"], r["day"]), []).append((r["rank"], r["uid"], r["nickname"], r["messages"]))
    for k, v in tops.items():
        assert [tuple(x) for x in rep[k]["top_chatters"]] == [x[1:] for x in sorted(v)]
    kws = {}
    for r in jobs.textrank_keywords(spark, sf001).collect():
        kws.setdefault((r["room_id"], r["day"]), []).append((r["rank"], r["word"]))
    for k, v in kws.items():
        assert rep[k]["keywords"] == [w for _r, w in sorted(v)]
    for r in jobs.gift_counts(spark, sf001).collect():
        assert (r["gift_name"], r["n"]) in [tuple(x) for x in rep[(r["room_id"], r["day"])]["gift_counts"]]


def test_daily_counts_sum_to_period_counts(spark, sf001):
    chat = t.chat(spark, sf001).select("room_id", "day", "seq", "uid", "nickname")
    tracked = jobs.tracked_gifts_of(spark, sf001)
    samples = t.room_samples(spark, sf001).select("room_id", "day", "seq", "heat", "followers")
    per = reports.period_report(chat, tracked, samples, t.gift_prices(spark, sf001))
    daily = jobs.message_count(spark, sf001).groupBy("room_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("messages").alias("messages"))
    assert rows(per.filter(F.col("messages").isNotNull()), "room_id", "month", "messages") == rows(daily)
    rev = jobs.gift_revenue(spark, sf001).groupBy("room_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("revenue").alias("revenue"))
    assert rows(per.filter(F.col("revenue").isNotNull()), "room_id", "month", "revenue") == rows(rev)


def test_broadcast_summary_matches_parts(spark, sf001):
    s = {(r["room_id"], r["day"]): r for r in jobs._summary(spark, sf001).collect()}
    for r in jobs.follower_growth(spark, sf001).collect():
        if (r["room_id"], r["day"]) in s:
            assert s[(r["room_id"], r["day"])]["follower_growth"] == float(r["follower_growth"])
    for r in jobs.chatter_count(spark, sf001).collect():
        assert s[(r["room_id"], r["day"])]["chatters"] == float(r["chatters"])
    assert all(v["label"] == v["day"].strftime("%m_%d") for v in s.values())
