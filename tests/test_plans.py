"""Physical-plan properties the jobs rely on at scale."""

import re

from roomlens.plans import jobs


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_chatters(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert re.search(r"ReadSchema: struct<room_id:bigint,day:date,uid:bigint,nickname:string>", plan)


def test_badge_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.badged_messages(spark, sf001))
    assert "GreaterThan(badge_level,0)" in plan
    assert "Not(EqualTo(badge,NONE))" in plan


def test_counts_aggregate_before_shuffling(spark, sf001):
    plan = _plan(jobs.chatter_count(spark, sf001))
    assert plan.count("HashAggregate") >= 4


def test_segmentation_shuffles_nothing_by_key(spark, sf001):
    seg = jobs._segmented(spark, sf001)
    plan = _plan(seg)
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_small_dimensions_are_broadcast(spark, sf001):
    plan = _plan(jobs.gift_revenue(spark, sf001))
    assert "BroadcastHashJoin" in plan
