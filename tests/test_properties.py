"""Properties that must hold whatever the data: partitioning, totals, shares, ranges."""

from pyspark.sql import functions as F

from roomlens.operators import text
from roomlens.plans import jobs
from roomlens.sources import tables as t

from collected import rows


def _chat(spark, root):
    return t.chat(spark, root).select("room_id", "day", "seq", "uid", "nickname", "level", "text", "badge",
                                      "badge_level")


def test_scaled_features_in_unit_range(spark, sf001):
    feats = jobs.scaled_features(spark, sf001)
    cols = ["f_messages", "f_growth", "f_revenue", "f_chatters", "f_heat"]
    lo_hi = feats.agg(*[F.min(c) for c in cols], *[F.max(c) for c in cols]).first()
    assert all(0.0 <= v <= 1.0 for v in lo_hi)
