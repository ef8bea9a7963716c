"""The watermark's delay where arrival numbers are far apart."""

import datetime as dt

from pyspark.sql import functions as F

from collected import rows
from roomlens.streaming import delay


def test_watermark_delay_of_widely_spread_arrival_numbers(spark):
    start = dt.datetime(2024, 3, 1)
    late = lambda k: 90 if k % 50 == 49 else 0
    items = [((k << 45) + k, start + dt.timedelta(minutes=k - late(k))) for k in range(1000)]
    rows_ = spark.createDataFrame(items, "seq bigint, ts timestamp")
    tops = rows_.select(F.expr(f"seq div {delay.BLOCK}").alias("block"), F.unix_micros("ts").alias("top"))
    assert tops.select("block").distinct().count() == 1000  # each row is a block of its own
    levels = delay.block_levels(tops)
    assert levels[-1].count() < 5
    newest, lags = start, []
    for _, ts in items:
        lags.append(max(0, (newest - ts).total_seconds() // 60))
        newest = max(newest, ts)
    want = [(p, d := min(m for m in set(lags) if sum(x <= m for x in lags) * 1000 >= len(lags) * p), sum(x > d for x in lags)) for p in delay.KEPT_PERMILLE]
    for block in (delay.BLOCK, 64):
        assert rows(delay.watermark_delay(rows_, block=block)) == want
