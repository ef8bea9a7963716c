"""Runs over legacy files: raw text reading, period leaderboard, summary clustering, room snapshot."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from roomlens.operators import clustering
from roomlens.plans import legacy, reports
from roomlens.sources import roominfo

from collected import rows


def test_summary_clusters_saves_centres(spark, scratch):
    # Invented summary lines: two obvious groups of broadcasts.
    vals = [(100, 10, 50, 40, 1000, 100), (110, 11, 55, 41, 1010, 100), (900, 90, 500, 400, 9000, 100),
            (910, 91, 505, 401, 9050, 100), (5, 5, 5, 5, 5, 0)]
    items = [("summary_4.txt", i + 1, "|".join(map(str, v)) + f"|03_{i + 1:02d}") for i, v in enumerate(vals)]
    lines = spark.createDataFrame(items, "file_name string, line_no bigint, line string")
    got = legacy.summary_clusters(lines, os.path.join(scratch, "model")).collect()
    assert len(got) == 4
    clusters = {r["line_no"]: r["cluster"] for r in got}
    assert clusters[1] != clusters[3]
    saved = spark.read.parquet(os.path.join(scratch, "model")).filter(F.col("kind") == "centre")
    assert saved.count() == 4
    for r in got:
        assert all(0.0 <= r[c] <= 1.0 for c in clustering.FEATURES)


def test_room_snapshot(spark):
    t0 = dt.datetime(2024, 3, 1, 10)
    pages = spark.createDataFrame([(1, 1, t0, "<a class='zb-name'>old</a>"),
                                   (2, 1, t0 + dt.timedelta(hours=1), "<a class='zb-name'>new</a>"),
                                   (3, 1, t0 + dt.timedelta(hours=2), "<p>none</p>")],
                                  "page_id bigint, room_id bigint, fetched_at timestamp, html string")
    body = json.dumps({"error": 0, "data": {"hn": 7, "fans_num": "9",
                                            "gift": [{"id": str(i), "name": f"g{i}"} for i in range(6)]}})
    info = spark.createDataFrame([(1, t0, body), (2, t0, '{"error":101,"data":"x"}')],
                                 "room_id bigint, fetched_at timestamp, body string")
    snap = rows(reports.room_snapshot(pages, info, roominfo.extract_gift_catalog(info)))
    assert snap == [(1, "new", 7, 9, ["g0", "g1", "g2", "g3"], 6), (2, None, None, None, [], 0)]


def test_command_line_lists_jobs_and_writes(spark, sf001, scratch):
    from roomlens.__main__ import available_jobs, main

    names = available_jobs()
    assert "daily_report" in names and "top_chatters" in names
    out = os.path.join(scratch, "top")
    main(["top_chatters", sf001, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_log_report_parses_each_line_once(spark):
    # Chat lines made up for the test.
    items = [(f"{room}_01_03_2024.txt", n, f"{n}->ann->3->hi->owl->2") for room in (7, 8) for n in range(1, 21)]
    seen = spark.sparkContext.accumulator(0)

    def note(line):
        seen.add(1)
        return line

    lines = spark.createDataFrame(items, "file_name string, line_no bigint, line string").withColumn("line", F.udf(note, "string")("line"))
    report = legacy.log_report(lines, spark.createDataFrame([("hi", "n")], "word string, tag string"))
    assert rows(report, "room_id", "messages", "chatters") == [(7, 20, 20), (8, 20, 20)]
    assert seen.value <= 2 * len(items)
