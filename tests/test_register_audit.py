"""The register of nicknames over several runs, and summaries checked against logs. All rows are made up for the tests."""

import datetime as dt
import os

from roomlens.plans import legacy, register

from collected import rows


def test_register_does_not_depend_on_runs(spark, scratch):
    day = lambda n: dt.date(2024, 3, n)
    names = [(1, 1, "ann"), (1, 2, "ann"), (2, 3, "ann"), (2, 4, "Ann"), (3, 5, "ann"), (5, 6, "ann")]
    chat = spark.createDataFrame([(7, day(d), s, n, s) for d, s, n in names] + [(8, day(2), 4, "ann", 1)] * 2, "uid bigint, day date, seq bigint, nickname string, level int")
    want = [(7, 1, "ann", day(1), day(2), 3, 3), (7, 2, "Ann", day(2), day(2), 1, 4), (7, 3, "ann", day(3), day(5), 2, 6), (8, 1, "ann", day(2), day(2), 2, 1)]
    for k, runs in enumerate((["day > '2024-03-02'", "day <= '2024-03-02'", "day > '2024-03-02'"], ["day = '2024-03-02'", "true"], ["true"])):
        for days in runs:
            register.update(chat.where(days), os.path.join(scratch, str(k)))
        assert rows(register.read(spark, os.path.join(scratch, str(k)))) == want


def test_summaries_against_logs(spark):
    files = {"5_02_03_2023.txt": ["1->a->3->old->NONE->0"], "5_02_03_2024.txt": ["1->a->3->hi->NONE->0", "1->a->3->yo->NONE->0", "bad"],
             "5_02_03_2024gift.txt": ["a->Plane", "b->Unknown"], "5_02_03_2024room.txt": ["10|100", "20|90"],
             "summary_5.txt": ["2|-10|7|1|15|10|03_02", "3|0|0|0|0|0|03_09"]}
    lines = spark.createDataFrame([(f, n + 1, x) for f, ls in files.items() for n, x in enumerate(ls)], "file_name string, line_no bigint, line string")
    prices = spark.createDataFrame([("Plane", 6)], "gift_name string, price bigint")
    got = {(r.line_no, r.measure): (r.day, r.recorded, r.logged, r.agrees) for r in legacy.audit_summaries(lines, prices).collect()}
    day = dt.date(2024, 3, 2)
    assert got == {(1, "messages"): (day, 2, 2, True), (1, "follower_growth"): (day, -10, -10, True), (1, "revenue"): (day, 7, 6, False),
                   (1, "chatters"): (day, 1, 1, True), (1, "median_heat"): (day, 15, 15, True)} | {
                       (2, m): (None, 3 if m == "messages" else 0, None, None) for m in legacy.AUDITED}
