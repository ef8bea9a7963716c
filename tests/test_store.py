"""Results at a lasting place: reruns, ended runs, and reports on a folder of logs. All log lines are made up for the test."""

import datetime as dt
import os

import pytest

from collected import rows
from roomlens.plans import jobs

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 4, 2)
SCHEMA, KEYS = "room_id bigint, day date, n bigint", ["room_id", "day"]


def test_daily_report_twice_at_one_place(spark, data_root, scratch):
    root, place = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "daily")
    first = jobs.daily_report(spark, root, place)
    days = first.count()
    again = jobs.daily_report(spark, root, place)
    assert again.count() == days == again.select("room_id", "day").distinct().count()
