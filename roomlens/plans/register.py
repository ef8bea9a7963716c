"""A lasting register of chatters' nicknames, brought up to date by ranges of days.

What is kept is each chatter's names within each day. A run replaces its days as a whole, so runs may come in any order and be
repeated; stretches that go on from day to day are joined when the register is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomlens.sources import store

SCHEMA = "uid bigint, nickname string, first_seq bigint, last_seq bigint, messages bigint, level int, day date"


def _numbered(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``name_no``: stretches of equal nicknames within ``keys``, counted from 1."""
    by = Window.partitionBy(*keys).orderBy(order)
    new = ~F.col("nickname").eqNullSafe(F.lag("nickname").over(by)) | (F.row_number().over(by) == 1)
    marked = rows.withColumn("_new", new.cast("int"))
    return marked.withColumn("name_no", F.sum("_new").over(by.rowsBetween(Window.unboundedPreceding, 0)).cast("int")).drop("_new")


def update(chat: DataFrame, place: str) -> None:
    """Bring the register at ``place`` up to date with ``chat``, which holds all rows of the days it has any of."""
    days = _numbered(chat.select("uid", "day", "seq", "nickname", "level"), ["uid", "day"], "seq")
    names = days.groupBy("uid", "day", "name_no").agg(
        F.first("nickname").alias("nickname"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("messages"), F.max_by("level", "seq").alias("level"))
    columns = [field.split()[0] for field in SCHEMA.split(", ")]
    store.replace(names.select(*columns).repartition("day"), place, ["day"])


def read(spark: SparkSession, place: str) -> DataFrame:
    """Every name that each chatter has used, in order: first and last day, messages and the last level."""
    names = _numbered(store.read(spark, place, SCHEMA, ["day"]), ["uid"], "first_seq")
    return names.groupBy("uid", "name_no").agg(
        F.first("nickname").alias("nickname"), F.min("day").alias("since"), F.max("day").alias("until"),
        F.sum("messages").alias("messages"), F.max_by("level", "last_seq").alias("level"))


CHATTER_REGISTER_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq) AS pos FROM chat_messages),
m AS (SELECT *, CAST((pos = 1 OR lag(nickname) OVER (PARTITION BY uid ORDER BY pos) <> nickname) AS INTEGER) AS new FROM n),
s AS (SELECT *, CAST(sum(new) OVER (PARTITION BY uid ORDER BY pos) AS INTEGER) AS name_no FROM m)
SELECT uid, name_no, first(nickname), arg_min(day, pos), arg_max(day, pos), count(*), arg_max(level, pos) FROM s GROUP BY uid, name_no
"""
