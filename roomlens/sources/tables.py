"""Typed access to the landed Parquet tables.

Each table is read with ``spark.read.parquet``; callers select the columns
they need so that Catalyst prunes the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "chat_messages",
    "gift_events",
    "room_samples",
    "room_info",
    "feed_chunks",
    "log_lines",
    "room_pages",
    "lexicon",
    "gift_prices",
)

# Event timestamps are stored as UTC instants; keep them as TIMESTAMP so that
# watermarks and windows work on them directly.
_TS_COLUMNS = {"ts", "fetched_at", "recv_ts"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root``."""
    df = spark.read.parquet(table_path(root, name))
    for field in df.schema.fields:
        if field.name in _TS_COLUMNS and field.dataType.typeName() == "timestamp_ntz":
            # Wall-clock values are UTC: re-express them in the session zone, then as instants.
            wall = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(field.name))
            df = df.withColumn(field.name, wall.cast("timestamp"))
    return df


def chat(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_messages")


def gift_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gift_events")


def room_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "room_samples")


def room_info(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "room_info")


def feed_chunks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_chunks")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def room_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "room_pages")


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon")


def gift_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gift_prices")
