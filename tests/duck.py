"""DuckDB views over the Parquet tables, and row normalisation for comparisons."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("chat_messages", "gift_events", "room_samples", "room_info", "feed_chunks", "log_lines", "room_pages",
          "lexicon", "gift_prices")


def connect(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict(recursive=False).values())
    return v


def table(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
