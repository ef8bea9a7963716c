"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are shipped to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` when it has at most ``max_rows`` rows.

    The count runs one small job over the dimension table. Past the bound the
    table is returned unhinted and Spark shuffles both sides (adaptive
    execution may still broadcast it if it turns out small at runtime).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
