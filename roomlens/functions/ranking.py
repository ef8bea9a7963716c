"""Top-k per group.

``row_number() <= k`` over a window lets Spark insert a partial
``WindowGroupLimit`` below the shuffle, so each map task forwards at most k
rows per group: a hot room sends k rows, not all of its identities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..k per group of ``keys`` under a total order ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def sorted_struct_list(value: Column, order_field: str = "rank") -> Column:
    """Collect a bounded list of structs and sort it by ``order_field``."""
    return F.array_sort(F.collect_list(value), lambda a, b: F.when(a[order_field] < b[order_field], -1)
                        .when(a[order_field] > b[order_field], 1).otherwise(0))
