"""Fixed-width histograms per group that count every value, empty bins included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(values: DataFrame, keys: Sequence[str], value: str, width: int,
              count_name: str, drop_tail: bool = False) -> DataFrame:
    """Bins ``lo + w*i <= x < lo + w*(i+1)`` for i in ``0..floor((hi-lo)/w)`` per group.

    Values are first reduced to (group, value, count) with map-side
    combining, so the later steps only see the distinct values of each group
    (a few dozen levels), however many rows a hot group holds.

    ``drop_tail=True`` reproduces bin edges ``lo, lo+w, ... < hi``: there are
    ``nb = ceil((hi-lo)/w) - 1`` bins, the last one closed, and values past
    ``lo + nb*w`` (the maximum among them) are not counted; a group with
    ``nb < 1`` has no bins.
    """
    keys = list(keys)
    per_value = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    bounds = per_value.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    if drop_tail:
        bounds = bounds.withColumn("_nb", (F.ceil(span / F.lit(width)) - 1).cast("int"))
        last = F.col("_nb") - 1
    else:
        bounds = bounds.withColumn("_nb", (F.floor(span / F.lit(width)) + 1).cast("int"))
        last = F.col("_nb") - 1
    raw_bin = F.floor((F.col(value) - F.col("_lo")) / F.lit(width)).cast("int")
    binned = per_value.join(bounds, keys)
    if drop_tail:
        binned = binned.filter(F.col(value) <= F.col("_lo") + F.col("_nb") * F.lit(width))
    binned = (
        binned.withColumn("bin", F.least(raw_bin, last))
        .groupBy(*keys, "bin")
        .agg(F.sum("_n").alias(count_name))
    )
    bins = bounds.filter(F.col("_nb") >= 1).select(
        *keys,
        "_lo",
        F.explode(F.sequence(F.lit(0), last)).alias("bin"),
    )
    return (
        bins.join(binned, keys + ["bin"], "left")
        .select(
            *keys,
            "bin",
            (F.col("_lo") + F.col("bin") * F.lit(width)).cast("int").alias("bin_start"),
            (F.col("_lo") + (F.col("bin") + F.lit(1)) * F.lit(width)).cast("int").alias("bin_end"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        )
    )
