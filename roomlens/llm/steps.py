"""Cut the lineage of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roomlens.session import new_run_dir


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the cluster's shared folder and read from there.

    The rows survive lost executors, later plans begin at the table, and Spark knows its size.
    """
    path = new_run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
