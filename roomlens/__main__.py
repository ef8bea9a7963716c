"""Run one job from the command line.

    python -m roomlens JOB ROOT [--out PATH] [--place PATH] [--format parquet|json|csv] [--master local[8]]

JOB is a function of ``roomlens.plans.jobs`` (for example ``daily_report`` or
``top_chatters``), ROOT the folder holding the landed Parquet tables. The
result is written to PATH, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from roomlens.plans import jobs
from roomlens.session import apply_job_conf, build_session


def available_jobs() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) in (["spark", "root"], ["spark", "root", "place"]))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m roomlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("root", help="folder with the landed Parquet tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--place", help="where jobs that write keep their results; a rerun replaces its own days")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--master", default=None, help="Spark master; omit to use the cluster's")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master) if args.master else build_session_from_cluster()
    df = getattr(jobs, args.job)(spark, args.root, *([args.place] if args.place else []))
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(args.rows, truncate=80)


def build_session_from_cluster():
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("roomlens").getOrCreate()
    apply_job_conf(spark)
    return spark


if __name__ == "__main__":
    main()
