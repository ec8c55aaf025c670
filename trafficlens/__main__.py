"""Run one job from the command line.

    python -m trafficlens analysis.top_districts /data/tables --show 8
    python -m trafficlens serving.serving_new_rows /data/tables --output /data/out/new_rows

JOB is ``<module>.<function>`` under ``trafficlens.plans``; the function
takes (spark, tables_dir). The result is written as Parquet to --output,
or shown with --show.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, func = job.rpartition(".")
    if not module or not func:
        raise SystemExit(f"job must look like module.function, got {job!r}")
    return getattr(importlib.import_module(f"trafficlens.plans.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m trafficlens", description="Run one trafficlens job.")
    parser.add_argument("job", help="module.function under trafficlens.plans, e.g. analysis.top_districts")
    parser.add_argument("tables_dir", help="folder holding one Parquet dataset per table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"trafficlens {args.job}").getOrCreate()
    df = fn(spark, args.tables_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
