"""Command line: run one job over a folder of tables.

    python -m quarry hit_parade /data/shop --show 20
    python -m quarry revenue_by_category /data/shop --output /data/reports/revenue

Without ``--output`` the first rows are printed; with it the whole result is written as
Parquet to that folder (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from quarry.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="quarry", description="Run one quarry job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("root", help="folder holding one <table>.parquet per table")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = table[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
