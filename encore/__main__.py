"""Run one job over a folder of landed tables.

    python -m encore <job> <data_dir> [--output PATH] [--show N]
    python -m encore --list

Spark settings come from the environment (spark-submit, spark-defaults), so
the same command runs locally or on a cluster. Jobs that keep outputs or
checkpoints write them under the folder named by spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from encore.jobs import JOBS

    parser = argparse.ArgumentParser(prog="encore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"encore-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
