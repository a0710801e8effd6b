"""Run one rentlens job from the command line.

    python -m rentlens rent_by_region /data/housing --show 20
    python -m rentlens listings_per_region /data/housing --output /data/out/counts
    python -m rentlens --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rentlens.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rentlens", description="Run a rentlens job over a table folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet (fails if it exists)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = SparkSession.builder.appName(f"rentlens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
