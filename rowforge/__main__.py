"""Run one job and write its result as Parquet.

    python -m rowforge JOB TABLES_DIR OUTPUT_DIR
    spark-submit --py-files rowforge.zip -m rowforge JOB TABLES_DIR OUTPUT_DIR

``python -m rowforge --list`` prints each job's name and what it computes.  The session comes from
the environment (``spark-submit`` settings or Spark defaults); set
``spark.checkpoint.dir`` to a folder the whole cluster can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rowforge.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowforge", description="Run a rowforge job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output_dir", nargs="?", help="new folder for the Parquet result")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list:
        for name, job in catalog.items():
            print(f"{name}: {job.__doc__.strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("JOB, TABLES_DIR and OUTPUT_DIR are required")
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"rowforge-{args.job}").getOrCreate()
    catalog[args.job](spark, args.tables_dir).write.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
