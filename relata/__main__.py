"""Run one job over a data folder: ``python -m relata JOB DATA_DIR [--output PATH]``.

Without ``--output`` the first rows are printed; with it the result is written
as Parquet.  ``python -m relata --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from relata.jobs import available_jobs
from relata.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m relata", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no master is configured")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; use --list")
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession() or local_session(args.cores)
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
