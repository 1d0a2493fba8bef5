"""Run one job from the command line.

    python -m cytocohort <job> <study_folder> [--out PATH] [--format parquet|csv] [--show N]

Under ``spark-submit`` the session comes from the submit options; run
directly, a local session is started.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .jobs import all_jobs
from .session import local_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job, and print or write its result."""
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="cytocohort", description="Run a cytocohort job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="study folder with one Parquet dataset per table")
    parser.add_argument("--out", help="write the result here (replacing it)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    spark = active if active is not None else local_session()
    result = jobs[args.job](spark, args.folder)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
