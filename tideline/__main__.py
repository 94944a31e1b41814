"""Run one job from the command line.

    python -m tideline JOB BASE_DIR [--out FOLDER] [--show N]

Reads the job's tables from ``BASE_DIR/<table>.parquet``. With ``--out`` the
result is written there as Parquet; otherwise the first ``--show`` rows are
printed. Streaming jobs need ``spark.checkpoint.dir`` set to a folder all
executors can reach (for example with ``--conf`` on ``spark-submit``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tideline.plans import JOBS
from tideline.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tideline", description="Run one tideline job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"tideline-{args.job}").getOrCreate())
    result = JOBS[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
