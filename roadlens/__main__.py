"""Command line: ``python -m roadlens <job> <data_dir> [--show N] [--master URL]``.

Runs one job from ``roadlens.jobs`` and prints its result.  A job whose
quality gate fails exits with status 1 after printing the per-rule results.
"""

from __future__ import annotations

import argparse
import sys

from roadlens import jobs, pipelines_cli
from roadlens.operators.quality import QualityGateError
from roadlens.session import build_session

# Jobs that publish only what passes a quality gate, and raise its error if asked to.
GATED_JOBS = ("warehouse_refresh", "mart_refresh", "clean_warehouse_release")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens")
    parser.add_argument("job", metavar="JOB", choices=sorted(jobs.JOBS) + sorted(pipelines_cli.COMMANDS),
                        help="a job of roadlens.jobs, or warehouse-refresh, mart-refresh, mart-stream")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=50)
    parser.add_argument("--master", default=None)
    args, rest = parser.parse_known_args(argv)
    spark = build_session(f"roadlens-{args.job}", master=args.master)
    if args.job in pipelines_cli.COMMANDS:
        return pipelines_cli.COMMANDS[args.job](spark, args.data_dir, rest)
    job = jobs.JOBS[args.job]
    try:
        result = job(spark, args.data_dir, strict=True) if args.job in GATED_JOBS else job(spark, args.data_dir)
    except QualityGateError as failed:
        pipelines_cli.report_failure(failed)
        return 1
    if args.job == "quality_gate":
        result = spark.createDataFrame(result.collect(), result.schema)  # one row, evaluated once
    result.show(args.show, truncate=False)
    return int(args.job == "quality_gate" and not result.first()["passed"])


if __name__ == "__main__":
    sys.exit(main())
