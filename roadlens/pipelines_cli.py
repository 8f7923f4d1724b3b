"""Scheduled pipelines with explicit targets, for the command line.

* ``warehouse-refresh DATA_DIR --target W [--marts M] [--history H] [--rules R] [--feed PATH --feed-format csv]``
  builds, gates and publishes the warehouse (then the marts); exits 1 when a rule fails.
* ``mart-refresh DATA_DIR --warehouse W --target M [--rules R]``
  rebuilds the marts from the published warehouse ``W``; exits 1 when a rule fails.
* ``mart-stream FEED_DIR --target M --checkpoint C [--interval "15 minutes"] [--glob G] [--rules R]
  [--feed-format csv]`` keeps both marts current as feed files arrive, gated by the
  mart suites when rules are given; runs until stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from roadlens.operators.quality import QualityGateError
from roadlens.plans import pipelines
from roadlens.sources.readers import DataDir, read_crash_reports, read_quality_rules
from roadlens.sources.versioned import read_together
from roadlens.streaming.marts import DEFAULT_INTERVAL, start_mart_streams


def _report(results) -> None:
    results.orderBy("rule_id").show(max(1, results.count()), truncate=False)


def report_failure(failed: QualityGateError) -> None:
    """Print the rules of a failed gate; if marts failed after their warehouse was published, its rules first."""
    if isinstance(failed, pipelines.MartGateError):
        _report(failed.warehouse_results)
    _report(failed.results)


def warehouse_refresh(spark: SparkSession, data_dir: str, argv: list[str]) -> int:
    p = argparse.ArgumentParser(prog="roadlens warehouse-refresh")
    p.add_argument("--target", required=True)
    p.add_argument("--marts", default=None)
    p.add_argument("--history", default=None)
    p.add_argument("--feed", default=None, help="raw feed path (default DATA_DIR/crash_reports.parquet)")
    p.add_argument("--feed-format", default="parquet")
    p.add_argument("--rules", default=None, help="rule table (default DATA_DIR/quality_rules.parquet)")
    a = p.parse_args(argv)
    d = DataDir(spark, data_dir)
    raw = read_crash_reports(spark, a.feed, a.feed_format) if a.feed else d.crash_reports()
    rules = read_quality_rules(spark, a.rules) if a.rules else d.quality_rules()
    try:
        results = pipelines.warehouse_refresh(spark, raw, rules, a.target, a.marts, a.history)
    except QualityGateError as failed:
        report_failure(failed)
        return 1
    _report(results)
    return 0


def mart_refresh(spark: SparkSession, data_dir: str, argv: list[str]) -> int:
    p = argparse.ArgumentParser(prog="roadlens mart-refresh")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--history", default=None)
    p.add_argument("--rules", default=None, help="rule table (default DATA_DIR/quality_rules.parquet)")
    a = p.parse_args(argv)
    rules = read_quality_rules(spark, a.rules) if a.rules else DataDir(spark, data_dir).quality_rules()
    try:
        results = pipelines.mart_refresh(spark, *read_together(spark, a.warehouse, "crash", "date", "roadway"),
                                         rules, a.target, a.history)
    except QualityGateError as failed:
        report_failure(failed)
        return 1
    _report(results)
    return 0


def mart_stream(spark: SparkSession, feed_dir: str, argv: list[str]) -> int:
    p = argparse.ArgumentParser(prog="roadlens mart-stream")
    p.add_argument("--target", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--interval", default=DEFAULT_INTERVAL)
    p.add_argument("--glob", default=None)
    p.add_argument("--feed-format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--rules", default=None, help="quality rule table (Parquet) to gate each publication")
    a = p.parse_args(argv)
    rules = read_quality_rules(spark, a.rules) if a.rules else None
    queries = start_mart_streams(spark, feed_dir, a.target, a.checkpoint, a.glob, interval=a.interval,
                                 fmt=a.feed_format, rules=rules)
    spark.streams.awaitAnyTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    return 0


COMMANDS = {"warehouse-refresh": warehouse_refresh, "mart-refresh": mart_refresh,
            "mart-stream": mart_stream}
