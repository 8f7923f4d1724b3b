"""Command line: jobs print, pipelines exit 1 when a quality rule fails."""

from __future__ import annotations

from roadlens.__main__ import main
from roadlens.sources.versioned import current_version


def test_job_runs(spark, small_dir, capsys):
    assert main(["top_crash_hours", small_dir, "--show", "5"]) == 0
    assert "crash_hour" in capsys.readouterr().out


def test_failed_gate_exits_1_and_publishes_nothing(spark, small_dir, scratch, capsys):
    target = f"{scratch}/warehouse"
    status = main(["warehouse-refresh", small_dir, "--target", target, "--history", f"{scratch}/history"])
    assert status == 1
    assert "rule_id" in capsys.readouterr().out
    assert current_version(spark, target) is None
    assert spark.read.parquet(f"{scratch}/history").count() == 17


def test_mart_refresh_publishes(spark, small_dir, scratch, capsys):
    from roadlens.sources.readers import DataDir
    from roadlens.sources.versioned import publish
    d = DataDir(spark, small_dir)
    warehouse = f"{scratch}/warehouse"
    publish(spark, [("date", d.calendar_dim()), ("roadway", d.road_dim()), ("crash", d.crash_fact())],
            warehouse)
    assert main(["mart-refresh", small_dir, "--warehouse", warehouse, "--target", f"{scratch}/marts"]) == 0
    assert current_version(spark, f"{scratch}/marts") is not None


def test_csv_feed_refresh_publishes_warehouse_and_marts(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from roadlens.sources.versioned import read_current
    from tests.rows import FIXED_CASES, feed
    rows = [r for r in FIXED_CASES if r["crash_record_id"] != "6"]
    # All crashes fall in 2024, inside the stored year bounds, and no roadway key is NULL.
    feed(spark, rows).write.option("header", "true").csv(f"{scratch}/feed_csv")
    target, marts = f"{scratch}/warehouse", f"{scratch}/marts"
    status = main(["warehouse-refresh", small_dir, "--target", target, "--marts", marts,
                   "--feed", f"{scratch}/feed_csv", "--feed-format", "csv"])
    assert status == 0
    assert read_current(spark, target, "crash").count() == 5
    assert read_current(spark, marts, "crash_time").agg(F.sum("total_crashes")).first()[0] == 5


def test_learned_rules_let_a_recent_feed_pass(spark, small_dir, scratch):
    from roadlens.plans import pipelines
    from roadlens.sources.readers import DataDir
    from roadlens.sources.versioned import current_version
    d = DataDir(spark, small_dir)
    # The stored year bounds stop at 2024; bounds learned from the feed admit its 2025 days.
    learned = f"{scratch}/learned_rules"
    pipelines.rule_suite_build(spark, d.crash_reports(), d.quality_rules(), learned)
    history = f"{scratch}/history"
    status = main(["warehouse-refresh", small_dir, "--target", f"{scratch}/w", "--rules", learned,
                   "--history", history])
    outcome = {r["rule_id"]: r["success"] for r in spark.read.parquet(history).collect()}
    assert outcome[10] is True                      # year range, learned
    assert not all(outcome[i] for i in (14, 15, 16, 17))  # roadway rows with NULL attributes remain
    assert status == 1 and current_version(spark, f"{scratch}/w") is None
