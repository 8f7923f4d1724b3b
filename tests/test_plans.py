"""Physical plans: no Python in the hot path, pruned scans, broadcast dimensions."""

from __future__ import annotations

import contextlib
import io

import pytest

from roadlens import jobs

# Jobs that write (stages, exports, versions, streams) are covered by their own tests.
WRITING = {"crash_report_ingest", "crash_rejects", "mart_csv_export", "validation_history",
           "rule_suite_build", "warehouse_refresh", "mart_refresh", "full_refresh_load",
           "warehouse_snapshot", "mart_refresh_stream", "factor_mart_stream", "daily_trend_stream",
           "mart_reconciliation", "warehouse_incremental_load", "warehouse_monthly_refresh", "mart_change_feed",
           "corrected_marts_stream", "clean_warehouse_release", "initialize_warehouse", "warehouse_duplicate_removal",
           "feed_text_standardisation", "numeric_quantile_profile", "fatal_crash_odds"}
READ_ONLY = sorted(set(jobs.JOBS) - WRITING)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plans(spark, small_dir, name):
    plan = plan_of(jobs.JOBS[name](spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_the_grouped_column(spark, small_dir):
    plan = plan_of(jobs.crashes_by_hour(spark, small_dir))
    assert "ReadSchema: struct<crash_hour:int>" in plan
    assert "partial_count" in plan


def test_fact_build_broadcasts_and_pushes_filters(spark, small_dir):
    plan = plan_of(jobs.crash_fact_build(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(trafficway_type), IsNotNull(alignment)" in plan
    # The fact rows themselves are never shuffled: the only hash exchange feeds the
    # per-partition offset table.
    hash_exchanges = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
    assert hash_exchanges and all("__part" in line for line in hash_exchanges), hash_exchanges


def test_only_crashes_with_several_reports_are_shuffled(spark, small_dir):
    plan = plan_of(jobs.latest_reports(spark, small_dir))
    assert "Join type: LeftSemi" in plan and "Join type: LeftAnti" in plan, plan
    assert "SortMergeJoin" not in plan, plan


def test_marts_broadcast_their_dimensions(spark, small_dir):
    for name in ("crash_time_mart", "crash_factors_mart"):
        plan = plan_of(jobs.JOBS[name](spark, small_dir))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan
