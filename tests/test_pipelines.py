"""Pipelines: gated publication, full refresh, history, exports and snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.operators.quality import QualityGateError
from roadlens.plans import marts, pipelines, star
from roadlens.sources.readers import DataDir
from roadlens.sources.schemas import CRASH_TIME_SCHEMA
from roadlens.sources.versioned import current_version, publish, read_current
from tests.rows import FIXED_CASES, feed


def _rules(spark, data_dir, year_lo=2024.0, year_hi=2024.0):
    rules = DataDir(spark, data_dir).quality_rules()
    is_year = (F.col("column_name") == "year") & (F.col("rule_kind") == "between")
    return rules.select("rule_id", "suite_name", "rule_kind", "column_name",
                        F.when(is_year, F.lit(year_lo)).otherwise(F.col("min_value")).alias("min_value"),
                        F.when(is_year, F.lit(year_hi)).otherwise(F.col("max_value")).alias("max_value"),
                        "type_list")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_failed_gate_leaves_target_untouched(spark, small_dir, scratch):
    raw = feed(spark, FIXED_CASES)  # row 6 has a NULL road defect: the roadway suite fails
    target = f"{scratch}/warehouse"
    with pytest.raises(QualityGateError) as failed:
        pipelines.warehouse_refresh(spark, raw, _rules(spark, small_dir), target)
    results = {r["rule_id"]: r["success"] for r in failed.value.results.collect()}
    assert results[17] is False and len(results) == 17
    assert current_version(spark, target) is None
    # The failed run emptied the tables it had written for its uncommitted version.
    import glob
    for folder in glob.glob(f"{target}/*/version=*"):
        assert spark.read.parquet(folder).count() == 0


def test_successful_refresh_publishes_and_reruns_replace(spark, small_dir, scratch):
    raw = feed(spark, [r for r in FIXED_CASES if r["crash_record_id"] != "6"])
    rules = _rules(spark, small_dir)
    target, mart_target = f"{scratch}/warehouse", f"{scratch}/marts"
    results = pipelines.warehouse_refresh(spark, raw, rules, target, mart_target)
    assert results.count() == 17 and all(r["success"] for r in results.collect())
    first = {t: _sorted(read_current(spark, target, t)) for t in ("date", "roadway", "crash")}
    assert len(first["crash"]) == 5 and len(first["date"]) == 60 and len(first["roadway"]) == 3
    mart = read_current(spark, mart_target, "crash_time")
    assert mart.schema["crash_date"].dataType.typeName() == "date"
    assert mart.agg(F.sum("total_crashes")).first()[0] == 5
    v1 = current_version(spark, target)
    pipelines.warehouse_refresh(spark, raw, rules, target, mart_target)
    assert current_version(spark, target) > v1
    assert {t: _sorted(read_current(spark, target, t)) for t in first} == first


def test_mart_refresh_keeps_published_marts_on_failure(spark, small_dir, scratch):
    d = DataDir(spark, small_dir)
    target = f"{scratch}/marts"
    pipelines.mart_refresh(spark, d.crash_fact(), d.calendar_dim(), d.road_dim(), d.quality_rules(), target)
    before = _sorted(read_current(spark, target, "crash_factors"))
    broken_rules = d.quality_rules().withColumn(
        "column_name", F.when(F.col("rule_id") == 20, F.lit("no_such_column")).otherwise(F.col("column_name")))
    with pytest.raises(QualityGateError):
        pipelines.mart_refresh(spark, d.crash_fact(), d.calendar_dim(), d.road_dim(), broken_rules, target)
    assert _sorted(read_current(spark, target, "crash_factors")) == before


def test_full_refresh_twice_gives_same_rows(spark, odd_dir, scratch):
    raw = DataDir(spark, odd_dir).crash_reports()
    target = f"{scratch}/warehouse"
    first = _sorted(pipelines.full_refresh_load(spark, raw, target))
    crash_first = read_current(spark, target, "crash").agg(F.count(F.lit(1)), F.max("id")).first()
    second = _sorted(pipelines.full_refresh_load(spark, raw, target))
    assert first == second
    assert tuple(read_current(spark, target, "crash").agg(F.count(F.lit(1)), F.max("id")).first()) \
        == tuple(crash_first)


def test_validation_history_keeps_other_runs(spark, small_dir, scratch):
    d = DataDir(spark, small_dir)
    results = pipelines.checkpoint_results([("date", d.calendar_dim())], d.quality_rules())
    history = f"{scratch}/history"
    pipelines.record_history(results, history, "run-a")
    pipelines.record_history(results, history, "run-b")
    again = pipelines.record_history(results, history, "run-a")
    assert again.count() == 5
    stored = spark.read.parquet(history)
    assert stored.count() == 10
    assert {r[0] for r in stored.select("run_name").distinct().collect()} == {"run-a", "run-b"}


def test_csv_export_round_trip(spark, small_dir, scratch):
    d = DataDir(spark, small_dir)
    mart = marts.crash_time_mart(d.crash_fact(), d.calendar_dim())
    path = f"{scratch}/export"
    text = pipelines.export_csv(spark, mart, path)
    assert text.count() == mart.count() and set(text.columns) == set(mart.columns)
    pipelines.export_csv(spark, mart, path, single_file=True)
    typed = spark.read.option("header", "true").schema(CRASH_TIME_SCHEMA).csv(path)
    assert _sorted(typed) == _sorted(mart)


def test_snapshot_copies_equal_sources(spark, small_dir, scratch):
    d = DataDir(spark, small_dir)
    tables = [("crash", d.crash_fact()), ("roadway", d.road_dim()), ("date", d.calendar_dim())]
    counts = dict(tuple(r) for r in pipelines.warehouse_snapshot(spark, tables, scratch).collect())
    for name, df in tables:
        copy = spark.read.parquet(f"{scratch}/{name}")
        assert counts[name] == df.count()
        assert copy.schema == df.schema
        assert copy.exceptAll(df).count() == 0 and df.exceptAll(copy).count() == 0


def test_rule_suite_build_changes_only_year(spark, small_dir, scratch):
    raw = feed(spark, FIXED_CASES)
    rules = DataDir(spark, small_dir).quality_rules()
    learned = pipelines.rule_suite_build(spark, raw, rules, f"{scratch}/rules")
    changed = learned.exceptAll(rules).collect()
    assert [(r["column_name"], r["min_value"], r["max_value"]) for r in changed] == [("year", 2024.0, 2024.0)]


def test_ingest_and_quarantine(spark, scratch):
    raw = feed(spark, FIXED_CASES)
    staged = pipelines.ingest_crash_reports(spark, raw, f"{scratch}/staged")
    assert staged.count() == 7 and staged.where(F.col("crash_ts").isNull()).count() == 1
    assert staged.where(F.col("crash_record_id") == "5").first()["crash_day"] == dt.date(2024, 3, 10)
    rejects = pipelines.quarantine_rejects(spark, raw, f"{scratch}/quarantine")
    assert {r["reason"] for r in rejects.collect()} == {star.REJECT_BAD_DATE, star.REJECT_NULL_ROAD}


def test_publish_same_version_is_idempotent(spark, scratch):
    df = spark.range(5)
    publish(spark, [("t", df)], scratch, version="00000000000000000001")
    publish(spark, [("t", df)], scratch, version="00000000000000000001")
    assert read_current(spark, scratch, "t").count() == 5


def test_initialize_warehouse_declares_typed_empty_tables(spark, scratch):
    from roadlens.sources.schemas import CRASH_FACT_SCHEMA, CRASH_TIME_SCHEMA
    pipelines.initialize_warehouse(spark, f"{scratch}/w", f"{scratch}/m")
    crash = read_current(spark, f"{scratch}/w", "crash")
    assert crash.count() == 0 and [f.name for f in crash.schema] == CRASH_FACT_SCHEMA.names
    assert read_current(spark, f"{scratch}/m", "crash_time").schema.names == CRASH_TIME_SCHEMA.names


def test_csv_feed_binds_columns_by_name(spark, scratch):
    from roadlens.sources.readers import read_crash_reports
    raw = feed(spark, FIXED_CASES)
    # Columns written in reverse order: the reader must still bind them by header name.
    shuffled = raw.select(*reversed(raw.columns))
    shuffled.write.option("header", "true").csv(f"{scratch}/feed_csv")
    back = read_crash_reports(spark, f"{scratch}/feed_csv", "csv")
    assert back.columns == raw.columns
    assert _sorted(back.drop("received_at")) == _sorted(raw.drop("received_at"))
    assert star.roadway_dimension(back).count() == 4


def test_mart_failure_after_warehouse_load_reports_both(spark, small_dir, scratch):
    raw = feed(spark, [r for r in FIXED_CASES if r["crash_record_id"] != "6"])
    # The mart suite names a column the crash_time mart does not have.
    rules = _rules(spark, small_dir).withColumn(
        "column_name", F.when(F.col("rule_id") == 26, F.lit("no_such_column")).otherwise(F.col("column_name")))
    target, mart_target = f"{scratch}/warehouse", f"{scratch}/marts"
    with pytest.raises(pipelines.MartGateError) as failed:
        pipelines.warehouse_refresh(spark, raw, rules, target, mart_target)
    assert failed.value.warehouse_results.count() == 17
    assert all(r["success"] for r in failed.value.warehouse_results.collect())
    assert current_version(spark, target) is not None
    assert current_version(spark, mart_target) is None


def test_staged_feed_prunes_by_year(spark, odd_dir, scratch):
    import contextlib
    import io
    raw = DataDir(spark, odd_dir).crash_reports()
    staged = pipelines.ingest_crash_reports(spark, raw, f"{scratch}/staged")
    assert staged.count() == raw.count()
    one_year = staged.where(F.col("crash_year") == 2020)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        one_year.explain("formatted")
    assert "PartitionFilters: [isnotnull(crash_year" in out.getvalue()
    assert one_year.count() == staged.where(F.year("crash_ts") == 2020).count()


def test_rerun_after_interrupted_run_equals_clean_run(spark, small_dir, scratch):
    from roadlens.sources.versioned import write_version
    raw = feed(spark, [r for r in FIXED_CASES if r["crash_record_id"] != "6"])
    rules = _rules(spark, small_dir)
    clean, messy = f"{scratch}/clean", f"{scratch}/messy"
    pipelines.warehouse_refresh(spark, raw, rules, clean)
    # An interrupted run: some tables written under a new version, never committed.
    write_version([("date", star.calendar_dimension(raw)), ("roadway", spark.range(3).toDF("id"))],
                  messy, "00000000T000000000000-interrupted")
    assert current_version(spark, messy) is None
    pipelines.warehouse_refresh(spark, raw, rules, messy)
    for table in ("date", "roadway", "crash"):
        assert _sorted(read_current(spark, messy, table)) == _sorted(read_current(spark, clean, table))


def test_marts_from_an_empty_warehouse_publish_empty_typed_tables(spark, small_dir, scratch):
    from roadlens.sources.schemas import CRASH_FACTORS_SCHEMA, CRASH_TIME_SCHEMA
    warehouse, marts_target = f"{scratch}/w", f"{scratch}/m"
    pipelines.initialize_warehouse(spark, warehouse, f"{scratch}/declared_marts")
    results = pipelines.mart_refresh(spark, read_current(spark, warehouse, "crash"),
                                     read_current(spark, warehouse, "date"),
                                     read_current(spark, warehouse, "roadway"),
                                     DataDir(spark, small_dir).quality_rules(), marts_target)
    assert results.count() == 13 and all(r["success"] for r in results.collect())
    for table, schema in (("crash_time", CRASH_TIME_SCHEMA), ("crash_factors", CRASH_FACTORS_SCHEMA)):
        published = read_current(spark, marts_target, table)
        assert published.count() == 0 and published.schema.names == schema.names
