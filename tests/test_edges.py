"""Behaviour at the edges: odd feed layouts, failed gates, and text that exports must not damage.

All rows and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from roadlens import jobs
from roadlens.__main__ import main
from roadlens.functions.dates import is_valid_crash_time, parse_crash_time
from roadlens.plans import marts, pipelines, star
from roadlens.sources.files import WRITERS_CONF, unsorted_writes
from roadlens.sources.readers import DataDir
from roadlens.sources.versioned import publish, publish_to_slot, read_current, read_together
from tests.rows import FIXED_CASES, feed


@pytest.mark.parametrize("end", ["\n", "\r\n", " ", "\t"])
def test_text_after_a_crash_time_makes_it_invalid(spark, end):
    df = spark.createDataFrame([("01/01/2020 10:00:00 AM" + end,), ("01/01/2020 10:00:00 AM",)], "t string")
    got = [tuple(r) for r in df.select(is_valid_crash_time("t"), parse_crash_time("t").isNotNull()).collect()]
    assert got == [(False, False), (True, True)]


def test_fact_and_rejects_make_up_a_feed_with_trailing_breaks(spark):
    rows = [*FIXED_CASES, {**FIXED_CASES[0], "crash_record_id": "b", "crash_date": FIXED_CASES[0]["crash_date"] + "\n"}]
    raw = feed(spark, rows)
    fact = star.crash_fact(raw)
    assert fact.where("crash_date IS NULL").count() == 0
    assert fact.count() + star.crash_rejects(raw).count() == raw.count()


@pytest.mark.parametrize("layout", ["file", "folder", "beside a backup"])
def test_streams_read_the_whole_table_and_nothing_else(spark, small_dir, scratch, layout):
    source = f"{small_dir}/crash_reports.parquet"
    if layout == "folder":
        spark.read.parquet(source).repartition(3).write.parquet(f"{scratch}/crash_reports.parquet")
    else:
        shutil.copy(source, f"{scratch}/crash_reports.parquet")
    if layout == "beside a backup":
        shutil.copy(source, f"{scratch}/crash_reports_backup.parquet")
    for stream, batch in ((jobs.mart_refresh_stream, jobs.hourly_crash_mart_from_raw),
                          (jobs.factor_mart_stream, jobs.factor_mart_from_raw),
                          (jobs.daily_trend_stream, jobs.daily_crash_trend)):
        count = next(c for c in ("total_crashes", "count") if c in stream(spark, scratch).columns)
        total = lambda df: tuple(df.agg(F.sum(count), F.count(F.lit(1))).first())
        assert total(stream(spark, scratch)) == total(batch(spark, small_dir))


def test_failed_versions_never_endanger_the_visible_slot(spark, scratch):
    publish_to_slot(spark, [("t", spark.range(3))], scratch, 0)
    # Versions 1 and 2 failed their gate and were not published; writing version 3 breaks half-way.
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        publish_to_slot(spark, [("t", broken)], scratch, 3)
    assert read_current(spark, scratch, "t").count() == 3
    publish_to_slot(spark, [("t", spark.range(4))], scratch, 4)
    publish_to_slot(spark, [("t", broken)], scratch, 4)  # a retried batch is left as it is
    assert read_current(spark, scratch, "t").count() == 4


@pytest.mark.parametrize("job", ["quality_gate", "warehouse_refresh"])
def test_a_failed_gate_fails_the_command(spark, small_dir, job, capsys):
    assert main([job, small_dir]) == 1
    assert "false" in capsys.readouterr().out


def test_initialising_a_loaded_warehouse_changes_nothing(spark, scratch):
    publish(spark, [(name, spark.range(5)) for name in ("date", "roadway", "crash")], f"{scratch}/w")
    pipelines.initialize_warehouse(spark, f"{scratch}/w", f"{scratch}/m")
    assert read_current(spark, f"{scratch}/w", "crash").count() == 5
    assert read_current(spark, f"{scratch}/m", "crash_time").count() == 0


def test_tables_read_together_are_of_one_version(spark, scratch):
    publish(spark, [("a", spark.range(1)), ("b", spark.range(1))], scratch, "1")
    a, b = read_together(spark, scratch, "a", "b")
    publish(spark, [("a", spark.range(2)), ("b", spark.range(2))], scratch, "2")
    assert (a.count(), b.count()) == (1, 1)


def test_a_null_hour_is_busiest_only_when_alone(spark):
    day = dt.date(2024, 1, 1)
    mart = spark.createDataFrame([(day, 2, None, 9, 1), (day, 2, 7, 1, 0), (dt.date(2024, 1, 2), 3, None, 1, 0)],
                                 "crash_date date, day_of_week int, crash_hour int, total_crashes long, sum_fatal_injuries long")
    got = {r["crash_date"].day: r["busiest_hour"] for r in marts.daily_rollup(mart).collect()}
    assert got == {1: 7, 2: None}


def test_exported_text_survives(spark, scratch):
    texts = [" CLEAR ", "a,b", 'say "x"', '"', "back\\slash", "two\nlines", " nbsp ", "x\\\"y", None]
    df = spark.createDataFrame([(t, i, 0.5) for i, t in enumerate(texts)], "t string, i long, d double")
    back = pipelines.export_csv_typed(spark, df, f"{scratch}/out")
    assert back.schema == df.schema
    assert [r["t"] for r in back.orderBy("i").collect()] == texts
    one = pipelines.export_csv_typed(spark, spark.createDataFrame([("", 1, None)], df.schema), f"{scratch}/empty")
    assert [tuple(r) for r in one.collect()] == [(None, 1, None)]


def test_fact_from_latest_reports_counts_corrections_once(spark, small_dir):
    fact = jobs.crash_fact_from_latest_reports(spark, small_dir)
    rows = fact.select("id", "crash_record_id").collect()
    assert len({r["crash_record_id"] for r in rows}) == len(rows)
    assert sorted(r["id"] for r in rows) == list(range(1, len(rows) + 1))
    latest = jobs.latest_reports(spark, small_dir).drop("report_count")
    assert len(rows) == star.accepted_crashes(latest).count()
    assert fact.drop("crash_record_id").columns == star.crash_fact(DataDir(spark, small_dir).crash_reports()).columns


def test_reconciling_an_empty_feed(spark, small_dir, scratch):
    DataDir(spark, small_dir).crash_reports().limit(0).write.parquet(f"{scratch}/crash_reports.parquet")
    assert all(r["ok"] for r in jobs.mart_reconciliation(spark, scratch).collect())


def test_folders_are_written_without_sorting(spark, scratch):
    rows = spark.range(100).selectExpr("id", "id % 7 AS folder")
    before = spark.conf.get(WRITERS_CONF)
    with unsorted_writes(spark, folders=3):
        assert spark.conf.get(WRITERS_CONF) == "3"
        rows.write.partitionBy("folder").parquet(f"{scratch}/out")
    assert spark.conf.get(WRITERS_CONF) == before
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == [(i, i % 7) for i in range(100)]
