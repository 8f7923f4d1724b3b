"""Streams: several micro-batches, a restart and late reports end equal to the batch result."""

from __future__ import annotations

import datetime as dt

from roadlens.plans import marts, star
from roadlens.sources.versioned import read_current
from roadlens.streaming.marts import mart_target, start_daily_trend_stream, start_mart_streams
from tests.rows import FIXED_CASES, feed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _late_report():
    # Made-up report that arrives long after its crash and lands in an old day.
    return dict(crash_record_id="8", crash_date="02/28/2024 12:15:00 AM", crash_hour=0,
                received_at=dt.datetime(2024, 9, 1), injuries_fatal=1.0)


def test_mart_streams_resume_and_match_batch(spark, scratch):
    source, target, ckpt = f"{scratch}/feed", f"{scratch}/marts", f"{scratch}/ckpt"
    first, second = FIXED_CASES[:3], [*FIXED_CASES[3:], _late_report()]
    feed(spark, first).write.mode("append").parquet(source)
    for q in start_mart_streams(spark, source, target, ckpt, available_now=True):
        q.awaitTermination()
    partial = read_current(spark, mart_target(target, "crash_time"), "crash_time")
    assert partial.count() == 2
    feed(spark, second[:2]).write.mode("append").parquet(source)
    feed(spark, second[2:]).write.mode("append").parquet(source)
    for q in start_mart_streams(spark, source, target, ckpt, available_now=True):
        q.awaitTermination()
    everything = feed(spark, [*first, *second])
    accepted = star.accepted_crashes(everything)
    assert _rows(read_current(spark, mart_target(target, "crash_time"), "crash_time")) \
        == _rows(marts.crash_time_aggregate(accepted))
    assert _rows(read_current(spark, mart_target(target, "crash_factors"), "crash_factors")) \
        == _rows(marts.crash_factors_aggregate(accepted))
    # A third run with no new files changes nothing and does not double count.
    for q in start_mart_streams(spark, source, target, ckpt, available_now=True):
        q.awaitTermination()
    assert _rows(read_current(spark, mart_target(target, "crash_time"), "crash_time")) \
        == _rows(marts.crash_time_aggregate(accepted))


def test_daily_trend_stream(spark, scratch):
    source, target, ckpt = f"{scratch}/feed", f"{scratch}/trend", f"{scratch}/ckpt"
    feed(spark, FIXED_CASES[:4]).write.mode("append").parquet(source)
    start_daily_trend_stream(spark, source, target, ckpt, available_now=True).awaitTermination()
    feed(spark, [*FIXED_CASES[4:], _late_report()]).write.mode("append").parquet(source)
    start_daily_trend_stream(spark, source, target, ckpt, available_now=True).awaitTermination()
    got = {r["extracted_date"]: r["count"] for r in read_current(spark, mart_target(target, "daily_trend"),
                                                                  "daily_trend").collect()}
    assert got == {dt.date(2024, 2, 28): 3, dt.date(2024, 2, 29): 2, dt.date(2024, 3, 10): 1,
                   dt.date(2024, 3, 31): 1, None: 1}


def test_bounded_micro_batches_end_equal_to_batch(spark, scratch):
    source, target, ckpt = f"{scratch}/feed", f"{scratch}/marts", f"{scratch}/ckpt"
    rows = [*FIXED_CASES, _late_report()]
    for i in range(0, len(rows), 2):
        feed(spark, rows[i:i + 2]).write.mode("append").parquet(source)
    queries = start_mart_streams(spark, source, target, ckpt, available_now=True, max_files_per_trigger=1)
    for q in queries:
        q.awaitTermination()
        assert q.lastProgress is not None and int(q.lastProgress["batchId"]) >= 3
    accepted = star.accepted_crashes(feed(spark, rows))
    assert _rows(read_current(spark, mart_target(target, "crash_factors"), "crash_factors")) \
        == _rows(marts.crash_factors_aggregate(accepted))


def test_slot_publishing_keeps_storage_bounded(spark, scratch):
    import os

    from roadlens.sources.versioned import current_version, publish_to_slot
    for batch_id in range(7):
        publish_to_slot(spark, [("t", spark.range(batch_id + 1))], scratch, batch_id, slots=3)
    publish_to_slot(spark, [("t", spark.range(7))], scratch, 6, slots=3)  # a retried batch
    assert current_version(spark, scratch) == f"{6:020d}"
    assert read_current(spark, scratch, "t").count() == 7
    assert sorted(os.listdir(f"{scratch}/t")) == ["slot=0", "slot=1", "slot=2"]
    assert sorted(p for p in os.listdir(f"{scratch}/_commits") if p.startswith("slot=")) == \
        ["slot=0", "slot=1", "slot=2"]


def test_failed_batch_is_replayed_after_restart(spark, scratch):
    import os

    source, target, ckpt = f"{scratch}/feed", f"{scratch}/marts", f"{scratch}/ckpt"
    feed(spark, FIXED_CASES).write.mode("append").parquet(source)
    # A plain file where the mart folder belongs makes the first publication fail.
    os.makedirs(target)
    blocker = mart_target(target, "crash_time")
    with open(blocker, "w") as fh:
        fh.write("made up for the test: blocks the first publication")
    (query,) = start_mart_streams(spark, source, target, ckpt, available_now=True, marts=("crash_time",))
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None
    os.remove(blocker)
    (query,) = start_mart_streams(spark, source, target, ckpt, available_now=True, marts=("crash_time",))
    query.awaitTermination()
    accepted = star.accepted_crashes(feed(spark, FIXED_CASES))
    assert _rows(read_current(spark, mart_target(target, "crash_time"), "crash_time")) \
        == _rows(marts.crash_time_aggregate(accepted))


def test_csv_feed_stream_matches_batch(spark, scratch):
    source, target, ckpt = f"{scratch}/feed_csv", f"{scratch}/marts", f"{scratch}/ckpt"
    rows = [*FIXED_CASES, _late_report()]
    feed(spark, rows[:4]).write.mode("append").option("header", "true").csv(source)
    feed(spark, rows[4:]).write.mode("append").option("header", "true").csv(source)
    for q in start_mart_streams(spark, source, target, ckpt, available_now=True, fmt="csv"):
        q.awaitTermination()
    accepted = star.accepted_crashes(feed(spark, rows))
    assert _rows(read_current(spark, mart_target(target, "crash_factors"), "crash_factors")) \
        == _rows(marts.crash_factors_aggregate(accepted))


def test_csv_stream_rejects_a_reordered_header(spark, scratch):
    source, target, ckpt = f"{scratch}/feed_csv", f"{scratch}/marts", f"{scratch}/ckpt"
    raw = feed(spark, FIXED_CASES)
    raw.select(*reversed(raw.columns)).write.option("header", "true").csv(source)
    (query,) = start_mart_streams(spark, source, target, ckpt, available_now=True, fmt="csv",
                                  marts=("crash_time",))
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None


def test_stream_gate_publishes_only_passing_marts(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from roadlens.sources.readers import DataDir
    from roadlens.sources.versioned import current_version
    source = f"{scratch}/feed"
    feed(spark, FIXED_CASES).write.mode("append").parquet(source)
    rules = DataDir(spark, small_dir).quality_rules()
    good = start_mart_streams(spark, source, f"{scratch}/good", f"{scratch}/ck1", available_now=True, rules=rules)
    broken = rules.withColumn("column_name", F.when(F.col("rule_id") == 26, F.lit("no_such_column"))
                              .otherwise(F.col("column_name")))
    bad = start_mart_streams(spark, source, f"{scratch}/bad", f"{scratch}/ck2", available_now=True, rules=broken)
    for q in [*good, *bad]:
        q.awaitTermination()
        assert q.exception() is None
    assert current_version(spark, mart_target(f"{scratch}/good", "crash_time")) is not None
    assert current_version(spark, mart_target(f"{scratch}/bad", "crash_time")) is None
    assert current_version(spark, mart_target(f"{scratch}/bad", "crash_factors")) is not None
