"""Incremental loads give what a full rebuild gives, touch only what changed, and can be repeated.

All reports are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import shutil

import pytest
from pyspark.sql import functions as F

from roadlens import jobs
from roadlens.plans import analytics, marts, star
from roadlens.sources.readers import DataDir
from tests.rows import feed


def rows(df, *columns):
    return sorted(map(repr, (tuple(r) for r in (df.select(*columns) if columns else df).collect())))


def received(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def random_reports(count: int, seed: int) -> list[dict]:
    """Reports of few crashes, with corrections, copies, rejected rows and all kinds of order."""
    rng = random.Random(seed)
    out = [dict(crash_record_id=str(rng.randrange(count // 3)), received_at=received(rng.randrange(60)),
                crash_date=rng.choice(["01/05/2024 01:00:00 AM", "02/07/2024 02:00:00 PM", "03/01/2024 11:00:00 AM", "bad"]),
                road_defect=rng.choice(["A", "B", None]), weather_condition=rng.choice(["CLEAR", None]),
                injuries_fatal=rng.choice([0.0, 1.0, 2.5, None]), crash_hour=rng.choice([1, 14, None])) for _ in range(count)]
    return out + rng.sample(out, count // 5)


def test_newest_reports_of_a_stored_feed(spark, scratch):
    """Copies, corrections, and reports of one moment that differ only in which of two values is missing."""
    ties = [dict(crash_record_id="tie", weather_condition=w, lighting_condition=l) for w, l in ((None, "DARK"), ("DARK", None))]
    for number, reports in enumerate((random_reports(60, seed=6) + ties, random_reports(9, seed=7))):
        feed(spark, reports).repartition(3).write.parquet(f"{scratch}/{number}")
        stored = spark.read.parquet(f"{scratch}/{number}")
        for part in (stored, stored.where("crash_hour = 1")):
            expected = analytics.latest_reports(part).select(*part.columns)
            assert rows(analytics.newest_reports(part)) == rows(expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_agree_with_full_builds(spark, folder, request):
    folder = request.getfixturevalue(folder)
    raw = DataDir(spark, folder).crash_reports()
    latest = star.accepted_crashes(analytics.latest_reports(raw))
    months = jobs.warehouse_monthly_refresh(spark, folder)
    assert months.agg(F.sum("crashes_after")).first()[0] == latest.count()
    assert rows(jobs.corrected_marts_stream(spark, folder)) == rows(marts.crash_factors_aggregate(latest))
    accepted = star.accepted_crashes(raw).count()
    assert jobs.warehouse_incremental_load(spark, folder).count() == DataDir(spark, folder).crash_fact().count() + accepted
