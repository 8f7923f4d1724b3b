"""Spellings, comparisons, summaries, odds, quantiles and recovery against results worked out apart.

All rows and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens import jobs
from roadlens.__main__ import main
from roadlens.operators.quality import QualityGateError
from roadlens.plans import analytics, odds, pipelines, profiles
from roadlens.sources.readers import DataDir
from roadlens.sources.recovery import RECORD, recover_feed, sound_reports
from roadlens.sources.schemas import (
    CRASH_FACTORS_SCHEMA,
    CRASH_REPORT_SCHEMA,
    FEED_TEXT_ATTRS,
    QUALITY_RULE_SCHEMA,
)
from roadlens.sources.versioned import read_current
from tests.rows import feed


def plain_standard(text: str) -> str:
    return " ".join(text.split()).upper()  # none of the texts holds white space that only one side knows


def test_spellings_are_counted_and_standardised(spark):
    texts = ["clear", " Clear ", "CLEAR", "a \t\n b", "straße", "　", "", None, "clear"]
    raw = feed(spark, [dict(weather_condition=t) for t in texts])
    got = {(r["raw_value"], r["standard_value"]): r["row_count"] for r in profiles.text_values(raw).where("column_name = 'weather_condition'").collect()}
    assert got == Counter((t, plain_standard(t)) for t in texts if t is not None)
    once = profiles.standardised(raw)
    assert len(FEED_TEXT_ATTRS) == 13 and once.columns == raw.columns
    assert sorted(map(repr, profiles.standardised(once).collect())) == sorted(map(repr, once.collect()))
    assert all(r["raw_value"] == r["standard_value"] for r in profiles.text_values(once).collect())


def test_warehouse_is_compared_day_by_day(spark):
    raw = feed(spark, [dict(crash_date=f"01/0{d}/2024 01:00:00 AM", injuries_fatal=x) for d, x in ((1, 1.0), (1, None), (2, 2.0), (4, 0.0))]
               + [dict(crash_date="no date")])
    day = lambda d: d and dt.date(2024, 1, d)
    facts = [(day(d), x) for d, x in ((1, 1), (1, 0), (2, 1), (3, None), (None, 5))]
    got = profiles.feed_comparison(raw, spark.createDataFrame(facts, "crash_date date, injuries_fatal int"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        (day(1), 2, 2, 1, 1, True), (day(2), 1, 1, 2, 1, False), (day(3), 0, 1, 0, 0, False), (day(4), 1, 0, 0, 0, False),
        (None, 0, 1, 0, 5, False)], key=repr)


def test_summary_rounds_what_the_analyses_give(spark, small_dir):
    raw = DataDir(spark, small_dir).crash_reports()
    got = {r["measure"]: r["value"] for r in analytics.analysis_summary(raw).collect()}
    shares = {r["injury_class"]: r for r in analytics.injury_share(raw).collect()}
    test = analytics.fatal_injury_welch_test(raw).first()
    assert len(got) == 16 and got["total_all"] == sum(r["total"] for r in shares.values())
    assert all(got[f"total_{n}"] == r["total"] and got[f"pct_{n}"] == pytest.approx(r["pct_of_all"], abs=0.0051) for n, r in shares.items())
    assert got["t_statistic"] == pytest.approx(test["t"], abs=0.000051) and got["significant"] == float(test["significant"])
    empty = {r["measure"]: r["value"] for r in analytics.analysis_summary(raw.limit(0)).collect()}
    assert (empty["total_all"], empty["mean_yield"], empty["significant"]) == (0.0, None, None)


def test_unusual_days_stand_out_from_their_weekday(spark):
    start, counts = dt.date(2024, 1, 1), Counter({56: 20, 57: 4})
    for d in range(56):
        counts[d] = 0 if d % 7 == 3 else 4
    rows = [dict(crash_date=(start + dt.timedelta(days=d)).strftime("%m/%d/%Y 01:00:00 AM")) for d, n in counts.items() for _ in range(n)]
    got = {(r["date"] - start).days: tuple(r)[1:] for r in analytics.unusual_crash_days(feed(spark, rows)).collect()}
    assert min(got) == 56 and max(got) == 59  # the last of February
    assert got[56] == (2, 20, 4.0, 8.0, True) and got[57] == (3, 4, 4.0, 0.0, False)
    assert got[59] == (5, 0, 0.0, None, None)


def test_odds_are_those_of_the_penalised_regression(spark):
    rng = random.Random(7)
    rows = [dict(prim_contributory_cause=rng.choice(["Speed", " speed ", "LIGHT", None]), weather_condition=rng.choice(["RAIN", "CLEAR"]),
                 crash_hour=rng.choice([1, 2, None]), injuries_fatal=rng.choice([0.0, 0.0, 0.0, 1.0, None])) for _ in range(300)]
    got = {(r["feature"], r["value"]): r for r in odds.fatal_crash_odds(feed(spark, rows)).collect()}
    known = [r for r in rows if r["injuries_fatal"] is not None]
    column = lambda r: [("prim_contributory_cause", r["prim_contributory_cause"] and plain_standard(r["prim_contributory_cause"])),
                        ("weather_condition", r["weather_condition"]), ("crash_hour", r["crash_hour"] and str(r["crash_hour"])),
                        ("lighting_condition", "DAYLIGHT"), ("first_crash_type", "REAR END"), ("roadway_surface_cond", "DRY")]
    names = sorted({c for r in known for c in column(r)}, key=repr)
    x = np.array([[1.0, *(n in column(r) for n in names)] for r in known])
    y, w, penalty = np.array([r["injuries_fatal"] for r in known]), np.zeros(len(names) + 1), np.diag([0.0, *[1.0] * len(names)])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    assert set(got) == set(names)
    for name, weight, row in zip(names, w[1:], x.T[1:]):
        assert got[name]["odds_ratio"] == pytest.approx(math.exp(weight), rel=0.002)
        assert (got[name]["crash_count"], got[name]["fatal_count"]) == (row.sum(), row @ y)
    assert odds.fatal_crash_odds(feed(spark, [dict(injuries_fatal=0.0)])).count() == 0


def test_odds_take_few_passes_and_any_number_of_values(spark, monkeypatch):
    rng = random.Random(2)
    reports = feed(spark, [dict(weather_condition=rng.choice(["RAIN", "CLEAR", None]), injuries_fatal=float(rng.random() < 0.1)) for _ in range(200)])
    passes, derivatives = [], odds._derivatives
    monkeypatch.setattr(odds, "_derivatives", lambda *given: passes.append(1) or derivatives(*given))
    read = lambda: {(r["feature"], r["value"]): r["odds_ratio"] for r in odds.fatal_crash_odds(reports).collect()}
    paired = read()
    assert 1 < len(passes) < 15
    monkeypatch.setattr(odds, "PAIRED_VALUES", 0)
    assert read() == pytest.approx(paired, rel=0.002)


def test_quantiles_from_summaries_of_loads(spark, scratch):
    rng = random.Random(3)
    values = [rng.choice([None, rng.randrange(1000), 7]) for _ in range(6000)]
    raw = feed(spark, [dict(num_units=v, received_at=dt.datetime(2020, 1, 1, 12)) for v in values]).repartition(5, "num_units")
    for load, part in (("a", raw.where("num_units < 300")), ("b", raw.where("num_units >= 300 OR num_units IS NULL")), ("a", raw.where("num_units < 300"))):
        profiles.add_quantile_summary(spark, part, scratch, load)
    known = np.sort([v for v in values if v is not None])
    got = profiles.quantile_profile(spark, scratch).where("column_name = 'num_units'").orderBy("quantile").collect()
    assert [r["quantile"] for r in got] == profiles.PROFILED_QUANTILES
    for r in got:
        below, upto = np.searchsorted(known, r["value"], "left"), np.searchsorted(known, r["value"], "right")
        assert r["value_count"] == len(known) and below < upto
        assert below / len(known) <= r["quantile"] + 0.005 and upto / len(known) >= r["quantile"] - 0.005
    delay = profiles.quantile_profile(spark, scratch).where("column_name = 'report_delay_hours'").first()
    assert (delay["received_year"], delay["value"]) == (2020, 2.0)


def test_damaged_records_hide_no_others(spark, scratch):
    sound = ["a1", "01/01/2020 10:00:00 AM", '"two\nlines, ""q"""', *["x"] * 11, "2", "none", *["0.0"] * 6, "1", "2", "3", "2020-01-02 00:00:00.5"]
    lines = [sound, ["b", *sound[1:10]], ["c", *sound[1:], "more"], ["d", *sound[1:14], "n/a", *sound[15:]], ["e", *[""] * 24, sound[-1]]]
    with open(f"{scratch}/feed.csv", "w") as out:
        out.write("\n".join(",".join(line) for line in [CRASH_REPORT_SCHEMA.names, *lines]) + "\n")
    got = {r["crash_record_id"]: r for r in recover_feed(spark, f"{scratch}/feed.csv", f"{scratch}/out").collect()}
    assert {k: r["problem"] for k, r in got.items()} == {"a1": None, "b": "too_few_fields", "c": "too_many_fields", "d": "bad_number", "e": None}
    assert got["b"][RECORD] == ",".join(lines[1]) and got["d"][RECORD] == ",".join(lines[3])
    assert all(v is None for k in "bcd" for v in tuple(got[k])[1:26])
    assert (got["a1"]["traffic_control_device"], got["a1"]["num_units"]) == ('two\nlines, "q"', 2)
    assert got["a1"]["received_at"] == dt.datetime(2020, 1, 2, 0, 0, 0, 500000)
    typed = sound_reports(spark, f"{scratch}/out")
    assert typed.schema == CRASH_REPORT_SCHEMA and sorted(r[0] for r in typed.collect()) == ["a1", "e"]


def test_clean_release_passes_every_rule(spark, small_dir, scratch):
    d = DataDir(spark, small_dir)
    mart = pipelines.clean_release(spark, d.crash_reports(), d.quality_rules(), f"{scratch}/r", f"{scratch}/aside")
    latest = profiles.standardised(analytics.latest_reports(d.crash_reports()).drop("report_count"))
    rejected = spark.read.parquet(f"{scratch}/aside").count()
    crashes = read_current(spark, f"{scratch}/r", "crash").count()
    assert mart.agg(F.sum("total_crashes")).first()[0] == crashes == latest.count() - rejected
    strict = spark.createDataFrame([(1, "crash", "between", "num_units", 0.0, 0.5, None)], QUALITY_RULE_SCHEMA)
    with pytest.raises(QualityGateError):
        pipelines.clean_release(spark, d.crash_reports(), strict, f"{scratch}/r", f"{scratch}/aside")
    assert read_current(spark, f"{scratch}/r", "crash").count() == crashes


def test_failing_marts_fail_the_command(spark, small_dir, scratch, capsys):
    """The warehouse passes its rules; only the marts break theirs."""
    rules = [(1, "crash", "exists", "id", None, None, None), (2, "crash_time", "between", "total_crashes", 0.0, 0.0, None)]
    spark.createDataFrame(rules, QUALITY_RULE_SCHEMA).write.parquet(f"{scratch}/quality_rules.parquet")
    DataDir(spark, small_dir).crash_reports().write.parquet(f"{scratch}/crash_reports.parquet")
    assert main(["warehouse_refresh", scratch]) == 1
    shown = capsys.readouterr().out
    assert "exists" in shown and "crash_time" in shown
    assert jobs.warehouse_refresh(spark, scratch).count() == 1


def test_new_jobs_have_rows_on_odd_tables(spark, odd_dir):
    for job in (jobs.feed_text_standardisation, jobs.warehouse_feed_comparison, jobs.analysis_summary, jobs.unusual_crash_days,
                jobs.numeric_quantile_profile, jobs.initialize_warehouse, jobs.fatal_crash_odds):
        assert job(spark, odd_dir).count() > 0
    assert jobs.clean_warehouse_release(spark, odd_dir).schema.names == CRASH_FACTORS_SCHEMA.names
    assert jobs.warehouse_duplicate_removal(spark, odd_dir).columns == ["id", "kept_id", "crash_date"]
