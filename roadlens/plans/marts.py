"""Aggregate marts for dashboards.

* crash_time:    crashes and fatal injuries per (crash_date, day_of_week, crash_hour);
* crash_factors: crashes and injuries per (prim_contributory_cause, weather_condition, road_defect).

Both are plain grouped aggregations with map-side partial aggregation, so a
hot day or a hot factor combination is combined before any shuffle.  As the
warehouse defines it, ``total_fatal_injuries`` counts non-NULL fatal counts
(zeros included); deaths are in ``sum_fatal_injuries``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.joins import checked_broadcast

CRASH_TIME_KEYS = ["crash_date", "day_of_week", "crash_hour"]
CRASH_FACTOR_KEYS = ["prim_contributory_cause", "weather_condition", "road_defect"]


def crash_time_aggregate(rows: DataFrame) -> DataFrame:
    """Group rows carrying crash_date, day_of_week, crash_hour and injuries_fatal."""
    return rows.groupBy(*CRASH_TIME_KEYS).agg(
        F.count(F.lit(1)).alias("total_crashes"),
        F.count("injuries_fatal").alias("total_fatal_injuries"),
        F.sum("injuries_fatal").cast("long").alias("sum_fatal_injuries"))


def crash_factors_aggregate(rows: DataFrame) -> DataFrame:
    """Group rows carrying the three factor keys and the five injury classes."""
    return rows.groupBy(*CRASH_FACTOR_KEYS).agg(
        F.count(F.lit(1)).alias("total_crashes"),
        F.avg("injuries_fatal").alias("avg_fatal_injuries"),
        F.sum("injuries_fatal").cast("long").alias("sum_fatal_injuries"),
        F.sum("injuries_incapacitating").cast("long").alias("total_injuries_incapacitating"),
        F.sum("injuries_non_incapacitating").cast("long").alias("total_injuries_non_incapacitating"),
        F.sum("injuries_reported_not_evident").cast("long").alias("total_injuries_reported_not_evident"),
        F.sum("injuries_no_indication").cast("long").alias("total_injuries_no_indication"))


def crash_time_mart(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Crash-time mart from the warehouse; the weekday comes from the calendar.

    Fact rows whose date is NULL or missing from the calendar drop out.
    """
    days = calendar.select(F.col("date").alias("crash_date"), "day_of_week")
    return crash_time_aggregate(fact.join(checked_broadcast(days), "crash_date", "inner"))


def crash_factors_mart(fact: DataFrame, roadway: DataFrame) -> DataFrame:
    """Contributing-factor mart from the warehouse; road_defect comes from the roadway row."""
    defects = roadway.select(F.col("id").alias("road_id"), "road_defect")
    joined = fact.drop("road_defect").join(checked_broadcast(defects), "road_id", "inner")
    return crash_factors_aggregate(joined)


def daily_rollup(crash_time: DataFrame) -> DataFrame:
    """One row per day: total crashes, summed deaths and the busiest hour.

    The busiest hour has the most crashes, ties going to the smaller hour; a
    NULL hour is chosen only on days without any other hour.
    """
    best = F.max(F.struct(F.col("crash_hour").isNotNull().alias("known"),
                          F.col("total_crashes").alias("n"),
                          (-F.col("crash_hour")).alias("neg_hour")))
    return (crash_time.groupBy("crash_date", "day_of_week")
            .agg(F.sum("total_crashes").cast("long").alias("total_crashes"),
                 F.sum("sum_fatal_injuries").cast("long").alias("sum_fatal_injuries"),
                 best.alias("best"))
            .select("crash_date", "day_of_week", "total_crashes", "sum_fatal_injuries",
                    (-F.col("best.neg_hour")).alias("busiest_hour")))


def _check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """A reconciliation row from two one-row, one-column frames, without a join."""
    e = expected.select(F.lit(name).alias("check_name"), F.col(expected.columns[0]).cast("long").alias("v"),
                        F.lit("expected").alias("role"))
    a = actual.select(F.lit(name).alias("check_name"), F.col(actual.columns[0]).cast("long").alias("v"),
                      F.lit("actual").alias("role"))
    return e.unionByName(a)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _total(mart: DataFrame) -> DataFrame:
    return mart.agg(F.coalesce(F.sum("total_crashes"), F.lit(0)).alias("n"))


def _dense_from_one(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` lying in 1..(row count of df)."""
    n = df.select(F.count(F.lit(1))).scalar()
    c = F.col(col)
    return df.agg(F.count_distinct(F.when((c >= 1) & (c <= n), c)).alias("n"))


def reconciliation(raw: DataFrame, fact: DataFrame, rejects: DataFrame, calendar: DataFrame,
                   roadway: DataFrame, crash_time: DataFrame, crash_factors: DataFrame) -> DataFrame:
    """Row-count checks between feed, rejects, fact, calendar and both marts.

    Each check compares an expected and an actual count; ``ok`` is their equality.
    """
    fact_n = _count(fact)
    combos = raw.select(
        "trafficway_type", "alignment", "roadway_surface_cond", "road_defect").distinct()
    span = calendar.agg((F.datediff(F.max("date"), F.min("date")) + 1).alias("n"))
    checks = [
        _check("raw_rows", _count(raw),
               _count(fact).unionByName(_count(rejects)).agg(F.sum("n").alias("n"))),
        _check("crash_time_total", fact_n, _total(crash_time)),
        _check("crash_factors_total", fact_n, _total(crash_factors)),
        _check("calendar_days", span.select(F.coalesce("n", F.lit(0)).alias("n")), _count(calendar)),
        _check("fact_ids", fact_n, _dense_from_one(fact, "id")),
        _check("road_ids", _count(combos), _dense_from_one(roadway, "id")),
    ]
    long = reduce(DataFrame.unionByName, checks)
    wide = long.groupBy("check_name").agg(
        F.max(F.when(F.col("role") == "expected", F.col("v"))).alias("expected"),
        F.max(F.when(F.col("role") == "actual", F.col("v"))).alias("actual"))
    return wide.select("check_name", "expected", "actual",
                       F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)).alias("ok"))
