"""Star schema: parsing, calendar, roadway ids, fact ids, rejects and marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadlens import jobs
from roadlens.functions.dates import parse_crash_time, week_of_month, weekday_name
from roadlens.operators.keys import sequential_ids
from roadlens.plans import analytics, marts, star
from tests.compare import duckdb_rows
from tests.rows import FIXED_CASES, feed


def test_parse_accepts_only_the_exact_form(spark):
    texts = ["03/07/2019 04:05:00 PM", "12/31/2024 12:05:00 AM", "03/07/2019 04:05:00 pm",
             "3/7/2019 4:05:00 PM", "02/30/2024 01:00:00 PM", " 03/07/2019 04:05:00 PM",
             "03/07/2019 04:05:00 PM ", "2019-03-07 16:05:00", "03/07/2019 16:05:00", "", None,
             "03/07/2019 04:05:00 PM"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_crash_time("s")).collect()]
    assert got[0] == dt.datetime(2019, 3, 7, 16, 5)
    assert got[1] == dt.datetime(2024, 12, 31, 0, 5)
    assert got[2:] == [None] * (len(texts) - 2)


def test_week_of_month_and_weekday_names(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, d),) for d in (1, 7, 8, 28, 29)], "d date")
    assert [r[0] for r in df.select(week_of_month("d")).collect()] == [1, 1, 2, 4, 5]
    names = spark.createDataFrame([(1,), (7,), (0,), (None,)], "w int").select(weekday_name("w"))
    assert [r[0] for r in names.collect()] == ["Minggu", "Sabtu", None, None]


def test_fixed_cases(spark):
    raw = feed(spark, FIXED_CASES)
    calendar = star.calendar_dimension(raw).orderBy("date").collect()
    assert len(calendar) == 60
    assert (calendar[0]["date"], calendar[-1]["date"]) == (dt.date(2024, 2, 1), dt.date(2024, 3, 31))
    by_day = {r["date"]: r for r in calendar}
    assert by_day[dt.date(2024, 2, 28)]["week"] == 4 and by_day[dt.date(2024, 2, 29)]["week"] == 5
    assert by_day[dt.date(2024, 3, 10)]["day_of_week"] == 1

    roadway = {r["id"]: r["road_defect"] for r in star.roadway_dimension(raw).collect()}
    assert roadway == {1: None, 2: "NO DEFECTS", 3: "RUT, HOLES", 4: "WORN SURFACE"}

    fact = star.crash_fact(raw).collect()
    assert sorted(r["id"] for r in fact) == [1, 2, 3, 4, 5]
    assert sorted(r["injuries_fatal"] for r in fact if r["injuries_fatal"] is not None) == [0, 1, 2, 2]
    rejects = {r["crash_record_id"]: r["reason"] for r in star.crash_rejects(raw).collect()}
    assert rejects == {"6": "null_road_attribute", "7": "bad_date"}

    mart = {(r[0], r[2]): tuple(r) for r in
            marts.crash_time_aggregate(star.accepted_crashes(raw)).collect()}
    assert mart == {
        (dt.date(2024, 2, 28), 0): (dt.date(2024, 2, 28), 4, 0, 2, 1, 0),
        (dt.date(2024, 2, 29), 12): (dt.date(2024, 2, 29), 5, 12, 2, 2, 4),
        (dt.date(2024, 3, 10), 2): (dt.date(2024, 3, 10), 1, 2, 1, 1, 1),
    }
    assert [tuple(r) for r in analytics.fatalities_by_cause(raw).collect()] == [(1, "SPEEDING", 4.0)]


def test_empty_feed_keeps_schemas(spark):
    raw = feed(spark, FIXED_CASES).limit(0)
    calendar, roadway, fact = star.build_star(raw)
    assert calendar.count() == roadway.count() == fact.count() == 0
    assert fact.columns[:3] == ["id", "crash_date", "road_id"]
    assert marts.crash_time_aggregate(star.accepted_crashes(raw)).count() == 0


def _row_key(row):
    return tuple((x is None, str(x)) for x in row)


def test_fact_rows_ids_and_law(spark, odd_dir):
    raw = jobs.DataDir(spark, odd_dir).crash_reports()
    fact = star.crash_fact(raw)
    n = fact.count()
    ids = fact.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()
    assert tuple(ids) == (1, n, n)
    assert n + star.crash_rejects(raw).count() == raw.count()
    road = star.roadway_dimension(raw)
    assert fact.join(road, fact.road_id == road.id, "left_anti").count() == 0
    # Same rows as a brute-force SQL build, ignoring which row got which id.
    _, expected = duckdb_rows(odd_dir, """
        WITH parsed AS (
            SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
                      THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS ts
            FROM crash_reports)
        SELECT CAST(ts AS DATE), crash_hour, prim_contributory_cause, num_units,
               CAST(round(injuries_total) AS INTEGER), CAST(round(injuries_no_indication) AS INTEGER)
        FROM parsed
        WHERE ts IS NOT NULL AND trafficway_type IS NOT NULL AND alignment IS NOT NULL
          AND roadway_surface_cond IS NOT NULL AND road_defect IS NOT NULL""")
    got = fact.select("crash_date", "crash_hour", "prim_contributory_cause", "num_units",
                      "injuries_total", "injuries_no_indication").collect()
    assert sorted(map(tuple, got), key=_row_key) == sorted(expected, key=_row_key)


def test_sequential_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).repartition(13).withColumn("v", F.col("id") * 2).drop("id")
    out = sequential_ids(df, "id")
    assert out.rdd.getNumPartitions() >= 1
    stats = out.agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count(F.lit(1))).first()
    assert tuple(stats) == (1, 5000, 5000, 5000)


def test_reconciliation_all_ok(spark, odd_dir):
    rows = jobs.mart_reconciliation(spark, odd_dir).collect()
    assert len(rows) == 6 and all(r["ok"] for r in rows), rows


def test_daily_rollup_busiest_hour(spark):
    data = [(dt.date(2024, 1, 1), 2, 5, 3, 3, 1), (dt.date(2024, 1, 1), 2, 7, 3, 3, None),
            (dt.date(2024, 1, 1), 2, None, 9, 9, 2), (dt.date(2024, 1, 2), 3, None, 1, 1, None)]
    mart = spark.createDataFrame(data, "crash_date date, day_of_week int, crash_hour int, total_crashes long, "
                                       "total_fatal_injuries long, sum_fatal_injuries long")
    got = {r["crash_date"]: tuple(r) for r in marts.daily_rollup(mart).collect()}
    assert got[dt.date(2024, 1, 1)] == (dt.date(2024, 1, 1), 2, 15, 3, 5)
    assert got[dt.date(2024, 1, 2)] == (dt.date(2024, 1, 2), 3, 1, None, None)
    tie = spark.createDataFrame([(dt.date(2024, 1, 3), 4, 9, 2, 2, 0), (dt.date(2024, 1, 3), 4, None, 2, 2, 0),
                                 (dt.date(2024, 1, 3), 4, 4, 2, 2, 0)], mart.schema)
    assert marts.daily_rollup(tie).first()["busiest_hour"] == 4


def test_display_rounding(spark):
    from roadlens.functions.numeric import percent_text, rounded
    df = spark.createDataFrame([(12.345,), (0.05,), (None,)], "p double")
    got = [tuple(r) for r in df.select(percent_text("p", 1), rounded("p", 2)).collect()]
    assert got == [("12.3%", 12.35), ("0.1%", 0.05), (None, None)]


def test_sorted_ids_match_a_brute_force_sort(spark):
    from roadlens.operators.keys import sorted_ids
    import random
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b", "ä", "B", " b"]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, n int, i int").repartition(11)
    order = [F.col("n").desc(), F.col("k").asc_nulls_first(), F.col("i").asc()]
    got = {r["i"]: r["id"] for r in sorted_ids(df, order).collect()}

    def key(r):
        k = r[0]
        return (-r[1], k is not None, (k or "").encode("utf-8"), r[2])

    expected = {r[2]: pos for pos, r in enumerate(sorted(rows, key=key), start=1)}
    assert got == expected


def test_whole_number_rounds_halves_away_from_zero(spark):
    from roadlens.functions.numeric import whole_number
    values = [0.5, 1.5, 2.5, -0.5, -1.5, 2.4999, 3.0, None, 3e9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(whole_number("x")).collect()]
    assert got == [1, 2, 3, -1, -2, 2, 3, None, None]


def test_cheap_validity_check_equals_full_parse(spark, odd_dir):
    from roadlens.functions.dates import is_valid_crash_time
    # Made-up crash-time texts covering every way the form can be wrong.
    texts = ["02/29/2024 01:00:00 AM", "02/29/2023 01:00:00 AM", "02/30/2024 01:00:00 PM",
             "04/31/2024 01:00:00 PM", "12/31/2024 12:59:59 PM", "01/01/0000 01:00:00 AM",
             "13/01/2024 01:00:00 AM", "01/32/2024 01:00:00 AM", "01/01/2024 00:00:00 AM",
             "01/01/2024 13:00:00 PM", "01/01/2024 01:60:00 AM", "01/01/2024 01:00:00 am",
             "1/1/2024 1:00:00 AM", " 01/01/2024 01:00:00 AM", "01/01/2024 01:00:00 AM ",
             "2024-01-01 01:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "crash_date string")
    odd = jobs.DataDir(spark, odd_dir).crash_reports().select("crash_date")
    for frame in (df, odd):
        mismatches = frame.where(is_valid_crash_time("crash_date")
                                 != parse_crash_time("crash_date").isNotNull())
        assert mismatches.count() == 0, mismatches.collect()[:5]
