"""Analytics over six crashes whose results were worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from roadlens.plans import analytics, profiles
from tests.rows import feed

COLUMNS = ("weather_condition", "prim_contributory_cause", "injuries_fatal", "first_crash_type", "most_severe_injury",
           "num_units", "crash_day_of_week", "crash_hour", "crash_date", "road_defect", "roadway_surface_cond")
CRASHES = [
    ("CLEAR", "SPEEDING", 2.0, "REAR END", "FATAL", 2, 4, 10, "01/01/2020 10:00:00 AM", "NONE", "DRY"),
    ("CLEAR", "SPEEDING", 0.0, "REAR END", "NONE", 2, 4, 10, "01/01/2020 10:30:00 AM", "NONE", "DRY"),
    ("CLEAR", "WEATHER", None, "TURNING", "NONE", 3, 4, 11, "12/31/2019 11:00:00 AM", "NONE", "DRY"),
    ("RAIN", "ANIMAL", 1.0, "TURNING", "FATAL", None, 5, 11, "2020-01-01", "NONE", "DRY"),
    ("RAIN", None, 5.0, "REAR END", "FATAL", 2, 4, 10, "01/31/2020 10:00:00 AM", "NONE", "DRY"),
    ("RAIN", "UNABLE TO DETERMINE", 4.0, "REAR END", "FATAL", 3, 5, 0, "06/30/2019 12:00:00 AM", "RUTS", "WET"),
]

EXPECTED = {
    analytics.fatalities_by_first_type: {(1, "REAR END", 11.0), (2, "TURNING", 1.0)},
    analytics.avg_fatalities_by_units: {(1, 3, 4.0), (2, 2, 7 / 3), (3, None, 1.0)},
    analytics.injuries_by_units: {(1, None, 0.0), (2, 2, 0.0), (3, 3, 0.0)},
    analytics.top_causes_per_weather: {
        ("CLEAR", 1, "SPEEDING", 2.0), ("CLEAR", 2, "WEATHER", None), ("RAIN", 1, "ANIMAL", 1.0)},
    analytics.cause_fatality_rate: {
        ("SPEEDING", 2, 1, 1.0, 50.0), ("WEATHER", 1, 0, None, 0.0), ("ANIMAL", 1, 1, 1.0, 100.0),
        (None, 1, 1, 5.0, 100.0), ("UNABLE TO DETERMINE", 1, 1, 4.0, 100.0)},
    analytics.defect_surface_fatalities: {("NONE", "DRY", 5, 8.0, 1600.0), ("RUTS", "WET", 1, 4.0, 4000.0)},
    analytics.crashes_by_first_type_and_severity: {
        ("REAR END", "FATAL", 3, 75.0), ("REAR END", "NONE", 1, 25.0),
        ("TURNING", "FATAL", 1, 50.0), ("TURNING", "NONE", 1, 50.0)},
    analytics.weekday_hour_matrix: {(4, 10, 3, 50.0), (4, 11, 1, 1 / 6 * 100), (5, 11, 1, 1 / 6 * 100), (5, 0, 1, 1 / 6 * 100)},
    analytics.daily_crash_trend: {
        (dt.date(2020, 1, 1), 2), (dt.date(2019, 12, 31), 1), (dt.date(2020, 1, 31), 1), (dt.date(2019, 6, 30), 1), (None, 1)},
    analytics.monthly_crash_trend: {("2020-01", 3), ("2019-12", 1), ("2019-06", 1), (None, 1)},
    analytics.yearly_crash_trend: {(2020, 3), (2019, 2), (None, 1)},
    analytics.fatality_rate_by_hour: {(10, 3, 2, 7.0, 7 / 3 * 1000), (11, 2, 1, 1.0, 500.0), (0, 1, 1, 4.0, 4000.0)},
    analytics.monthly_fatality_trend: {
        ("2020-01", 3, 2, 7.0), ("2019-12", 1, 0, None), ("2019-06", 1, 1, 4.0), (None, 1, 1, 1.0)},
    # All were received on 2 January 2020: 1, 1, 2, -29 and 186 days after the crash.
    analytics.report_arrival_lag: {(2020, 3, 1, 2, 0, 0, 0, 1), (2019, 2, 0, 0, 1, 0, 1, 186), (None, 1, 0, 0, 0, 0, 0, None)},
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_results_worked_out_by_hand(spark, query):
    rows = query(feed(spark, [dict(zip(COLUMNS, crash)) for crash in CRASHES])).collect()
    assert len(rows) == len(EXPECTED[query]) and {tuple(row) for row in rows} == EXPECTED[query]


def test_copies_and_corrections_of_reports(spark):
    reports = feed(spark, [dict(crash_record_id="a"), dict(crash_record_id="a"), dict(crash_record_id="a", num_units=3),
                           dict(crash_record_id="b"), dict(crash_record_id="c", damage=None),
                           dict(crash_record_id="c", damage="")])
    found = profiles.report_id_uniqueness(reports).first().asDict()
    assert found == {"element_count": 6, "unexpected_count": 5, "repeated_ids": 2, "exact_copies": 1, "success": False}
