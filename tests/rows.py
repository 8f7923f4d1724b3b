"""Small hand-built feed rows for tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from roadlens.sources.schemas import CRASH_REPORT_SCHEMA

DEFAULTS = {
    "crash_record_id": "0" * 40,
    "crash_date": "01/01/2020 10:00:00 AM",
    "traffic_control_device": "NO CONTROLS",
    "weather_condition": "CLEAR",
    "lighting_condition": "DAYLIGHT",
    "first_crash_type": "REAR END",
    "trafficway_type": "NOT DIVIDED",
    "alignment": "STRAIGHT AND LEVEL",
    "roadway_surface_cond": "DRY",
    "road_defect": "NO DEFECTS",
    "crash_type": "NO INJURY / DRIVE AWAY",
    "intersection_related_i": "N",
    "damage": "OVER $1,500",
    "prim_contributory_cause": "SPEEDING",
    "num_units": 2,
    "most_severe_injury": "NO INDICATION OF INJURY",
    "injuries_total": 0.0,
    "injuries_fatal": 0.0,
    "injuries_incapacitating": 0.0,
    "injuries_non_incapacitating": 0.0,
    "injuries_reported_not_evident": 0.0,
    "injuries_no_indication": 1.0,
    "crash_hour": 10,
    "crash_day_of_week": 4,
    "crash_month": 1,
    "received_at": dt.datetime(2020, 1, 2, 0, 0, 0),
}


def feed(spark, rows: list[dict]):
    """A feed DataFrame: each dict overrides the defaults of one row."""
    names = CRASH_REPORT_SCHEMA.names
    data = [tuple({**DEFAULTS, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, CRASH_REPORT_SCHEMA)


# The seven fixed rows of the star-schema cases: midnight, a NULL fatal count,
# a leap day with a quoted comma and its duplicate, a daylight-saving gap on a
# Sunday with a NULL cause, a NULL road key and an impossible date.
FIXED_CASES = [
    dict(crash_record_id="1", crash_date="02/28/2024 12:05:00 AM", crash_hour=0, road_defect="NO DEFECTS",
         prim_contributory_cause="SPEEDING", injuries_fatal=0.0),
    dict(crash_record_id="2", crash_date="02/28/2024 12:40:00 AM", crash_hour=0, road_defect="NO DEFECTS",
         prim_contributory_cause="SPEEDING", injuries_fatal=None),
    dict(crash_record_id="3", crash_date="02/29/2024 12:05:00 PM", crash_hour=12, road_defect="RUT, HOLES",
         prim_contributory_cause="UNABLE TO DETERMINE", injuries_fatal=2.0),
    dict(crash_record_id="4", crash_date="02/29/2024 12:05:00 PM", crash_hour=12, road_defect="RUT, HOLES",
         prim_contributory_cause="UNABLE TO DETERMINE", injuries_fatal=2.0),
    dict(crash_record_id="5", crash_date="03/10/2024 02:30:00 AM", crash_hour=2, road_defect="NO DEFECTS",
         prim_contributory_cause=None, injuries_fatal=1.0),
    dict(crash_record_id="6", crash_date="03/31/2024 11:59:59 PM", crash_hour=23, road_defect=None,
         prim_contributory_cause="SPEEDING", injuries_fatal=1.0),
    dict(crash_record_id="7", crash_date="02/30/2024 01:00:00 PM", crash_hour=13, road_defect="WORN SURFACE",
         prim_contributory_cause="SPEEDING", injuries_fatal=3.0),
]
