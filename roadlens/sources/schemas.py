"""Declared schemas of the feed, the warehouse and the marts.

Column lists here are the single source of truth for names used elsewhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The four roadway attributes as the feed names them, and as the roadway dimension does.
ROAD_ATTRS_RAW = ["trafficway_type", "alignment", "roadway_surface_cond", "road_defect"]
ROAD_ATTRS_DIM = ["trafficway_type", "alignment", "roadway_surface_condition", "road_defect"]

# The eight crash attributes copied from feed to fact, in warehouse column order.
CRASH_TEXT_ATTRS = [
    "traffic_control_device", "weather_condition", "lighting_condition", "first_crash_type",
    "crash_type", "intersection_related_i", "damage", "prim_contributory_cause",
]
INJURY_COLS = [
    "injuries_total", "injuries_fatal", "injuries_incapacitating", "injuries_non_incapacitating",
    "injuries_reported_not_evident", "injuries_no_indication",
]
# Injury classes of the share analyses: (class name, column).
INJURY_CLASSES = [
    ("fatal", "injuries_fatal"),
    ("incapacitating", "injuries_incapacitating"),
    ("non_incapacitating", "injuries_non_incapacitating"),
    ("reported_not_evident", "injuries_reported_not_evident"),
    ("no_indication", "injuries_no_indication"),
]
INJURED_CLASSES = INJURY_CLASSES[:4]

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRASH_REPORT_SCHEMA = _struct(
    ("crash_record_id", _S), ("crash_date", _S),
    ("traffic_control_device", _S), ("weather_condition", _S), ("lighting_condition", _S),
    ("first_crash_type", _S), ("trafficway_type", _S), ("alignment", _S),
    ("roadway_surface_cond", _S), ("road_defect", _S), ("crash_type", _S),
    ("intersection_related_i", _S), ("damage", _S), ("prim_contributory_cause", _S),
    ("num_units", _I), ("most_severe_injury", _S),
    *[(c, _D) for c in INJURY_COLS],
    ("crash_hour", _I), ("crash_day_of_week", _I), ("crash_month", _I),
    ("received_at", T.TimestampType()),
)

# Text columns of the feed that describe a crash; the id and the crash time are no attributes.
FEED_TEXT_ATTRS = [f.name for f in CRASH_REPORT_SCHEMA if f.dataType == _S and f.name not in ("crash_record_id", "crash_date")]

CALENDAR_SCHEMA = _struct(("date", T.DateType()), ("year", _I), ("month", _I),
                          ("day_of_week", _I), ("week", _I))

ROADWAY_SCHEMA = _struct(("id", _L), *[(c, _S) for c in ROAD_ATTRS_DIM])

CRASH_FACT_COLUMNS = [
    "id", "crash_date", "road_id", "crash_hour", *CRASH_TEXT_ATTRS, "num_units",
    "most_severe_injury", *INJURY_COLS,
]
CRASH_FACT_SCHEMA = _struct(
    ("id", _L), ("crash_date", T.DateType()), ("road_id", _L), ("crash_hour", _I),
    *[(c, _S) for c in CRASH_TEXT_ATTRS], ("num_units", _I), ("most_severe_injury", _S),
    *[(c, _I) for c in INJURY_COLS],
)

CRASH_TIME_SCHEMA = _struct(("crash_date", T.DateType()), ("day_of_week", _I), ("crash_hour", _I),
                            ("total_crashes", _L), ("total_fatal_injuries", _L),
                            ("sum_fatal_injuries", _L))

CRASH_FACTORS_SCHEMA = _struct(
    ("prim_contributory_cause", _S), ("weather_condition", _S), ("road_defect", _S),
    ("total_crashes", _L), ("avg_fatal_injuries", _D), ("sum_fatal_injuries", _L),
    ("total_injuries_incapacitating", _L), ("total_injuries_non_incapacitating", _L),
    ("total_injuries_reported_not_evident", _L), ("total_injuries_no_indication", _L),
)

QUALITY_RULE_SCHEMA = _struct(("rule_id", _L), ("suite_name", _S), ("rule_kind", _S),
                              ("column_name", _S), ("min_value", _D), ("max_value", _D),
                              ("type_list", T.ArrayType(_S)))

RULE_RESULT_SCHEMA = _struct(("table_name", _S), ("rule_id", _L), ("rule_kind", _S),
                             ("column_name", _S), ("element_count", _L),
                             ("unexpected_count", _L), ("success", T.BooleanType()))
