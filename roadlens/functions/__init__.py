"""Column-level helpers; everything here builds JVM-side expressions."""

from roadlens.functions.dates import (
    CRASH_TIME_PATTERN,
    CRASH_TIME_SHAPE,
    WEEKDAY_NAMES,
    crash_day,
    parse_crash_time,
    week_of_month,
    weekday_name,
    year_month,
)
from roadlens.functions.numeric import percent_text, rounded, safe_percent, whole_number
from roadlens.functions.stats import student_t_two_sided_p
from roadlens.functions.text import standard_text

__all__ = [
    "CRASH_TIME_PATTERN",
    "CRASH_TIME_SHAPE",
    "WEEKDAY_NAMES",
    "crash_day",
    "parse_crash_time",
    "percent_text",
    "rounded",
    "safe_percent",
    "standard_text",
    "student_t_two_sided_p",
    "week_of_month",
    "weekday_name",
    "whole_number",
    "year_month",
]
