"""Crash-time parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of crash times in the feed, e.g. ``03/07/2019 04:05:00 PM``.
CRASH_TIME_PATTERN = "MM/dd/yyyy hh:mm:ss a"

# The exact shape that form must have: two-digit month and day, four-digit
# year, two-digit 12-hour clock, upper-case AM or PM, nothing around it.
# Spark's parser alone would accept lower-case am/pm; this check rejects it.
# ``\z`` is the very end: ``$`` would also match before a final line break.
CRASH_TIME_SHAPE = (
    r"^(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} "
    r"(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
)

# Display names of weekdays used by the analysis, 1 = Sunday (Indonesian).
WEEKDAY_NAMES = {1: "Minggu", 2: "Senin", 3: "Selasa", 4: "Rabu", 5: "Kamis", 6: "Jumat", 7: "Sabtu"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_crash_time(text: Column | str) -> Column:
    """Crash time text to a timestamp; any other form or an impossible date gives NULL."""
    text = _col(text)
    return F.when(text.rlike(CRASH_TIME_SHAPE), F.try_to_timestamp(text, F.lit(CRASH_TIME_PATTERN)))


def is_valid_crash_time(text: Column | str) -> Column:
    """True when the text has the exact crash-time form and names a day that exists.

    Equivalent to ``parse_crash_time(text).isNotNull()`` but without running
    the date parser: the shape check fixes every field's position and range,
    so only the day of the month is left to check against the month's length
    (leap years included).  Filters use this; the parser then runs once, in
    the projection, on rows already known to be valid.
    """
    text = _col(text)

    def field(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    days_in_month = F.dayofmonth(F.last_day(F.make_date(field(7, 4), field(1, 2), F.lit(1))))
    return F.coalesce(F.when(text.rlike(CRASH_TIME_SHAPE), field(4, 2) <= days_in_month), F.lit(False))


def parse_valid_crash_time(text: Column | str) -> Column:
    """Parse text already known to pass ``is_valid_crash_time``."""
    return F.try_to_timestamp(_col(text), F.lit(CRASH_TIME_PATTERN))


def crash_day(text: Column | str) -> Column:
    """Date part of the parsed crash time."""
    return F.to_date(parse_crash_time(text))


def week_of_month(d: Column | str) -> Column:
    """Days 1-7 give 1, 8-14 give 2, ... 29-31 give 5 (not the ISO week)."""
    return F.ceil(F.dayofmonth(_col(d)) / F.lit(7)).cast("int")


def year_month(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")


def weekday_name(day_of_week: Column | str) -> Column:
    """Weekday number (1 = Sunday) to its display name; other values give NULL."""
    pairs = []
    for number, name in WEEKDAY_NAMES.items():
        pairs += [F.lit(number), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), _col(day_of_week))
