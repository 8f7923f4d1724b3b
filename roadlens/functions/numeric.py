"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, to: str = "int") -> Column:
    """Round to the nearest whole number, halves away from zero, then narrow.

    Values outside the target type give NULL instead of failing the job.
    """
    return F.round(_col(c), 0).try_cast(to)


def safe_percent(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100``, and 0.0 when the total is 0."""
    part, total = _col(part), _col(total)
    return F.when(total == 0, F.lit(0.0)).otherwise(F.try_divide(part, total) * F.lit(100.0))


def rounded(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero (for display; decide on unrounded values)."""
    return F.round(_col(c), digits)


def percent_text(c: Column | str, digits: int = 1) -> Column:
    """A percentage as text with ``digits`` decimals, e.g. ``12.5%``; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(f"%.{digits}f%%", F.round(c, digits)))
