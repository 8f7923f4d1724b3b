"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def standard_text(c: Column | str) -> Column:
    """Upper-case text without white space at its ends, each inner run of it being one space.

    White space is whatever Unicode calls so, line breaks and non-breaking spaces included.  Applying this
    twice changes nothing more; NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.upper(c), r"\p{IsWhite_Space}+", " "))
