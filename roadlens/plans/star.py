"""The star schema built from the raw crash feed: calendar, roadway, crash fact.

A raw row is *accepted* into the fact when its crash time parses and its four
roadway attributes are all present; every other row is a *reject* with a
reason, so fact rows plus rejects always equal the feed.  Repeated reports are
kept, each as its own fact row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.dates import (
    is_valid_crash_time,
    parse_crash_time,
    parse_valid_crash_time,
    week_of_month,
)
from roadlens.functions.numeric import whole_number
from roadlens.operators.joins import checked_broadcast
from roadlens.operators.keys import sequential_ids, sorted_ids
from roadlens.session import ensure_checkpoint_dir
from roadlens.sources.schemas import (
    CRASH_FACT_COLUMNS,
    CRASH_TEXT_ATTRS,
    INJURY_COLS,
    ROAD_ATTRS_DIM,
    ROAD_ATTRS_RAW,
)

REJECT_BAD_DATE = "bad_date"
REJECT_NULL_ROAD = "null_road_attribute"


def with_crash_time(raw: DataFrame) -> DataFrame:
    """Add ``crash_ts`` (parsed crash time, NULL when unusable) and ``crash_day`` (its date)."""
    return (raw.withColumn("crash_ts", parse_crash_time("crash_date"))
               .withColumn("crash_day", F.to_date("crash_ts")))


def _all_road_attrs_present() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ROAD_ATTRS_RAW])


def is_accepted() -> Column:
    """Condition for a raw row to enter the fact, checked without running the date parser."""
    return is_valid_crash_time("crash_date") & _all_road_attrs_present()


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that enter the fact, with ``crash_ts`` and ``crash_day`` added.

    The filter uses the cheap validity check; the date parser then runs once
    per accepted row.  (Filtering on the parsed value would make Catalyst
    evaluate the parser twice, once in the filter and once in the projection.)
    """
    return (raw.where(is_accepted())
               .withColumn("crash_ts", parse_valid_crash_time("crash_date"))
               .withColumn("crash_day", F.to_date("crash_ts")))


def calendar_from_days(days: DataFrame, day: str = "crash_day") -> DataFrame:
    """Every day of every month from the first to the last date in ``day``, both months whole.

    Only the two bounds are aggregated; the calendar itself is generated from
    them, so its size depends on the date span, not on the data volume.
    """
    bounds = days.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    dates = (bounds.where(F.col("lo").isNotNull())
                   .select(F.explode(F.sequence(F.trunc("lo", "MM"), F.last_day("hi"))).alias("date")))
    return dates.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofweek("date").alias("day_of_week"), week_of_month("date").alias("week"))


def calendar_dimension(raw: DataFrame) -> DataFrame:
    """Calendar covering the months of all parsed crash dates; empty when nothing parses."""
    return calendar_from_days(with_crash_time(raw).select("crash_day"))


def roadway_dimension(raw: DataFrame) -> DataFrame:
    """Each distinct roadway combination over all raw rows, numbered 1..N.

    NULL is a value here; ids follow ascending attribute order, NULL first,
    text by code point.  The distinct step aggregates map-side, so the hot
    combination is no costlier than any other; what gets numbered is one row
    per combination, with a distributed sort.  The numbered table comes back
    checkpointed, so joining it later does not rescan the feed.
    """
    combos = (raw.select(*[F.col(r).alias(d) for r, d in zip(ROAD_ATTRS_RAW, ROAD_ATTRS_DIM)])
                 .distinct())
    dim = sorted_ids(combos, [F.col(c).asc_nulls_first() for c in ROAD_ATTRS_DIM])
    return dim.select("id", *ROAD_ATTRS_DIM)


def dimensions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(calendar, roadway) from a single pass over the feed.

    The feed is reduced to one row per roadway combination with its first and
    last crash day.  That small table is checkpointed, and both dimensions are
    built from it.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    summary = (with_crash_time(raw).groupBy(*ROAD_ATTRS_RAW)
               .agg(F.min("crash_day").alias("first_day"), F.max("crash_day").alias("last_day"))
               .checkpoint(eager=True))
    days = summary.select(F.explode(F.array("first_day", "last_day")).alias("crash_day"))
    return calendar_from_days(days), roadway_dimension(summary)


def fact_values() -> dict[str, Column]:
    """The fact's columns, without its two ids, over ``accepted_rows``; injury counts are rounded, halves away from zero."""
    return {"crash_date": F.col("crash_day"), "crash_hour": F.col("crash_hour"),
            **{c: F.col(c) for c in (*CRASH_TEXT_ATTRS, "num_units", "most_severe_injury")},
            **{c: whole_number(c) for c in INJURY_COLS}}


def crash_fact(raw: DataFrame, roadway: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per accepted raw row with ids 1..N, its date and its roadway id.

    Ids are assigned on the scan itself (before any shuffle), which keeps them
    stable if a partition has to be recomputed.  The roadway lookup is a
    broadcast join behind a size check; injury counts are rounded to whole
    numbers, halves away from zero.  Feed columns named in ``keep`` follow the id.
    """
    roadway = roadway if roadway is not None else roadway_dimension(raw)
    numbered = sequential_ids(accepted_rows(raw), "id")
    lookup = roadway.select(F.col("id").alias("road_id"),
                            *[F.col(d).alias(r) for r, d in zip(ROAD_ATTRS_RAW, ROAD_ATTRS_DIM)])
    joined = numbered.join(checked_broadcast(lookup), ROAD_ATTRS_RAW, "inner")
    cols = {
        "id": F.col("id").cast("long"),
        "road_id": F.col("road_id").cast("long"),
        **fact_values(),
    }
    first, *others = CRASH_FACT_COLUMNS
    return joined.select(cols[first].alias(first), *keep, *[cols[c].alias(c) for c in others])


def reject_reason() -> Column:
    """Why a raw row stays out of the fact (NULL when it is accepted); needs no date parsing."""
    return (F.when(~is_valid_crash_time("crash_date"), F.lit(REJECT_BAD_DATE))
             .when(~_all_road_attrs_present(), F.lit(REJECT_NULL_ROAD)))


def crash_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows the fact leaves out, each with the reason (a bad date wins over a NULL road key)."""
    return (raw.where(~is_accepted())
               .select("crash_record_id", "crash_date", "received_at", reject_reason().alias("reason")))


def accepted_crashes(raw: DataFrame) -> DataFrame:
    """Accepted rows reduced to what the marts need, with whole-number injury counts.

    Equivalent to going through the fact: every accepted date lies in the
    calendar and every accepted combination has a roadway row, and the
    fact's ``road_defect`` through ``road_id`` is the raw value.  Skipping the
    lookups lets both marts be computed straight from the feed, in batch or
    as a stream.
    """
    parsed = accepted_rows(raw)
    return parsed.select(
        F.col("crash_day").alias("crash_date"), F.dayofweek("crash_day").alias("day_of_week"),
        "crash_hour", "prim_contributory_cause", "weather_condition", "road_defect",
        *[whole_number(c).alias(c) for c in INJURY_COLS])


def build_star(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(calendar, roadway, fact) from one raw feed."""
    calendar, roadway = dimensions(raw)
    return calendar, roadway, crash_fact(raw, roadway)
