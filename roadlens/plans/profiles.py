"""Checks and profiles of the raw feed, run before anything is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.dates import parse_crash_time
from roadlens.functions.text import standard_text
from roadlens.operators.quality import domain_checks, null_profile, numeric_bounds, range_checks
from roadlens.plans.star import accepted_crashes
from roadlens.sources.parts import Update
from roadlens.sources.schemas import CRASH_TEXT_ATTRS, FEED_TEXT_ATTRS, INJURY_COLS, ROAD_ATTRS_RAW

# Valid codes of the feed's own time columns: (column, lowest, highest).
RAW_CODE_RANGES = [("crash_hour", 0, 23), ("crash_day_of_week", 1, 7), ("crash_month", 1, 12)]

NUMERIC_RAW_COLUMNS = ["num_units", *INJURY_COLS, "crash_hour", "crash_day_of_week", "crash_month"]

# Warehouse column limits: roadway text fits 40 characters, crash text 100,
# counts a 32-bit integer.
RAW_DOMAIN_LIMITS = (
    [(c, "max_length_40") for c in ROAD_ATTRS_RAW]
    + [(c, "max_length_100") for c in [*CRASH_TEXT_ATTRS, "most_severe_injury"]]
    + [(c, "whole_int") for c in ["num_units", *INJURY_COLS]]
)


def raw_null_profile(raw: DataFrame) -> DataFrame:
    return null_profile(raw)


def raw_range_checks(raw: DataFrame) -> DataFrame:
    return range_checks(raw, RAW_CODE_RANGES)


def numeric_bounds_profile(raw: DataFrame) -> DataFrame:
    return numeric_bounds(raw, NUMERIC_RAW_COLUMNS)


def raw_column_domains(raw: DataFrame) -> DataFrame:
    return domain_checks(raw, RAW_DOMAIN_LIMITS)


def row_digest(rows: DataFrame) -> Column:
    """SHA-256 of all columns together; NULL differs from every value, and times count to the microsecond."""
    values = [F.unix_micros(f"`{name}`") if kind == "timestamp" else F.col(f"`{name}`") for name, kind in rows.dtypes]
    return F.unhex(F.sha2(F.to_json(F.array(*[v.cast("string") for v in values])), 256))


def report_id_uniqueness(raw: DataFrame, id_column: str = "crash_record_id") -> DataFrame:
    """How often report ids repeat, and how many rows are exact copies of an earlier row.

    One scan: rows are counted by id and digest, then by id.  Both steps combine
    map-side, so a group of copies holding a large share of the feed stays cheap,
    and only ids, digests and counts are shuffled.
    """
    per_row = (raw.groupBy(F.col(id_column).alias("__id"), row_digest(raw).alias("__row"))
               .agg(F.count(F.lit(1)).alias("__n")))
    per_id = per_row.groupBy("__id").agg(F.sum("__n").alias("__c"), F.sum(F.col("__n") - 1).alias("__copies"))
    repeated = F.col("__id").isNotNull() & (F.col("__c") > 1)
    total = lambda values: F.coalesce(F.sum(values), F.lit(0)).cast("long")
    return per_id.agg(
        total(F.col("__c")).alias("element_count"),
        total(F.when(repeated, F.col("__c"))).alias("unexpected_count"),
        F.count_if(repeated).alias("repeated_ids"),
        total(F.col("__copies")).alias("exact_copies")).withColumn("success", F.col("unexpected_count") == 0)


# --- spellings ---------------------------------------------------------------

def standardised(raw: DataFrame) -> DataFrame:
    """The feed with its text attributes in standard spelling, all else unchanged."""
    return raw.withColumns({name: standard_text(name) for name in FEED_TEXT_ATTRS})


def text_values(raw: DataFrame) -> DataFrame:
    """``column_name``, ``raw_value``, ``standard_value`` and ``row_count`` of every spelling in the text attributes.

    All columns are counted in one pass; equal values combine before the shuffle.
    """
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"))
                                 for name in FEED_TEXT_ATTRS])).alias("value")
    return (raw.select(values).select("value.*").where("raw_value IS NOT NULL")
            .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
            .select("column_name", "raw_value", standard_text("raw_value").alias("standard_value"), "row_count"))


# --- warehouse against feed --------------------------------------------------

def feed_comparison(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Crashes and deaths per day in the feed and in the warehouse, and whether both agree.

    Each side is reduced to one row a day first.  Adding them up needs no join, so a NULL day of the
    warehouse is a day like any other.
    """
    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.groupBy("crash_date").agg(
            F.count(F.lit(1)).alias(f"{own}_crashes"), F.coalesce(F.sum("injuries_fatal"), F.lit(0)).alias(f"{own}_deaths"),
            F.lit(0).alias(f"{other}_crashes"), F.lit(0).alias(f"{other}_deaths"))

    figures = ["feed_crashes", "warehouse_crashes", "feed_deaths", "warehouse_deaths"]
    days = side(accepted_crashes(raw), "feed", "warehouse").unionByName(side(fact, "warehouse", "feed"))
    return (days.groupBy("crash_date").agg(*[F.sum(name).cast("long").alias(name) for name in figures])
            .withColumn("up_to_date", F.expr("feed_crashes = warehouse_crashes AND feed_deaths = warehouse_deaths")))


# --- quantiles ---------------------------------------------------------------

PROFILED_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
# Sketches of this size place a value within 0.2% of its rank.
SKETCH_SIZE = 2000
SKETCH_SCHEMA = "column_name string, received_year int, value_count long, sketch binary"


def number_sketches(raw: DataFrame) -> DataFrame:
    """A small summary of how each number of the feed, and the reporting delay, spread in each year of receipt."""
    delay = (F.unix_micros("received_at") - F.unix_micros(parse_crash_time("crash_date"))) / 3.6e9
    # Crash times are read as UTC, as received_at is stored; both hold only in a session that runs in UTC.
    columns = {**{name: F.col(name).cast("double") for name in NUMERIC_RAW_COLUMNS}, "report_delay_hours": delay}
    per_year = raw.select(F.year("received_at").alias("received_year"), *[c.alias(name) for name, c in columns.items()]) \
        .groupBy("received_year").agg(*[f(name).alias(f"{kind}_{name}") for name in columns for kind, f in
                                        (("count", F.count), ("sketch", lambda c: F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE))))])
    rows = [F.struct(F.lit(name).alias("column_name"), "received_year", F.col(f"count_{name}").alias("value_count"),
                     F.col(f"sketch_{name}").alias("sketch")) for name in columns]
    return per_year.select(F.inline(F.array(*rows))).where("value_count > 0")


def add_quantile_summary(spark: SparkSession, raw: DataFrame, target: str, load: str) -> None:
    """Store the summary of one load of reports at ``target``; a repeated load replaces its own."""
    update = Update(spark, target)
    update.put("sketches", number_sketches(raw), part=load)
    update.commit()


def quantile_profile(spark: SparkSession, target: str) -> DataFrame:
    """Quantiles of each number and year over all loads, from their stored summaries alone."""
    merged = (Update(spark, target).read("sketches", SKETCH_SCHEMA).groupBy("column_name", "received_year")
              .agg(F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("sketch").alias("sketch")))
    values = F.array(*[F.struct(F.lit(q).alias("quantile"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias("value"))
                       for q in PROFILED_QUANTILES])
    return (merged.select("column_name", "received_year", "value_count", F.inline(values))
            .select("column_name", "received_year", "quantile", "value_count", "value"))
