"""Exploratory analytics over the raw crash feed.

Every function reads the raw feed (not the fact), so rows the fact drops are
included; NULL forms its own group and text is taken exactly as stored.
Ranked outputs carry a ``rank`` column instead of relying on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.dates import weekday_name, year_month
from roadlens.functions.numeric import rounded
from roadlens.operators.joins import key_set, split_by_keys
from roadlens.operators.positions import FILE, ROW, at_positions, position_set, with_position
from roadlens.operators.ranking import (
    by_measure_then_keys,
    frequency,
    ranked_summary,
    top_k,
    top_k_per_group,
    with_rank,
)
from roadlens.operators.shares import class_shares
from roadlens.operators.welch import welch_t_test
from roadlens.plans.star import calendar_from_days, with_crash_time
from roadlens.sources.schemas import INJURED_CLASSES, INJURY_CLASSES, INJURY_COLS

UNDETERMINED_CAUSE = "UNABLE TO DETERMINE"
# The two causes compared by the fatal-injury t-test, and its significance level.
WELCH_CAUSE_A = "DISREGARDING TRAFFIC SIGNALS"
WELCH_CAUSE_B = "FAILING TO YIELD RIGHT-OF-WAY"
WELCH_ALPHA = 0.05


def _row_count(raw: DataFrame):
    """Row count of the feed as a scalar subquery (answered from Parquet metadata)."""
    return raw.select(F.count(F.lit(1))).scalar()


# --- frequencies and ranked sums ------------------------------------------

def crashes_by(raw: DataFrame, column: str) -> DataFrame:
    """rank, <column>, crash_count - most frequent first."""
    return frequency(raw, column, "crash_count")


def ranked_sum(raw: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """rank, <key>, <name> = sum of ``value`` per key; largest first, NULL sums last."""
    summary = raw.groupBy(key).agg(F.sum(value).alias(name))
    return ranked_summary(summary, name, [key], [key, name])


def ranked_avg(raw: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """rank, <key>, <name> = mean of non-NULL ``value`` per key; largest first, NULL last."""
    summary = raw.groupBy(key).agg(F.avg(value).alias(name))
    return ranked_summary(summary, name, [key], [key, name])


def fatalities_by_first_type(raw: DataFrame) -> DataFrame:
    return ranked_sum(raw, "first_crash_type", "injuries_fatal", "injuries_fatal")


def first_type_summary(raw: DataFrame) -> DataFrame:
    """rank, first_crash_type, crash_count, fatalities - most frequent first."""
    summary = raw.groupBy("first_crash_type").agg(
        F.count(F.lit(1)).alias("crash_count"), F.sum("injuries_fatal").alias("fatalities"))
    return ranked_summary(summary, "crash_count", ["first_crash_type"],
                          ["first_crash_type", "crash_count", "fatalities"])


def fatal_crashes_by_units(raw: DataFrame) -> DataFrame:
    """rank, num_units, fatal_crash_count over crashes with at least one death."""
    summary = (raw.where(F.col("injuries_fatal") > 0)
                  .groupBy("num_units").agg(F.count(F.lit(1)).alias("fatal_crash_count")))
    return ranked_summary(summary, "fatal_crash_count", ["num_units"], ["num_units", "fatal_crash_count"])


def injuries_by_units(raw: DataFrame) -> DataFrame:
    return ranked_sum(raw, "num_units", "injuries_total", "total_injuries")


def avg_fatalities_by_units(raw: DataFrame) -> DataFrame:
    return ranked_avg(raw, "num_units", "injuries_fatal", "fatal_injuries")


def _determined_causes(raw: DataFrame) -> DataFrame:
    cause = F.col("prim_contributory_cause")
    return raw.where(cause.isNotNull() & (cause != F.lit(UNDETERMINED_CAUSE)))


def fatalities_by_cause(raw: DataFrame, k: int = 15) -> DataFrame:
    """rank, prim_contributory_cause, total_fatalities - the k determined causes with most deaths."""
    summary = (_determined_causes(raw).groupBy("prim_contributory_cause")
               .agg(F.sum("injuries_fatal").alias("total_fatalities")))
    order = by_measure_then_keys("total_fatalities", ["prim_contributory_cause"])
    return top_k(summary, order, k).select("rank", "prim_contributory_cause", "total_fatalities")


def fatalities_by_road_defect(raw: DataFrame, k: int = 10) -> DataFrame:
    """rank, road_defect, fatal_injuries_count (a sum of deaths) - the k deadliest defects."""
    summary = raw.groupBy("road_defect").agg(F.sum("injuries_fatal").alias("fatal_injuries_count"))
    order = by_measure_then_keys("fatal_injuries_count", ["road_defect"])
    return top_k(summary, order, k).select("rank", "road_defect", "fatal_injuries_count")


def top_causes_per_weather(raw: DataFrame, k: int = 3) -> DataFrame:
    """weather_condition, rank, prim_contributory_cause, total_fatalities - k per weather."""
    summary = (_determined_causes(raw).groupBy("weather_condition", "prim_contributory_cause")
               .agg(F.sum("injuries_fatal").alias("total_fatalities")))
    order = by_measure_then_keys("total_fatalities", ["prim_contributory_cause"])
    top = top_k_per_group(summary, ["weather_condition"], order, k)
    return top.select("weather_condition", "rank", "prim_contributory_cause", "total_fatalities")


def cause_fatality_rate(raw: DataFrame) -> DataFrame:
    """Per cause: crash_count, fatal_crash_count, avg_fatal_injuries, fatal_crash_pct."""
    summary = raw.groupBy("prim_contributory_cause").agg(
        F.count(F.lit(1)).alias("crash_count"),
        F.count_if(F.col("injuries_fatal") > 0).alias("fatal_crash_count"),
        F.avg("injuries_fatal").alias("avg_fatal_injuries"))
    return summary.withColumn("fatal_crash_pct",
                              F.col("fatal_crash_count") / F.col("crash_count") * F.lit(100.0))


def defect_surface_fatalities(raw: DataFrame) -> DataFrame:
    """Per (road_defect, roadway_surface_cond): crash_count, fatalities, fatal_per_1000."""
    summary = raw.groupBy("road_defect", "roadway_surface_cond").agg(
        F.count(F.lit(1)).alias("crash_count"), F.sum("injuries_fatal").alias("fatalities"))
    return summary.withColumn("fatal_per_1000",
                              F.col("fatalities") / F.col("crash_count") * F.lit(1000.0))


def crashes_by_first_type_and_severity(raw: DataFrame) -> DataFrame:
    """Per (first_crash_type, most_severe_injury): crash_count and pct_of_type."""
    summary = raw.groupBy("first_crash_type", "most_severe_injury").agg(
        F.count(F.lit(1)).alias("crash_count"))
    type_total = F.sum("crash_count").over(Window.partitionBy("first_crash_type"))
    return summary.withColumn("pct_of_type", F.col("crash_count") / type_total * F.lit(100.0))


def intersection_flag_values(raw: DataFrame) -> DataFrame:
    return raw.select("intersection_related_i").distinct()


def intersection_share(raw: DataFrame) -> DataFrame:
    """Per intersection flag: crash_count and pct of all rows."""
    summary = raw.groupBy("intersection_related_i").agg(F.count(F.lit(1)).alias("crash_count"))
    return summary.withColumn("pct", F.col("crash_count") / _row_count(raw) * F.lit(100.0))


# --- injuries --------------------------------------------------------------

def injury_grand_totals(raw: DataFrame) -> DataFrame:
    return raw.agg(*[F.sum(c).alias(c) for c in INJURY_COLS])


def injury_share(raw: DataFrame) -> DataFrame:
    """injury_class, total, pct_of_all over the five classes."""
    return class_shares(raw, INJURY_CLASSES, pct_name="pct_of_all")


def injury_share_injured(raw: DataFrame) -> DataFrame:
    """The four injured classes: total, pct_of_injured (of the four) and pct_of_all (of five)."""
    shares = class_shares(raw, INJURY_CLASSES, pct_name="pct_of_all",
                          extra_denominators={"pct_of_injured": [n for n, _ in INJURED_CLASSES]})
    injured = [n for n, _ in INJURED_CLASSES]
    return (shares.where(F.col("injury_class").isin(injured))
                  .select("injury_class", "total", "pct_of_injured", "pct_of_all"))


def injury_share_ranked(raw: DataFrame) -> DataFrame:
    order = [F.col("pct_of_all").desc_nulls_last(), F.col("injury_class").asc()]
    return with_rank(injury_share(raw), order).select("rank", "injury_class", "total", "pct_of_all")


def yearly_injury_share(raw: DataFrame) -> DataFrame:
    """year, injury_class, total, pct_of_year; unparsed rows form a NULL year."""
    by_year = with_crash_time(raw).withColumn("year", F.year("crash_ts"))
    return class_shares(by_year, INJURY_CLASSES, ["year"], pct_name="pct_of_year")


def injury_share_by_weather(raw: DataFrame) -> DataFrame:
    return class_shares(raw, INJURY_CLASSES, ["weather_condition"], pct_name="pct_of_group")


def fatal_injury_welch_test(raw: DataFrame, a: str = WELCH_CAUSE_A, b: str = WELCH_CAUSE_B,
                            alpha: float = WELCH_ALPHA) -> DataFrame:
    return welch_t_test(raw, "prim_contributory_cause", "injuries_fatal", a, b, alpha)


def analysis_summary(raw: DataFrame) -> DataFrame:
    """``measure`` and ``value``: the analysis's injury totals, shares and cause comparison, rounded for display."""
    shares = injury_share(raw)
    total = F.concat(F.lit("total_"), "injury_class").alias("measure")
    share = F.concat(F.lit("pct_"), "injury_class").alias("measure")
    test = fatal_injury_welch_test(raw)
    figures = {"mean_signals": rounded("mean_a", 3), "mean_yield": rounded("mean_b", 3), "t_statistic": rounded("t", 4),
               "p_value": rounded("p_value", 4), "significant": (F.col("p_value") < WELCH_ALPHA).cast("double")}
    compared = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), c.alias("value")) for name, c in figures.items()]))
    injuries = shares.select(F.inline(F.array(F.struct(total, F.col("total").alias("value")),
                                              F.struct(share, rounded("pct_of_all", 2).alias("value")))))
    everyone = shares.agg(F.lit("total_all").alias("measure"), F.sum("total").alias("value"))
    return injuries.unionByName(everyone).unionByName(test.select(compared))


# --- time ------------------------------------------------------------------

def crash_date_range(raw: DataFrame) -> DataFrame:
    parsed = with_crash_time(raw)
    return parsed.agg(F.min("crash_day").alias("min_date"), F.max("crash_day").alias("max_date"),
                      F.count_if(F.col("crash_ts").isNull()).alias("unparsed_rows"))


def daily_crash_trend(raw: DataFrame) -> DataFrame:
    parsed = with_crash_time(raw)
    return parsed.groupBy(F.col("crash_day").alias("extracted_date")).agg(
        F.count(F.lit(1)).alias("count"))


def monthly_crash_trend(raw: DataFrame) -> DataFrame:
    parsed = with_crash_time(raw)
    return parsed.groupBy(year_month("crash_ts").alias("year_month")).agg(
        F.count(F.lit(1)).alias("count"))


def yearly_crash_trend(raw: DataFrame) -> DataFrame:
    parsed = with_crash_time(raw)
    return parsed.groupBy(F.year("crash_ts").alias("year")).agg(F.count(F.lit(1)).alias("count"))


def daily_crash_trend_filled(raw: DataFrame) -> DataFrame:
    """Every calendar day with its crash count, 0 for days without crashes."""
    counts = (with_crash_time(raw).where(F.col("crash_day").isNotNull())
              .groupBy(F.col("crash_day").alias("date")).agg(F.count(F.lit(1)).alias("n")))
    # The condition always holds.  It keeps ``n`` in this use of the counts too, so one shuffle serves both.
    calendar = calendar_from_days(counts.where("n > 0"), "date")
    return (calendar.join(counts, "date", "left")
                    .select("date", "day_of_week", F.coalesce("n", F.lit(0)).alias("count")))


def unusual_crash_days(raw: DataFrame, weeks: int = 8, limit: float = 3.0) -> DataFrame:
    """Each day's crashes against the mean of the same weekday in the ``weeks`` before.

    ``deviation`` is the distance from that mean in units of its square root, the spread of counts
    that vary by chance alone; a day is ``unusual`` beyond ``limit``.  The window runs over calendar days, not crashes.
    """
    before = Window.partitionBy("day_of_week").orderBy("date").rowsBetween(-weeks, -1)
    days = (daily_crash_trend_filled(raw).withColumn("known", F.count(F.lit(1)).over(before))
            .withColumn("expected", F.avg("count").over(before)).where(F.col("known") == weeks))
    deviation = F.when(F.col("expected") > 0, (F.col("count") - F.col("expected")) / F.sqrt("expected"))
    return (days.select("date", "day_of_week", "count", "expected", deviation.alias("deviation"))
            .withColumn("unusual", F.abs("deviation") > limit))


def crashes_by_hour(raw: DataFrame) -> DataFrame:
    return raw.groupBy("crash_hour").agg(F.count(F.lit(1)).alias("count"))


def crashes_by_weekday(raw: DataFrame) -> DataFrame:
    return raw.groupBy("crash_day_of_week").agg(F.count(F.lit(1)).alias("count"))


def _top_by_count(summary: DataFrame, key: str, k: int) -> DataFrame:
    order = [F.col("count").desc(), F.col(key).asc_nulls_first()]
    return top_k(summary, order, k).select("rank", key, "count")


def top_crash_hours(raw: DataFrame, k: int = 3) -> DataFrame:
    return _top_by_count(crashes_by_hour(raw), "crash_hour", k)


def top_crash_weekdays(raw: DataFrame, k: int = 3) -> DataFrame:
    return _top_by_count(crashes_by_weekday(raw), "crash_day_of_week", k)


def crashes_by_weekday_named(raw: DataFrame) -> DataFrame:
    return crashes_by_weekday(raw).select(
        "crash_day_of_week", weekday_name("crash_day_of_week").alias("day_name"), "count")


def weekday_hour_matrix(raw: DataFrame) -> DataFrame:
    """Per stored (weekday, hour): count and share of all rows."""
    summary = raw.groupBy("crash_day_of_week", "crash_hour").agg(F.count(F.lit(1)).alias("count"))
    return summary.withColumn("share", F.col("count") / _row_count(raw) * F.lit(100.0))


def fatality_rate_by_hour(raw: DataFrame) -> DataFrame:
    """Per stored crash_hour: crashes, fatal crashes, deaths and deaths per 1,000 crashes.

    Complements the busiest-hour counts with how deadly each hour is.
    """
    summary = raw.groupBy("crash_hour").agg(
        F.count(F.lit(1)).alias("crash_count"),
        F.count_if(F.col("injuries_fatal") > 0).alias("fatal_crash_count"),
        F.sum("injuries_fatal").alias("fatalities"))
    return summary.withColumn("fatalities_per_1000",
                              F.col("fatalities") / F.col("crash_count") * F.lit(1000.0))


def monthly_fatality_trend(raw: DataFrame) -> DataFrame:
    """Per month of the parsed crash date (NULL for unparsed rows): crashes, fatal crashes, deaths."""
    parsed = with_crash_time(raw)
    return parsed.groupBy(year_month("crash_ts").alias("year_month")).agg(
        F.count(F.lit(1)).alias("crash_count"),
        F.count_if(F.col("injuries_fatal") > 0).alias("fatal_crash_count"),
        F.sum("injuries_fatal").alias("fatalities"))


# --- feed delivery -----------------------------------------------------------

def latest_reports(raw: DataFrame) -> DataFrame:
    """One row per crash_record_id: its latest report, plus how many reports were received.

    Corrections arrive later under the same id, so the latest received report
    wins; exact copies collapse.  Reports received at the same moment are
    ordered by their remaining columns, which keeps the choice deterministic.
    The choice is a ``max`` over a struct led by ``received_at``, which Spark
    combines map-side, so an id repeated on a large share of the feed stays cheap.
    Most crashes have one report, which is the latest as it is: only hashes of
    their ids are shuffled, to find the crashes that have several.
    """
    hashes = raw.select(F.hash("crash_record_id").alias("hash")).groupBy("hash").count()
    several, single = split_by_keys(raw, "crash_record_id", key_set(hashes.where("count > 1")))
    values = [c for c in raw.columns if c != "crash_record_id"]
    latest = F.max(F.struct("received_at", *[c for c in values if c != "received_at"])).alias("__latest")
    grouped = several.groupBy("crash_record_id").agg(latest, F.count(F.lit(1)).alias("report_count"))
    return (grouped.select("crash_record_id", *[F.col(f"__latest.{c}").alias(c) for c in values], "report_count")
            .unionByName(single.select("crash_record_id", *values, F.lit(1).cast("long").alias("report_count"))))



def newest_reports(stored: DataFrame) -> DataFrame:
    """The reports that ``latest_reports`` chooses, without their counts and without shuffling whole reports.

    Where a crash has several reports, only their ids, times, content hashes and places in the feed's files are
    shuffled, and the chosen ones are then picked while the feed is read.  Whole reports are compared only for
    crashes whose last reports came at the same moment and differ, and where the feed is no Parquet table.
    """
    placed = with_position(stored)
    if placed is None:
        return latest_reports(stored).drop("report_count").select(*stored.columns)
    hashes = stored.select(F.hash("crash_record_id").alias("hash")).groupBy("hash").count()
    several, single = split_by_keys(placed, "crash_record_id", key_set(hashes.where("count > 1")))
    values = [c for c in stored.columns if c not in ("crash_record_id", "received_at")]
    # A hash passes over NULLs, so it also takes in where they are.
    content = F.xxhash64(*values, F.array(*[F.col(c).isNull() for c in values]))
    last = several.select("crash_record_id", "received_at", content.alias("content"), FILE, ROW).groupBy("crash_record_id").agg(
        F.max(F.struct("received_at", "content", FILE, ROW)).alias("last"),
        F.max(F.struct("received_at", F.bitwise_not("content").alias("content"))).alias("other"))
    unlike = F.when(F.col("last.content") != F.bitwise_not("other.content"), F.hash("crash_record_id"))
    places = position_set(last.select(f"last.{FILE}", f"last.{ROW}", unlike.alias("unlike")), F.collect_set("unlike").alias("unlike"))
    unclear = key_set(places.select(F.explode("unlike").alias("hash")).distinct())
    if unclear is not None and unclear.isEmpty():
        return at_positions(several, places).select(*stored.columns).unionByName(single.select(*stored.columns))
    compared, clear = split_by_keys(several, "crash_record_id", unclear)
    latest = F.max(F.struct("received_at", *values)).alias("latest")
    return (compared.groupBy("crash_record_id").agg(latest).select("crash_record_id", "latest.*").select(*stored.columns)
            .unionByName(at_positions(clear, places).select(*stored.columns)).unionByName(single.select(*stored.columns)))


# Arrival-lag bands in whole days between the crash date and the receiving date (UTC).
LAG_BANDS = [("received_before_crash", None, -1), ("within_1_day", 0, 1), ("within_30_days", 2, 30),
             ("within_180_days", 31, 180), ("after_180_days", 181, None)]


def report_arrival_lag(raw: DataFrame) -> DataFrame:
    """Per crash year (NULL for unparsed dates): reports per arrival-lag band and the largest lag.

    Shows how far back new reports reach, which is why the streaming marts
    keep every group open instead of closing old days with a watermark.
    """
    parsed = with_crash_time(raw).withColumn(
        "__lag", F.datediff(F.to_date("received_at"), F.col("crash_day")))
    lag = F.col("__lag")
    aggs = [F.count(F.lit(1)).alias("reports")]
    for name, lo, hi in LAG_BANDS:
        cond = lag.isNotNull()
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        aggs.append(F.count_if(cond).alias(name))
    aggs.append(F.max(lag).alias("max_lag_days"))
    return parsed.groupBy(F.year("crash_ts").alias("year")).agg(*aggs)
