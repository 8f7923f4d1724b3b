"""Ready-to-run jobs over a data folder.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``: the raw feed ``crash_reports``, the warehouse snapshot
``crash_fact``, ``road_dim`` and ``calendar_dim``, and the stored rules
``quality_rules``.  Jobs that write (stages, exports, published versions)
write into their own folder of the shared work area (see
``roadlens.session.workdir``), so a rerun replaces the earlier output or
publishes a new version over it, and they return what they wrote, read back.
Stream jobs start from a fresh checkpoint each time they are called.

Run one from the command line with ``python -m roadlens <job> <data_dir>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.quality import (
    QualityGateError,
    foreign_key_checks,
    primary_key_check,
    verdict,
)
from roadlens.plans import analytics, incremental, marts, odds, pipelines, profiles, star
from roadlens.session import new_run_id, workdir
from roadlens.sources.files import copy_table
from roadlens.sources.parts import Update
from roadlens.sources.readers import DataDir
from roadlens.sources.schemas import CRASH_FACTORS_SCHEMA
from roadlens.sources.versioned import read_current
from roadlens.streaming.marts import (
    mart_target,
    start_corrected_marts_stream,
    start_daily_trend_stream,
    start_mart_streams,
)


def _feed_path(data_dir: str) -> str:
    """The raw feed as a stream source: a pattern that only the table itself matches, be it a file or a folder."""
    return f"{data_dir.rstrip('/')}/crash_reports.parque[t]"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataDir(spark, data_dir).crash_reports()


def _job_dir(spark: SparkSession, job: str) -> str:
    """The job's stable output folder: a rerun replaces (or publishes over) the earlier output."""
    return workdir(spark, "jobs", job)


def _run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run (streams: a checkpoint belongs to one source folder)."""
    return workdir(spark, "jobs", job, new_run_id())


# --- frequencies -----------------------------------------------------------

def crashes_by_first_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by(_raw(spark, data_dir), "first_crash_type")


def crashes_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by(_raw(spark, data_dir), "weather_condition")


def crashes_by_control_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by(_raw(spark, data_dir), "traffic_control_device")


def crashes_by_lighting(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by(_raw(spark, data_dir), "lighting_condition")


def crashes_by_trafficway(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by(_raw(spark, data_dir), "trafficway_type")


def crashes_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by(_raw(spark, data_dir), "roadway_surface_cond")


def crashes_by_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by(_raw(spark, data_dir), "intersection_related_i")


def crashes_by_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by(_raw(spark, data_dir), "damage")


# --- severity --------------------------------------------------------------

def fatalities_by_first_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fatalities_by_first_type(_raw(spark, data_dir))


def first_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.first_type_summary(_raw(spark, data_dir))


def fatal_crashes_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fatal_crashes_by_units(_raw(spark, data_dir))


def injuries_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.injuries_by_units(_raw(spark, data_dir))


def avg_fatalities_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.avg_fatalities_by_units(_raw(spark, data_dir))


def fatalities_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fatalities_by_cause(_raw(spark, data_dir), k=15)


def fatalities_by_road_defect(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fatalities_by_road_defect(_raw(spark, data_dir), k=10)


def top_causes_per_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_causes_per_weather(_raw(spark, data_dir), k=3)


def cause_fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cause_fatality_rate(_raw(spark, data_dir))


def defect_surface_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.defect_surface_fatalities(_raw(spark, data_dir))


def crashes_by_first_type_and_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by_first_type_and_severity(_raw(spark, data_dir))


def intersection_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.intersection_flag_values(_raw(spark, data_dir))


def intersection_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.intersection_share(_raw(spark, data_dir))


def fatal_crash_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.fatal_crash_odds(_raw(spark, data_dir))


def fatal_injury_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fatal_injury_welch_test(_raw(spark, data_dir))


# --- injuries --------------------------------------------------------------

def injury_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.injury_grand_totals(_raw(spark, data_dir))


def injury_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.injury_share(_raw(spark, data_dir))


def injury_share_injured(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.injury_share_injured(_raw(spark, data_dir))


def injury_share_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.injury_share_ranked(_raw(spark, data_dir))


def yearly_injury_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.yearly_injury_share(_raw(spark, data_dir))


def injury_share_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.injury_share_by_weather(_raw(spark, data_dir))


def analysis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.analysis_summary(_raw(spark, data_dir))


# --- time ------------------------------------------------------------------

def crash_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crash_date_range(_raw(spark, data_dir))


def daily_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_crash_trend(_raw(spark, data_dir))


def monthly_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_crash_trend(_raw(spark, data_dir))


def yearly_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.yearly_crash_trend(_raw(spark, data_dir))


def daily_crash_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_crash_trend_filled(_raw(spark, data_dir))


def unusual_crash_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unusual_crash_days(_raw(spark, data_dir), weeks=8, limit=3)


def crashes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by_hour(_raw(spark, data_dir))


def top_crash_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_crash_hours(_raw(spark, data_dir), k=3)


def crashes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by_weekday(_raw(spark, data_dir))


def top_crash_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_crash_weekdays(_raw(spark, data_dir), k=3)


def crashes_by_weekday_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.crashes_by_weekday_named(_raw(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekday_hour_matrix(_raw(spark, data_dir))


def fatality_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fatality_rate_by_hour(_raw(spark, data_dir))


def monthly_fatality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_fatality_trend(_raw(spark, data_dir))


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.latest_reports(_raw(spark, data_dir))


def report_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.report_arrival_lag(_raw(spark, data_dir))


# --- feed checks -----------------------------------------------------------

def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.raw_null_profile(_raw(spark, data_dir))


def raw_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.raw_range_checks(_raw(spark, data_dir))


def numeric_bounds_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.numeric_bounds_profile(_raw(spark, data_dir))


def raw_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.raw_column_domains(_raw(spark, data_dir))


def report_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.report_id_uniqueness(_raw(spark, data_dir))


def feed_text_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of the feed's text attributes with its standard form; the feed is stored in standard form."""
    raw = _raw(spark, data_dir)
    copy_table(profiles.standardised(raw), f"{_job_dir(spark, 'feed_text_standardisation')}/crash_reports")
    return profiles.text_values(raw)


def warehouse_feed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.feed_comparison(_raw(spark, data_dir), DataDir(spark, data_dir).crash_fact())


def numeric_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each number of the feed spreads per year of receipt, from stored summaries of two loads."""
    target = f"{_run_dir(spark, 'numeric_quantile_profile')}/profile"
    for load, reports in zip(("first", "second"), _two_loads(spark, data_dir)):
        profiles.add_quantile_summary(spark, reports, target, load)
    return profiles.quantile_profile(spark, target)


# --- star schema from the feed ---------------------------------------------

def crash_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = f"{_job_dir(spark, 'crash_report_ingest')}/crash_reports"
    return pipelines.ingest_crash_reports(spark, _raw(spark, data_dir), staged)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.calendar_dimension(_raw(spark, data_dir))


def roadway_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.roadway_dimension(_raw(spark, data_dir))


def crash_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.crash_fact(_raw(spark, data_dir))


def crash_fact_from_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash fact from the latest report of each crash, so that corrections do not count twice.

    Both marts are rebuilt from this fact beside it.
    """
    raw, base = _raw(spark, data_dir), _job_dir(spark, "crash_fact_from_latest_reports")

    def stored(name: str, df: DataFrame) -> DataFrame:
        copy_table(df, f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    roadway = stored("roadway", star.roadway_dimension(raw))
    # Ids follow the order of a stored table, so a recomputed part gets the same ones.
    latest = stored("latest_reports", analytics.newest_reports(raw))
    fact = stored("crash", star.crash_fact(latest, roadway, keep=("crash_record_id",)))
    stored("crash_time", marts.crash_time_mart(fact, star.calendar_dimension(latest)))
    stored("crash_factors", marts.crash_factors_mart(fact, roadway))
    return fact


def crash_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{_job_dir(spark, 'crash_rejects')}/quarantine"
    return pipelines.quarantine_rejects(spark, _raw(spark, data_dir), path)


def hourly_crash_mart_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.crash_time_aggregate(star.accepted_crashes(_raw(spark, data_dir)))


def factor_mart_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.crash_factors_aggregate(star.accepted_crashes(_raw(spark, data_dir)))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star and both marts once (staged), then reconcile their row counts.

    Reruns replace the staged tables.
    """
    raw = _raw(spark, data_dir)
    stage = pipelines.Staging(spark, "mart_reconciliation")
    calendar, roadway = star.dimensions(raw)
    roadway = stage.put("roadway", roadway)
    fact = stage.put("crash", star.crash_fact(raw, roadway))
    # Marts of the staged fact: the feed is not read again, and crashes lost in a join would show.
    return marts.reconciliation(raw, fact, star.crash_rejects(raw), calendar, roadway,
                                marts.crash_time_mart(fact, calendar), marts.crash_factors_mart(fact, roadway))


# --- warehouse marts -------------------------------------------------------

def crash_time_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return marts.crash_time_mart(d.crash_fact(), d.calendar_dim())


def crash_factors_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return marts.crash_factors_mart(d.crash_fact(), d.road_dim())


def mart_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return marts.daily_rollup(marts.crash_time_mart(d.crash_fact(), d.calendar_dim()))


def mart_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    path = f"{_job_dir(spark, 'mart_csv_export')}/crash_time_csv"
    return pipelines.export_csv(spark, marts.crash_time_mart(d.crash_fact(), d.calendar_dim()), path)


def factor_mart_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contributing-factor mart for dashboard tools; its text survives unchanged."""
    d = DataDir(spark, data_dir)
    path = f"{_job_dir(spark, 'factor_mart_csv_export')}/crash_factors_csv"
    return pipelines.export_csv_typed(spark, marts.crash_factors_mart(d.crash_fact(), d.road_dim()), path)


# --- rule suites -----------------------------------------------------------

def date_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return pipelines.checkpoint_results([("date", star.calendar_dimension(d.crash_reports()))],
                                        d.quality_rules())


def roadway_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return pipelines.checkpoint_results([("roadway", star.roadway_dimension(d.crash_reports()))],
                                        d.quality_rules())


def crash_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return pipelines.checkpoint_results([("crash", star.crash_fact(d.crash_reports()))],
                                        d.quality_rules())


def _warehouse_tables(d: DataDir) -> list[tuple[str, DataFrame]]:
    return [("crash", d.crash_fact()), ("date", d.calendar_dim()), ("roadway", d.road_dim())]


def warehouse_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return pipelines.checkpoint_results(_warehouse_tables(d), d.quality_rules())


def mart_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    fact = d.crash_fact()
    tables = [("crash_time", marts.crash_time_mart(fact, d.calendar_dim())),
              ("crash_factors", marts.crash_factors_mart(fact, d.road_dim()))]
    return pipelines.checkpoint_results(tables, d.quality_rules())


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the warehouse checkpoint; ``pipelines`` raise on it before any load."""
    return verdict(warehouse_checkpoint(spark, data_dir))


def validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history = f"{workdir(spark, 'validation_history')}"
    run_name = new_run_id()
    return pipelines.record_history(warehouse_checkpoint(spark, data_dir), history, run_name)


def rule_suite_build(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    target = f"{_job_dir(spark, 'rule_suite_build')}/quality_rules"
    stored = pipelines.rule_suite_build(spark, d.crash_reports(), d.quality_rules(), target)
    return stored.select("suite_name", "rule_kind", "column_name", "min_value", "max_value", "type_list")


def warehouse_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return (primary_key_check(d.crash_fact(), "crash", "id")
            .unionByName(primary_key_check(d.road_dim(), "roadway", "id"))
            .unionByName(primary_key_check(d.calendar_dim(), "date", "date")))


def warehouse_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    return foreign_key_checks(d.crash_fact(), [("road_id", d.road_dim(), "id"),
                                               ("crash_date", d.calendar_dim(), "date")])


# --- pipelines -------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Run the daily build; report the warehouse rules even when a gate fails, or raise its error if ``strict``."""
    d = DataDir(spark, data_dir)
    base = _job_dir(spark, "warehouse_refresh")
    try:
        return pipelines.warehouse_refresh(spark, d.crash_reports(), d.quality_rules(),
                                           f"{base}/warehouse", f"{base}/marts")
    except QualityGateError as failed:
        if strict:
            raise
        return failed.warehouse_results if isinstance(failed, pipelines.MartGateError) else failed.results


def mart_refresh(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rebuild the marts from the warehouse; report their rules even when the gate fails, or raise if ``strict``."""
    d = DataDir(spark, data_dir)
    target = f"{_job_dir(spark, 'mart_refresh')}/marts"
    try:
        return pipelines.mart_refresh(spark, d.crash_fact(), d.calendar_dim(), d.road_dim(),
                                      d.quality_rules(), target)
    except QualityGateError as failed:
        if strict:
            raise
        return failed.results


def clean_warehouse_release(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Publish a clean warehouse and marts; the factor mart, or no rows if a rule fails (an error if ``strict``)."""
    d, base = DataDir(spark, data_dir), _job_dir(spark, "clean_warehouse_release")
    try:
        return pipelines.clean_release(spark, d.crash_reports(), d.quality_rules(), f"{base}/release", f"{base}/set_aside")
    except QualityGateError:
        if strict:
            raise
        return spark.createDataFrame([], CRASH_FACTORS_SCHEMA)


def full_refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{_job_dir(spark, 'full_refresh_load')}/warehouse"
    return pipelines.full_refresh_load(spark, _raw(spark, data_dir), target)


def warehouse_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    d = DataDir(spark, data_dir)
    target = f"{_job_dir(spark, 'warehouse_snapshot')}/snapshot"
    return pipelines.warehouse_snapshot(spark, _warehouse_tables(d), target)


# --- incremental loads -------------------------------------------------------

def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's reports to the loaded warehouse; its crash table afterwards.

    The warehouse snapshot is copied into the work area first, so a rerun starts from the same state.
    """
    d = DataDir(spark, data_dir)
    target = f"{_job_dir(spark, 'warehouse_incremental_load')}/warehouse"
    incremental.seed_warehouse(spark, target, d.calendar_dim(), d.road_dim(), d.crash_fact())
    return incremental.load_new_reports(spark, d.crash_reports(), target, load="crash_reports")


def initialize_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the marts beside the loaded warehouse tables, which stay as they are; all five tables' columns."""
    d = DataDir(spark, data_dir)
    target = f"{_run_dir(spark, 'initialize_warehouse')}/warehouse"
    incremental.seed_warehouse(spark, target, d.calendar_dim(), d.road_dim(), d.crash_fact())
    return incremental.declare_tables(spark, target)


def warehouse_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crashes that the loaded warehouse holds twice; it is published without them."""
    d = DataDir(spark, data_dir)
    target = f"{_job_dir(spark, 'warehouse_duplicate_removal')}/warehouse"
    removed = incremental.remove_copied_crashes(spark, d.crash_fact(), d.calendar_dim(), d.road_dim(), target)
    return removed.select("id", "kept_id", "crash_date")


# Reports received from this moment on form the second of two loads.
SECOND_LOAD_FROM = "2025-12-01 00:00:00 UTC"


def _two_loads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw, later = _raw(spark, data_dir), F.col("received_at") >= F.lit(SECOND_LOAD_FROM).cast("timestamp")
    return raw.where(~later), raw.where(later)


def warehouse_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from earlier reports, apply the latest ones, and tell which crash months they changed."""
    target = f"{_run_dir(spark, 'warehouse_monthly_refresh')}/warehouse"
    first, second = _two_loads(spark, data_dir)
    incremental.apply_reports(spark, first, target, "first")
    before = incremental.crash_months(spark, target)
    changes = incremental.apply_reports(spark, second, target, "second")
    return incremental.refresh_report(spark, before, incremental.crash_months(spark, target), changes)


def mart_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the contributing-factor mart that the latest reports changed, with their new figures."""
    target = f"{_run_dir(spark, 'mart_change_feed')}/warehouse"
    for number, reports in enumerate(_two_loads(spark, data_dir)):
        incremental.apply_reports(spark, reports, target, str(number))
    return Update(spark, target).read("factor_changes", incremental.FACTOR_CHANGES_SCHEMA)


def corrected_marts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contributing-factor mart kept current by a stream in which corrections replace earlier reports."""
    base = _run_dir(spark, "corrected_marts_stream")
    _run_streams([start_corrected_marts_stream(spark, _feed_path(data_dir), f"{base}/warehouse", f"{base}/checkpoint",
                                               available_now=True)])
    return Update(spark, f"{base}/warehouse").read("crash_factors", CRASH_FACTORS_SCHEMA)


# --- streams ---------------------------------------------------------------

def _run_streams(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def mart_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _run_dir(spark, "mart_refresh_stream")
    _run_streams(start_mart_streams(spark, _feed_path(data_dir), f"{base}/marts", f"{base}/checkpoints",
                                    available_now=True))
    return read_current(spark, mart_target(f"{base}/marts", "crash_time"), "crash_time")


def factor_mart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _run_dir(spark, "factor_mart_stream")
    _run_streams(start_mart_streams(spark, _feed_path(data_dir), f"{base}/marts", f"{base}/checkpoints",
                                    available_now=True, marts=("crash_factors",)))
    return read_current(spark, mart_target(f"{base}/marts", "crash_factors"), "crash_factors")


def daily_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _run_dir(spark, "daily_trend_stream")
    _run_streams([start_daily_trend_stream(spark, _feed_path(data_dir), f"{base}/trend", f"{base}/checkpoints",
                                           available_now=True)])
    return read_current(spark, mart_target(f"{base}/trend", "daily_trend"), "daily_trend")


JOBS = {name: fn for name, fn in globals().items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == __name__}
