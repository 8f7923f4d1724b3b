"""End-to-end jobs: warehouse refresh, mart refresh, loads, snapshots, history.

Every job that replaces published tables follows the same order:

1. build the new tables and write each one once, dimensions before the fact,
   into the folder of a new, not yet committed version of the target (a
   written table: it cuts lineage, and validation and publication see
   exactly the same rows);
2. evaluate the stored rule suites on the written tables, and report;
3. only if every rule passes, append the commit row that makes the version
   current - otherwise empty the run's own uncommitted tables and raise
   ``QualityGateError``: the commit log, and so what every reader sees, stays
   as it was.  ``roadlens.sources.versioned`` documents the layout.

Reruns on unchanged input publish identical rows as a new version; nothing
is ever appended to a published table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.quality import QualityGateError, gate, load_rules, run_checkpoint
from roadlens.plans.analytics import newest_reports
from roadlens.plans.marts import crash_factors_mart, crash_time_mart
from roadlens.plans.profiles import standardised
from roadlens.plans.star import (
    calendar_dimension,
    crash_fact,
    crash_rejects,
    dimensions,
    is_accepted,
    with_crash_time,
)
from roadlens.session import new_run_id, workdir
from roadlens.sources.files import copy_table, read_csv_text, unsorted_writes, write_csv
from roadlens.sources.readers import cast_by_name
from roadlens.sources.schemas import (
    CALENDAR_SCHEMA,
    CRASH_FACT_SCHEMA,
    CRASH_FACTORS_SCHEMA,
    CRASH_TIME_SCHEMA,
    ROADWAY_SCHEMA,
    RULE_RESULT_SCHEMA,
)
from roadlens.sources.versioned import (
    commit_version,
    current_version,
    publish,
    read_together,
    table_path,
    write_version,
)

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = ("date", "roadway", "crash")


class Staging:
    """A run's scratch folder in the shared work area."""

    def __init__(self, spark: SparkSession, run_id: str | None = None):
        self.spark = spark
        self.run_id = run_id or new_run_id()
        self.base = workdir(spark, "staging", self.run_id)

    def put(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.base}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def checkpoint_results(tables: Sequence[tuple[str, DataFrame]], rules: DataFrame) -> DataFrame:
    """Evaluate the suite named like each table on that table; one row per rule."""
    loaded = load_rules(rules, [name for name, _ in tables])
    pairs = [(name, df, [r for r in loaded if r.suite_name == name]) for name, df in tables]
    return run_checkpoint(pairs)


def row_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """table_name, row_count for each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    return reduce(DataFrame.unionByName, parts)


def record_history(results: DataFrame, history: str, run_name: str) -> DataFrame:
    """Store results under ``run_name``; earlier runs stay, a repeated name is replaced.

    The store is partitioned by run name and written with dynamic partition
    overwrite, so only this run's partition is touched.
    """
    spark = results.sparkSession
    (results.withColumn("run_name", F.lit(run_name))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_name").parquet(history))
    schema = T.StructType([*RULE_RESULT_SCHEMA.fields, T.StructField("run_name", T.StringType())])
    stored = spark.read.schema(schema).parquet(history).where(F.col("run_name") == run_name)
    return stored.select("run_name", *RULE_RESULT_SCHEMA.names)


class MartGateError(QualityGateError):
    """The warehouse was published, but the marts rebuilt from it failed their rules."""

    def __init__(self, mart_failure: QualityGateError, warehouse_results: DataFrame):
        super().__init__(mart_failure.results, mart_failure.rule_count, mart_failure.failed)
        self.warehouse_results = warehouse_results


class PendingVersion:
    """A new version of a target whose tables are written but not yet visible."""

    def __init__(self, spark: SparkSession, target: str, version: str | None = None):
        self.spark = spark
        self.target = target
        self.version = version or new_run_id()
        self.tables: list[tuple[str, DataFrame]] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table of the version and return it read back from storage."""
        write_version([(name, df)], self.target, self.version)
        written = self.spark.read.parquet(table_path(self.target, name, self.version))
        self.tables.append((name, written))
        return written

    def commit(self) -> None:
        commit_version(self.spark, self.target, self.version, [name for name, _ in self.tables])

    def discard(self) -> None:
        """Empty the tables this run wrote; the version was never committed, so no reader used them."""
        for name, df in self.tables:
            empty = self.spark.createDataFrame([], df.schema)
            empty.write.mode("overwrite").parquet(table_path(self.target, name, self.version))


def validate_then_commit(pending: PendingVersion, rules: DataFrame,
                         history: str | None = None) -> DataFrame:
    """Validate the written tables with their suites; commit the version only if all pass.

    Results are materialized (one row per rule) and optionally recorded in
    ``history`` under the version name before the verdict, so a failed run
    still reports.
    """
    results = checkpoint_results(pending.tables, rules)
    if history is not None:
        results = record_history(results, history, pending.version).drop("run_name")
    try:
        reported = gate(results)
    except QualityGateError as failed:
        log.error("%s: %d of %d rules failed; version %s not published",
                  pending.target, failed.failed, failed.rule_count, pending.version)
        pending.discard()
        raise
    pending.commit()
    log.info("%s: all rules passed; published version %s", pending.target, pending.version)
    return reported


def warehouse_refresh(spark: SparkSession, raw: DataFrame, rules: DataFrame, target: str,
                      mart_target: str | None = None, history: str | None = None) -> DataFrame:
    """Daily warehouse build: calendar, roadway and crash tables, gated, then the marts.

    The fact's roadway ids come from the roadway table as written.  Raises
    ``QualityGateError`` (carrying the per-rule results) when a rule fails;
    the warehouse then keeps its previous version.  After a successful load
    the marts are rebuilt from the new warehouse version; if their rules fail,
    ``MartGateError`` carries both reports and the published marts stay as
    they were.
    """
    pending = PendingVersion(spark, target)
    calendar, roadway = dimensions(raw)
    calendar = pending.write("date", calendar)
    roadway = pending.write("roadway", roadway)
    fact = pending.write("crash", crash_fact(raw, roadway))
    results = validate_then_commit(pending, rules, history)
    if mart_target is not None:
        try:
            mart_refresh(spark, fact, calendar, roadway, rules, mart_target, history)
        except QualityGateError as failed:
            raise MartGateError(failed, results) from failed
    return results


def mart_refresh(spark: SparkSession, fact: DataFrame, calendar: DataFrame, roadway: DataFrame,
                 rules: DataFrame, target: str, history: str | None = None) -> DataFrame:
    """Rebuild both marts from the warehouse, validate, publish only if every rule passes."""
    pending = PendingVersion(spark, target)
    pending.write("crash_time", crash_time_mart(fact, calendar))
    pending.write("crash_factors", crash_factors_mart(fact, roadway))
    return validate_then_commit(pending, rules, history)


def initialize_warehouse(spark: SparkSession, warehouse: str, marts: str) -> None:
    """Declare the warehouse and mart tables: publish an empty, typed first version of each.

    Readers of a fresh deployment then find every table with its full schema.
    A target that already has a published version stays as it is.
    """
    empty = [("date", CALENDAR_SCHEMA), ("roadway", ROADWAY_SCHEMA), ("crash", CRASH_FACT_SCHEMA)]
    aggregates = [("crash_time", CRASH_TIME_SCHEMA), ("crash_factors", CRASH_FACTORS_SCHEMA)]
    for target, tables in ((warehouse, empty), (marts, aggregates)):
        if current_version(spark, target) is None:
            publish(spark, [(name, spark.createDataFrame([], schema)) for name, schema in tables], target)


def full_refresh_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Replace the warehouse's three tables with ones built from ``raw``, as one version.

    Dimensions are written before the fact, whose roadway ids come from the
    roadway table just written; fact ids restart at 1.  Returns row counts of
    the published tables.
    """
    version = new_run_id()
    write_version(list(zip(("date", "roadway"), dimensions(raw))), target, version)
    roadway = spark.read.parquet(table_path(target, "roadway", version))
    write_version([("crash", crash_fact(raw, roadway))], target, version)
    commit_version(spark, target, version, list(WAREHOUSE_TABLES))
    return row_counts(list(zip(WAREHOUSE_TABLES, read_together(spark, target, *WAREHOUSE_TABLES))))


def warehouse_snapshot(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]],
                       target: str) -> DataFrame:
    """Copy each table to its own file set under ``target``; row counts of the copies."""
    copies = []
    for name, df in tables:
        path = f"{target.rstrip('/')}/{name}"
        copy_table(df, path)
        copies.append((name, spark.read.parquet(path)))
    return row_counts(copies)


def learn_rule_suites(calendar: DataFrame, rules: DataFrame) -> DataFrame:
    """The stored rules, with the date suite's year range learned from ``calendar``."""
    bounds = calendar.agg(F.min("year").cast("double").alias("lo"), F.max("year").cast("double").alias("hi")).first()
    lo, hi = (F.lit(bounds[name]).cast("double") for name in ("lo", "hi"))
    is_year = ((F.col("suite_name") == "date") & (F.col("rule_kind") == "between")
               & (F.col("column_name") == "year"))
    return rules.select(
        "rule_id", "suite_name", "rule_kind", "column_name",
        F.when(is_year, lo).otherwise(F.col("min_value")).alias("min_value"),
        F.when(is_year, hi).otherwise(F.col("max_value")).alias("max_value"),
        "type_list")


def rule_suite_build(spark: SparkSession, raw: DataFrame, rules: DataFrame, target: str) -> DataFrame:
    """Learn year bounds from the calendar built from ``raw`` and store the suites at ``target``."""
    learned = learn_rule_suites(calendar_dimension(raw), rules)
    learned.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Leading columns of the staged feed; the remaining feed columns follow in feed order.
STAGED_LEADING_COLUMNS = [
    "crash_record_id", "crash_date", "crash_ts", "crash_day", "crash_hour", "crash_day_of_week",
    "crash_month", "received_at", "road_defect", "prim_contributory_cause", "injuries_fatal",
]


def ingest_crash_reports(spark: SparkSession, raw: DataFrame, staged_path: str) -> DataFrame:
    """Stage typed feed rows with ``crash_ts`` and ``crash_day`` added, for later jobs.

    The staged table is partitioned by ``crash_year`` (NULL for unparsed
    dates), so later jobs that look at some years read only those folders.
    The feed arrives in time order, so each write task holds few years and
    writes few files.
    """
    parsed = with_crash_time(raw).withColumn("crash_year", F.year("crash_ts"))
    rest = [c for c in parsed.columns if c not in STAGED_LEADING_COLUMNS and c != "crash_year"]
    with unsorted_writes(spark):
        (parsed.select(*STAGED_LEADING_COLUMNS, *rest, "crash_year")
               .write.mode("overwrite").partitionBy("crash_year").parquet(staged_path))
    schema = parsed.select(*STAGED_LEADING_COLUMNS, *rest, "crash_year").schema
    return spark.read.schema(schema).parquet(staged_path)


def quarantine_rejects(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write the rows the fact drops, with reasons, as a quarantine table."""
    crash_rejects(raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_csv_typed(spark: SparkSession, df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Export ``df`` as CSV with a header, then read the export back with its own column types."""
    return cast_by_name(export_csv(spark, df, path, single_file), df.schema)


def export_csv(spark: SparkSession, df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Export ``df`` as CSV with a header, then read the export back as text."""
    write_csv(df, path, single_file)
    return read_csv_text(spark, path, df.columns)


def clean_release(spark: SparkSession, raw: DataFrame, rules: DataFrame, target: str, set_aside: str) -> DataFrame:
    """Publish a warehouse and marts in which corrections count once and spellings are standard; returns the factor mart.

    Reports that the fact cannot take are written to ``set_aside`` with their reasons and block nothing.  The
    three warehouse tables and both marts are checked with their stored suites, year bounds learned from this
    calendar, and become visible as one version.  If a rule fails, ``QualityGateError`` is raised and the
    earlier version stays.
    """
    # Ids follow the order of a stored table, so a recomputed part gets the same ones.
    latest = Staging(spark).put("latest_reports", standardised(newest_reports(raw)))
    quarantine_rejects(spark, latest, set_aside)
    accepted = latest.where(is_accepted())
    pending = PendingVersion(spark, target)
    calendar, roadway = dimensions(accepted)
    calendar, roadway = pending.write("date", calendar), pending.write("roadway", roadway)
    fact = pending.write("crash", crash_fact(accepted, roadway))
    pending.write("crash_time", crash_time_mart(fact, calendar))
    factors = pending.write("crash_factors", crash_factors_mart(fact, roadway))
    validate_then_commit(pending, learn_rule_suites(calendar, rules))
    return factors
