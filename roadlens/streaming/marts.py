"""Keep marts current while raw crash reports keep arriving.

The feed is a folder of files the source system keeps adding to.  Each mart
is a stateful aggregation over the accepted rows of the whole feed so far,
run in ``complete`` mode without a watermark, because a report for a crash of
any age must still update its group; the state holds one entry per mart
group (24 per day for the time mart), not per input row.

After every micro-batch the full mart is published as the version named by
the batch id, into a small ring of slots (``publish_to_slot``): a retried
batch that is already visible is left alone, so publishing is idempotent, and storage stays
at a few copies of the mart however long the stream runs.  The checkpoint
location makes a restarted query resume exactly after the last committed
batch; a target belongs to one checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.quality import Rule, evaluate_rules, load_rules
from roadlens.plans.incremental import apply_reports
from roadlens.plans.marts import crash_factors_aggregate, crash_time_aggregate
from roadlens.plans.star import accepted_crashes, with_crash_time
from roadlens.sources.readers import CSV_OPTIONS, cast_by_name
from roadlens.sources.schemas import CRASH_REPORT_SCHEMA
from roadlens.sources.versioned import DEFAULT_SLOTS, publish_to_slot

log = logging.getLogger(__name__)

# How often the scheduled refresh runs when no trigger is given.
DEFAULT_INTERVAL = "15 minutes"


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The raw feed as a stream of Parquet or CSV files with the declared schema.

    Parquet binds columns by name.  A CSV stream must be read with a schema,
    which Spark binds by position, so every file's header is checked against
    the declared column order (``enforceSchema=false``): a file with another
    order fails the query instead of shifting values between columns.  The
    text is then cast by name as in the batch reader.
    """
    if fmt == "csv":
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in CRASH_REPORT_SCHEMA])
        reader = (spark.readStream.schema(text_schema).options(**CSV_OPTIONS)
                  .option("enforceSchema", "false"))
    else:
        reader = spark.readStream.schema(CRASH_REPORT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        return cast_by_name(reader.csv(source_dir), CRASH_REPORT_SCHEMA)
    return reader.parquet(source_dir)


def batch_publisher(target: str, table: str, slots: int = DEFAULT_SLOTS,
                    rules: Sequence[Rule] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that publishes each complete result as version ``batch_id``.

    With ``rules``, the result is first checked against them (the mart's
    suite); a result that fails any rule is reported in the log and not
    published, so readers keep the last good version and the stream goes on.
    """
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if not rules:
            publish_to_slot(batch.sparkSession, [(table, batch)], target, batch_id, slots)
            return
        batch = batch.persist()  # read twice: once to validate, once to write
        try:
            results = evaluate_rules(batch, table, rules).collect()
            failed = [r["rule_id"] for r in results if not r["success"]]
            if failed:
                log.error("%s batch %d: rules %s failed; keeping the published version",
                          table, batch_id, failed)
                return
            publish_to_slot(batch.sparkSession, [(table, batch)], target, batch_id, slots)
        finally:
            batch.unpersist()
    return publish_batch


def _start(result: DataFrame, target: str, table: str, checkpoint: str,
           available_now: bool, interval: str, rules: Sequence[Rule] | None = None) -> StreamingQuery:
    writer = (result.writeStream.outputMode("complete")
              .foreachBatch(batch_publisher(target, table, rules=rules))
              .option("checkpointLocation", checkpoint)
              .queryName(f"{table}_{abs(hash(target)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def mart_target(target: str, table: str) -> str:
    return f"{target.rstrip('/')}/{table}"


def start_mart_streams(spark: SparkSession, source_dir: str, target: str, checkpoint_dir: str,
                       file_glob: str | None = None, available_now: bool = False,
                       interval: str = DEFAULT_INTERVAL,
                       marts: tuple[str, ...] = ("crash_time", "crash_factors"),
                       max_files_per_trigger: int | None = None,
                       fmt: str = "parquet", rules: DataFrame | None = None) -> list[StreamingQuery]:
    """Start one streaming query per mart; each publishes under ``target/<mart>``.

    ``available_now`` processes everything present and stops (a catch-up
    run); otherwise the queries refresh every ``interval``.
    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    worked through in steps.  With ``rules`` (a rule table), each mart is
    published only when it passes its stored suite.
    """
    accepted = accepted_crashes(feed_stream(spark, source_dir, file_glob, max_files_per_trigger, fmt))
    builders = {"crash_time": crash_time_aggregate, "crash_factors": crash_factors_aggregate}
    suites = load_rules(rules, marts) if rules is not None else []
    return [_start(builders[m](accepted), mart_target(target, m), m, f"{checkpoint_dir}/{m}",
                   available_now, interval, [r for r in suites if r.suite_name == m] or None)
            for m in marts]


def start_daily_trend_stream(spark: SparkSession, source_dir: str, target: str, checkpoint_dir: str,
                             file_glob: str | None = None, available_now: bool = False,
                             interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Crash counts per parsed crash date (NULL for unparsed rows), kept current."""
    parsed = with_crash_time(feed_stream(spark, source_dir, file_glob))
    daily = parsed.groupBy(F.col("crash_day").alias("extracted_date")).agg(
        F.count(F.lit(1)).alias("count"))
    return _start(daily, mart_target(target, "daily_trend"), "daily_trend",
                  f"{checkpoint_dir}/daily_trend", available_now, interval)


def start_corrected_marts_stream(spark: SparkSession, source_dir: str, target: str, checkpoint_dir: str,
                                 file_glob: str | None = None, available_now: bool = False,
                                 interval: str = DEFAULT_INTERVAL, max_files_per_trigger: int | None = None,
                                 fmt: str = "parquet") -> StreamingQuery:
    """Keep crash table and marts current while reports arrive, each crash counting by its latest report.

    A micro-batch is one load of ``apply_reports``: what its reports replace is taken out of the
    marts, and all tables are published together with the batch's id in the ledger.  A batch that runs again
    after a stop is found there and changes nothing.  Reports may arrive in any order and at any age.
    Each batch reads the ids of all known reports, but shuffles whole reports only of crashes that have several.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_reports(batch.sparkSession, batch, target, f"batch {batch_id}")

    writer = (feed_stream(spark, source_dir, file_glob, max_files_per_trigger, fmt).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
