"""Publishing several tables as one version.

Plain Parquet has no multi-table transaction.  A target folder therefore
holds one sub-folder per table and storage location, plus a commit log whose
rows name a version and where its tables live:

    <target>/<table>/<location>/part-*.parquet
    <target>/_commits/...                  (version, location, committed_at, tables)

A version becomes visible only when its commit row is written, after all of
its tables are fully written, so a reader never sees a fact without its
dimensions, and a failed or interrupted run leaves the visible state as it
was.  Each version replaces the previous one for readers: reruns never add
rows.  Versions sort, so the latest commit wins.

Two layouts:

* **Immutable versions** (``publish``): location ``version=<v>``; every
  version is kept and the log is append-only - right for daily refreshes,
  where history serves audits and rollbacks.
* **Slots** (``publish_to_slot``): for frequent publications such as a
  stream's micro-batches.  A version overwrites the slot after that of the
  visible version, and its commit row replaces that slot's row, so storage
  and log stay at ``k`` copies however long the stream runs.  The visible
  slot is never written to, whichever batches failed before, so readers
  always find a complete version.  A reader gets ``k - 1`` publication intervals to finish
  before its slot is reused.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roadlens.session import new_run_id

COMMIT_LOG = "_commits"
COMMIT_SCHEMA = "version string, location string, committed_at timestamp, tables array<string>"
DEFAULT_SLOTS = 3


def _commit_path(target: str) -> str:
    return f"{target.rstrip('/')}/{COMMIT_LOG}"


def version_location(version: str) -> str:
    return f"version={version}"


def table_path(target: str, table: str, version: str) -> str:
    """Folder of ``table`` in an immutable version."""
    return located_path(target, table, version_location(version))


def located_path(target: str, table: str, location: str) -> str:
    return f"{target.rstrip('/')}/{table}/{location}"


def write_version(tables: list[tuple[str, DataFrame]], target: str, version: str | None = None,
                  ) -> str:
    """Write each table under ``version`` in the given order; nothing is visible yet.

    Writing with mode ``overwrite`` into the version's own folder makes a
    retried write of the same version idempotent.
    """
    version = version or new_run_id()
    for name, df in tables:
        df.write.mode("overwrite").parquet(table_path(target, name, version))
    return version


def _commit_row(spark: SparkSession, version: str, location: str, tables: list[str]) -> DataFrame:
    row = [(version, location, datetime.now(timezone.utc).replace(tzinfo=None), tables)]
    return spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1)


def commit_version(spark: SparkSession, target: str, version: str, tables: list[str]) -> None:
    """Make immutable ``version`` the current one by appending its commit row."""
    _commit_row(spark, version, version_location(version), tables).write.mode("append") \
        .parquet(_commit_path(target))


def publish(spark: SparkSession, tables: list[tuple[str, DataFrame]], target: str,
            version: str | None = None) -> str:
    """Write all tables as an immutable version, then commit them together.  Returns the version."""
    version = write_version(tables, target, version)
    commit_version(spark, target, version, [name for name, _ in tables])
    return version


def publish_to_slot(spark: SparkSession, tables: list[tuple[str, DataFrame]], target: str,
                    sequence: int, slots: int = DEFAULT_SLOTS) -> str:
    """Publish version ``sequence`` (a counter such as a batch id) into the slot after the visible one.

    A sequence that is already visible is left as it is, so a retry is
    idempotent.  Returns the version string.
    """
    if slots < 2:
        raise ValueError("slot publishing needs at least two slots")
    version = f"{sequence:020d}"
    commit = current_commit(spark, target)
    if commit and commit["version"] == version:
        return version
    visible = int(commit["location"].removeprefix("slot=")) if commit else -1
    slot = f"slot={(visible + 1) % slots}"
    for name, df in tables:
        df.write.mode("overwrite").parquet(located_path(target, name, slot))
    _commit_row(spark, version, slot, [name for name, _ in tables]).write.mode("overwrite") \
        .parquet(f"{_commit_path(target)}/{slot}")
    return version


def current_commit(spark: SparkSession, target: str) -> Row | None:
    """The newest visible commit row (version, location), or None when nothing was published."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(_commit_path(target))
    except AnalysisException:
        return None
    return log.select("version", "location").orderBy(F.col("version").desc()).first()


def current_version(spark: SparkSession, target: str) -> str | None:
    """The latest committed version, or None when nothing was published."""
    commit = current_commit(spark, target)
    return commit["version"] if commit else None


def read_current(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The published rows of ``table`` at the current version."""
    return read_together(spark, target, table)[0]


def read_together(spark: SparkSession, target: str, *tables: str) -> list[DataFrame]:
    """Several tables of the same, current version, even if another is published meanwhile."""
    commit = current_commit(spark, target)
    if commit is None:
        raise FileNotFoundError(f"nothing has been published under {target}")
    return [spark.read.parquet(located_path(target, table, commit["location"])) for table in tables]
