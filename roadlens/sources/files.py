"""File sinks: CSV exports and plain table copies."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
READ_CONF = "spark.sql.files.maxPartitionBytes"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with one header line, replacing any earlier export.

    Files are written in parallel; ``single_file`` funnels the output through
    one task and is meant for small exports that a dashboard tool wants whole.
    Text is written unchanged, including blanks at its ends, quotes and line
    breaks.  NULL and empty text become an empty field, which reads back as
    NULL; dates are written as ``yyyy-MM-dd``.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV export back as text columns, binding the header by name."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.option("header", "true").option("enforceSchema", "false")
            .option("escape", '"').option("multiLine", "true").schema(schema).csv(path))


def copy_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as its own Parquet file set, replacing an earlier copy."""
    df.write.mode("overwrite").parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int = 50) -> Iterator[None]:
    """Within this, a task writes up to ``folders`` partition folders side by side.

    By default Spark first sorts all rows of a task by folder, in memory.  With more folders it sorts the
    rows that are left by then.
    """
    before = spark.conf.get(WRITERS_CONF)
    spark.conf.set(WRITERS_CONF, str(folders))
    try:
        yield
    finally:
        spark.conf.set(WRITERS_CONF, before)


@contextmanager
def small_reads(spark: SparkSession, most: int) -> Iterator[None]:
    """Within this, a task reads files of at most ``most`` bytes together, or a single larger one.

    Sessions may allow more a task, which suits Parquet, but text takes many times the room and work.
    """
    before = spark.conf.get(READ_CONF)
    spark.conf.set(READ_CONF, f"{most}b")
    try:
        yield
    finally:
        spark.conf.set(READ_CONF, before)
