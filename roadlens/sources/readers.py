"""Readers with declared schemas.

Columns are always bound by name, never by position, and never inferred:
Parquet resolves names itself; CSV is read as text and then cast by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.sources.schemas import (
    CALENDAR_SCHEMA,
    CRASH_FACT_SCHEMA,
    CRASH_REPORT_SCHEMA,
    QUALITY_RULE_SCHEMA,
    ROADWAY_SCHEMA,
)


def read_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Read ``path`` with a declared schema, binding columns by name.

    For CSV every column is read as text under its header name and then cast
    with ``try_cast``, so an out-of-type value becomes NULL rather than
    shifting columns or failing the job.  Columns the file lacks come back NULL.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "csv":
        return spark.read.format(fmt).schema(schema).options(**options).load(path)
    opts = {**CSV_OPTIONS, **options}
    return cast_by_name(spark.read.options(**opts).csv(path), schema)


# How feed CSV files are read: a header line, quoted fields may hold commas.
CSV_OPTIONS = {"header": "true", "multiLine": "false", "escape": '"'}


def cast_by_name(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from text columns by name, casting with ``try_cast``.

    Columns the input lacks come back NULL; an out-of-type value becomes NULL.
    """
    present = set(text.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(f"`{field.name}`")
            cols.append((c if isinstance(field.dataType, T.StringType)
                         else c.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*cols)


def read_crash_reports(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The raw crash feed, one row per received report."""
    return read_typed(spark, path, CRASH_REPORT_SCHEMA, fmt, **options)


def read_quality_rules(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, QUALITY_RULE_SCHEMA)


def read_crash_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, CRASH_FACT_SCHEMA)


def read_roadway(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, ROADWAY_SCHEMA)


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, CALENDAR_SCHEMA)


class DataDir:
    """The tables of one data folder, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def crash_reports(self) -> DataFrame:
        return read_crash_reports(self.spark, self.table_path("crash_reports"))

    def crash_fact(self) -> DataFrame:
        return read_crash_fact(self.spark, self.table_path("crash_fact"))

    def road_dim(self) -> DataFrame:
        return read_roadway(self.spark, self.table_path("road_dim"))

    def calendar_dim(self) -> DataFrame:
        return read_calendar(self.spark, self.table_path("calendar_dim"))

    def quality_rules(self) -> DataFrame:
        return read_quality_rules(self.spark, self.table_path("quality_rules"))
