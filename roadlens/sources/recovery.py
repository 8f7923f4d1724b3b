"""Loading a CSV feed that has damaged records, without losing any.

A record with too few or too many fields, or with text where a number or time belongs, is set aside with
its problem and its unchanged text; all others arrive complete.  Quoted text may hold line breaks, so a
file is read by one task: deliver large feeds as many files.  Small files are read together, up to ``TASK_BYTES``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.sources.files import small_reads
from roadlens.sources.readers import read_typed
from roadlens.sources.schemas import CRASH_REPORT_SCHEMA

TEXT = T.StringType()
TASK_BYTES = 128 << 20
# The column that holds a damaged record's text; sound records have none.
RECORD = "damaged_record"
QUOTING = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD}
RECOVERED_SCHEMA = T.StructType([*CRASH_REPORT_SCHEMA.fields, T.StructField("problem", TEXT), T.StructField(RECORD, TEXT)])


def _problem() -> Column:
    """What is wrong with a record: read as text only, one with the right number of fields is sound."""
    as_text = ", ".join(f"`{name}` string" for name in [*CRASH_REPORT_SCHEMA.names, RECORD])
    fields = F.from_csv(F.col(RECORD), as_text, QUOTING)
    return (F.when(F.col(RECORD).isNull(), F.lit(None).cast("string"))
            .when(fields[RECORD].isNull(), "bad_number")
            .when(fields[CRASH_REPORT_SCHEMA.names[-1]].isNull(), "too_few_fields")
            .otherwise("too_many_fields"))


def recover_feed(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Store the feed at ``path`` under ``target``, sound and damaged records apart; returns all of them.

    Of a damaged record only ``crash_record_id``, ``problem`` and its text are kept.  The last column of
    a feed is never empty, which tells records that end too early from those that are too long.
    """
    schema = T.StructType([*CRASH_REPORT_SCHEMA.fields, T.StructField(RECORD, TEXT)])
    read = (spark.read.schema(schema).options(**QUOTING, header="true", multiLine="true", columnPruning="false").csv(path)
            .withColumn("problem", _problem()))
    kept = {name: F.when(F.col("problem").isNull(), F.col(name)) for name in CRASH_REPORT_SCHEMA.names[1:]}
    with small_reads(spark, TASK_BYTES):
        (read.withColumns(kept).withColumn("damaged", F.col("problem").isNotNull())
         .write.mode("overwrite").partitionBy("damaged").parquet(target))
    return spark.read.schema(T.StructType([*RECOVERED_SCHEMA.fields, T.StructField("damaged", T.BooleanType())])).parquet(target)


def sound_reports(spark: SparkSession, target: str) -> DataFrame:
    """The typed feed that ``recover_feed`` stored, without its damaged records."""
    return read_typed(spark, f"{target}/damaged=false", CRASH_REPORT_SCHEMA)
