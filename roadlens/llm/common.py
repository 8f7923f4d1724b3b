"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(docs: DataFrame, *extra: Column) -> DataFrame:
    """``doc_id`` and ``text`` (null as empty) without any other column of ``docs``."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       F.coalesce(docs["text"], F.lit("")).alias("text"), *extra)


def utf8_texts(docs: DataFrame, *extra: Column) -> DataFrame:
    """Like ``texts``, with the text as UTF-8 bytes, which Python tasks need not decode."""
    return texts(docs, *extra).withColumn("text", F.col("text").cast("binary"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, chosen by its id alone, never takes part in learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder and read it from there.

    Lost executors cost nothing: later stages read the files again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hash_sample(df: DataFrame, key: str, size: int, total: int) -> DataFrame:
    """About ``size`` of the ``total`` rows of ``df``, chosen by a hash of ``key`` (all when fewer)."""
    if total <= size:
        return df
    buckets = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(buckets)) < int(buckets * size / total))


def sampled_labels(labels: DataFrame, sample_rows: int) -> DataFrame:
    """``doc_id`` and ``label`` of about ``sample_rows`` documents at most, one row each."""
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(
        F.max("label").cast("double").alias("label"))
    return hash_sample(known, "doc_id", sample_rows, known.count())


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("name the folder of vocabulary files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def to_batch(rows: Sequence[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    """An Arrow batch of ``rows``, whose values follow the order of ``columns``."""
    values = zip(*rows) if rows else ([] for _ in columns)
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, columns.values())],
                                      names=list(columns))
