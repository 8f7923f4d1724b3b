"""Frequencies, ranks and top-k.

Ranks are given to *group summaries* - one row per distinct value of the
grouping columns - never to raw rows.  The summary is built with a partial
(map-side) aggregation, so a hot value holding a third of the feed costs no
more than any other.  Ranking a summary of any size stays distributed: a
range-partitioned sort plus per-partition offsets (``sorted_ids``), never a
single-task window.  Top-k uses ``orderBy().limit(k)``, which Spark runs as a
per-partition top-k followed by a merge of at most ``k`` rows per partition,
so only the ``k`` survivors are numbered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.keys import sorted_ids


def by_measure_then_keys(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending (NULL last), then each key ascending (NULL first).

    Text keys compare by Unicode code point, which is how Spark orders UTF-8 strings.
    """
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]


def with_rank(summary: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a group summary 1..N in ``order`` (a total order)."""
    return sorted_ids(summary, order, name).withColumn(name, F.col(name).cast("int"))


def _rank_top(head: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number at most k rows (the output of a limit) in ``order``."""
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def frequency(df: DataFrame, key: str, count_name: str = "crash_count") -> DataFrame:
    """Rows per distinct value of ``key`` (NULL its own group), ranked by count."""
    summary = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    ranked = with_rank(summary, by_measure_then_keys(count_name, [key]))
    return ranked.select("rank", key, count_name)


def ranked_summary(summary: DataFrame, measure: str, keys: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Rank a group summary by ``measure`` descending then ``keys``; select ``rank`` + ``columns``."""
    return with_rank(summary, by_measure_then_keys(measure, keys)).select("rank", *columns)


def top_k(summary: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``summary`` in ``order``, numbered 1..k."""
    head = summary.orderBy(*order).limit(k)
    return _rank_top(head, order, name)


def top_k_per_group(summary: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k within the group.

    Spark pushes the ``rank <= k`` filter below the shuffle (a per-partition
    group limit), so each group ships at most ``k`` rows per partition.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return summary.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
