"""Surrogate keys.

``sequential_ids`` numbers the rows of a large table 1..N without moving any
row: each row gets its position inside its partition, plus the number of rows
in all earlier partitions.  The per-partition counts form a table with one row
per partition, which is the only thing broadcast.  The numbering follows scan
order, so it must be applied directly on a deterministic input (a file scan
and narrow steps, or a checkpointed table): recomputing a lost partition then
reproduces the same ids.

``sorted_ids`` numbers rows 1..N in a given sort order without sending them
through one task: a range-partitioned sort puts the rows in order across
partitions, a reliable checkpoint (in the cluster's ``spark.checkpoint.dir``)
fixes the partitions and their order, and ``sequential_ids`` then adds the
per-partition offsets.  Ties must be broken by ``order`` for the numbering
to be unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir

_POS, _PART, _BASE, _N = "__row_pos", "__part", "__base", "__n"
# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the row's position within the partition in the lower 33 bits.
_PART_SHIFT = 33


def sequential_ids(df: DataFrame, name: str = "id") -> DataFrame:
    """Add ``name``: distinct integers 1..N, N the row count, in scan order."""
    tagged = (df.withColumn(_POS, F.monotonically_increasing_id())
                .withColumn(_PART, F.shiftright(F.col(_POS), _PART_SHIFT)))
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_BASE))
    local = F.col(_POS) - F.shiftleft(F.col(_PART), _PART_SHIFT)
    return (tagged.join(F.broadcast(offsets), _PART)
                  .withColumn(name, F.col(_BASE) + local + F.lit(1))
                  .drop(_POS, _PART, _BASE))


def sorted_ids(df: DataFrame, order: Sequence[Column], name: str = "id") -> DataFrame:
    """Add ``name`` numbering the rows 1..N in ``order`` (a total order over the rows)."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    return sequential_ids(ordered, name)
