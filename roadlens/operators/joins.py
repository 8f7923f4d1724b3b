"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir

# Largest lookup side broadcast to every task: at about 100 bytes a row (four
# short text attributes and an id) the bound keeps a broadcast near 100 MB.
# Dimensions such as the roadway table (thousands of rows) or a calendar (one
# row per day) stay far below it.
DEFAULT_BROADCAST_ROWS = 1_000_000

# A key set takes 4 bytes a key, so that the largest one stays near 100 MB.
DEFAULT_SET_KEYS = 20_000_000
_KEY_GROUPS = 1 << 16


def checked_broadcast(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast only after counting that it has at most ``max_rows`` rows.

    Beyond the bound the side is returned unmarked, so Spark falls back to a
    shuffle join, where adaptive execution splits skewed keys.  The check
    stops counting after ``max_rows + 1`` rows, so it stays cheap even for a
    side far larger than the bound.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def key_set(hashes: DataFrame, max_keys: int = DEFAULT_SET_KEYS) -> DataFrame | None:
    """The distinct values of the column ``hash`` (``F.hash`` of a key) as a small stored table for ``split_by_keys``.

    None if there are more than ``max_keys``.
    """
    ensure_checkpoint_dir(hashes.sparkSession)
    groups = (hashes.groupBy(F.pmod("hash", F.lit(_KEY_GROUPS)).alias("__group")).agg(F.collect_list("hash").alias("__hashes"))
              .checkpoint(eager=True))
    keys = groups.agg(F.sum(F.size("__hashes"))).first()[0] or 0
    return groups if keys <= max_keys else None


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` may be in the key set, rows whose ``key`` is surely not), without moving any row.

    Keys with equal hashes can't be told apart, so the first part may hold a few others.  Without a set it
    holds all rows.
    """
    if keys is None:
        return rows, rows.where(F.lit(False))
    hashed = F.hash(key)
    found = (F.pmod(hashed, F.lit(_KEY_GROUPS)) == keys["__group"]) & F.array_contains(keys["__hashes"], hashed)
    return rows.join(F.broadcast(keys), found, "left_semi"), rows.join(F.broadcast(keys), found, "left_anti")
