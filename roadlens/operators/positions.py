"""Choosing rows of a stored table without moving them.

Which of several rows counts can often be told from a few of their columns.  ``with_position`` adds where each
row lies in the table's files, so that the choice is made on narrow rows; ``position_set`` keeps the chosen
places as one bit a row, and ``at_positions`` picks their rows while the table is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir

FILE, ROW = "__file", "__row"
_BUCKET, _BITS = "__bucket", "__bits"


def with_position(rows: DataFrame) -> DataFrame | None:
    """``rows`` with the columns ``FILE`` and ``ROW``; None if they don't come straight from Parquet files."""
    try:
        return rows.withColumns({FILE: F.xxhash64("_metadata.file_path"), ROW: F.col("_metadata.row_index")})
    except AnalysisException:
        return None


def position_set(places: DataFrame, *notes: Column) -> DataFrame:
    """The rows' ``FILE`` and ``ROW`` as a small stored table of bitmaps; ``notes`` are further aggregates to keep in it."""
    ensure_checkpoint_dir(places.sparkSession)
    return (places.groupBy(FILE, F.bitmap_bucket_number(ROW).alias(_BUCKET))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(ROW)).alias(_BITS), *notes).checkpoint(eager=True))


def at_positions(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Those ``rows`` (see ``with_position``) whose place is in the set ``places``."""
    places = places.select(F.col(FILE).alias("__in_file"), _BUCKET, _BITS)
    bit = F.bitmap_bit_position(ROW)
    byte = F.conv(F.hex(F.substring(_BITS, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    chosen = (F.col(FILE) == F.col("__in_file")) & (F.bitmap_bucket_number(ROW) == F.col(_BUCKET)) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return rows.join(F.broadcast(places), chosen, "left_semi")
