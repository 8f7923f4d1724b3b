"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

A fingerprint sums up the hashes of a document's word shingles, so texts that
differ little have fingerprints that differ in few bits.  All pairs of fingerprints
within the given distance are found exactly:

* Equal fingerprints are one row from the start, so copies cost nothing.
* Cut into ``2 r`` blocks of bits, two fingerprints that differ in at most ``r`` bits agree on
  ``r`` whole blocks.  Each choice of ``r`` blocks is a band, half as long as a fingerprint; only
  fingerprints sharing a band are compared, in tiles of bounded size.  Bands are long enough that
  unlike texts seldom share one, however large the corpus.
* A band value shared by more than a tile holds is split by bit count.  Tile pairs
  whose bit counts differ by more than ``r`` cannot match and are never formed.
* Within a tile numpy compares whole diagonals by exclusive-or and bit counts.
  Tasks emit the links that join groups, not every pair of a group.

Null and empty texts have the fingerprint zero and are linked like any others.
Repeated rows each get a result row.  Words are maximal runs of characters other
than the ASCII white space; A-Z count as a-z.  Texts of any length are taken whole.  An
empty table gives an empty result.  Further columns do no harm, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from roadlens.llm.common import saved, to_batch, utf8_texts
from roadlens.llm.components import connected_components

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16
TILE_ROWS = 4096


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    digests = map(xxh64_digest, shingles, repeat(SEED))
    ones, total = np.zeros(BITS, dtype=np.int64), 0
    while block := b"".join(islice(digests, HASHES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(block, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``code``, the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([simhash(text, shingle_words) for text in batch["text"].to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(codes.view(np.int64))],
                                             names=["doc_id", "text_key", "code"])

    return utf8_texts(docs, F.xxhash64(docs["text"]).alias("text_key")).mapInArrow(run, "doc_id long, text_key long, code long")


def band_masks(radius: int) -> list[int]:
    """The bits of each choice of ``radius`` out of ``2 * radius`` blocks, as signed 64-bit numbers."""
    if not radius:
        return [-1]
    edges = [BITS * i // (2 * radius) for i in range(2 * radius + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(edges)]
    masks = [sum(chosen) for chosen in combinations(blocks, radius)]
    return [mask - (1 << BITS) if mask >> BITS - 1 else mask for mask in masks]


def near_links(codes: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between ``node`` s whose ``code`` s differ in at most ``radius`` bits.

    ``codes`` has one row per distinct code.  The links join all groups that the full list of
    pairs would join, without listing every pair of a group.
    """
    bands = F.explode(F.array(*[F.struct(F.lit(band).alias("band"), F.col("code").bitwiseAND(F.lit(mask)).alias("value"))
                                for band, mask in enumerate(band_masks(radius))])).alias("in")
    banded = codes.select("node", "code", F.bit_count("code").alias("ones"), bands).select("node", "code", "ones", "in.*")
    crowded = (banded.groupBy("band", "value", "ones").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("band", "value").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
               .where(F.col("n") > TILE_ROWS)
               .select("band", "value", F.ceil(F.col("most") / TILE_ROWS).alias("split")))
    # Tiles of a crowded band value are numbered by bit count, so its possible partners are a range of numbers.
    own = F.col("ones") * F.col("split") + F.pmod(F.xxhash64("code"), "split")
    other = F.explode(F.when(F.col("split").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence((F.col("ones") - radius) * F.col("split"), (F.col("ones") + radius + 1) * F.col("split") - 1)))
    tiles = (banded.join(crowded, ["band", "value"], "left")
             .select("node", "code", "ones", "band", "value", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
             .select("node", "code", "ones", F.xxhash64("band", "value", F.least("own", "other"),
                                                        F.greatest("own", "other")).alias("tile")))
    return (tiles.repartition("tile").sortWithinPartitions("tile", "ones")
            .mapInArrow(lambda batches: _compare(batches, radius), "a long, b long"))


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each tile; rows come ordered by tile and bit count."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64)
                         for name in ("tile", "ones", "code", "node")])
        if held and held[-1][0, -1] != rows[0, -1]:
            cut = int(np.flatnonzero(rows[0] != rows[0, -1])[-1]) + 1 if rows[0, 0] != rows[0, -1] else 0
            yield _links(np.concatenate([*held, rows[:, :cut]], axis=1), radius)
            held, rows = [], rows[:, cut:]
        held.append(rows)
    if held:
        yield _links(np.concatenate(held, axis=1), radius)


def _links(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    tile, ones, code, node = rows
    code = code.view(np.uint64)  # numpy counts the bits of a signed number's absolute value
    group = np.arange(len(tile))
    at, step = group, 0
    while len(at):
        step += 1
        at = at[at + step < len(tile)]
        at = at[(tile[at] == tile[at + step]) & (ones[at + step] - ones[at] <= radius)]
        near = at[np.bitwise_count(code[at] ^ code[at + step]) <= radius]
        near = near[group[near] != group[near + step]]
        for i in near.tolist():
            low, high = sorted((_root(group, i), _root(group, i + step)))
            group[high] = low
        if len(near):
            while (group[group] != group).any():
                group = group[group]
    linked = np.flatnonzero(group != np.arange(len(group)))
    return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[group[linked]])], names=["a", "b"])


def _root(group: np.ndarray, i: int) -> int:
    while group[i] != i:
        i = group[i]
    return int(i)


def grouped(codes: DataFrame, radius: int) -> DataFrame:
    """``code`` and ``group`` (the smallest code reachable over near links) of every distinct code."""
    distinct = saved(codes.select("code").distinct())
    found = connected_components(near_links(distinct.select(F.col("code").alias("node"), "code"), radius))
    return (distinct.join(found.withColumnRenamed("node", "code"), "code", "left")
            .select("code", F.coalesce("component", "code").alias("group")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id``, the smallest id reachable over near links.

    Only groups without any id have no ``component_id``.
    """
    codes = saved(fingerprints(docs, shingle_words))
    groups = saved(grouped(codes, radius))
    lowest = codes.groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    ids = groups.join(lowest, "code").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (codes.join(groups.join(ids, "group"), "code")
            .select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest id stays.

    Texts that share an id but are not alike are documents of their own.  Rows without an id cannot be
    told apart from others and all stay.
    """
    codes = saved(fingerprints(docs, shingle_words))
    lowest = codes.where("doc_id is not null").groupBy("code").agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
    kept = (grouped(codes, radius).join(lowest, "code").groupBy("group").agg(F.min("row").alias("row"))
            .select("row.doc_id", "row.text_key"))
    # The join and the removal of repeats share their keys, so texts are shuffled once.
    return (docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
            .join(kept, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")
            .unionByName(docs.where("doc_id is null")))
