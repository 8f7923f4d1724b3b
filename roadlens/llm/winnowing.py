"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed with a rolling polynomial.  Of each window of
``window`` consecutive hashes the smallest is chosen, the rightmost one on ties, and
kept with its position.  Two texts that share a passage of at least
``gram + window - 1`` characters therefore share a chosen hash, and the positions say where.

Null texts count as empty, and an empty text has an empty fingerprint.  Texts shorter than a
gram are hashed whole, and texts shorter than a window form one window.  Texts of any length are
taken whole.  Equal texts have equal fingerprints wherever they occur.  An empty table gives an
empty result.  Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import texts, to_batch

GRAM = 12
WINDOW = 32
BASE = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The chosen 32-bit hashes of ``text`` and their positions (in code points), in text order."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not len(points):
        return np.empty(0, np.uint32), np.empty(0, np.uint32)
    gram = min(gram, len(points))
    size = len(points) - gram + 1
    hashes = np.zeros(size, dtype=np.uint64)
    for i in range(gram):
        hashes *= BASE
        hashes += points[i:i + size]
    hashes ^= hashes >> HALF
    hashes *= BASE
    # The hash in the upper half and the position counted down in the lower half: the smallest value
    # of a window is then its smallest hash, and among equal ones the rightmost.
    smallest = (hashes & ~LOW) | (LOW - np.arange(size, dtype=np.uint64))
    window, reach = min(window, size), 1
    while reach < window:
        step = min(reach, window - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    chosen = smallest[np.flatnonzero(np.diff(smallest, prepend=~smallest[:1]))]
    return (chosen >> HALF).astype(np.uint32), (LOW - (chosen & LOW)).astype(np.uint32)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Shared hashes as a part of all hashes of two fingerprints; 1 for two empty ones."""
    a, b = set(one.tolist()), set(other.tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``doc_id``, the chosen ``hashes`` and their ``positions`` for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(text, gram, window) for text in batch["text"].to_pylist()]
            yield to_batch([(doc_id, hashes.astype(np.int64), positions.astype(np.int64))
                            for doc_id, (hashes, positions) in zip(batch["doc_id"].to_pylist(), found)],
                           {"doc_id": pa.int64(), "hashes": pa.list_(pa.int64()), "positions": pa.list_(pa.int64())})

    return texts(docs).mapInArrow(run, "doc_id long, hashes array<long>, positions array<long>")


COMPARED = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
            "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
            "positions": pa.list_(pa.int32())}
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, positions array<int>")


def compare_with_edits(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """How well fingerprints recognise an edited text and tell a text from its neighbour.

    The edited text has the last quarter of a document replaced by the beginning of the next
    document by ascending id (of the first one after the last).  The result has a row for each
    document with the hex form of both fingerprints and their ``likeness``, the likeness of the
    document to the next one, and the ``positions`` of the hashes in its ``fingerprint``, eight digits each,
    which locate what two documents share.  Documents without an id come first; repeated ids are ordered by text.

    Documents are dealt once to ranges of ids.  Each range also gets a copy of the first
    document of the next, so every document finds its successor within its own task.
    """
    rows = texts(docs).withColumn("at", F.coalesce("doc_id", F.lit(-1 << 63)))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = rows.approxQuantile("at", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    dealt = rows.withColumn("range", _range_of("at", sorted({int(end) for end in ends})))
    # One row per range, so their number is set by the session and not by the corpus.
    heads = sorted((r["range"], r["head"]) for r in dealt.groupBy("range").agg(F.min("at").alias("head")).collect())
    if not heads:
        return dealt.mapInArrow(lambda batches: iter(()), RESULT)
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    copies = (dealt.where(F.col("at").isin(list(before)))
              .withColumn("range", F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("at"))))
    both = dealt.withColumn("is_copy", F.lit(False)).unionByName(copies.withColumn("is_copy", F.lit(True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the document still waiting for its successor
        for batch in batches:
            done = []
            for row in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "range", "is_copy"))):
                doc_id, text, number, is_copy = row
                if is_copy and held is None:
                    continue
                hashes, positions = winnow(text, gram, window)
                if held:
                    done.append(_compared(*held, text, hashes, gram, window))
                held = None if is_copy else (doc_id, text, hashes, positions)
            yield to_batch(done, COMPARED)

    return (both.repartition("range").sortWithinPartitions("range", "is_copy", "at", "text")
            .select("doc_id", "text", "range", "is_copy").mapInArrow(run, RESULT))


def _compared(doc_id: int | None, text: str, hashes: np.ndarray, positions: np.ndarray, after: str,
              after_hashes: np.ndarray, gram: int, window: int) -> tuple:
    moved = len(text) // 4
    edited = text[:len(text) - moved] + after[:moved]
    edited_hashes = winnow(edited, gram, window)[0]
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), _hex(hashes), _hex(edited_hashes),
            likeness(hashes, edited_hashes), likeness(hashes, after_hashes), positions.astype(np.int32))


def _hex(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def _range_of(column: str, ends: list[int]) -> Column:
    """How many of the sorted ``ends`` are at most ``column``, found in two steps."""
    if not ends:
        return F.lit(0)
    step = math.isqrt(len(ends))
    passed = lambda values: F.size(F.filter(values, lambda end: end <= F.col(column)))
    block = F.greatest(passed(F.lit(ends[::step])) - 1, F.lit(0)) * step
    return block + passed(F.slice(F.lit(ends), block + 1, step))
