"""Filling training windows by best-fit decreasing, with no padding.

1. Documents are tokenized; those longer than a window are first cut into full windows.
2. The remaining pieces are packed longest first, each into the open window that it fills
   best.  A segment tree over the possible amounts of room finds that window.
3. What room is left is closed: the emptiest windows are taken apart, and their tokens fill
   the gaps of the others.  The last tokens go to windows whose sizes are powers of two, which
   need no padding either.

Pieces of one length are interchangeable, so only the number of pieces of each length (at most
one row for each length up to the window's) reaches Spark's driver.  The plan made there says
which ranks of each length go where; its size depends on the window, not on the corpus.  Ranks
are counted inside each input partition and shifted by the counts of those before it, so no
length, however common, is gathered in one task.

Null texts count as empty, and an empty document is its end token alone.  Texts of any length
are taken whole.  Repeated rows are packed as often as they occur, rows without an id like all
others.  Equal lengths are placed in the order in which their partitions hold them.  An empty
table gives an empty result.  Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.common import saved, texts, to_batch
from roadlens.llm.packing import word_ids
from roadlens.operators.joins import checked_broadcast

PIECE = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
         "doc_tokens": pa.int64(), "ids": pa.binary(), "part": pa.int32(), "rank": pa.int64()}
PLACED = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
          "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary()}
TOKEN_BYTES = 4
SHORT_IDS = 1 << 16


def window_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """The tokens of each document, end token included, in pieces of at most ``capacity``.

    ``ids`` holds little-endian ids, of 16 bits if all of the vocabulary fits in them, else of 32.  ``rank``
    counts the pieces of one length inside a partition.
    """
    end = end_id.to_bytes(TOKEN_BYTES, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_ids(tokenizer_json), TaskContext.get().partitionId()
        stored = np.dtype("<u2" if words.vocabulary_size <= SHORT_IDS else "<u4")
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = words.of_text(text) + end
                for at in range(0, len(ids), capacity * TOKEN_BYTES):
                    own = ids[at:at + capacity * TOKEN_BYTES]
                    length = len(own) // TOKEN_BYTES
                    rows.append((doc_id, at // TOKEN_BYTES, length, zlib.crc32(own), len(ids) // TOKEN_BYTES,
                                 np.frombuffer(own, "<u4").astype(stored).tobytes(), part, seen[length]))
                    seen[length] += 1
            yield to_batch(rows, PIECE)

    return texts(docs).mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                       "ids binary, part int, rank long")


class TightestRoom:
    """A segment tree over amounts of room: finds the smallest amount, from a given one on, that is on offer."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.offered = [False] * (2 * self.leaves)

    def offer(self, room: int, there: bool) -> None:
        node = room + self.leaves
        self.offered[node] = there
        while node > 1:
            node //= 2
            self.offered[node] = self.offered[2 * node] or self.offered[2 * node + 1]

    def at_least(self, room: int) -> int | None:
        node = room + self.leaves
        while not self.offered[node]:
            while node % 2:  # a right child: everything below its parent is smaller or was looked at
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.offered[2 * node] else 2 * node + 1
        return node - self.leaves


@dataclass(frozen=True)
class Run:
    """Pieces of ``length``, from rank ``first`` on, that fill ``windows`` windows from ``sequence`` on.

    Each window takes ``each`` of them, one after the other from ``offset`` on.
    """

    length: int
    first: int
    windows: int
    each: int
    sequence: int
    offset: int


@dataclass(frozen=True)
class Gap:
    """Room of ``size`` tokens from ``offset`` on in each of ``windows`` windows from ``sequence`` on."""

    windows: int
    size: int
    sequence: int
    offset: int


@dataclass
class Plan:
    """Where the pieces of each length go.

    ``loose`` pieces are cut: laid end to end in their order, their tokens fill the ``gaps`` one after another.
    """

    runs: list[Run] = field(default_factory=list)
    loose: list[Run] = field(default_factory=list)
    gaps: list[Gap] = field(default_factory=list)
    sequences: int = 0


def best_fit_decreasing(histogram: dict[int, int], capacity: int) -> tuple[Plan, list[Gap]]:
    """Place ``histogram`` (length: number of pieces); also returns the room that is left.

    Windows with the same room are handled together, with the outcome of placing piece by piece.
    """
    plan, tree = Plan(), TightestRoom(capacity)
    rooms: dict[int, list[tuple[int, int]]] = {}

    def leave(room: int, sequence: int, windows: int) -> None:
        if room and windows:
            rooms.setdefault(room, []).append((sequence, windows))
            tree.offer(room, True)

    for length in sorted(histogram, reverse=True):
        first, left = 0, histogram[length]
        while left:
            room = tree.at_least(length)
            if room is None:
                room, sequence, windows = capacity, plan.sequences, -(-left // (capacity // length))
                plan.sequences += windows
            else:
                sequence, windows = rooms[room].pop()
                if not rooms[room]:
                    tree.offer(room, False)
            # One window takes as many pieces as fit before the next of the same room gets any.
            each = min(left, room // length)
            filled = min(windows, left // each)
            plan.runs.append(Run(length, first, filled, each, sequence, capacity - room))
            leave(room, sequence + filled, windows - filled)
            leave(room - each * length, sequence, filled)
            first, left = first + filled * each, left - filled * each
    return plan, [Gap(windows, room, sequence, capacity - room)
                  for room, runs in rooms.items() for sequence, windows in runs]


def close_gaps(plan: Plan, gaps: list[Gap], capacity: int) -> Plan:
    """Take the emptiest windows apart so that their tokens fill the room left in all others."""
    total = sum(gap.size * gap.windows for gap in gaps)
    apart = -(-total // capacity)
    bounds, kept = [], []
    for gap in sorted(gaps, key=lambda gap: -gap.size):
        n = min(apart, gap.windows)
        apart -= n
        if n:
            bounds.append((gap.sequence, gap.sequence + n))
        if gap.windows > n:
            kept.append(Gap(gap.windows - n, gap.size, gap.sequence + n, gap.offset))
    closed = Plan(gaps=kept, sequences=plan.sequences)
    edges = [edge for bound in sorted(bounds) for edge in bound]
    for run in plan.runs:
        at, end = run.sequence, run.sequence + run.windows
        while at < end:
            passed = bisect_right(edges, at)
            stop = min(end, edges[passed]) if passed < len(edges) else end
            part = Run(run.length, run.first + (at - run.sequence) * run.each, stop - at, run.each, at, run.offset)
            (closed.loose if passed % 2 else closed.runs).append(part)
            at = stop
    rest = -total % capacity
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            closed.gaps.append(Gap(1, 1 << bit, closed.sequences, 0))
            closed.sequences += 1
    return closed


def plan_windows(histogram: dict[int, int], capacity: int) -> Plan:
    """Windows without padding for ``histogram`` (length: number of pieces)."""
    return close_gaps(*best_fit_decreasing(histogram, capacity), capacity)


class Places:
    """Looks up where pieces go, by length and rank."""

    def __init__(self, plan: Plan):
        tape = np.cumsum([0, *(run.length * run.windows * run.each for run in plan.loose)])
        rows = [(run.length, run.first, run.each, run.sequence, run.offset, -1) for run in plan.runs]
        rows += [(run.length, run.first, 1, 0, 0, at) for run, at in zip(plan.loose, tape.tolist())]
        self.runs = np.array(sorted(rows), dtype=np.int64).reshape(-1, 6)
        self.gaps = np.array([(gap.size, gap.sequence, gap.offset) for gap in plan.gaps], dtype=np.int64).reshape(-1, 3)
        self.gap_starts = np.cumsum([0, *(gap.size * gap.windows for gap in plan.gaps)])

    def of_pieces(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequence and offset of each piece; the third array is its place on the tape if it is cut, else -1."""
        wide = 1 << 40
        at = np.searchsorted(self.runs[:, 0] * wide + self.runs[:, 1], length * wide + rank, "right") - 1
        _, first, each, sequence, offset, tape = self.runs[at].T
        window, inside = np.divmod(rank - first, each)
        return sequence + window, offset + inside * length, np.where(tape < 0, -1, tape + (rank - first) * length)

    def of_cut_piece(self, tape: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """``start`` in the piece, ``length``, ``sequence`` and ``offset`` of each part of a piece that is cut."""
        done = 0
        while done < length:
            gap = int(np.searchsorted(self.gap_starts, tape + done, "right")) - 1
            size, sequence, offset = self.gaps[gap].tolist()
            window, inside = divmod(tape + done - int(self.gap_starts[gap]), size)
            taken = min(size - inside, length - done)
            yield done, taken, sequence + window, offset + inside
            done += taken


def widened(ids: bytes, length: int) -> bytes:
    """``length`` ids of 16 or 32 bits as ids of 32 bits."""
    return np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4").tobytes()


def fill_windows(pieces: DataFrame, capacity: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Place the pieces of ``window_pieces``: every sequence is full, or its size is a power of two.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` and
    ``ids`` (little-endian, 32 bits; null unless ``keep_ids``).
    """
    pieces = saved(pieces)
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # Bounded by the capacity, not by the corpus: a few runs for each length.
    shared = pieces.sparkSession.sparkContext.broadcast(Places(plan_windows(histogram, capacity)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.of_pieces(batch["length"].to_numpy(), batch["corpus_rank"].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)],
                                             names=[*batch.schema.names, "sequence_id", "offset", "tape"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *known, sequence, offset, ids, tape in zip(*(batch[name].to_pylist() for name in (*PLACED, "tape"))):
                doc_id, start, length, crc, doc_tokens = known
                own = widened(ids, length)
                if tape < 0:
                    rows.append((*known, sequence, offset, own))
                    continue
                for done, taken, sequence, offset in shared.value.of_cut_piece(tape, length):
                    part = own[done * TOKEN_BYTES:(done + taken) * TOKEN_BYTES]
                    rows.append((doc_id, start + done, taken, zlib.crc32(part), doc_tokens, sequence, offset, part))
            yield to_batch(rows, PLACED)

    placed = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
              "ids binary")
    moved = pieces if keep_ids else pieces.drop("ids")
    numbered = moved.join(shifts, ["part", "length"]).withColumn("corpus_rank", F.col("ranks_before") + F.col("rank"))
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in numbered.schema)
    located = numbered.mapInArrow(locate, f"{fields}, sequence_id long, offset long, tape long")
    if keep_ids:
        return located.mapInArrow(finish, placed)
    # Only pieces that are cut need their ids, for the checksums of their parts.
    located = saved(located)
    cut = located.where("tape >= 0")
    key = ["part", "length", "rank"]
    with_ids = pieces.select(*key, "ids").join(checked_broadcast(cut), key).mapInArrow(finish, placed)
    whole = located.where("tape < 0").withColumn("ids", F.lit(None).cast("binary")).select(*PLACED)
    return whole.unionByName(with_ids.withColumn("ids", F.lit(None).cast("binary")))
