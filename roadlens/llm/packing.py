"""Packing tokenized documents into training sequences of a fixed capacity.

``token_pieces`` tokenizes documents and cuts those longer than a sequence.
``place_pieces`` then packs pieces of any origin.  Only the histogram of piece
lengths (at most one row per length up to the capacity, whatever the corpus
size) reaches the driver.  There

1. patterns of two and three lengths that fill a sequence exactly are enumerated,
2. non-negative least squares fits how often each pattern should repeat so that
   together they use up the histogram,
3. the counts are rounded to what is available, and
4. the pieces left over are packed by best fit, longest first.

The resulting plan says which ranks of each length go to which sequences.  Ranks
are counted inside each input partition and shifted by the counts of the
partitions before, so no length, however common, is gathered in one task.

Null texts count as empty.  An empty document is one piece holding the end token
alone.  Texts of any length are taken whole.  Repeated rows are packed as often as they
occur.  An empty table gives an empty result.  Further columns of the input are ignored,
whatever their names.
"""

from __future__ import annotations

import string
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm.common import saved, texts, to_batch

PIECE = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
         "ids_crc32": pa.int64(), "ids": pa.binary(), "part": pa.int32(), "rank_in_part": pa.int64()}
TRIPLES_PER_LENGTH = 8
FIT_ROUNDS = 300
CACHED_WORDS = 800_000
# Texts whose ids tell whether a tokenizer treats white space, case and punctuation so that words can be looked up alone.
PROBES = ("The House, the HOUSE", " two  blanks\tand\n\nlines\r\n", "well-known: 'it' isn't 3.14 (or #7)!", "\u00c9T\u00c9 \u0130. na\u00efve\u2026")


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, each word tokenized when first met.

    Texts are tokenized whole if the tokenizer gives other ids for them than for their words.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary_size = max(self.tokenizer.get_vocab().values()) + 1
        self.by_word = all(self.of_words(text) == self.encoded(text) for text in PROBES)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        bare = word.rstrip(string.punctuation)
        if bare != word and bare[-1:].lower()[-1:].isalpha():  # letters and the marks after them are tokenized apart
            self[word] = packed = self[bare] + self[word[len(bare):]]
        elif (lower := lower_case(word)) != word:
            self[word] = packed = self[lower]
        else:
            self[word] = packed = self.encoded(word)
        return packed

    def encoded(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of_words(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def of_text(self, text: str) -> bytes:
        return self.of_words(text) if self.by_word else self.encoded(text)


def lower_case(word: str) -> str:
    """``word`` in lower case if each of its letters has one lower-case letter, whatever stands beside it."""
    return word.lower() if word.isascii() or max(word) < "\u0130" else word


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """Kept between the tasks of a Python worker."""
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1,
                 keep_ids: bool = False) -> DataFrame:
    """One row per piece of each document: its place in the document, its length and its ids.

    ``tokenizer_json`` is the content of a tokenizer file.  One that lower-cases texts and splits them at white
    space and between letters and punctuation is quicker, because it can be asked word by word.  ``ids`` holds
    little-endian 32-bit ids if ``keep_ids``, else null.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_ids(tokenizer_json), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), map(words.of_text, batch["text"].to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), own if keep_ids else None,
                                 part, seen[length]))
                    seen[length] += 1
            yield to_batch(rows, PIECE)

    return texts(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, "
                                       "part int, rank_in_part long")


@dataclass
class Plan:
    """Slots for pieces: ``n`` pieces of ``length``, from rank ``first`` on, go to as many sequences from
    ``sequence`` on, each at ``offset``."""

    capacity: int
    slots: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    used: dict[int, int] = field(default_factory=dict)

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def put(self, length: int, n: int, sequence: int, offset: int) -> None:
        first = self.used.get(length, 0)
        self.used[length] = first + n
        self.slots.append((length, first, n, sequence, offset))


def full_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Triples of lengths (0: none) that fill a sequence exactly; up to a few for each longest length."""
    present = counts > 0
    lengths = np.flatnonzero(present)
    found = []
    for a in lengths[lengths < capacity]:
        rest = capacity - a
        if rest <= a and present[rest]:
            found.append((a, rest, 0))
        b = lengths[(lengths <= a) & (2 * lengths >= rest) & (lengths < rest)]
        b = b[present[rest - b]]
        if len(b):
            b = b[np.unique(np.linspace(0, len(b) - 1, TRIPLES_PER_LENGTH).astype(int))]
            found.extend((a, x, rest - x) for x in b)
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: how often each pattern should be used."""
    target = counts.astype(float)
    target[0] = 0
    size = len(counts)
    gather = lambda by_length: by_length[patterns].sum(axis=1)
    wanted = gather(target)
    repeats = np.full(len(patterns), target.sum() / max(1, 3 * len(patterns)))
    for _ in range(FIT_ROUNDS):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), size)
        made[0] = 0
        repeats *= wanted / np.maximum(gather(made), 1e-12)
    return repeats


def plan_sequences(histogram: dict[int, int], capacity: int) -> Plan:
    """Pack ``histogram`` (length: number of pieces) into as few sequences as the method finds."""
    plan = Plan(capacity)
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    patterns = full_patterns(left, capacity)
    repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64) if len(patterns) else []
    for i in np.argsort(-np.asarray(repeats), kind="stable"):
        lengths = [int(x) for x in patterns[i] if x]
        n = min([int(repeats[i]), *(int(left[x]) // lengths.count(x) for x in lengths)])
        if n <= 0:
            continue
        sequence, offset = plan.open(n), 0
        for length in lengths:
            plan.put(length, n, sequence, offset)
            left[length] -= n
            offset += length
    pack_rest(plan, left)
    return plan


def pack_rest(plan: Plan, left: np.ndarray) -> None:
    """Best fit, longest first; sequences with the same room are handled together."""
    room: list[list[tuple[int, int]]] = [[] for _ in range(plan.capacity + 1)]
    is_open = np.zeros(plan.capacity + 1, dtype=bool)

    def leave(space: int, sequence: int, n: int) -> None:
        if space and n:
            room[space].append((sequence, n))
            is_open[space] = True

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            space = length + int(is_open[length:].argmax())
            if not is_open[space]:
                fit = plan.capacity // length
                for each, sequences in ((fit, n // fit), (n % fit, 1)):
                    if each and sequences:
                        sequence = plan.open(sequences)
                        for i in range(each):
                            plan.put(length, sequences, sequence, i * length)
                        leave(plan.capacity - each * length, sequence, sequences)
                break
            sequence, there = room[space].pop()
            is_open[space] = bool(room[space])
            taken = min(n, there)
            plan.put(length, taken, sequence, plan.capacity - space)
            leave(space, sequence + taken, there - taken)
            leave(space - length, sequence, taken)
            n -= taken


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of ``token_pieces``."""
    pieces = saved(pieces)
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = np.array(sorted(plan_sequences(histogram, capacity).slots), dtype=np.int64).reshape(-1, 5)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranks_before"))
    # Bounded by the capacity, not by the corpus: a few slots for each length.
    shared = pieces.sparkSession.sparkContext.broadcast(slots)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = shared.value
        wide = 1 << 40
        at = np.searchsorted(table[:, 0] * wide + table[:, 1], length.to_numpy() * wide + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 3] + rank.to_numpy() - table[at, 1], "offset": table[at, 4]})

    return (pieces.join(shifts, ["part", "length"])
            .withColumn("place", place("length", F.col("ranks_before") + F.col("rank_in_part")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", "ids"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and ``ids``, from pieces placed with ``keep_ids``."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (placed.groupBy("sequence_id").agg(inside.alias("inside"))
            .select("sequence_id", F.array_join(F.transform("inside", lambda x: F.hex(x["ids"])), "").alias("ids"))
            .withColumn("ids", F.unhex("ids")))
