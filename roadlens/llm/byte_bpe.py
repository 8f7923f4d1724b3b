"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

A text is split by the vocabulary's pattern, and in each part the neighbouring tokens with the
lowest rank are merged first, leftmost first.  The merges wait in a queue built for very long
parts: a bucket per rank holds positions in a linked list of tokens, and a two-level bitmap
of the ranks in use gives the next one by find-first-set.  Entries whose tokens have since been
merged are stale and skipped, so a part of n bytes takes about n log n steps.

Null texts count as empty and have no ids.  Decoding gives back exactly the UTF-8 bytes that were
encoded.  Texts of any length are taken whole, and repeated rows are encoded each.  An empty table
gives an empty result.  Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from roadlens.llm.common import texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_BITS = 8
GROUP_MASK = (1 << GROUP_BITS) - 1
CACHED_WORDS = 800_000


def merge(part: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one part of a text."""
    rank_of = ranks.get
    whole = rank_of(part)
    if whole is not None:
        return [whole]
    size = len(part)
    end = list(range(1, size + 1))  # of the token that starts at a position
    before = list(range(-1, size - 1))  # start of the token before
    current = [rank_of(part[i:i + 2]) for i in range(size)]  # rank of merging the token with the next
    current[-1] = None
    buckets: dict[int, list[int]] = {}  # positions by rank, the leftmost first
    ranks_used: dict[int, int] = {}  # a bitmap of the ranks with a bucket, for each group of ranks
    groups_used = 0  # a bitmap of the groups
    new = [(rank, i) for i, rank in enumerate(current) if rank is not None]
    while new or groups_used:
        for rank, i in new:
            if bucket := buckets.get(rank):
                heappush(bucket, i)
            else:
                buckets[rank] = [i]
                group = rank >> GROUP_BITS
                groups_used |= 1 << group
                ranks_used[group] = ranks_used.get(group, 0) | 1 << (rank & GROUP_MASK)
        new = []
        group = (groups_used & -groups_used).bit_length() - 1
        in_group = ranks_used[group]
        rank = group << GROUP_BITS | (in_group & -in_group).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            ranks_used[group] = in_group = in_group & in_group - 1
            if not in_group:
                groups_used &= groups_used - 1
        if current[i] != rank:  # stale: one of its tokens has been merged since
            continue
        gone = end[i]
        end[i] = after = end[gone]
        current[gone] = current[i] = None
        if after < size:
            before[after] = i
            current[i] = rank = rank_of(part[i:end[after]])
            if rank is not None:
                new.append((rank, i))
        left = before[i]
        if left >= 0:
            current[left] = rank = rank_of(part[left:after])
            if rank is not None:
                new.append((rank, left))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[part[i:end[i]]])
        i = end[i]
    return ids


class Encoder(dict):
    """Packed ids of " word" by word, encoded when first met."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.split = regex.compile(PATTERN).findall
        self.double_space = re.compile(r"\s\s").search

    def __missing__(self, word: str) -> bytes:
        parts = [" " + word] if word.isalpha() else self.split(" " + word)
        packed = self.pack(parts[0]) if len(parts) == 1 else b"".join(map(self.part, parts))
        if len(self) < CACHED_WORDS:  # frequent words are met early, so the rest need no room
            self[word] = packed
        return packed

    def pack(self, part: str) -> bytes:
        ids = merge(part.encode(), self.ranks)
        return struct.pack(f"<{len(ids)}i", *ids)

    def part(self, part: str) -> bytes:
        return self[part[1:]] if part[0] == " " and len(part) > 1 else self.pack(part)

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text``.  A single space always starts a part, so words can be looked up; where white
        space follows white space, the pattern decides."""
        if self.double_space(text):
            return b"".join(map(self.part, self.split(text)))
        first, *words = text.split(" ")
        return b"".join([*map(self.part, self.split(first)), *map(self.__getitem__, words)])


def read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}


@lru_cache(maxsize=1)
def encoder(ranks_file: bytes) -> Encoder:
    """Kept between the tasks of a Python worker."""
    return Encoder(read_ranks(ranks_file))


@lru_cache(maxsize=1)
def tokens(ranks_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(ranks_file).items()}


def encoded_batch(batch: pa.RecordBatch, ranks_file: bytes) -> pa.RecordBatch:
    packed = list(map(encoder(ranks_file).encode, batch["text"].to_pylist()))
    ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)]).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))
    return pa.RecordBatch.from_arrays([batch["doc_id"], ids], names=["doc_id", "ids"])


def decoded_batch(batch: pa.RecordBatch, ranks_file: bytes) -> pa.RecordBatch:
    token = tokens(ranks_file).__getitem__
    decoded = [b"".join(map(token, ids.values.to_numpy().tolist() if ids.values is not None else ()))
               for ids in batch["ids"]]
    return pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(decoded, pa.binary())],
                                      names=["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every document; ``ranks_file`` is the content of a rank file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (encoded_batch(batch, ranks_file) for batch in batches)

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to ``doc_id`` and ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (decoded_batch(batch, ranks_file) for batch in batches)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """``decode_ids`` of ``encode_texts`` in one pass, which needs half as many Python workers, each with its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (decoded_batch(encoded_batch(batch, ranks_file), ranks_file) for batch in batches)

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
