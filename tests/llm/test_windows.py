"""Filling windows: every token has one place, nothing is padded, and best fit is what placing piece by piece gives.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadlens.llm import packing, windows

SCHEMA = "doc_id long, text string, length string, rank string, part string"


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


def one_by_one(sizes: list[int], capacity: int) -> Counter:
    """Room left in the windows when each piece in turn goes to the open window it fills best."""
    rooms: Counter = Counter()
    for size in sorted(sizes, reverse=True):
        room = min((r for r, n in rooms.items() if n and r >= size), default=capacity)
        if rooms[room]:
            rooms[room] -= 1
        rooms[room - size] += 1
    return +rooms


@pytest.mark.parametrize("seed", range(12))
def test_grouped_best_fit_equals_piece_by_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 16, 100, 257])
    sizes = [min(capacity, int(rng.expovariate(3 / capacity)) + 1) for _ in range(rng.choice([0, 1, 30, 400]))]
    plan, gaps = windows.best_fit_decreasing(Counter(sizes), capacity)
    expected = one_by_one(sizes, capacity)
    assert plan.sequences == sum(expected.values())
    left = Counter()
    for gap in gaps:
        left[gap.size] += gap.windows
    assert left == Counter({room: n for room, n in expected.items() if room})


@pytest.mark.parametrize("seed", range(12))
def test_every_token_has_one_place_and_nothing_is_padded(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 16, 100, 4096])
    sizes = [min(capacity, int(rng.lognormvariate(1, 1) * capacity / 9) + 1) for _ in range(rng.choice([1, 2, 500]))]
    places = windows.Places(windows.plan_windows(Counter(sizes), capacity))
    taken, seen = {}, Counter()
    for size in sizes:
        rank, seen[size] = seen[size], seen[size] + 1
        (sequence,), (offset,), (tape,) = places.of_pieces(np.array([size]), np.array([rank]))
        parts = [(0, size, sequence, offset)] if tape < 0 else list(places.of_cut_piece(int(tape), size))
        assert sum(length for _, length, _, _ in parts) == size
        for _, length, sequence, offset in parts:
            for at in range(offset, offset + length):
                assert taken.setdefault((sequence, at), size) == size
                taken[sequence, at] = None  # a second piece here would differ
    lengths = Counter(sequence for sequence, _ in taken)
    assert len(taken) == sum(sizes)
    assert all(max(at for s, at in taken if s == sequence) + 1 == n for sequence, n in list(lengths.items())[:20])
    assert all(n == capacity or n & (n - 1) == 0 for n in lengths.values())


def test_pieces_hold_the_documents_ids(spark, tokenizer_json):
    texts = [None, "", " ", "One  two\tthree\n\nfour's é  x", "word " * 50, "x" * 3000, "a\nb", *["same text here"] * 9]
    rows = [(i, text, *["clash"] * 3) for i, text in enumerate(texts)] + [(5, texts[5], None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    pieces = windows.window_pieces(docs, tokenizer_json, 16, 2)
    placed = windows.fill_windows(pieces, 16, keep_ids=True)
    without_ids = windows.fill_windows(pieces, 16)
    assert without_ids.where("ids is not null").count() == 0
    plain = lambda found: sorted(map(tuple, found.drop("ids").collect()), key=repr)
    assert plain(without_ids) == plain(placed)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    filled, covered = Counter(), Counter()
    for r in sorted(placed.collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        ids = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 2]
        own = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()
        assert (r["ids"], r["ids_crc32"], r["doc_tokens"]) == (own, zlib.crc32(own), len(ids))
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
        covered.update((r["doc_id"], i) for i in range(r["start"], r["start"] + r["length"]))
    assert set(filled.values()) <= {1, 2, 4, 8, 16}
    assert all(n == (2 if doc_id == 5 else 1) for (doc_id, _), n in covered.items())
    whole = {r["sequence_id"]: len(r["ids"]) // 4 for r in packing.packed_sequences(placed).collect()}
    assert whole == filled


def test_empty_table(spark, tokenizer_json):
    docs = spark.createDataFrame([], SCHEMA)
    assert windows.fill_windows(windows.window_pieces(docs, tokenizer_json)).count() == 0


def test_words_give_the_ids_of_the_whole_text(tokenizer_json):
    rng = random.Random(5)
    tokenizer, words = Tokenizer.from_str(tokenizer_json), packing.WordIds(tokenizer_json)
    odd = "İ İ. ß. É, ı. a.b ab., 'S. x́. 漢.  . Ǆ. 1. - .".split(" ")
    for text in [*odd, *(" ".join(rng.choices(odd, k=4)) + "".join(rng.choices("İıÉa.,' \n", k=9)) for _ in range(500))]:
        assert np.frombuffer(words.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
