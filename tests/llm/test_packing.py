"""Packing: every token is placed once, sequences are gapless, and few are needed."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadlens.llm import packing

SCHEMA = "doc_id long, text string, length string, part string"


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


def test_pieces_hold_the_documents_ids(spark, tokenizer_json):
    texts = [None, "", " ", "One  two\tthree\n\nfour's é  x", "word " * 50, "x" * 3000, "a\nb"]
    rows = [(i, text, "clash", "clash") for i, text in enumerate(texts)] + [(5, texts[5], None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    placed = packing.place_pieces(packing.token_pieces(docs, tokenizer_json, 16, 1, keep_ids=True), 16)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    got = sorted(placed.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    filled: dict[int, int] = {}
    for r in got:
        ids = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids[r["start"]:r["start"] + 16]
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 16
    whole = {r["sequence_id"]: r["ids"] for r in packing.packed_sequences(placed).collect()}
    assert {k: len(v) // 4 for k, v in whole.items()} == filled


def changed(tokenizer_json: str, **parts) -> str:
    return json.dumps(json.loads(tokenizer_json) | parts)


def test_any_tokenizer_file_gives_its_own_ids(tokenizer_json):
    byte_level = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")
    keeps_case = changed(tokenizer_json, normalizer=None)
    splits_at_blanks_only = changed(tokenizer_json, pre_tokenizer={"type": "WhitespaceSplit"})
    rng = random.Random(5)
    made_up = ["".join(rng.choices("aAbé İIß.,-'1 \n\t", k=rng.randint(0, 40))) for _ in range(2000)]
    for content, by_word in ((tokenizer_json, True), (byte_level, False), (keeps_case, False), (splits_at_blanks_only, False)):
        words, tokenizer = packing.WordIds(content), Tokenizer.from_str(content)
        assert words.by_word == by_word
        for text in made_up:
            assert np.frombuffer(words.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, tokenizer_json):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.place_pieces(packing.token_pieces(docs, tokenizer_json)).count() == 0


@pytest.mark.parametrize("sizes", [[1] * 10, [4096] * 3, [4095, 1, 2048, 2048, 1000], [100] * 5000])
def test_plan_of_small_cases_is_as_small_as_possible(sizes):
    lengths, counts = np.unique(sizes, return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), 4096)
    assert plan.sequences <= max(-(-sum(sizes) // 4096), -(-len(sizes) // (4096 // min(sizes))))+ 1
    assert plan.used == dict(zip(lengths.tolist(), counts.tolist()))


def test_plan_of_many_documents_wastes_little():
    sizes = np.minimum(np.random.default_rng(3).lognormal(6.5, 1.1, 100_000).astype(int) + 1, 4096)
    lengths, counts = np.unique(sizes, return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), 4096)
    filled = np.zeros(plan.sequences, dtype=int)
    for length, _, n, sequence, offset in plan.slots:
        assert (filled[sequence:sequence + n] == offset).all()
        filled[sequence:sequence + n] += length
    assert filled.max() <= 4096 and plan.sequences <= 1.001 * sizes.sum() / 4096 + 1
