"""Moving middles: the learned index is exact, and results equal a plain version of the definition.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import infilling

SCHEMA = "doc_id long, text string, n string, form string, draw0 string"


@pytest.mark.parametrize("steps", [[], [5], [1] * 5000, [1, 10**6, 1, 1, 10**6], [3, 500] * 300])
def test_learned_offsets_are_exact(steps):
    offsets = np.cumsum(np.array(steps, dtype=np.int64))
    index = infilling.LearnedOffsets(offsets)
    assert index[np.arange(len(offsets))].tolist() == offsets.tolist()


def test_regular_lines_need_few_segments():
    lines = np.random.default_rng(2).integers(60, 80, 20_000)
    assert len(infilling.LearnedOffsets(np.cumsum(lines)).first) < 2_000


def plain_version(doc_id, text, moved=100):
    """(n, form, prefix_chars, middle_chars, output) by the definition."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in infilling.MARKERS) or h[2] % 100 >= moved:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("moved", [100, 40])
def test_equals_the_plain_version(spark, moved):
    rng = random.Random(1)
    texts = [None, "", "\n", "\n\n\n", "no break", "ends\n", "a\r\nb c\x85d", "holds <P> itself", "<", "a<\n<b",
             "é漢🙂\n" * 50, "long line " * 20_000 + "\nshort", "x\n" * 30_000,
             *("".join(rng.choices("ab<é🙂\n\n", k=rng.randrange(40))) for _ in range(200))]
    rows = [(i, text, *["clash"] * 3) for i, text in enumerate(texts)] + [(None, "a\nb\nc", *[None] * 3), (3, texts[3], *[None] * 3)]
    moved_texts = infilling.fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(2), 7, moved)
    got = moved_texts.withColumn("restored", infilling.restored_text()).collect()
    expected = [(doc_id, *plain_version(doc_id, text, moved), text or "") for doc_id, text, *_ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    moved = infilling.fill_in_middle(spark.createDataFrame([], SCHEMA))
    assert moved.select("*", infilling.restored_text(), F.length("output")).count() == 0
