"""The ready-made queries over a data folder: digests, counts and flags agree with the documents themselves."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import pytest

from roadlens.llm import queries


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_infilling_restores_every_document(spark, small_dir, texts):
    got = queries.infilling_documents(spark, small_dir).collect()
    assert {r["doc_id"]: r["restored_sha256"] for r in got} == {i: sha256(t) for i, t in texts.items()}
    assert all((r["form"] == "plain") == (r["output_sha256"] == r["restored_sha256"]) == (r["prefix_chars"] is None) for r in got)


def test_byte_bpe_decodes_every_document(spark, small_dir, texts):
    got = {r["doc_id"]: r["decoded_sha256"] for r in queries.encoded_documents(spark, small_dir).collect()}
    assert got == {i: sha256(t) for i, t in texts.items()}


@pytest.mark.parametrize("query", [queries.packed_documents, queries.filled_windows])
def test_packing_places_every_token_once(spark, small_dir, texts, query):
    got = query(spark, small_dir).collect()
    ends, filled = {}, Counter()
    for r in sorted(got, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == ends.get(r["doc_id"], 0)
        ends[r["doc_id"]] = r["start"] + r["length"]
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert ends.keys() == texts.keys() and max(filled.values()) <= 4096
    if query is queries.filled_windows:
        assert all(ends[r["doc_id"]] == r["doc_tokens"] for r in got)
        assert all(n & (n - 1) == 0 for n in filled.values())


def test_languages_say_which_documents_were_held_out(spark, small_dir, texts):
    got = queries.document_languages(spark, small_dir).collect()
    assert {r["doc_id"]: r["held_out"] for r in got} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= r["score"] <= 1 for r in got)


def test_personal_data_counts_match_the_spans(spark, small_dir, texts):
    for r in queries.personal_data(spark, small_dir).collect():
        kinds = Counter(span.split(":")[0] for span in r["spans"].split(",") if span)
        base = {kind: r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")}
        assert all(kinds[kind] >= n for kind, n in base.items())
        if kinds.total() == sum(base.values()):
            assert r["base_sha256"] == sha256(r["spans"])
