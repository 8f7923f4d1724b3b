"""SimHash near-duplicates against all pairs compared one by one."""

from __future__ import annotations

import random

import xxhash

from roadlens.llm import simhash
from roadlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, code string, node string"


def slow_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes: dict[int, int], radius: int = 3) -> dict[int, int]:
    """The smallest id reachable from each id."""
    low = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            for j in codes:
                if (codes[i] ^ codes[j]).bit_count() <= radius and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_documents(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(40)]
    texts = [None, "", " \n", "One", "ONE two", "É é   x y", "a b c d"] + \
            [" ".join(random.choices(words, k=200)) for _ in range(12)]
    texts += [t + " end" for t in texts[-12:]] + texts[-3:]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    codes = {i: slow_fingerprint(t or "") for i, t in enumerate(texts)}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == codes
    assert {i: r["component_id"] for i, r in got.items()} == groups(codes)
    kept = {r["doc_id"] for r in simhash.one_of_each_group(docs).collect()}
    assert kept == set(groups(codes).values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "x y z", "", ""), (None, "x y z", "", ""), (1, "x y z", "", "")], SCHEMA)
    assert sorted(r["doc_id"] or 0 for r in simhash.one_of_each_group(unnamed).collect()) == [0, 0, 1]


def test_documents_without_an_id_link_others(spark, monkeypatch):
    monkeypatch.setattr(simhash, "simhash", lambda text, shingle_words: int(text or b"0", 2))
    rows = [(5, "0"), (None, "111"), (3, "111111"), (None, "1" * 20), (None, "1" * 21), (9, "1" * 40)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
    got = {int(r["fingerprint"], 16).bit_count(): r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert got == {0: 3, 3: 3, 6: 3, 20: None, 21: None, 40: 9}


def test_different_texts_of_one_id_all_stay(spark):
    random.seed(8)
    texts = [" ".join(random.choices([f"w{i}" for i in range(40)], k=200)) for _ in range(3)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (2, texts[2]), (3, texts[0])]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], texts.index(r["text"])) for r in kept.collect()) == [(1, 0), (1, 1), (2, 2)]


def test_crowded_bands_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    random.seed(6)
    codes = {i: random.getrandbits(20) << 44 | 0xABC for i in range(150)}
    codes |= {200 + i: c ^ 1 << random.randrange(64) ^ 1 << random.randrange(64) for i, c in list(codes.items())[:60]}
    codes = {i: c for c, i in {c: i for i, c in codes.items()}.items()}
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()]
    links = simhash.near_links(spark.createDataFrame(signed, "node long, code long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in codes} == groups(codes)


def test_components_of_a_long_chain(spark):
    nodes = list(range(100))
    random.seed(7)
    random.shuffle(nodes)
    links = [(a, b) for a, b in zip(nodes, nodes[1:])] + [(500, 501), (500, 501), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(100)} | {500: 500, 501: 500}
