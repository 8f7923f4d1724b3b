"""Learned scores on held-out documents, and neighbours against brute force; all data is made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadlens.llm import language, neighbours, quality, toxicity

DOCS = "doc_id long, text string, lang string, score string, label string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "clash", "clash") for i, (text, lang) in enumerate(rows)], DOCS)


def prose(words: str, n: int) -> str:
    return " ".join(random.choices(words.split(), k=n))


ENGLISH = "the house and water that think with bring small morning through night window they"
GERMAN = "das haus und wasser nicht denken mit bringen kleine morgen durch nacht fenster schule"


def test_quality_tells_repetition_and_symbols_from_prose(spark):
    random.seed(1)
    good = [prose(ENGLISH, random.randint(30, 300)) for _ in range(300)]
    bad = [" ".join(w for w in ENGLISH.split() for _ in range(random.randint(5, 20))) for _ in range(60)]
    bad += [prose(ENGLISH, 100).replace(" ", random.choice(["!! ", " | ", "$$$ "])) for _ in range(60)]
    rows = [(t, None) for t in [*good, *bad, None, ""]]
    labels = [(i, int(i < len(good))) for i in range(len(good) + len(bad))]
    learned = spark.createDataFrame([x for x in labels if x[0] % 4] + [(1, None), (None, 1)], "doc_id long, label int")
    docs = documents(spark, rows)
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, learned).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    tested = [(i, label) for i, label in labels if i % 4 == 0]
    assert np.mean([(got[i] >= 0.5) == label for i, label in tested]) > 0.97
    kept = quality.good_documents(docs, learned, 0.5)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, s in got.items() if s >= 0.5}
    assert {r["score"] for r in quality.score_quality(docs, learned.limit(0)).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), learned).count() == 0


def test_tree_rules_name_every_path():
    text = ("Model\n  Tree 0 (weight 1.0):\n    If (feature 0 <= 3.5)\n     If (feature 3 <= 1.0)\n      Predict: 0.0\n"
            "     Else (feature 3 > 1.0)\n      Predict: 1.0\n    Else (feature 0 > 3.5)\n     Predict: 1.0\n")
    low, high = ("words", True, 3.5), ("words", False, 3.5)
    assert quality.tree_rules(text) == {(low,), (high,), (("repeats", True, 1.0), low), (("repeats", False, 1.0), low)}


def test_toxicity_finds_rare_words(spark):
    random.seed(2)
    rows, labels = [], []
    for i in range(1500):
        words = prose(ENGLISH, random.randint(5, 120)).split()
        toxic = i % 5 == 0
        if toxic:  # made-up insults
            words.insert(random.randrange(len(words)), random.choice(["Zorgling,", "blorpface"]))
        rows.append((" ".join(words), None))
        labels.append((i, int(toxic)))
    docs = documents(spark, [*rows, (None, None), ("", None), ("?!", None)])
    weights = toxicity.learn_weights(docs, spark.createDataFrame([x for x in labels if x[0] % 4], "doc_id long, label int"))
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, weights).collect()}
    assert np.mean([(got[i] >= 0.5) == label for i, label in labels if i % 4 == 0]) > 0.98
    assert got[1500] == got[1501] == got[1502] < 0.5
    untaught = toxicity.score_toxicity(docs.limit(3), {})
    assert [r["score"] for r in untaught.collect()] == [0.5] * 3


def test_language(spark):
    random.seed(3)
    rows = [(prose(ENGLISH, 40), "en") if i % 2 else (prose(GERMAN, 40), "de") for i in range(200)]
    rows += [("The MORNING, window!", None), ("schule nicht durch", None), (None, "en"), ("", "en"), ("12 + 3!", "de")]
    docs = documents(spark, rows)
    known = language.learn_languages(docs.where("doc_id % 4 != 0"), sample_per_language=50)
    got = {r["doc_id"]: r for r in language.identify_language(docs, known).collect()}
    assert all(got[i]["lang_pred"] == rows[i][1] for i in range(200))
    assert [got[i]["lang_pred"] for i in range(200, 205)] == ["en", "de", "und", "und", "und"]
    assert got[202]["score"] == 0 and not got[204]["accepted"] and got[200]["accepted"]
    kept = language.in_known_languages(docs, known)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(202))
    nothing = language.learn_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_unlearned_languages_are_rejected(spark):
    random.seed(8)
    finnish = "talo ja vesi joka ajatella kanssa tuoda pieni aamu kautta ikkuna koulu hyvin kaikki"
    rows = [(prose(words, random.randint(30, 200)), lang) for words, lang in ((ENGLISH, "en"), (GERMAN, "de")) for _ in range(200)]
    known = language.learn_languages(documents(spark, rows))
    clean = [prose(words, n) for words in (ENGLISH, GERMAN) for n in (1, 2, 3, 5, 10, 30, 100, 1000) for _ in range(5)]
    asked = documents(spark, [(text, None) for text in [*clean, *(prose(finnish, n) for n in (20, 50, 200, 1000))]])
    assert {r["doc_id"] for r in language.in_known_languages(asked, known).collect()} == set(range(len(clean)))


@pytest.mark.parametrize("copies", [0, 300])
def test_neighbours(spark, monkeypatch, copies):
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 400)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1000, 16)) + 3 * rng.normal(size=(8, 16))[rng.integers(0, 8, 1000)]
    vectors[100:100 + copies] = vectors[100]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(2000, None, ""), (2100, [0.0] * 16, ""), (2200, [1.0] * 15 + [float("nan")], ""), (2300, [1.0] * 15 + [None], ""),
           (2400, [1.0] * 3, ""), (None, [1.0] * 16, "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1000, 100))
    hits = 0
    for i, found in got.items():
        distance = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        distance[i] = np.inf
        hits += len({j for j, _ in found} & set(np.lexsort((np.arange(1000), distance))[:10].tolist()))
        assert len(found) == 10 and all(s == pytest.approx(distance[j], abs=1e-12) for j, s in found)
    assert hits >= 90
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_copies_take_no_neighbours_place(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16))
    vectors[1000:] = vectors[1000]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    distances = np.sqrt(((vectors[:1000, None] - vectors[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    near_copies = np.argsort(distances[:, 1000])[20:60].tolist()
    found = neighbours.nearest_neighbours(df, df.where(df["vec_id"].isin(near_copies))).collect()
    true = {(i, j) for i in near_copies for j in np.argsort(distances[i], kind="stable")[:10].tolist()}
    assert len(found) == len(true) and len(true & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.97 * len(true)
