"""The learned operators against slow, plain versions of the same arithmetic, on odd texts made up here."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from roadlens.llm import language, quality, toxicity

WRAP = (1 << 64) - 1


def odd_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["the", "The", "house", "HOUSE!", "Straße", "été", "İ", "12", "3.5", "don't", "a", "#", "||", "?!", "\n", "\n\n",
             "\t", "  ", " ", "漢字", "😀", "é"]
    return ["", " ", "\n", "x", *("".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60)))
                                  for _ in range(n))]


def test_quality_measures():
    for text in odd_texts(1, 300):
        data = text.encode()
        words, lines = data.split(), data.split(b"\n")
        got = dict(zip(quality.MEASURES, quality.measure(data)))
        if not words:
            assert not any(got.values())
            continue
        repeats = sum(words[i] == words[i - 1] for i in range(1, len(words)))
        marks, symbols = (sum(chr(b) in some for b in data) for some in ("!?", "#$%&*+/<=>@\\^_`{|}~"))
        assert got == pytest.approx({
            "words": len(words), "word_length": len(data) / len(words), "distinct_words": len(set(words)) / len(words),
            "repeats": repeats, "repeat_share": repeats / len(words), "distinct_lines": len(set(lines)) / len(lines),
            "upper_share": sum(65 <= b <= 90 for b in data) / len(data), "digit_share": sum(48 <= b <= 57 for b in data) / len(data),
            "marks": marks, "mark_share": marks / len(data), "symbols": symbols, "symbol_share": symbols / len(data)})


def test_quality_rules_hold_for_the_rows_they_describe(spark):
    rng = random.Random(2)
    rows = [[float(rng.randint(0, 4)) for _ in quality.MEASURES] for _ in range(60)]
    rules = [tuple((rng.choice(quality.MEASURES), rng.random() < 0.5, float(rng.randint(0, 4))) for _ in range(rng.randint(1, 3)))
             for _ in range(25)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], ["row", *quality.MEASURES])
    for found in df.select("row", *(quality.holds(rule).alias(f"rule{i}") for i, rule in enumerate(rules))).collect():
        value = dict(zip(quality.MEASURES, rows[found["row"]]))
        for i, rule in enumerate(rules):
            assert found[f"rule{i}"] == all((value[name] <= bound) == below for name, below, bound in rule)


def plain_toxicity_features(text: str) -> set[int]:
    words = bytes(text.encode().translate(toxicity.PLAIN)).split()
    codes = [crc32(word) + 1 for word in words]
    mixed = [*codes, *(a * int(toxicity.PAIR) + b for a, b in zip(codes, codes[1:])),
             *(a * int(toxicity.SKIP) + b for a, b in zip(codes, codes[2:]))]
    spread = int(toxicity.SPREAD)
    found = set()
    for code in mixed:
        code = code * spread & WRAP
        found.add(((code ^ code >> 29) * spread & WRAP) >> 64 - toxicity.HASH_BITS)
    return found


def test_toxicity_weights_and_scores(spark):
    texts = odd_texts(3, 150)
    labels = [float("house" in text.lower()) for text in texts]
    bias = 1 << toxicity.HASH_BITS
    found = [plain_toxicity_features(text) for text in texts]
    assert all(set(toxicity.features(text.encode()).tolist()) == own for text, own in zip(texts, found))

    rate, smooth, l1 = 3.0, 1.0, 6.0
    z, n = defaultdict(float), defaultdict(float)

    def weight(i: int) -> float:
        return 0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) * rate / (smooth + math.sqrt(n[i]))

    for _ in range(4):
        for own, label in zip(found, labels):
            weights = {i: weight(i) for i in (*own, bias)}
            slope = 1 / (1 + math.exp(-sum(weights.values()))) - label
            for i, w in weights.items():
                z[i] += slope - (math.sqrt(n[i] + slope * slope) - math.sqrt(n[i])) / rate * w
                n[i] += slope * slope
    plain = {i: w for i in list(z) if (w := weight(i))}

    rows = [toxicity.packed_features(text.encode()) for text in texts]
    batch = pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(labels)], names=["features", "label"])
    learned = next(toxicity.train(iter([batch]), passes=4)).to_pydict()
    learned = dict(zip(learned["feature"], learned["weight"]))
    assert len(plain) > 5 and learned == pytest.approx(plain, abs=1e-6)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in toxicity.score_toxicity(docs, learned).collect():
        total = sum(plain.get(i, 0.0) for i in (*found[r["doc_id"]], bias))
        assert r["score"] == pytest.approx(1 / (1 + math.exp(-total)), abs=1e-6)


def plain_language_counts(text: str) -> Counter:
    folded: list[int] = []
    for c in f" {text} ":
        code = ord(c.lower()[0]) if c.isalpha() else 0
        if code or not folded or folded[-1]:
            folded.append(code)
    if not any(folded):
        return Counter()
    first, second, third = map(int, (language.FIRST, language.SECOND, language.THIRD))
    pairs = [a * first + b * second for a, b in zip(folded, folded[1:])]
    triples = [pair + c * third for pair, c in zip(pairs, folded[2:])]
    return Counter((code & WRAP) >> int(language.SHIFT) for code in [*(p * third for p in pairs), *(t * first for t in triples)])


def test_language_is_that_of_the_nearest_centroid(spark):
    texts = odd_texts(4, 200)
    rng = np.random.default_rng(5)
    centroids = np.stack([language.vector(language.counts(text), np.ones(language.FEATURES)) for text in texts[20:26]])
    idf = 1 + rng.random(language.FEATURES)
    known = language.Languages(["aa", "aa", "bb", "bb", "cc", "cc"], centroids, np.zeros((6, len(language.LENGTHS) + 1)), idf)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in language.identify_language(docs, known).collect():
        weighted = {i: math.log(1 + n) * idf[i] for i, n in plain_language_counts(texts[r["doc_id"]]).items()}
        size = math.sqrt(sum(w * w for w in weighted.values()))
        if not size:
            assert (r["lang_pred"], r["score"], r["accepted"]) == ("und", 0.0, False)
            continue
        near = [sum(w * centroid[i] for i, w in weighted.items()) / size for centroid in centroids]
        assert r["score"] == pytest.approx(max(near), abs=1e-9)
        assert r["lang_pred"] in {name for name, cosine in zip(known.names, near) if cosine > max(near) - 1e-9}
