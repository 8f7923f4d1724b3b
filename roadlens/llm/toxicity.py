"""Toxic language by logistic regression over hashed word n-grams and skip-grams.

Each distinct word, pair of neighbours and pair with one word between is hashed to one of
``2 ** HASH_BITS`` features.  The weights are learned online by FTRL-proximal: every
coordinate has its own learning rate, and the L1 term keeps weights without steady
evidence at exactly zero, so the few that remain are small enough to broadcast.

Words are lower-cased and rid of ASCII punctuation.  Null, empty and wordless texts have no
features and get the score of the bias alone.  Texts of any length are taken whole.  Repeated
rows are scored each.  With no labelled document the score is 0.5.  An empty table gives an empty
result.  Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import sampled_labels, to_batch, utf8_texts

HASH_BITS = 20
SPREAD = np.uint64(0x9E3779B97F4A7C15)
PAIR, SKIP = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(),
                        string.ascii_lowercase.encode() + b" " * len(string.punctuation))


def features(text: bytes) -> np.ndarray:
    """Feature numbers of a UTF-8 text: words, neighbours and skip-grams, with repeats."""
    words = text.translate(PLAIN).split()
    codes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    pairs = codes[:-1] * PAIR + codes[1:]
    skips = codes[:-2] * SKIP + codes[2:]
    mixed = np.concatenate([codes, pairs, skips]) * SPREAD
    return ((mixed ^ mixed >> np.uint64(29)) * SPREAD >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def packed_features(text: bytes) -> bytes:
    """The distinct features of a text and the bias, in 32 bits each."""
    return np.append(np.unique(features(text)), 1 << HASH_BITS).astype("<i4").tobytes()


class Ftrl:
    """FTRL-proximal logistic regression; the last coordinate is the bias."""

    def __init__(self, rate: float = 3.0, smooth: float = 1.0, l1: float = 6.0, l2: float = 0.0):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z = np.zeros((1 << HASH_BITS) + 1)
        self.n = np.zeros((1 << HASH_BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -shrunk / ((self.smooth + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        grown = np.sqrt(self.n[at] + gradient * gradient) - np.sqrt(self.n[at])
        self.z[at] += gradient - grown / self.rate * weights
        self.n[at] += gradient * gradient


def train(batches: Iterator[pa.RecordBatch], passes: int) -> Iterator[pa.RecordBatch]:
    """Learn from all rows (``features``, ``label``) of this task; give the weights that are not zero."""
    rows = [(np.frombuffer(found, "<i4"), label) for batch in batches
            for found, label in zip(batch["features"].to_pylist(), batch["label"].to_pylist())]
    model = Ftrl()
    for _ in range(passes if rows else 0):
        for found, label in rows:
            model.learn(found, label)
    weights = model.weights()
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["feature", "weight"])


def learn_weights(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, passes: int = 4) -> dict[int, float]:
    """Weights by feature number from at most about ``sample_rows`` labelled documents.

    The sample is bounded, and so are the distinct features of a text, however long it is.  One task can
    therefore learn from them in a fixed order; they are computed in parallel.
    """
    sample = F.broadcast(sampled_labels(labels, sample_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = map(packed_features, batch["text"].to_pylist())
            yield to_batch(list(zip(batch["doc_id"].to_pylist(), found, batch["label"].to_pylist())),
                           {"doc_id": pa.int64(), "features": pa.binary(), "label": pa.float64()})

    rows = (utf8_texts(docs).join(sample, "doc_id").mapInArrow(extract, "doc_id long, features binary, label double")
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "features"))
    weights = rows.mapInArrow(lambda batches: train(batches, passes), "feature long, weight double")
    return {r["feature"]: r["weight"] for r in weights.collect()}


def score_toxicity(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``doc_id`` and ``score``, the likelihood that a document is toxic, by ``learn_weights``."""
    shared = docs.sparkSession.sparkContext.broadcast((np.array(list(weights), dtype=np.int64),
                                                       np.array(list(weights.values()), dtype=float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << HASH_BITS) + 1)
        table[shared.value[0]] = shared.value[1]
        for batch in batches:
            sums = []
            for text in batch["text"].to_pylist():
                found = features(text)
                sums.append(table[np.unique(found[table[found] != 0])].sum() + table[-1])
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -35, 35)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    return utf8_texts(docs).mapInArrow(run, "doc_id long, score double")
