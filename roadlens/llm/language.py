"""Language identification by the nearest centroid.

A text becomes a vector of hashed letter pairs and triples, weighted by TF-IDF and
normalised.  Each language has several centroids, found by clustering a bounded sample of its
documents by cosine.  A text gets the language of its nearest centroid.  ``accepted`` is
false when even that one is farther away than texts of its language are.  Short texts are farther
from every centroid than long ones, so each language has a limit for each length, learned from
the beginnings of its own documents.

Case and everything but letters are ignored.  Texts that are null or have no letter get the
language ``und``, score 0, and are not accepted.  Equally near centroids go to the first language in
alphabetical order.  Texts of any length are taken whole, and repeated rows are judged each.  Document
frequencies count all documents learned from; with none of them every text is ``und``.  An empty table
gives an empty result.  Further columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import texts

FEATURES = 2048
SHIFT = np.uint64(53)
LENGTHS = 2 ** np.arange(4, 13)
RARE = 0.01
SLACK = 0.8
FIRST, SECOND, THIRD = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its lower-case form if it is a letter, else 0."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], dtype=np.uint64)


def counts(text: str, length: int | None = None) -> np.ndarray:
    """How often each hashed letter pair and triple occurs; words count with the gaps around them.

    Only the first ``length`` letters and gaps count, if given.
    """
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    folded = letters()[points]
    folded = folded[(folded != 0) | np.append(True, folded[:-1] != 0)][:length]  # one gap between words
    if not folded.any():
        return np.zeros(FEATURES)
    pairs = folded[:-1] * FIRST + folded[1:] * SECOND
    triples = pairs[:-1] + folded[2:] * THIRD
    both = np.concatenate([pairs * THIRD, triples * FIRST])
    return np.bincount((both >> SHIFT).astype(np.int64), minlength=FEATURES).astype(float)


def vector(counted: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counted) * idf
    return weighted / (np.linalg.norm(weighted) or 1.0)


def length_class(counted: np.ndarray) -> int:
    """How many of ``LENGTHS`` a text reaches; ``n`` letters and gaps have ``2 * n - 3`` pairs and triples."""
    return int(np.searchsorted(2 * LENGTHS - 3, counted.sum(), side="right"))


def similarity_limits(found: list[str], centres: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """For each length class the cosine that texts of the language with these centroids hardly ever fall below.

    Texts too short for the first length have no limit.  Lengths that no document reaches get the limit before them.
    """
    limits = [0.0]
    for reached, length in enumerate(LENGTHS, 1):
        begun = [c for c in (counts(text, length) for text in found) if length_class(c) >= reached]
        near = [(centres @ vector(c, idf)).max() for c in begun]
        limits.append(SLACK * float(np.quantile(near, RARE)) if near else limits[-1])
    return np.array(limits)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents each feature occurs; the last number counts the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen[:-1] += counts(text) > 0
            seen[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES + 1)), pa.array(seen)], names=["feature", "n"])

    found = np.zeros(FEATURES + 1)
    for r in texts(docs).mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        found[r["feature"]] = r["n"]
    return found


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids of normalised vectors by cosine, starting from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centre
                         for i, centre in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


class Languages:
    """What was learned: for each centroid its name and limits, the centroids, and the feature weights."""

    def __init__(self, names: list[str], centroids: np.ndarray, limits: np.ndarray, idf: np.ndarray):
        self.names, self.centroids, self.limits, self.idf = names, centroids, limits, idf


def learn_languages(docs: DataFrame, sample_per_language: int = 400, clusters: int = 4) -> Languages:
    """Learn from documents with a non-null ``lang``, at most about ``sample_per_language`` of each for centroids."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    frequencies = document_frequencies(known)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Languages([], np.zeros((0, FEATURES)), np.zeros((0, len(LENGTHS) + 1)), idf)
    share: Column = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items()
                                                for x in (lang, min(1.0, sample_per_language / n)))), F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        found = np.stack([vector(counts(text), idf) for text in rows["text"]])
        found = found[found.any(axis=1)]
        centres = cluster(found, clusters) if len(found) else found
        limits = similarity_limits(list(rows["text"]), centres, idf) if len(centres) else []
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres), "limits": [limits] * len(centres)})

    schema = "lang string, centroid array<double>, limits array<double>"
    found = sorted(tuple(r) for r in sample.groupBy("lang").applyInPandas(centroids, schema).collect())
    return Languages([lang for lang, _, _ in found], np.array([c for _, c, _ in found]).reshape(-1, FEATURES),
                     np.array([x for _, _, x in found]).reshape(-1, len(LENGTHS) + 1), idf)


def nearest(known: Languages, found: list[str | None], least_similarity: float) -> tuple[np.ndarray, ...]:
    """For each text the language, the cosine to its nearest centroid, and whether that is near enough."""
    best, scores, limits = np.full(len(found), -1), np.zeros(len(found)), np.full(len(found), least_similarity)
    for i, text in enumerate(found):
        counted = counts(text or "")
        own = vector(counted, known.idf)
        if own.any() and known.names:
            near = known.centroids @ own
            best[i] = near.argmax()
            scores[i] = min(1.0, max(0.0, near[best[i]]))
            limits[i] = max(least_similarity, known.limits[best[i], length_class(counted)])
    return np.array([*known.names, "und"], dtype=object)[best], scores, (best >= 0) & (scores >= limits)


def identify_language(docs: DataFrame, languages: Languages, least_similarity: float = 0.05) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, accepted = nearest(shared.value, batch["text"].to_pylist(), least_similarity)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)],
                names=["doc_id", "lang_pred", "score", "accepted"])

    return texts(docs).mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def in_known_languages(docs: DataFrame, languages: Languages, least_similarity: float = 0.05) -> DataFrame:
    """The rows of ``docs`` whose language is accepted, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.pandas_udf("boolean")
    def accepted(text: pd.Series) -> pd.Series:
        return pd.Series(nearest(shared.value, list(text), least_similarity)[2])

    return docs.where(accepted("text"))
