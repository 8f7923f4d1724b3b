"""Text quality by an ensemble of sparse rules.

Python tasks measure each whole text once (``MEASURES``).  A small random forest is
trained on labelled documents, and every path from a root to a node of its trees becomes
a rule: a conjunction of bounds on the measures.  Lasso logistic regression weighs the
rules and drops most of them.  What is left is compiled into one Spark column
expression, which scores any table of measures without Python.

Null and empty texts have all measures zero and get the score of such a text.  Repeated
rows are scored each, and texts of any length are taken whole.  With no labelled document to
learn from, or only one class, the score is the share of label 1 (0.5 with none).  An empty table
gives an empty result.  Further columns do no harm, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import and_, eq

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.common import saved, sampled_labels, to_batch, utf8_texts

UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
MARKS = b"!?"
SYMBOLS = b"#$%&*+/<=>@\\^_`{|}~"
MEASURES = ("words", "word_length", "distinct_words", "repeats", "repeat_share", "distinct_lines",
            "upper_share", "digit_share", "marks", "mark_share", "symbols", "symbol_share")
Rule = tuple[tuple[str, bool, float], ...]


def measure(text: bytes) -> tuple[float, ...]:
    """The ``MEASURES`` of a UTF-8 text: sizes, repetition and kinds of characters."""
    words = text.split()
    if not words:
        return (0.0,) * len(MEASURES)
    size, n = len(text), len(words)
    count = lambda characters: size - len(text.translate(None, characters))
    repeats = sum(map(eq, words, words[1:]))
    lines = text.split(b"\n")
    marks, symbols = count(MARKS), count(SYMBOLS)
    return (float(n), size / n, len(set(words)) / n, float(repeats), repeats / n, len(set(lines)) / len(lines),
            count(UPPER) / size, count(DIGITS) / size, float(marks), marks / size, float(symbols), symbols / size)


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``MEASURES`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"doc_id": pa.int64()} | {name: pa.float64() for name in MEASURES}
        for batch in batches:
            yield to_batch([(doc_id, *measure(text)) for doc_id, text in
                            zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())], kinds)

    return utf8_texts(docs).mapInArrow(run, ", ".join(["doc_id long", *(f"{name} double" for name in MEASURES)]))


def tree_rules(description: str) -> set[Rule]:
    """Every path from a root to a node, from the text in which Spark describes its trees."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if "Tree " in line:
            base = None
        if found:
            depth = len(found[1])
            base = depth if base is None else base
            path = [*path[:depth - base], (MEASURES[int(found[2])], found[3] == "<=", float(found[4]))]
            rules.add(tuple(sorted(path)))
    return rules


def holds(rule: Rule) -> Column:
    return reduce(and_, (F.col(name) <= bound if below else F.col(name) > bound for name, below, bound in rule))


def fit_score(labelled: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 0.0005) -> Column:
    """Learn from measured rows with a ``label`` (0 or 1) and return the score as a column expression."""
    classes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(classes) < 2:
        return F.lit(float(next(iter(classes), 0.5)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="0.5")
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features")
    rules = sorted(tree_rules(forest.fit(vectors.transform(labelled)).toDebugString))
    held = labelled.select("label", F.array(*(holds(rule).cast("double") for rule in rules)).alias("held"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=60, standardization=False).fit(
        saved(held.select("label", array_to_vector("held").alias("features"))))
    total = F.lit(float(fitted.intercept))
    for rule, weight in zip(rules, fitted.coefficients.toArray().tolist()):
        if weight:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """``doc_id`` and ``score``, the likelihood that a document is good.

    ``labels`` has ``doc_id`` and ``label``; at most about ``sample_rows`` of them are learned from.
    """
    measured = saved(measures(docs))
    sample = saved(measured.join(sampled_labels(labels, sample_rows), "doc_id"))
    return measured.select("doc_id", fit_score(sample).alias("score"))


def good_documents(docs: DataFrame, labels: DataFrame, least_score: float = 0.3,
                   sample_rows: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that score at least ``least_score``.  Texts stay where they are; nothing is shuffled."""
    sample = saved(measures(docs.join(F.broadcast(sampled_labels(labels, sample_rows).select("doc_id")), "doc_id", "left_semi"))
                   .join(sampled_labels(labels, sample_rows), "doc_id"))
    kinds = T.StructType([T.StructField(name, T.DoubleType()) for name in MEASURES])

    @F.pandas_udf(kinds)
    def measured(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t or b"") for t in text], columns=list(MEASURES), dtype=float)

    row = F.struct("*").alias("row")
    return (docs.select(row, measured(docs["text"].cast("binary")).alias("found")).select("row", "found.*")
            .where(fit_score(sample) >= least_score).select("row.*"))
