"""How strongly each circumstance raises the odds of a fatal crash while the others are held equal.

Totals per cause mix up circumstances that occur together, such as darkness and speeding.  A logistic
regression with one weight for each value of each feature separates them.  Crashes with equal features
are counted first, so training goes over their combinations instead of the feed.

Newton's method finds the weights in some ten passes, however many crashes there are.  Its second
derivatives are sums per pair of values; with too many values for that, gradients alone are used.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import standard_text
from roadlens.session import ensure_checkpoint_dir

ODDS_TEXT_FEATURES = ["prim_contributory_cause", "weather_condition", "lighting_condition", "first_crash_type", "roadway_surface_cond"]
ODDS_FEATURES = [*ODDS_TEXT_FEATURES, "crash_hour"]
# Stands for NULL while indexing; no standard value begins with a blank.
MISSING = " "
# Up to this many values, the second derivatives of all their pairs are summed.
PAIRED_VALUES = 1000


def _derivatives(patterns: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalised log loss at ``weights``, with its first and second derivatives.

    ``patterns`` has the ascending positions (``at``) of each combination's weights, ``fatal`` and ``crashes``.
    The last weight belongs to all combinations and has no penalty.
    """
    size, terms = len(weights), len(ODDS_FEATURES) + 1
    at, given = [F.get("at", F.lit(i)) for i in range(terms)], F.lit(weights.tolist())
    score = reduce(Column.__add__, [F.get(given, position) for position in at])
    scored = patterns.select("at", "crashes", "fatal", score.alias("score")).withColumn("p", 1 / (1 + F.exp(-F.col("score"))))
    wrong = F.col("score") * (1 - 2 * F.col("fatal"))
    loss = F.col("crashes") * (F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong))))
    valued = scored.select("at", loss.alias("loss"), (F.col("crashes") * (F.col("p") - F.col("fatal"))).alias("first"),
                           (F.col("crashes") * F.col("p") * (1 - F.col("p"))).alias("second"))
    cell = lambda row, column, value: F.struct(row.alias("row"), column.alias("column"), F.col(value).alias("value"))
    whole = F.lit(size)
    cells = [cell(at[i], at[j], "second") for i in range(terms) for j in range(i, terms)]
    cells += [cell(whole, position, "first") for position in at] + [cell(whole, whole, "loss")]
    sums = np.zeros((size + 1, size + 1))
    for row, column, value in valued.select(F.inline(F.array(*cells))).groupBy("row", "column").agg(F.sum("value")).collect():
        sums[row, column] = value
    penalised = np.append(np.ones(size - 1), 0.0)
    upper = sums[:size, :size]
    return (sums[size, size] + penalised @ weights**2 / 2, sums[size, :size] + penalised * weights,
            upper + np.triu(upper, 1).T + np.diag(penalised))


def _newton(patterns: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The weights with the least penalised log loss, starting from ``weights``."""
    loss, first, second = _derivatives(patterns, weights)
    for _ in range(100):
        step = np.linalg.solve(second, first)
        if np.abs(step).max() < 1e-6:
            break
        tried = _derivatives(patterns, weights - step)
        while tried[0] > loss * (1 + 1e-9):  # too far
            step = step / 2
            tried = _derivatives(patterns, weights - step)
        weights, (loss, first, second) = weights - step, tried
    return weights


def fatal_crash_odds(raw: DataFrame) -> DataFrame:
    """``feature``, ``value``, ``crash_count``, ``fatal_count`` and ``odds_ratio`` of every value of the features.

    The weights minimise the log loss over all rows with a known death count plus half the sum of their
    squares; the odds ratio is e to the weight.  NULL is a value like any other.  Without a fatal crash, or
    with nothing else, there is nothing to estimate and the result is empty.
    """
    spark = raw.sparkSession
    ensure_checkpoint_dir(spark)
    values = [*(standard_text(name).alias(name) for name in ODDS_TEXT_FEATURES), F.col("crash_hour").cast("string").alias("crash_hour")]
    spellings = (raw.where("injuries_fatal IS NOT NULL").groupBy(*ODDS_FEATURES, (F.col("injuries_fatal") > 0).cast("double").alias("fatal"))
                 .agg(F.count(F.lit(1)).alias("crashes")))
    patterns = (spellings.select("fatal", "crashes", *values).fillna(MISSING, ODDS_FEATURES)
                .groupBy(*ODDS_FEATURES, "fatal").agg(F.sum("crashes").alias("crashes")).checkpoint(eager=True))
    total, fatal = patterns.agg(F.sum("crashes"), F.sum(F.col("crashes") * F.col("fatal"))).first()
    schema = "feature string, value string, crash_count long, fatal_count long, odds_ratio double"
    if not fatal or fatal == total:
        return spark.createDataFrame([], schema)

    indexes, vectors = [f"{name}_index" for name in ODDS_FEATURES], [f"{name}_vector" for name in ODDS_FEATURES]
    indexer = StringIndexer(inputCols=ODDS_FEATURES, outputCols=indexes).fit(patterns)
    names = [(name, value) for name, labels in zip(ODDS_FEATURES, indexer.labelsArray) for value in labels]
    indexed = indexer.transform(patterns)
    if len(names) <= PAIRED_VALUES:
        before = np.cumsum([0, *map(len, indexer.labelsArray)]).tolist()
        positions = [(F.col(index) + start).cast("int") for index, start in zip(indexes, before)]
        placed = indexed.select(F.array(*positions, F.lit(len(names))).alias("at"), "fatal", "crashes").checkpoint(eager=True)
        found = _newton(placed, np.append(np.zeros(len(names)), np.log(fatal / (total - fatal))))
    else:
        regression = LogisticRegression(labelCol="fatal", weightCol="crashes", regParam=1 / total, elasticNetParam=0.0,
                                        standardization=False, maxIter=1000, tol=1e-12)
        found = Pipeline(stages=[OneHotEncoder(inputCols=indexes, outputCols=vectors, dropLast=False),
                                 VectorAssembler(inputCols=vectors, outputCol="features"), regression]).fit(indexed).stages[-1].coefficients
    weights = spark.createDataFrame([(*name, float(w)) for name, w in zip(names, found)],
                                    "feature string, value string, weight double")
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in ODDS_FEATURES]))
    counts = (patterns.select(each.alias("of"), "crashes", "fatal").groupBy("of.feature", "of.value")
              .agg(F.sum("crashes").alias("crash_count"), F.sum(F.col("crashes") * F.col("fatal")).cast("long").alias("fatal_count")))
    return (counts.join(weights, ["feature", "value"])
            .select("feature", F.nullif("value", F.lit(MISSING)).alias("value"), "crash_count", "fatal_count",
                    F.exp("weight").alias("odds_ratio")))
