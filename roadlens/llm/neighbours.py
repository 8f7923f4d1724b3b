"""Approximate nearest neighbours by a permutation index.

Every vector is described by its nearest pivots in order of distance.  Vectors close to each
other see the pivots in nearly the same order, so the footrule distance between two orders
(how far each pivot moved) tells good candidates.  Each slice of the index keeps an inverted
file: for each pivot the vectors that list it, with its place.  A query adds up its footrule
distances from the lists of its own pivots alone.  The best share of the distinct vectors of
each slice is then ranked by the exact Euclidean distance.  Copies of a vector all have its
footrule distance, so they are listed once and come back with it: however many there are, they take
no other vector's place in the share.

Queries and vectors are dealt to pairs of a query block and an index slice, both of bounded
size, so neither grows with the data and copies of one vector are spread evenly.  Every block meets
every slice, and a vector is sent once for each block, so blocks are as large as a task can well hold.

Vectors that are null, zero, of another length than the pivots, or hold a null or non-finite
component take no part.  A repeated query id is searched once; rows with the query's own id are not
candidates.  Equal distances go to the smaller id.  An empty table gives an empty result.  Further
columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.common import saved

PIVOTS = 256
LISTED = 64
SLICE_ROWS = 8192
BLOCK_QUERIES = 32_768


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(vectors["vec_id"].cast("long").alias("vec_id"),
                           vectors["embedding"].cast("array<double>").alias("vector"))
            .where("vec_id is not null and vector is not null").where(finite)
            .where(F.exists("vector", lambda x: x != 0)))


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """Distinct vectors chosen by a hash of their ids; a bounded sample whatever the number of rows."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * pivots).collect()
    lengths = [len(r["vector"]) for r in rows]
    common = max(set(lengths), key=lambda n: (lengths.count(n), n), default=0)
    found = list(dict.fromkeys(tuple(r["vector"]) for r in rows if len(r["vector"]) == common))
    return np.array(found[:pivots]).reshape(len(found[:pivots]), common)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    distance = (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :listed]


class Slice:
    """Index rows in order of id, their distinct vectors, and the inverted file of the pivots of those."""

    def __init__(self, rows: pd.DataFrame, pivots: np.ndarray, listed: int):
        rows = rows.sort_values("vec_id", kind="stable")
        vectors = np.stack(rows["vector"]) + 0.0  # turns -0.0 into 0.0, so that equal vectors have equal bytes
        self.ids = rows["vec_id"].to_numpy()
        self.vector_of, distinct = pd.factorize(np.array([v.tobytes() for v in vectors], dtype=object))
        self.vectors = np.frombuffer(b"".join(distinct)).reshape(len(distinct), -1)
        orders = nearest_pivots(self.vectors, pivots, listed)
        self.listed = orders.shape[1]
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        cuts = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))
        row, place = np.divmod(by_pivot, self.listed)
        self.lists = [(row[a:b], place[a:b]) for a, b in zip(cuts, cuts[1:])]

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int, share: float):
        # A pivot missing from one list counts as standing at its end.  Against two orders without a
        # common pivot, each shared one shortens the footrule distance by this much:
        gain = np.zeros(len(self.vectors), dtype=np.int64)
        for own_place, pivot in enumerate(order):
            row, place = self.lists[pivot]
            gain[row] += 2 * (self.listed - np.maximum(place, own_place))
        wanted = min(len(gain), max(10 * k, int(share * len(gain))))
        best = np.argpartition(np.arange(len(gain)) - gain * len(gain), wanted - 1)[:wanted]  # ties: first row first
        compared, distance = np.zeros(len(gain), dtype=bool), np.zeros(len(gain))
        compared[best] = True
        distance[best] = np.sqrt(((self.vectors[best] - query) ** 2).sum(axis=1))
        rows = np.flatnonzero(compared[self.vector_of] & (self.ids != query_id))
        distance = distance[self.vector_of[rows]]
        first = np.argsort(distance, kind="stable")[:k]
        return self.ids[rows[first]], distance[first]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = 0.3) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of the ``k`` nearest found.

    Both tables have ``vec_id`` and ``embedding``.  ``share`` of the distinct vectors is compared exactly.
    """
    index, asked = saved(usable(vectors)), usable(queries).dropDuplicates(["vec_id"])
    pivots = choose_pivots(index)
    same_length = F.size("vector") == pivots.shape[1]
    slices = -(-index.count() // SLICE_ROWS) or 1
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1
    number = lambda n: F.pmod(F.xxhash64(F.lit("slice"), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.where(same_length).select("*", number(blocks).alias("block"), every(slices).alias("slice"))
    right = index.where(same_length).select("*", number(slices).alias("slice"), every(blocks).alias("block"))

    def search(block: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        asked_ids, found_ids, scores = [], [], []
        if len(block) and len(rows):
            part = Slice(rows, pivots, LISTED)
            asked_vectors = np.stack(block["vector"])
            orders = nearest_pivots(asked_vectors, pivots, LISTED)
            for query_id, query, order in zip(block["vec_id"], asked_vectors, orders):
                ids, distances = part.search(query_id, query, order, k, share)
                asked_ids += [query_id] * len(ids)
                found_ids += ids.tolist()
                scores += distances.tolist()
        return pd.DataFrame({"query_id": asked_ids, "vec_id": found_ids, "score": scores})

    found = (left.groupBy("block", "slice").cogroup(right.groupBy("block", "slice"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
