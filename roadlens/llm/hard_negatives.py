"""Hard negatives: vectors of other labels that score almost as high as a vector of the same label.

Every anchor is compared with all vectors, in tiles of a block of anchors and a slice of vectors.
Within a block the anchors form a minimum spanning tree of their distances.  A vector's score with an
anchor differs from its score with the anchor's parent by at most the length of the edge between them
times the vector's norm.  So the parent's scores bound the child's, and only vectors whose bounds
overlap the wanted scores are scored again; the others pass their bounds on to the next anchor.
Bounds never exclude a wanted vector, so the result is that of scoring every pair.

Components are scaled and rounded down to whole numbers, which makes scores exact and equal on any
machine.  Scores beyond 2^53 in size count as 2^53.

Rows with a null id, label or vector, or with a null or non-finite component, take no part.  Of rows
that share an id, the one with the greatest label and then vector counts.  Shorter vectors count as
filled up with zeros.  Equal scores are ordered by id.  An empty table gives an empty result.  Further
columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import saved, to_batch
from roadlens.operators.keys import sorted_ids
from roadlens.operators.ranking import top_k_per_group

BLOCK_ANCHORS = 2048
SLICE_ROWS = 2048
MOST_SCORE = 1 << 53
# Above this share of overlapping vectors, scoring the whole slice is quicker than picking them out.
DENSE_SHARE = 0.25


def whole_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole numbers, for the rows that take part."""
    sound = F.forall(vectors[vector], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = vectors.where(vectors["vec_id"].isNotNull() & vectors["label"].isNotNull() & vectors[vector].isNotNull() & sound)
    one = (rows.groupBy(vectors["vec_id"].cast("long").alias("vec_id"))
           .agg(F.max(F.struct(vectors["label"].cast("long").alias("label"), vectors[vector].alias("vector"))).alias("row")))
    whole = F.transform("row.vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return one.select("vec_id", F.col("row.label").alias("label"), whole.alias("vector"))


def as_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles, the shorter ones filled up with zeros."""
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < _lengths(lists)[:, None]] = pc.list_flatten(lists).to_numpy()
    return matrix


def _lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree of ``points``: their order (parents first), each one's parent and distance to it."""
    squares = (points * points).sum(axis=1)
    order, parent = np.zeros(len(points), dtype=np.int64), np.full(len(points), -1)
    nearest, waiting, at = np.full(len(points), np.inf), np.ones(len(points), dtype=bool), 0
    for step in range(len(points)):
        if step:
            at = int(np.where(waiting, nearest, np.inf).argmin())
        order[step], waiting[at] = at, False
        distance = squares + squares[at] - 2 * (points @ points[at])
        closer = waiting & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
    edges = np.linalg.norm(points - points[np.maximum(parent, 0)], axis=1)
    return order, parent, edges


def with_tree(anchors: pa.Table) -> pa.Table:
    """A block of anchors ordered along its tree, with each one's parent (by place in that order) and edge."""
    order, parent, edges = spanning_tree(as_matrix(anchors["vector"], int(_lengths(anchors["vector"]).max())))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    parent = np.where(parent[order] < 0, -1, place[parent[order]])
    return (anchors.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order))))
            .append_column("parent", pa.array(parent)).append_column("edge", pa.array(edges[order])))


def scores_along_tree(anchors: pa.Table, vectors: pa.Table,
                      wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor: its place, and which vectors have which exact scores, for all that may be wanted.

    ``wanted`` gets an anchor's place and each vector's lowest and highest possible score with it, and tells
    which vectors have to be scored.
    """
    width = int(max(_lengths(anchors["vector"]).max(), _lengths(vectors["vector"]).max()))
    points, rows = as_matrix(anchors["vector"], width), as_matrix(vectors["vector"], width)
    norms = np.linalg.norm(rows, axis=1)
    parents, edges = anchors["parent"].to_pylist(), anchors["edge"].to_pylist()
    last_child = {parent: place for place, parent in enumerate(parents)}
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for place, (parent, edge) in enumerate(zip(parents, edges)):
        reach = (edge if parent >= 0 else np.linalg.norm(points[place])) * norms * (1 + 1e-9) + 1e-3
        low, high = bounds[parent] if parent >= 0 else (0.0, 0.0)
        low, high = low - reach, high + reach
        chosen = np.flatnonzero(wanted(place, low, high))
        if len(chosen) > DENSE_SHARE * len(rows):
            low = high = np.clip(rows @ points[place], -MOST_SCORE, MOST_SCORE)
        elif len(chosen):
            low[chosen] = high[chosen] = np.clip(rows[chosen] @ points[place], -MOST_SCORE, MOST_SCORE)
        yield place, chosen, low[chosen].astype(np.int64)
        if place in last_child:
            bounds[place] = low, high
        if last_child.get(parent) == place:
            bounds.pop(parent, None)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) that ``is_anchor`` selects.

    An anchor's positives are its best-scoring other rows of the same label.  For each of them the result lists
    the best-scoring rows of other labels whose score is ``least_percent`` to ``most_percent`` of the positive's:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    rows = saved(whole_vectors(vectors, scale=scale))
    # Anchors of a label are often near each other, which keeps the edges of a block's tree short.
    numbered = sorted_ids(rows.where(is_anchor), [F.col("label"), F.col("vec_id")], "number")
    blocks = numbered.withColumn("block", F.floor((F.col("number") - 1) / BLOCK_ANCHORS)).drop("number")
    anchors = saved(blocks.groupBy("block").applyInArrow(
        with_tree, "vec_id long, label long, vector array<long>, block long, place long, parent long, edge double"))
    block_count = max(1, ceil(anchors.count() / BLOCK_ANCHORS))
    slice_count = max(1, ceil(rows.count() / SLICE_ROWS))
    each_slice = F.explode(F.sequence(F.lit(0), F.lit(slice_count - 1))).alias("slice")
    each_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(block_count - 1).cast("long"))).alias("block")
    slices = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(slice_count)).cast("int").alias("slice"), each_block)

    best_first = [F.col("score").desc(), F.col("vec_id")]

    def compared(anchors: DataFrame, compare: Callable[[pa.Table, pa.Table], Iterator[tuple]], *names: str) -> DataFrame:
        """Rows of numbers called ``names`` that ``compare`` finds in each tile."""
        def tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            found = list(compare(anchors.sort_by("place"), rows)) if len(anchors) and len(rows) else []
            return pa.Table.from_batches([to_batch(found, dict.fromkeys(names, pa.int64()))])

        return (anchors.select("*", each_slice).groupBy("block", "slice").cogroup(slices.groupBy("block", "slice"))
                .applyInArrow(tile, ", ".join(f"{name} long" for name in names)))

    def same_label(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own_ids, own_labels = anchors["vec_id"].to_pylist(), anchors["label"].to_pylist()

        def wanted(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            like = (labels == own_labels[place]) & (ids != own_ids[place])
            sure = low[like]
            return like & (high >= np.partition(sure, -positives)[-positives]) if len(sure) > positives else like

        for place, chosen, scores in scores_along_tree(anchors, rows, wanted):
            for i in best(ids[chosen], scores, positives).tolist():
                yield own_ids[place], int(ids[chosen[i]]), int(scores[i])

    nearest = top_k_per_group(compared(anchors, same_label, "anchor_id", "vec_id", "score"),
                              ["anchor_id"], best_first, positives)
    chosen = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("score", F.col("vec_id").alias("id")))).alias("positives"))
    targets = anchors.join(chosen, "vec_id", "left").select(
        *anchors.columns, F.coalesce("positives.id", F.array().cast("array<long>")).alias("positive_ids"),
        F.coalesce("positives.score", F.array().cast("array<long>")).alias("positive_scores"))

    def other_labels(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own_ids, own_labels, likes, like_scores = (anchors[name].to_pylist() for name in
                                                   ("vec_id", "label", "positive_ids", "positive_scores"))

        def wanted(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            possible = [score for score in like_scores[place] if score >= 0]
            if not possible:
                return np.zeros(len(ids), dtype=bool)
            return ((labels != own_labels[place]) & (100 * high >= least_percent * min(possible))
                    & (100 * low <= most_percent * max(possible)))

        for place, chosen, scores in scores_along_tree(anchors, rows, wanted):
            for like, like_score in zip(likes[place], like_scores[place]):
                inside = np.flatnonzero((100 * scores >= least_percent * like_score)
                                        & (100 * scores <= most_percent * like_score))
                for i in inside[best(ids[chosen[inside]], scores[inside], negatives)].tolist():
                    yield own_ids[place], like, like_score, int(ids[chosen[i]]), int(scores[i])

    found = compared(targets, other_labels, "anchor_id", "positive_id", "positive_score", "vec_id", "score")
    return top_k_per_group(found, ["anchor_id", "positive_id"], best_first, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
