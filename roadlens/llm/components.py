"""Connected components of a graph too large for one machine.

Links are rewired round by round until every node points at the smallest node it
can reach (the large-star and small-star steps known from the literature).  Each
step groups by a node with map-side minimums and joins back, so a node with a third
of all links is spread like any other data.  Rounds grow with the logarithm of the
longest chain.  Every round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``: long).

    Links to null and from a node to itself say nothing and are left out; nodes that have no
    other link are not in the result.
    """
    stars = saved(_down(links.select("a", "b")))
    before = None
    while (state := _state(stars)) != before:
        before = state
        stars = saved(_small_star(_large_star(stars)))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect the smaller neighbours of each node, and itself, to the smallest of them."""
    links = _down(links)
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _down(moved.unionByName(lowest.select("a", F.col("low").alias("b"))))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
