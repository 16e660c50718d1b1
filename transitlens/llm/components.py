"""Connected components of a graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.cluster import BROADCAST_ROWS, broadcast_if_small, checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked id: ``id`` and ``component``, the smallest id it is connected with.

    ``links`` has the columns ``a`` and ``b``.  Every round hangs each id's
    neighbours under the smallest of them, first those above the id, then
    those below, until every component is a star; long chains halve in each
    round.  No id's neighbours are gathered in one place: their minimum is
    aggregated and joined back.  As long as the ids of all links fit a
    broadcast, a round is one query; beyond that the minima are stored first and
    may be joined by a shuffle, whose crowded partitions Spark can split.
    """

    def undirected(pairs: DataFrame) -> DataFrame:
        return pairs.union(pairs.select("b", "a"))

    def under_smallest(pairs: DataFrame, few: bool) -> DataFrame:
        """Pairs of a neighbour and the smallest id among ``a`` and its neighbours."""
        smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        return pairs.join(F.broadcast(smallest) if few else broadcast_if_small(checkpointed(smallest)), "a")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    # Each pair points from the larger id to the smaller one.
    pairs = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while (now := state(pairs)) != before:
        before = now
        few = 2 * now[0] <= BROADCAST_ROWS
        above = under_smallest(undirected(pairs), few).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        above = above.where("a > b").distinct()
        below = under_smallest(above, few)
        hung = below.select(F.col("b").alias("a"), F.col("m").alias("b")).union(below.select("a", F.col("m").alias("b")))
        pairs = checkpointed(hung.where("a > b").distinct())
    roots = pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return checkpointed(pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots))
