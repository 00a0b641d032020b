"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelens.session import cut_lineage

#: Links that one task handles; a round over few links then leaves few files behind.
LINKS_PER_TASK = 200_000


def _lowest(links: DataFrame) -> DataFrame:
    """Each node that starts a link, with the lowest node among itself and its link ends."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of at least one link; a component is named by its lowest node.

    Alternates two steps until nothing changes: every node hands its higher neighbours the
    lowest node it knows, then its lower ones.  Links always number at most as many as at
    the start, and the rounds grow with the logarithm of the graph's diameter.  A node's
    neighbours are only ever aggregated to their minimum, so a node with very many links
    needs no task of its own.  Each round is saved, which keeps recovery short.  Null ends
    and self-links are ignored.
    """
    pairs = links.select(F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b"))
    known = links.sparkSession.createDataFrame([], "a long, b long")
    pairs = cut_lineage(pairs.where("a > b").distinct().union(known))
    state = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or now[0] == 0:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select(F.col("b"), F.col("b")).distinct())
        state = now
        tasks = 1 + now[0] // LINKS_PER_TASK
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        higher = (both.join(_lowest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).coalesce(tasks).distinct())
        lows = _lowest(higher)
        lower = higher.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lower = lower.union(lows.select("a", F.col("low").alias("b"))).where("a > b").coalesce(tasks)
        pairs = cut_lineage(lower.distinct().coalesce(tasks))
