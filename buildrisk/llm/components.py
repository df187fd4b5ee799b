"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildrisk.llm.saved import saved


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node.

    Small: those below the node, and the node itself; otherwise those above it.
    """
    both = edges if small else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = both.join(least, "a")
    out = linked.where("b > a" if not small else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if small:
        out = out.union(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has either one link to a lower one or only links to higher ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")) \
        .where("down + up > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's least node.

    Each round makes stars of the neighbourhoods, so a component of any shape takes a number of
    rounds that grows with the logarithm of its size.
    """
    now = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct(), "components")
    while not _all_stars(now):
        now = saved(_star(_star(now, small=False), small=True), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct())
