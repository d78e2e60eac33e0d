"""Connected components of a graph of links, by rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.common import staged


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node `a` with the smallest node among them and `a` itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = edges.join(least, "a")
    if larger_only:
        moved = moved.where("b > a")
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of `edges` (a, b): the smallest node that links lead to.

    Every round ties each node to the smallest node near it, first over all its
    neighbours, then over the smaller ones, until only stars remain. Rounds grow with the logarithm
    of the longest path. Only counts reach the driver.
    """
    links = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = _to_smallest(both, larger_only=True).where("a <> b").distinct()
        # Each node now only has smaller neighbours; tie those together, and the node to the least.
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a")
        stars = staged(near.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
            .where("a <> b").distinct(), "links")
        # Done when no root has a root and every node has one.
        loose = stars.join(stars.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        double = 0 if loose else stars.groupBy("a").count().where("count > 1").limit(1).count()
        if not loose and not double:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        links = stars
