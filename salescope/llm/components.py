"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import written_keys


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (a, b).

    Each round first joins every node's larger neighbours to its smallest neighbour, then all its
    smaller ones, so that components shrink to stars in a few rounds whatever their shape. The
    smallest neighbour is an aggregate and the rest a join, so a node with many links is never
    gathered in one task.
    """
    links = written_keys(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(nearest, "a").where("b > a AND b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        small = large.join(lowest, "a").select("n", F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        # The links are stars once no node had two smaller neighbours and none is both centre and leaf.
        links = written_keys(small.where("l.a != l.b").groupBy("l.a", "l.b").agg(F.max("n").alias("n")), "links")
        chained = links.select("a").join(links.select(F.col("b").alias("a")), "a", "left_semi")
        if links.where("n > 1").isEmpty() and chained.isEmpty():
            break
        links = links.select("a", "b")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
