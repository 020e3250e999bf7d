"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for edges ``a``, ``b``.

    Every round points the neighbours of each node to the smallest of them, first the larger
    neighbours, then the smaller ones, until each component is a star around its smallest node.
    The rounds grow with the logarithm of the longest path. Neighbours are never listed: their
    minimum is a partial aggregate, and a join that can be split hands it back. Nodes without an
    edge to another node are not returned.
    """
    links = cut_lineage(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b")
        .distinct()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        large = (
            both.join(lowest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        links = cut_lineage(
            small.select("a", F.col("low").alias("b"))
            .unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a != b")
            .distinct()
        )
        # A star has as many edges as nodes that are not its centre, and no centre is a leaf;
        # the sum of hashes tells whether a round still changed anything.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").unionByName(centres)
