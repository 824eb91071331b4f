"""Connected components of an undirected graph given as an edge table.

Alternating star steps: in a large step every node points its larger
neighbours at the smallest node it sees, in a small step it does the same
for itself and its smaller neighbours. The number of rounds grows with the
logarithm of the longest chain, not with its length. A step is a grouped
minimum (aggregated partially before its shuffle, so a node with very many
edges is not gathered in one task) and an equi-join that adaptive execution
can split. The edges are checkpointed every round to cut their lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _signature(edges: DataFrame) -> tuple:
    wide = F.xxhash64("node", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(wide)).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for each node of an edge, ``component`` being the smallest node it can reach.

    Nodes may be of any orderable type. Edges with a null end are ignored; a
    node that is linked only to itself forms its own component.
    """
    a, b = F.col(left), F.col(right)
    known = edges.where(a.isNotNull() & b.isNotNull())
    stars = known.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint()
    seen = None
    while (now := _signature(stars)) != seen:
        seen = now
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        smallest = both.groupBy("node").agg(F.min("low").alias("m"))
        large = (
            both.join(smallest, "node")
            .where(F.col("low") >= F.col("node"))
            .select(F.col("low").alias("node"), F.least("m", F.col("node")).alias("low"))
            .distinct()
        )
        smallest = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(smallest, "node").select(
            F.explode(F.array(F.struct(F.col("node"), F.col("m")), F.struct(F.col("low").alias("node"), F.col("m")))).alias("e")
        )
        stars = small.select(F.col("e.node").alias("node"), F.col("e.m").alias("low")).distinct().checkpoint()
    return stars.groupBy("node").agg(F.min("low").alias("component"))
