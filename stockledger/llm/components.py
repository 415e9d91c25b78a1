"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.rows import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; root is the smallest reachable node.

    Alternates two steps until no edge changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The number
    of passes grows with the logarithm of the longest path, and no node's
    neighbours are ever gathered in one row. Self-loops and repeated edges
    are allowed; an empty edge table gives an empty result.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = after
        both = edges.union(edges.select("b", "a"))
        edges = _to_smallest(both, F.col("b") > F.col("a"))
        edges = written(_to_smallest(edges, F.lit(True)), "edges")


def _to_smallest(neighbours: DataFrame, moved) -> DataFrame:
    """Links each node's ``moved`` neighbours, and the node, to its smallest neighbour."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    handed = neighbours.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
