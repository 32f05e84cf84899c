"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.storage import release, stored


def _lowest(edges: DataFrame, node: str) -> DataFrame:
    """Each edge with the lowest number among ``node``'s neighbours and itself, as ``lowest``.

    Minima are taken before the join, so a node with very many neighbours doesn't meet them in one
    task.
    """
    other = "b" if node == "a" else "a"
    lowest = edges.groupBy(node).agg(F.least(F.min(other), F.first(node)).alias("lowest"))
    return edges.join(lowest, node)


def components(edges: DataFrame) -> DataFrame:
    """Nodes that have edges and the lowest number in their component: node, root (long).

    ``edges`` has two columns of whole numbers in any direction; repeats and loops do no harm. Edges
    are rewired in turn to the lowest neighbour from its higher and from its lower neighbours until
    every component is a star, after a number of rounds that grows with the logarithm of its size.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    higher = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = higher.unionByName(higher.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both, "a").where("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b")).distinct()
        small = _lowest(large.where("a <> b"), "a")
        last = higher
        higher = stored(
            small.select("a", F.col("lowest").alias("b"))
            .unionByName(small.where("b <> lowest").select(F.col("b").alias("a"), F.col("lowest").alias("b")))
            .distinct()
        )
        release(last)
        now = higher.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = higher.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return higher.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
