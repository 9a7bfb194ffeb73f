"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of an edge; the component is its smallest node.

    Large-star and small-star contraction: each round first hangs a node's
    larger neighbours on its smallest one, then its smaller neighbours, until
    every component is one star.  Rounds grow with the logarithm of the graph,
    not with its longest path.  Minima combine before each shuffle; the join
    that hands a much-linked node's minimum to its neighbours feeds another
    shuffle, so adaptive execution can split such a node over tasks.  Every
    round is checkpointed, so a lost executor costs one round at most.
    Edges with a NULL end and loops link nothing and are left out.
    """
    stars = (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _mark(stars)
    while now[0] and now != before:
        stars = _small_star(_large_star(stars)).checkpoint()
        before, now = now, _mark(stars)
    roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _mark(stars: DataFrame) -> tuple:
    """The number of edges and a checksum of them; equal marks mean that a round changed nothing."""
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = stars.select(F.col("hi").alias("node"), F.col("lo").alias("peer")).unionByName(
        stars.select(F.col("lo").alias("node"), F.col("hi").alias("peer"))
    )
    least = both.groupBy("node").agg(F.min("peer").alias("least"))
    return (
        both.where(F.col("peer") > F.col("node"))
        .join(least, "node")
        .select(F.col("peer").alias("hi"), F.least("node", "least").alias("lo"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = stars.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = stars.join(least, "hi").where(F.col("lo") != F.col("least")).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct()
