"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_root


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """(a, least): per node its smallest neighbour, stored so that the join on it can split hot nodes."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least_neighbours(both)
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = _least_neighbours(edges)
    return (edges.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a > b").distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge; a component is named by its smallest node.

    Alternates the large-star and small-star steps, which need a number of passes that grows with
    the logarithm of the longest path.  A pass is two joins on nodes; the edge set never grows, and
    each pass is cut off with a checkpoint in the shared folder, so lost executors cost one pass.
    Self-loops and repeated edges are ignored; a node without any other edge is absent.
    """
    shared_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    current = (edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
               .distinct().checkpoint())
    before = _signature(current)
    while before[0]:
        current = _small_star(_large_star(current).checkpoint()).checkpoint()
        after = _signature(current)
        if after == before:
            break
        before = after
    found = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
