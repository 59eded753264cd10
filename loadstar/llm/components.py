"""Connected components of a link table, wholly in DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b): the smallest node reachable.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller neighbours are.  Both
    keep the components and turn each into a star around its smallest node in a
    number of rounds that grows with the logarithm of its size.  Minima combine
    before the shuffle, so a node with very many links is no burden.  Each round
    is checkpointed, which cuts the lineage and outlives lost executors.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a != b").distinct().checkpoint())
    before = None
    while (state := fingerprint(edges)) != before:
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = relinked(both, both.where("b > a")).distinct()
        own = edges.groupBy("a").agg(F.min("b").alias("b"))
        edges = relinked(edges, edges).union(own).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def relinked(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the ``moved`` neighbours of each node to the smallest among the node and its neighbours."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    return (moved.join(smallest, moved["a"] == smallest["node"])
            .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b"))


def fingerprint(edges: DataFrame) -> tuple:
    """Number of links and the sum of their hashes: equal once a round changes nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
