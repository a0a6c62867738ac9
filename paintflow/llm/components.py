"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.llm.common import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with `m`, the smallest of a and all its neighbours."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return edges.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in `edges` (a long, b long).

    `component` is the smallest node that can be reached. Large-star and small-star steps
    alternate until nothing changes; each replaces the edges of a node by edges to its
    smallest neighbour, so the rounds grow with the logarithm of the nodes and no node's
    neighbours are gathered in one place. Loops and edges with a null end are ignored.
    """
    edges = edges.select("a", "b").where("a <> b")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _to_smallest(large)
        small = near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", "m"))
        edges = stored(small.distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).toDF("node", "component")
