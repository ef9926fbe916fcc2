"""Connected components by alternating star contraction.

Each round points every node's larger neighbours at the node's smallest one
(large star), then every node and its smaller neighbours at the smallest of
them (small star).  Components shrink to stars centred on their smallest node
in a number of rounds that follows the logarithm of the longest chain.  All
steps are aggregates and joins on the node: a node linked to a third of all
others meets one row per node on the other side of the join, so adaptive
execution can split it, and nothing is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    centre = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(centre, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("u").agg(F.min("v").alias("m"))
    smaller = edges.join(centre, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return smaller.unionByName(centre.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Rows ``(node, component)`` for every node that has an edge to another one.

    ``component`` is the smallest node reachable.  Edges have no direction;
    repeated edges, self-links and edges with a NULL end add nothing.
    """
    current = cut_lineage(edges.select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct())
    state = _state(current)
    while state[0]:
        current = cut_lineage(_small_star(_large_star(current)))
        previous, state = state, _state(current)
        if state == previous:
            break
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def bipartite_components(edges: DataFrame, left: str, right: str,
                         nodes: DataFrame | None = None) -> DataFrame:
    """Rows ``(left, component, component_size)`` for left nodes (employees, hotels)
    linked through shared right nodes (jobs, names, addresses).

    A right node becomes a star: each of its left nodes is linked to the
    smallest one.  ``nodes`` (one column named ``left``) adds nodes without
    edges, each alone.
    """
    e = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(left, right).distinct()
    smallest = e.groupBy(right).agg(F.min(left).alias("smallest"))
    joined = connected_components(e.join(smallest, right), left, "smallest")
    all_nodes = e.select(left)
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select(left).where(F.col(left).isNotNull()))
    labels = cut_lineage(all_nodes.distinct().join(
        joined.withColumnRenamed("node", left), left, "left").select(
        left, F.coalesce("component", left).alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(left, "component", "component_size")
