"""Connected components of a large graph as repeated joins and aggregations.

Two steps alternate until only stars are left, each node pointing at the smallest node of its
component.  The first links every node's larger neighbours to its smallest one, the second links a
node and its smaller neighbours to the smallest of them.  Both keep components whole, and the number
of rounds grows with the logarithm of the longest chain.

Aggregations are partial before their shuffle.  Each node's smallest neighbour is checkpointed before
it is joined back, so that adaptive execution can split the rows of a hub node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import cut_lineage


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    This links all members of a group transitively with one edge per member
    instead of one per pair.
    """
    m = memberships.where(F.col(group).isNotNull()).select(node, group).distinct()
    hubs = cut_lineage(m.groupBy(group).agg(F.min(node).alias("_hub")))
    return (
        m.join(hubs, group)
        .where(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
    )


def _to_smallest(edges: DataFrame, smallest: Column, keep: Column) -> DataFrame:
    """Link the neighbours of each `src` that `keep` selects to the smallest node around that `src`."""
    low = cut_lineage(edges.groupBy("src").agg(smallest.alias("low")))
    return edges.join(low, "src").where(keep).select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _round(edges: DataFrame) -> DataFrame:
    """One round over distinct edges whose `src` is larger than their `dst`."""
    both = edges.union(edges.select("dst", "src"))
    larger = _to_smallest(both, F.least("src", F.min("dst")), F.col("dst") > F.col("src")).distinct()
    larger = cut_lineage(larger)
    smaller = _to_smallest(larger, F.min("dst"), F.col("dst") > F.col("low"))
    own = larger.groupBy("src").agg(F.min("dst").alias("dst"))
    return cut_lineage(smaller.union(own).distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either points at one node or is pointed at."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        edges.select("dst", F.lit(0), F.lit(1))
    )
    counts = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return counts.where("out + into > 1").limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label) for every node of `nodes` (column `node`), label = smallest node of its component.

    `edges` has columns src and dst and is treated as undirected.
    """
    edges = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges = cut_lineage(edges.distinct())
    while not _only_stars(edges):
        edges = _round(edges)
    return (
        nodes.select("node")
        .distinct()
        .join(edges.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.coalesce("dst", "node").alias("label"))
    )
