"""Connected components of a graph given as a table of links.

Every node points to the neighbour that a hash ranks first (or to itself), the
pointers are followed once more, and the links are redrawn between the nodes
pointed at.  The hash makes this shrink any graph, long chains too, by a
constant factor a round, so the number of rounds grows with the logarithm of
the longest chain.  Nothing is collected: a hub with very many links is
pre-aggregated where its links are grouped, and split by adaptive execution
where they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.llm.stored import stored


def _ranked(node: Column) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), node.alias("id"))


def _pointers(links: DataFrame) -> DataFrame:
    """For each linked node the node two steps up its chain of first-ranked neighbours."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
        links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    )
    first = both.groupBy("node").agg(F.min(_ranked(F.col("other"))).alias("best"))
    up = stored(first.select("node", F.least(F.col("best"), _ranked(F.col("node")))["id"].alias("up")), "pointers")
    above = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
    return stored(up.join(above, "up").select("node", "top"), "pointers")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links(a, b)`; the component is its smallest node.

    Links with a null end or from a node to itself connect nothing, and their
    nodes appear only if another link has them.
    """
    links = stored(links.select("a", "b").where("a <> b"), "links")
    labels = None
    while not links.isEmpty():
        top = _pointers(links)
        if labels is None:
            labels = top.select("node", F.col("top").alias("label"))
        else:
            moved = top.select(F.col("node").alias("label"), "top")
            labels = labels.join(moved, "label", "left").select("node", F.coalesce("top", "label").alias("label"))
        a, b = (top.select(F.col("node").alias(end), F.col("top").alias(f"top_{end}")) for end in "ab")
        redrawn = links.join(a, "a").join(b, "b").where("top_a <> top_b")
        links = stored(redrawn.select(F.least("top_a", "top_b").alias("a"), F.greatest("top_a", "top_b").alias("b")).distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = stored(labels, "labels")
    smallest = stored(labels.groupBy("label").agg(F.min("node").alias("component")), "labels")
    return labels.join(smallest, "label").select("node", "component")
