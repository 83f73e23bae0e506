"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import stage_table


def _contract(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link the far end of each (centre, node) edge to the smallest node around its centre."""
    near = stage_table(smallest, "graph-smallest")
    linked = edges.join(near, "centre").select(F.col("node").alias("high"), F.col("smallest").alias("low"))
    return linked.where("high <> low")


def connected_components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """(node, component) of every node of ``edges``; a component is named by its smallest node.

    Each round links all larger neighbours of a node to the smallest one around it, then
    all smaller neighbours likewise. Edges never grow in number, and the rounds grow with
    the logarithm of the size of a component, not with its diameter. Every round's edges
    are stored, so plans stay short and a lost executor costs one round. Edges with a null
    end are left out; an edge from a node to itself only names the node.
    """
    ends = edges.select(F.col(one).alias("one"), F.col(other).alias("other")).dropna()
    low, high = F.least("one", "other").alias("low"), F.greatest("one", "other").alias("high")
    named = stage_table(ends.select(high, low).distinct(), "graph-edges")
    links, seen = named.where("high <> low"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        up = links.select(F.col("low").alias("centre"), F.col("high").alias("node"))
        down = links.select(F.col("high").alias("centre"), F.col("low").alias("node"))
        around = up.unionByName(down).groupBy("centre").agg(F.least(F.min("node"), F.col("centre")).alias("smallest"))
        links = stage_table(_contract(up, around).distinct(), "graph-edges")
        down = links.select(F.col("high").alias("centre"), F.col("low").alias("node"))
        below = down.groupBy("centre").agg(F.min("node").alias("smallest"))
        own = below.select(F.col("centre").alias("high"), F.col("smallest").alias("low"))
        links = stage_table(_contract(down, below).unionByName(own).distinct(), "graph-edges")
    nodes = named.select(F.explode(F.array("low", "high")).alias("node")).distinct()
    return nodes.join(links.select(F.col("high").alias("node"), "low"), "node", "left") \
        .select("node", F.coalesce("low", "node").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Components of ``right`` nodes linked through shared ``left`` nodes.

    Returns ``right`` and ``component`` (the smallest ``right`` id in its component). The
    right nodes of one left node are linked through the smallest of them, which keeps the
    links as few as the edges.
    """
    pairs = stage_table(edges.select(left, right).dropna().distinct(), "graph-pairs")
    first = stage_table(pairs.groupBy(left).agg(F.min(right).alias("first")), "graph-first")
    return connected_components(pairs.join(first, left), "first", right).withColumnRenamed("node", right)
