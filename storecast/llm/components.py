"""Connected components of a link table, in a few shuffles and without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``, long) to the smallest node it can reach.

    Alternates two steps that hang a node's neighbours on its smallest neighbour
    (large-star and small-star, Kiveris et al. 2014) until each component is a
    star.  The number of rounds grows with the logarithm of a component's size,
    so no limit is set.  A node's smallest neighbour is an aggregate that is
    joined back, so a node with very many links needn't fit in one task.
    Returns ``node`` and ``component``; nodes without links aren't listed.
    """
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("to").alias("component")).union(
                edges.select(F.col("to"), F.col("to")).distinct())
        before = state
        both = edges.union(edges.select("to", "node"))
        hung = _hang(both, both.where("to > node"))
        edges = _hang(hung, hung, keep_node=True).checkpoint()


def _hang(neighbours: DataFrame, moved: DataFrame, keep_node: bool = False) -> DataFrame:
    """Link the ``to`` of each row of ``moved`` to the smallest of its node and the node's neighbours."""
    smallest = neighbours.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    out = moved.join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    if keep_node:
        out = out.union(smallest.select("node", F.col("least")))
    return out.where("node != to").distinct()
