"""Connected components of a graph of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for each node of ``links`` (``a``, ``b``).

    In every step a node takes the smallest root among its neighbours and then the root
    of that root, so chains shorten by half or better. Nodes without links don't appear.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                   .select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
    while True:
        offered = both.join(roots, both["a"] == roots["node"]).groupBy("b").agg(F.min("root").alias("offer"))
        nearer = stored(roots.join(offered, roots["node"] == offered["b"])
                        .select("node", F.least("root", "offer").alias("root"), (F.col("offer") < F.col("root")).alias("moved")), "roots")
        if nearer.filter("moved").isEmpty():
            return roots
        above = nearer.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = stored(nearer.join(above, "root").select("node", F.col("top").alias("root")), "roots")


def group_heads(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``head`` of each group that ``links`` connect among ``nodes``.

    ``nodes`` has ``node`` and an orderable ``first``; the head is the smallest of the group.
    """
    roots = connected_components(links)
    known = stored(nodes.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")), "rooted")
    heads = stored(known.groupBy("root").agg(F.min("first").alias("head")), "heads")
    return stored(known.join(heads, "root").select("node", "head"), "groups")
