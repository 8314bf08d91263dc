"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.session import stage


def _minima(edges: DataFrame) -> DataFrame:
    """For each node with a smaller neighbour or itself: the smallest of them."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges `a`, `b` with the smallest node
    they are connected to: `node`, `component`.

    Alternates two steps until nothing changes: hang all larger neighbours of
    a node on its smallest neighbour, then all smaller ones and the node
    itself. Each round's edges are written below the shared checkpoint folder.
    Loops, repeated edges and edges with a null end may occur; null ends are
    left out, and nodes without an edge to another one are not in the result.
    """
    links = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_minima(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = large.join(_minima(large), "u")
        small = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).union(hung.select("u", "m")).where("u <> v").distinct()
        links = stage(small, "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
        state = now
