"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links``, whose first two columns hold its ends.

    A component is named by its smallest node. Each round points the larger
    neighbours of every node at the smallest node around it, then does the
    same with the smaller ones, which shortens paths by about half: rounds
    grow with the logarithm of the longest path. Rows with a null end are
    ignored, as are links from a node to itself unless it has no other.

    Minima are combined before they are shuffled and the joins can be split by
    adaptive execution, so a node with very many links is no obstacle. Every
    round is checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    ends = links.toDF("u", "v", *(f"other{i}" for i in range(len(links.columns) - 2))).select("u", "v")
    ends = ends.where("u IS NOT NULL AND v IS NOT NULL").checkpoint()
    edges = ends.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        edges = _point_smaller(_point_larger(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = ends.select(F.col("u").alias("node")).union(ends.select("v")).distinct()
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _point_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()
