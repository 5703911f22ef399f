"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowvigil.llm.storage import stored


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node ``a`` has a single edge, to a node ``b`` that leads no further."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return nodes.where("up > 0 and n > 1").groupBy().count().first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every linked node: ``node, component``.

    ``links`` holds pairs ``a, b`` in any order.  Neighbours are moved to the
    smallest node around them, first the larger and then the smaller ones, until
    every component is a star.  The number of rounds grows with the logarithm of
    the longest path, and each round is written to the shared folder.  A round
    shuffles the edges three times: the driver keeps a record of every task, and
    many rounds over few edges would otherwise fill its memory with these.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    smallest = F.min("b").over(Window.partitionBy("a"))
    while not _all_stars(edges):
        both = edges.union(edges.select("b", "a")).withColumn("m", F.least("a", smallest))
        larger = both.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = larger.withColumn("m", smallest)
        ends = F.explode(F.array("a", "b")).alias("a")
        edges = stored(moved.select(ends, F.col("m").alias("b")).where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
