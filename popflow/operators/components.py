"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popflow.sources.staging import staged


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the least among them and itself.

    With ``large`` only neighbours above the node move, else only the node and
    those below it; the two in turn flatten every component to a star.
    """
    both = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if large:
        both = both.union(both.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    joined = both.join(least, "u")
    moved = joined.where("v > u").select("v", "m") if large else joined.select("v", "m").union(least.select("u", "m"))
    return moved.toDF("a", "b").where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``): the least node it reaches.

    Loops and repeated edges change nothing.  The number of rounds grows with
    the logarithm of the longest chain.
    """
    edges, before = staged(edges.select("a", "b").where("a != b"), "edges"), None
    while True:
        edges = staged(_stars(_stars(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    return edges.select("a", "b").union(edges.select("b", "b").distinct()).toDF("node", "component")
