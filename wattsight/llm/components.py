"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.plans.stage import Scratch


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For each node the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a long, b long) with the smallest node that it is connected to: node, component.

    Links are rewired to smaller and smaller nodes, in turn from a node's larger
    neighbours and from its smaller ones, until every node points straight at
    the smallest of its component.  Each turn is a stored table.
    """
    scratch = Scratch(links.sparkSession, "components")
    links = scratch.staged(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "turn-0")
    mark = None
    for turn in count(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _least_neighbour(large)
        rewired = large.join(small, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = scratch.staged(rewired.unionByName(small.select("a", F.col("least").alias("b"))).filter("a != b").distinct(), f"turn-{turn}")
        scratch.remove(f"turn-{turn - 1}")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = seen
