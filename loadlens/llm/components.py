"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.common import saved


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once as (high, low), loops left out."""
    return edges.select(F.greatest("high", "low").alias("high"),
                        F.least("high", "low").alias("low")).where("high <> low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with an edge.

    ``edges`` has two columns of node ids without nulls.  Rounds of star
    contraction: every node's larger neighbours move to its smallest
    neighbour, then its smaller ones do, until each component is a star
    around its smallest node.  Minima are aggregated before the shuffle, and
    each round ends in a table on the shared folder.
    """
    links = saved(_ordered(edges.toDF("high", "low")), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .unionByName(links.select(F.col("low").alias("node"),
                                              F.col("low").alias("component")).distinct()))
        before = state
        both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        far = (both.where("other > node").join(least, "node")
               .select(F.col("other").alias("high"), F.least("node", "least").alias("low")))
        near = _ordered(far)
        least = near.groupBy("high").agg(F.min("low").alias("least"))
        links = saved(_ordered(near.join(least, "high").select(F.col("low").alias("high"),
                                                               F.col("least").alias("low"))
                               .union(least)), "links")
