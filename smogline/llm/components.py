"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.plans.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``): the smallest node that it is linked to, at any distance.

    Every node hands its neighbours its smallest neighbour, first those larger
    than itself, then those smaller, until all nodes point at their root. The
    number of rounds grows with the logarithm of the longest chain.
    """
    links = links.where("a <> b")
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("least"))
        handed = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        handed = stored(handed.unionByName(least.where("least < node").toDF("node", "to")).distinct(), "handed")
        least = handed.groupBy("node").agg(F.min("to").alias("least"))
        down = handed.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        after = stored(down.unionByName(least.toDF("node", "to")).distinct(), "links")
        if _sum(after) == _sum(edges):
            return edges.toDF("node", "root")
        edges = after


def _sum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
