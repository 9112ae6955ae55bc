"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b`` (numbers or names), in any direction
    and repeated at will; links of an id to itself count as none.  Each round
    hangs the larger neighbours of every node on its smallest one, then the
    smaller ones, until nothing changes.  Rounds grow with the logarithm of
    the longest path.  Only two numbers a round reach the driver.
    """
    tree = _distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    seen = None
    while True:
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        up = _distinct(both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        tied = up.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("link")).select("link.*")
        tree = _distinct(tied).checkpoint(eager=True)
        now = tree.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if now == seen:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now


def _distinct(links: DataFrame) -> DataFrame:
    return links.filter("a != b").distinct()
