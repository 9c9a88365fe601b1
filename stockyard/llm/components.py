"""Connected components of a link table, found by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.ordering import freeze


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("_low")).withColumnRenamed("node", "_n")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b): root is the smallest reachable.

    Each round joins every node's larger neighbours, then its smaller ones, to
    the smallest neighbour seen, until the links are stars around the roots.
    The number of rounds grows with the logarithm of the longest chain; links
    stay distributed and each round is checkpointed.
    """
    def tidy(df):
        return df.filter("node != other").distinct()

    links = freeze(tidy(links.select(F.greatest("a", "b").alias("node"),
                                     F.least("a", "b").alias("other"))))
    before = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
                         ).first()
        if seen == before or seen[0] == 0:
            return links.select("node", F.col("other").alias("root")).union(
                links.select("other", "other").distinct())
        before = seen
        both = links.union(links.select("other", "node"))
        larger = tidy(both.filter("other > node").join(
            _lowest(both), F.col("node") == F.col("_n"))
            .select(F.col("other").alias("node"), F.least("node", "_low").alias("other")))
        low = _lowest(larger)
        links = freeze(tidy(
            larger.join(low, F.col("node") == F.col("_n"))
            .select(F.col("other").alias("node"), F.col("_low").alias("other"))
            .union(low)))
