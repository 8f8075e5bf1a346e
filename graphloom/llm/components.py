"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import materialize


def star(links: DataFrame) -> DataFrame:
    """Point both ends of each link at the smallest node that either end is linked to."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = both.join(least, "a")
    return (hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """Each linked node (``node``) with the smallest node it is connected to (``component``).

    ``links`` has columns ``a`` and ``b``.  Every round is written out, so a lost
    executor costs one round; the number of rounds grows with the logarithm of
    a component's length.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark, before = F.expr("struct(count(*), bit_xor(xxhash64(a, b)))"), None
    while True:
        links = materialize(star(links), "links")
        now = links.agg(mark).first()[0]
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b")).distinct()
