"""Connected components of a table of links, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smsguard.llm.texts import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all linked nodes.

    ``links`` has the columns ``a`` and ``b``. Each round hangs every node's
    larger neighbours, then its smaller ones, on the smallest node around it,
    until all nodes hang directly on the smallest of their component.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state or not seen[0]:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b")).distinct())
        state = seen
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .where("a <> b"))
        edges = written(smaller.union(least.select("a", "least")).distinct(), "links")
