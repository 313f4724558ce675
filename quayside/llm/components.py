"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: rows ``(id, component)``.

    ``links`` has the columns ``a`` and ``b``. Each pass points all
    neighbours of a node to the smallest of them, first the larger
    neighbours, then the smaller ones, until every component is a star
    around its smallest id. A node's neighbours are never gathered: the
    smallest comes from an aggregation and returns by a join that Spark can
    split. Links of an id with itself or with null are no links.
    """
    pairs = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        pairs = smaller.union(least.select("a", F.col("root").alias("b"))).distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return nodes.union(pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
