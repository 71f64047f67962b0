"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns, the ends of undirected links.  Returns one row
    per node that is not its component's smallest: (first column's name, root).

    Each step points every node's larger, then its smaller neighbours at the
    smallest neighbour, until every component is a star.  Links never grow in
    number, and no step needs all links of a node in one place.
    """
    name = links.columns[0]
    a, b = (F.col(c) for c in links.columns)
    pairs = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("low", "node").alias("low"))
        larger = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = larger.where("node != root").distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = stored(smaller.unionByName(lowest.withColumnRenamed("low", "root")).distinct(), "links")
    return pairs.withColumnRenamed("node", name)


def _fingerprint(pairs: DataFrame) -> tuple:
    sums = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
    return tuple(sums.first())
