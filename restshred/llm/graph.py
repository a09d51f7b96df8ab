"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restshred.llm.staging import staged


def connected_classes(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node (``a``, ``b``) is connected to, as rows (``node``, ``class_id``).

    Every round hangs the neighbours of a node on the smallest of them, first the larger neighbours and then
    the smaller ones. The links become stars within a number of rounds that grows with the logarithm of the
    longest chain. Only minima are gathered by node, never lists of neighbours.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = staged(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = staged(larger.distinct())
        least = staged(larger.groupBy("a").agg(F.min("b").alias("low")))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        links = staged(smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("class_id", F.col("node"))
    return staged(links.select(F.col("a").alias("node"), F.col("b").alias("class_id")).unionByName(roots))
