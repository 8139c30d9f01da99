"""Connected components of large graphs with DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneshift.llm.rows import stored


def components(links: DataFrame) -> DataFrame:
    """Name the smallest member of each component for all nodes but itself.

    ``links`` has columns a and b in any order; the result has ``node`` and
    ``root`` (< node), one row per node that is not the root of its component.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, about the smallest node it knows. The
    number of rounds grows with the logarithm of the number of nodes. Each
    round is written to the shared work folder.
    """
    pair = F.struct(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = stored(links.where("a <> b").select(pair.alias("p")).select("p.u", "p.v").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.where("u <> v").distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(
            small.unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct(), "links"
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
