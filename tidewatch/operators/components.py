"""Connected components of an undirected graph, in few rounds whatever its shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.plans.session import checkpoint


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node that occurs in ``edges`` (columns a, b) with the smallest node it is linked to.

    Returns columns node and component. Alternates two local steps until nothing changes: every
    node hands its smallest neighbour to its larger neighbours, then to its smaller ones. Distances
    to the smallest node shrink by halves, so a long chain settles in a number of rounds that grows
    with the logarithm of its length. Each step is an aggregate and an equi-join, so a node with a
    huge number of neighbours is combined before the shuffle and can be split by adaptive
    execution. Links are checkpointed each round: lineage stays short and a lost executor costs at
    most one round. Null ends and links of a node to itself add no link, but their node is listed.
    """
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    links = checkpoint(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    alone = links.where("u = v").select("u", "v")
    links = links.where("u > v")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        outward = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        links = checkpoint(inward.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    single = alone.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(roots).unionByName(single).groupBy("node").agg(F.min("component").alias("component"))
