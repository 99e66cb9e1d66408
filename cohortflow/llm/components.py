"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest member of its component for each linked node: columns node, component.

    Each round hangs every neighbour of a node under the smallest of them, first
    the larger neighbours, then the smaller ones, so that long chains shrink to
    stars in about the logarithm of their length. Rounds end when no edge
    changes. Links with a null end are ignored.
    """
    ends = F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    edges = stored(links.where(F.col(a) != F.col(b)).select(*ends).distinct())
    seen = None
    while True:
        count = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if count == seen or not count[0]:
            return edges
        seen = count
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        larger = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        larger = stored(larger.distinct())
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").where("component != least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "component")).distinct())
