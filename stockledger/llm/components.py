"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (a, b) the smallest node of each node's component: (node, component).

    Components are found by alternating large-star and small-star steps, which
    take a logarithmic number of turns (Kiveris et al. 2014). Nodes that are the
    smallest of their component are not listed. Every turn is checkpointed, so a
    lost executor costs one turn at most.
    """
    stars = (
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .where("node <> low")
        .distinct()
        .checkpoint()
    )
    before = None
    while before != (before := _summary(stars)):
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
        large = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")).where("node <> low")
        stars = small.unionByName(least.withColumnRenamed("least", "low")).distinct().checkpoint()
    return stars.withColumnRenamed("low", "component")


def _summary(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
