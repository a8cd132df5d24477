"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwire.llm.tables import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is the smallest
    node that can be reached. Nulls and self-links count for nothing.

    Alternating large-star and small-star steps hang every node below the smallest
    neighbour it knows of, until only stars are left: a number of rounds that grows
    with the logarithm of the longest chain. A round has grouped minima and
    equi-joins only, so the neighbours of a hub are never gathered in one place."""
    up = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    up = materialize(up)
    before = None
    while (state := _state(up)) != before:
        before = state
        up = materialize(_small_star(_large_star(up)))
    roots = up.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return up.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(up: DataFrame) -> tuple:
    """Equal for two rounds only when no link changed."""
    return tuple(up.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(up: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = up.unionByName(up.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(up: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the smallest of them."""
    least = up.groupBy("u").agg(F.min("v").alias("m"))
    moved = up.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
