"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.storage import stored


def _toward_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them (and of the node itself) instead."""
    around = links.union(links.select("b", "a")) if both_ways else links
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = around.join(least, "a")
    if both_ways:  # larger neighbours only: the smaller ones are handled from their own side
        moved = near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its smallest node.

    ``links`` has two long columns. Neighbours move to ever smaller nodes until each component is a
    star, which takes about as many steps as the component's diameter has binary digits. Null ends
    and links of a node to itself count for nothing.
    """
    left, right = links.columns
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).filter(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    links, before = stored(links.distinct()), None
    while True:
        links = stored(_toward_least(_toward_least(links, both_ways=True), both_ways=False))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(stars.select("component", "component").distinct())
        before = now
