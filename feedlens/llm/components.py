"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).

    links: integer columns a and b, in either order; repeats and self-links do
    no harm. Alternates two steps until the links no longer change: every node
    hands its larger neighbours, then its smaller ones, to the smallest of them.
    That keeps the number of links from growing, takes a number of rounds that is
    logarithmic in practice, and never gathers a node's neighbours in one place:
    each step is a minimum per node and a join. Every round is checkpointed.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while before != (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before = now
        both = links.union(links.select("b", "a"))
        links = (
            both.where("b > a")
            .join(_nearest(both), "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        pulled = links.join(_nearest(links), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = pulled.where("a != b").distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", F.col("b").alias("component")).distinct()
    )
