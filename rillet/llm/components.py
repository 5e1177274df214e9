"""Connected components of a graph given as rows of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged


def _both(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours, and itself, to its smallest neighbour."""
    around = _both(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), "least")
    joined = around.join(least, around["a"] == least["node"])
    top = F.least("a", "least")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    own = least.select(F.greatest("node", "least").alias("a"), F.least("node", "least").alias("b"))
    return moved.select(F.col("b").alias("a"), top.alias("b")).union(own).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every node of ``links`` (a, b); a component is named by its smallest node.

    Links stay distributed; each round stores them in the shared folder and
    brings back only a count and a checksum, which stop changing when every
    node points to the smallest node of its component.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    seen = None
    while True:
        links = staged(_contract(_contract(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(links.select("b", "b").distinct())
