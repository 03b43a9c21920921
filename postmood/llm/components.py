"""Connected components of a graph that doesn't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import staged


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node near it: the
    larger neighbours if ``upward``, else the smaller ones and the node."""
    if upward:
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    joined = near.join(least, F.col("a") == F.col("node"))
    if upward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to
    directly or over others, for every node of ``links`` (a, b) but the
    smallest of each component.

    Alternates two kinds of star until nothing changes, which takes about as
    many rounds as the logarithm of the longest chain.  Each round is two
    joins over the links left, and is stored."""
    links, before = staged(links.where("a != b").select("a", "b").distinct(), "links"), None
    while True:
        links = staged(_stars(_stars(links, upward=True), upward=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
