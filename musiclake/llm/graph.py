"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musiclake.llm.frames import saved


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (only larger or only smaller neighbours)."""
    both = edges if not upward else edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = both.join(lowest, "u")
    if upward:
        return linked.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", F.col("m").alias("v")))


def components(edges: DataFrame) -> DataFrame:
    """(u, component) for every node of edges (u, v); component is the smallest node that u reaches.

    Alternates links to the smallest neighbour among all and among smaller
    nodes until nothing changes, which takes few passes even for long chains.
    Nulls and loops are left out.
    """
    tidy = lambda x: x.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    state = lambda x: x.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    edges = saved(tidy(edges))
    before, now = None, state(edges)
    while now != before:
        edges = saved(tidy(_stars(tidy(_stars(edges, True)), False)))
        before, now = now, state(edges)
    found = edges.select("u", F.col("v").alias("component"))
    return found.union(edges.select("v", "v").distinct())
