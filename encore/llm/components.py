"""Connected components of a link table, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``links`` has the long columns ``a`` and ``b``. Returns ``node`` and
    ``component``, the smallest node it reaches, for every node that is not
    the smallest of its own component; all others are their own component.
    No links give an empty table, and loops and repeated links change nothing.

    Alternates two contractions until nothing moves: every node hands its
    larger neighbours to the smallest one it sees, then its smaller
    neighbours too. The rounds grow with the logarithm of the longest path. Minima are
    pre-aggregated and joined back, so that adaptive execution can split a
    node that holds a large part of all links.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())

    hi, lo = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    edges = scratch.save(links.where("a <> b").select(hi, lo).distinct(), f"{name}-0")
    before, step = state(edges), 0
    while before[0]:
        both = edges.union(edges.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min("component").alias("low"))
        large = (both.join(smallest, "node").where("component > node")
                 .select(F.col("component").alias("node"), F.least("low", "node").alias("component")).distinct())
        smallest = large.groupBy("node").agg(F.min("component").alias("low"))
        joined = large.join(smallest, "node")
        small = (joined.where("component > low").select(F.col("component").alias("node"), F.col("low").alias("component"))
                 .union(smallest.select("node", F.col("low").alias("component"))).distinct())
        step += 1
        edges = scratch.save(small, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges
