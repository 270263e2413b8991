"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from locusforge.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it can reach.

    Alternates two steps until nothing changes.  Each hangs a node's neighbours below its
    smallest one: first the larger neighbours, then the smaller.  The number of rounds
    grows with the logarithm of the longest path, and a node with many neighbours costs a
    pre-aggregated minimum and a join that adaptive execution can split.

    Returns ``node, component`` for every node that can reach a smaller one.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b"))
    name, state = "links-0", None
    links = scratch.save(links.distinct(), name)
    for turn in range(1, 1000):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        turned = scratch.save(small.union(low).distinct(), f"links-{turn}")
        scratch.drop(name)
        name, links = f"links-{turn}", turned
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
