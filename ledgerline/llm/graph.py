"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Give each edge its ``u`` node's least neighbour.

    Joined on a struct, so both sides are shuffled and adaptive execution
    can split the edges of a node that links to very many others.
    """
    left = edges.select(F.struct("u").alias("k"), "u", "v")
    return left.join(least.select(F.struct("u").alias("k"), "least"), "k").select("u", "v", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter, NULL ends are ignored.  Returns
    (node, component), one row per node that has a link to another.

    Alternating large-star and small-star steps: every node's larger
    neighbours move to its least neighbour, then its smaller ones do.  Only
    minima are kept per node, never neighbour lists, and the number of steps
    grows with the logarithm of the longest chain.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a <> b").distinct()
    edges = stage(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("least"))
        large = _with_least(both, least).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = _with_least(large, least)
        moved = small.select("u", F.col("least").alias("v")).unionByName(
            small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        )
        edges = stage(moved.distinct(), "links")
        # Order-free signature of the edge set; an unchanged set is final.
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if mark == before:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = mark
