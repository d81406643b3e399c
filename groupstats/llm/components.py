"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from groupstats.llm import tables


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(edges: DataFrame, job: str) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself."""
    least = tables.written(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), job)
    return edges.join(least, "a")


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """The smallest node of each node's component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Direction,
    repeated edges and loops don't matter; an edge with a null end is ignored.
    Returns ``node`` and ``component`` for every node of an edge between two
    different nodes; nodes without one are not listed.

    Each round points the larger neighbours of every node, then the smaller
    ones, to the smallest (Kiveris et al., 2014). Only minima are aggregated
    and joined back, so a node with very many neighbours is never gathered in
    one task, and every round is written to the shared folder.
    """
    current = tables.written(edges.select("a", "b").where("a != b").distinct(), job)
    before = None
    while True:
        large = (_star(_both_ways(current), job).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b"))
        large = tables.written(large.distinct(), job)
        small = _star(large, job)
        current = tables.written(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", F.col("low").alias("b"))).where("a != b").distinct(), job)
        now = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                          F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if now == before or now[0] == 0:
            break
        before = now
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b")).distinct())
