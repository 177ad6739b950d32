"""Connected components of a graph that lies spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.stages import stored


def _stars(links: DataFrame) -> DataFrame:
    """One round: link every node's larger neighbours, then its smaller ones, to the smallest it knows.

    The smallest neighbours are stored before they are joined: Spark splits a
    node with very many links only where both sides come straight from a shuffle.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
    large = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct())
    least = stored(large.groupBy("a").agg(F.min("b").alias("to")))
    small = large.join(least, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
    return small.unionByName(least.select("a", F.col("to").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); the component is its smallest node.

    Nodes without a link to another one are not listed. Alternating star
    rounds shorten all paths at once, so even a long chain takes few rounds.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, after = None, mark(now)
    while before != after:
        now = stored(_stars(now))
        before, after = after, mark(now)
    ends = now.select("b").distinct()
    return now.unionByName(ends.select(F.col("b").alias("a"), "b")).select(F.col("a").alias("node"), F.col("b").alias("component"))


def chain_ends(steps: DataFrame) -> DataFrame:
    """(node, end): where the steps (node, next) lead to in the end. Each node has one step at most, and no steps form a ring.

    Every round doubles the length of the steps taken.
    """
    now = stored(steps.select("node", F.col("next").alias("end")))
    while True:
        ahead = now.select(F.col("node").alias("end"), F.col("end").alias("further"))
        longer = stored(now.join(ahead, "end", "left").select("node", F.coalesce("further", "end").alias("end"), F.col("further").isNotNull().alias("moved")))
        now = longer.select("node", "end")
        if longer.where("moved").isEmpty():
            return now
