"""Groups of rows that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ranking import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """(member, first) for every linked node but each group's smallest, which is ``first``.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Each round
    ties every node to the smallest one known near it and passes its other
    neighbours on to that one, so that long chains shrink by a share of their
    length. Only a checksum of the links comes to the driver.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = state
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("least"))
        larger = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        passed_on = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(passed_on.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    return links.select(F.col("a").alias("member"), F.col("b").alias("first"))
