"""Market-basket analysis: frequent product sets and product-pair affinity.

A basket is the set of distinct products of one order with lines, so a
basket never holds more items than the catalogue, however many lines an
order has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ranking import global_rank
from cartwheel.plans.silver import Silver


def basket_items(silver: Silver) -> DataFrame:
    """Distinct (order, product) pairs of silver lines whose order exists."""
    return (
        silver.order_detail.select("salesorder_id", "product_id")
        .join(silver.order_header.select("salesorder_id"), "salesorder_id", "left_semi")
        .distinct()
    )


def frequent_product_sets(silver: Silver, min_support: float = 0.01, num_partitions: int | None = None) -> DataFrame:
    """Every product set held by at least ``min_support`` of the baskets (FP-growth).

    FP-growth receives a threshold a hair lower than asked, and the exact
    integer test orders ≥ min_support × N is applied afterwards, so
    floating-point rounding of the threshold never drops a set.
    """
    baskets = basket_items(silver).groupBy("salesorder_id").agg(F.collect_set("product_id").alias("items"))
    n = baskets.agg(F.count(F.lit(1)).alias("N"))
    growth = FPGrowth(itemsCol="items", minSupport=max(min_support - 1e-9, 0.0))
    if num_partitions:
        growth = growth.setNumPartitions(num_partitions)
    model = growth.fit(baskets)
    sets = model.freqItemsets.crossJoin(F.broadcast(n))
    threshold_num = round(min_support * 1_000_000)
    return sets.filter(F.col("freq") * 1_000_000 >= F.col("N") * threshold_num).select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("orders"),
        (F.col("freq") / F.col("N")).alias("support"),
    )


def _gram_counts(pdf: pd.DataFrame, block: int) -> pd.DataFrame:
    """Co-occurrence counts of item pairs in one bucket of baskets, via a matrix product."""
    bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    codes, orders = np.unique(pdf["salesorder_id"].to_numpy(), return_inverse=True)
    side = pdf["side"].to_numpy()
    local = (pdf["idx"].to_numpy() % block).astype(np.int64)
    left = np.zeros((len(codes), block), dtype=np.float32)
    right = np.zeros((len(codes), block), dtype=np.float32)
    left[orders[side == 0], local[side == 0]] = 1.0
    right[orders[side == 1], local[side == 1]] = 1.0
    counts = np.rint(left.T @ right).astype(np.int64)
    a, b = np.nonzero(counts)
    ia, ib = a + bi * block, b + bj * block
    keep = ia < ib
    return pd.DataFrame({"ia": ia[keep], "ib": ib[keep], "n": counts[a, b][keep]})


def product_pair_counts(items: DataFrame, min_together: int, block: int = 512, rows_per_bucket: int = 20_000) -> DataFrame:
    """(item a, item b, baskets holding both) for a < b and at least ``min_together`` baskets.

    Items below the threshold on their own are dropped first. The remaining
    items get dense indices and are cut into blocks; every bucket of baskets
    meets every block pair once, and one pandas matrix product per
    (bucket, block pair) counts all its pairs. No per-basket list of pairs
    is ever produced, and the work per task is bounded by the bucket and
    block sizes whatever the basket sizes.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_item"))
    frequent = counts.filter(F.col("n_item") >= min_together)
    indexed = global_rank(frequent, [F.col("product_id").asc()], "idx").withColumn("idx", F.col("idx") - 1)
    stats = indexed.agg(F.count(F.lit(1)).alias("m"), F.sum("n_item").alias("rows")).collect()[0]
    m, rows = int(stats["m"] or 0), int(stats["rows"] or 0)
    spark = items.sparkSession
    if m < 2:
        return spark.createDataFrame([], "product_a bigint, product_b bigint, n_ab bigint")
    blocks = (m + block - 1) // block
    buckets = max(1, (rows * blocks) // rows_per_bucket + 1)
    tagged = items.join(indexed.select("product_id", "idx"), "product_id").withColumns({
        "bucket": F.pmod(F.xxhash64("salesorder_id"), F.lit(buckets)),
        "blk": (F.col("idx") / block).cast("int"),
    })
    # Each row joins the block pairs it belongs to: as the left side of (blk, j ≥ blk)
    # and as the right side of (i ≤ blk, blk). The block list is at most m / block rows.
    grid = spark.range(blocks).select(F.col("id").cast("int").alias("other"))
    left = tagged.crossJoin(F.broadcast(grid)).filter(F.col("other") >= F.col("blk")).select(
        "salesorder_id", "idx", "bucket", F.col("blk").alias("bi"), F.col("other").alias("bj"), F.lit(0).alias("side"))
    right = tagged.crossJoin(F.broadcast(grid)).filter(F.col("other") <= F.col("blk")).select(
        "salesorder_id", "idx", "bucket", F.col("other").alias("bi"), F.col("blk").alias("bj"), F.lit(1).alias("side"))
    cells = left.unionByName(right)
    partial = cells.groupBy("bucket", "bi", "bj").applyInPandas(
        lambda pdf: _gram_counts(pdf, block), "ia long, ib long, n long"
    )
    pairs = partial.groupBy("ia", "ib").agg(F.sum("n").alias("n_ab")).filter(F.col("n_ab") >= min_together)
    ids = indexed.select("idx", "product_id")
    return (
        pairs.join(ids.withColumnsRenamed({"idx": "ia", "product_id": "product_a"}), "ia")
        .join(ids.withColumnsRenamed({"idx": "ib", "product_id": "product_b"}), "ib")
        .select("product_a", "product_b", "n_ab")
    )


def product_affinity_pairs(silver: Silver, min_together: int = 5) -> DataFrame:
    """Pairs bought together in at least ``min_together`` baskets, with support, confidence and lift."""
    items = basket_items(silver)
    n_item = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = items.agg(F.countDistinct("salesorder_id").alias("N"))
    pairs = product_pair_counts(items, min_together)
    j = (
        pairs.join(n_item.withColumnsRenamed({"product_id": "product_a", "n": "n_a"}), "product_a")
        .join(n_item.withColumnsRenamed({"product_id": "product_b", "n": "n_b"}), "product_b")
        .crossJoin(F.broadcast(total))
    )
    return j.select(
        "product_a", "product_b",
        F.col("n_ab").alias("orders_together"),
        (F.col("n_ab") / F.col("N")).alias("support"),
        (F.col("n_ab") / F.col("n_a")).alias("confidence_ab"),
        (F.col("n_ab") / F.col("n_b")).alias("confidence_ba"),
        (F.col("n_ab") * F.col("N") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )
