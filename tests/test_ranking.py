"""Distributed ranks and tiles equal a single-partition ROW_NUMBER and NTILE, under any partitioning."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.operators.ranking import global_rank, total_before
from cartwheel.operators.selection import equal_count_tiles


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 7, 11, 23, 60])
@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_tiles_equal_ntile(spark, n, partitions):
    rng = random.Random(n * 31 + partitions)
    # Few distinct values, so ties (including one value holding most rows) are common.
    data = [(i, rng.choice([0, 0, 0, 1, 2, None])) for i in range(n)]
    df = spark.createDataFrame(data, "id long, v int").repartition(partitions)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = equal_count_tiles(df, "id", {"v": "tile"}, 5, few_rows=1 + partitions)
    want = df.withColumn("tile", F.ntile(5).over(Window.orderBy(*order)))
    assert sorted(got.select("id", "tile").collect()) == sorted(want.select("id", "tile").collect())


def test_rank_is_dense_and_ordered(spark):
    data = [(i, (i * 7919) % 101) for i in range(500)]
    df = spark.createDataFrame(data, "id long, v long")
    got = global_rank(df, [F.col("v").desc(), F.col("id").asc()], "r", num_partitions=7).collect()
    expected = sorted(data, key=lambda t: (-t[1], t[0]))
    assert [r["id"] for r in sorted(got, key=lambda r: r["r"])] == [t[0] for t in expected]
    assert sorted(r["r"] for r in got) == list(range(1, 501))


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, v int")
    assert equal_count_tiles(df, "id", {"v": "tile"}, 5).count() == 0


def test_tiles_of_several_measures_with_ties_and_large_decimals(spark):
    rng = random.Random(3)
    data = [(rng.getrandbits(63) - 2**62, rng.choice([7, 7, None, -(2**62), 2**62]), Decimal(rng.randint(-(10**23), 10**23)) / 10**6) for _ in range(3000)]
    df = spark.createDataFrame(data, "id long, a long, b decimal(24,6)")
    got = equal_count_tiles(df, "id", {"a": "ta", "b": "tb"}, 7, few_rows=10)
    want = df
    for measure, tile in (("a", "ta"), ("b", "tb")):
        want = want.withColumn(tile, F.ntile(7).over(Window.orderBy(F.col(measure).asc_nulls_first(), "id")))
    assert sorted(got.select("id", "ta", "tb").collect()) == sorted(want.select("id", "ta", "tb").collect())


def test_total_column_any_name(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "id long")
    out = global_rank(df, ["id"], "_rank", total_col="_total", num_partitions=3).collect()
    assert {r["_total"] for r in out} == {7} and sorted(r["_rank"] for r in out) == list(range(1, 8))


def test_total_before_sums_all_earlier_rows(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("k"), (F.col("id") % 4).alias("v"))
    rows = sorted(total_before(df, [F.col("k")], "v", "before", num_partitions=6).collect())
    so_far = 0
    for r in rows:
        assert r["before"] == so_far
        so_far += r["v"]
    assert len(rows) == 500
