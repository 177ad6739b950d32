"""Header changes survive interrupted writes, days cut across batches and repeated batches."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.sources.catalog import raw_schema
from cartwheel.sources.extracts import read_extract
from cartwheel.streaming.incremental import apply_batches, high_water_mark
from cartwheel.streaming.streams import run_daily_revenue
from cartwheel.streaming.upsert import CHANGES, add_changes, read_changes, read_current_orders
from tests.conftest import data_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_changes_add_up_to_current_orders(spark, tmp_path):
    root, folder = str(tmp_path / "state"), data_dir("sf0.001")
    raw = read_extract(spark, folder, "salesorderheader")
    odd = F.col("salesorder_id") % 2 == 1
    # A day on which both odd and even orders changed.
    day = raw.groupBy("modifieddate").agg(F.count_if(odd).alias("a"), F.count_if(~odd).alias("b")).where("a > 0 and b > 0").agg(F.min("modifieddate")).first()[0]
    first = raw.where((F.col("modifieddate") < day) | ((F.col("modifieddate") == day) & odd))
    later = raw.where((F.col("modifieddate") > day) | ((F.col("modifieddate") == day) & ~odd))
    apply_batches(spark, [first], root)
    assert high_water_mark(spark, root) == day
    # An interrupted write: rows that no commit record covers.
    later.limit(5).write.parquet(os.path.join(root, CHANGES, "run_id=interrupted"))
    held = read_changes(spark, root).count()
    assert _rows(apply_batches(spark, [first, later], root)) == _rows(jobs.silver_order_header(spark, folder))
    assert read_changes(spark, root).count() <= held + later.count()


def test_a_batch_adds_only_what_is_new(spark, tmp_path):
    root = str(tmp_path / "state")
    raw = read_extract(spark, data_dir("odd"), "salesorderheader")
    add_changes(spark, root, raw)
    before, orders = read_changes(spark, root).count(), _rows(read_current_orders(spark, root))
    add_changes(spark, root, raw)
    assert read_changes(spark, root).count() == before == raw.select("salesorder_id").distinct().count()
    assert _rows(read_current_orders(spark, root)) == orders
    assert add_changes(spark, root, raw.where("false")) is None


def test_orders_are_derived_once_for_all_micro_batches(spark, tmp_path):
    derived = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(order_id):
        derived.add(1)
        return order_id

    orders = spark.range(4).select(counted("id").alias("salesorder_id"), F.lit("2024-05-01").cast("timestamp_ntz").alias("orderdate"))
    known = {"salesorder_id": F.col("id"), "salesorderdetail_id": F.col("id"), "orderqty": F.lit(2), "unitprice": F.lit(5), "unitpricediscount": F.lit(0)}
    lines = spark.range(4).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in raw_schema("salesorderdetail")])
    arriving = str(tmp_path / "lines")
    for i in range(4):
        lines.where(F.col("salesorder_id") == i).coalesce(1).write.mode("append").parquet(arriving)
    found = run_daily_revenue(spark, arriving, orders, str(tmp_path / "state"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    assert [(str(r["order_date"]), r["lines"], int(r["revenue"])) for r in found.collect()] == [("2024-05-01", 4, 40)]
    assert derived.value == 4
