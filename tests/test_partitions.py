"""Narrow rows that need much memory once they are sorted and grouped keep the session's full number of partitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.plans.cube import sales_kpi_cube
from cartwheel.plans.loads import silver_violations
from cartwheel.plans.sales import sales_kpis
from cartwheel.plans.silver import Silver
from cartwheel.sources.catalog import RAW_TABLES, raw_schema
from cartwheel.sources.extracts import Extracts


@pytest.fixture(scope="module")
def silver(spark):
    """Sixty orders of two lines each, made up for these tests; the other tables are empty."""
    extracts, day = Extracts(spark, ""), dt.datetime(2024, 5, 1)

    def table(name, rows):
        names = raw_schema(name).names
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], raw_schema(name))

    orders = [{"salesorder_id": i, "revisionnumber": 1, "orderdate": day, "status": 5, "customer_id": i % 7, "territory_id": 1} for i in range(60)]
    lines = [
        {"salesorder_id": i // 2, "salesorderdetail_id": i, "orderqty": 2, "product_id": i % 2, "unitprice": Decimal(3), "unitpricediscount": Decimal(0)}
        for i in range(120)
    ]
    held = {"salesorderheader": orders, "salesorderdetail": lines}
    extracts._cache = {name: table(name, held.get(name, [])) for name in RAW_TABLES}
    found = Silver(extracts)
    # Products are few: joining them moves no lines.
    found._memo["product"] = F.broadcast(found.product)
    return found


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Joins as between large tables, of which none is broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def filled_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_lines_keep_all_partitions(spark, silver):
    assert filled_partitions(silver.order_detail) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = {r["product_id"]: r for r in sales_kpis(silver, ["product_id"]).collect()}
    assert {p: (r["revenue"], r["orders"], r["customers"]) for p, r in rows.items()} == {0: (360, 60, 7), 1: (360, 60, 7)}


def test_cube_repeats_no_customer_rows_for_each_level(silver):
    cube = sales_kpi_cube(silver)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "Exchange" in x and "period_level" in x and "customer_id" in x]
    rows = cube.collect()
    assert len(rows) == 27
    assert {(r["revenue"], r["quantity"], r["orders"], r["customers"]) for r in rows} == {(720, 240, 60, 7)}


def test_orders_keep_all_partitions(spark, silver):
    assert filled_partitions(sales_kpis(silver, ["salesorder_id"])) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_references_are_checked_in_all_partitions(spark, silver):
    persons = spark.range(20).withColumnRenamed("id", "businessentity_id")
    emails = spark.range(60).select(F.col("id").alias("businessentity_id"), F.col("id").alias("emailaddress_id"), F.lit("a@b").alias("emailaddress"))
    lost = silver_violations({"emailaddress": emails, "person": persons.selectExpr("*", "'IN' AS persontype", "0 AS emailpromotion")})
    lost = lost.where("table_name = 'emailaddress'")
    assert lost.count() == 40
    assert filled_partitions(lost) == int(spark.conf.get("spark.sql.shuffle.partitions"))
