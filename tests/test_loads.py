"""Gated loads: clean extracts publish every table; one seeded bad row publishes nothing.

The clean extracts are derived from the sample by Spark for the test: rows
breaking a declared rule or pointing to a missing parent are removed.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.publish import commit, latest_run, new_run_id, read_published, table_path, write_table
from cartwheel.plans import loads
from cartwheel.plans.gold import GoldTables
from cartwheel.plans.silver import Silver, latest_revisions, person_type_kept
from cartwheel.sources.catalog import RAW_SCHEMAS_DDL, RAW_TABLES
from cartwheel.sources.extracts import Extracts
from tests.conftest import data_dir


def clean_extracts(spark, source: str, target: str) -> None:
    raw = Extracts(spark, source)
    c = F.col
    territory = raw["salesterritory"]
    reason = raw["salesreason"]
    subcat = raw["productsubcategory"]
    offer = raw["specialoffer"].filter(c("discountpct").between(0, 1) & (c("enddate") >= c("startdate")))
    product = raw["product"].filter(
        (c("standardcost") >= 0) & (c("listprice") >= 0)
        & (c("sellenddate").isNull() | (c("sellenddate") >= c("sellstartdate")))
        & (c("productsubcategory_id").isNull()
           | c("productsubcategory_id").isin([r[0] for r in subcat.select("productsubcategory_id").collect()]))
    )
    person = raw["person"].filter(person_type_kept(c("persontype")) & c("firstname").isNotNull()
                                  & c("lastname").isNotNull() & c("emailpromotion").between(0, 2))
    pid = person.select(c("businessentity_id").alias("business_entity_id"))
    email = raw["emailaddress"].filter(c("emailaddress").contains("@")).join(pid, "business_entity_id", "left_semi") \
        .dropDuplicates(["business_entity_id", "emailaddress_id"])
    address = raw["personaddress"].join(pid, "business_entity_id", "left_semi")
    customer = raw["salescustomer"].join(territory.select("territory_id"), "territory_id", "left_semi") \
        .filter(c("person_id").isNull() | c("person_id").isin([r[0] for r in person.select("businessentity_id").collect()]))
    header = latest_revisions(raw["salesorderheader"]).filter(
        c("status").between(1, 6) & (c("subtotal") >= 0) & (c("taxamt") >= 0) & (c("freight") >= 0)
        & (c("totaldue") >= 0) & (c("duedate") >= c("orderdate"))
        & (c("shipdate").isNull() | (c("shipdate") >= c("orderdate")))
    ).join(customer.select("customer_id"), "customer_id", "left_semi") \
        .join(territory.select("territory_id"), "territory_id", "left_semi")
    detail = raw["salesorderdetail"].dropDuplicates(["salesorder_id", "salesorderdetail_id"]).filter(
        (c("orderqty") > 0) & (c("unitprice") >= 0) & (c("unitpricediscount") >= 0) & (c("unitpricediscount") < 1)
    ).join(header.select("salesorder_id"), "salesorder_id", "left_semi") \
        .join(product.select("product_id"), "product_id", "left_semi") \
        .join(offer.select("specialoffer_id"), "specialoffer_id", "left_semi")
    links = raw["orderreason"].distinct().join(header.select("salesorder_id"), "salesorder_id", "left_semi") \
        .join(reason.select("salesreason_id"), "salesreason_id", "left_semi")
    tables = {
        "salesterritory": territory, "salesreason": reason, "productsubcategory": subcat, "specialoffer": offer,
        "product": product, "person": person, "emailaddress": email, "personaddress": address,
        "salescustomer": customer, "salesorderheader": header, "salesorderdetail": detail, "orderreason": links,
    }
    for name in RAW_TABLES:
        cols = [f.split()[0] for f in RAW_SCHEMAS_DDL[name].split(", ")]
        tables[name].select(*cols).coalesce(1).write.mode("overwrite").parquet(os.path.join(target, f"{name}.parquet"))


@pytest.fixture(scope="module")
def clean_dir(spark):
    folder = tempfile.mkdtemp(prefix="cartwheel-clean-")
    clean_extracts(spark, data_dir("sf0.001"), folder)
    return folder


def test_clean_silver_publishes_and_bad_row_blocks(spark, clean_dir):
    root = tempfile.mkdtemp(prefix="cartwheel-silver-")
    counts, report = loads.silver_load(Silver(Extracts(spark, clean_dir)), root)
    assert report.published
    run = latest_run(spark, root, "person")
    for row in counts.collect():
        assert spark.read.parquet(table_path(root, run, row["table_name"])).count() == row["loaded_rows"]
    # Seed one header with an invalid status: the strict gate must stop the whole load.
    bad = tempfile.mkdtemp(prefix="cartwheel-bad-")
    for name in RAW_TABLES:
        df = spark.read.parquet(os.path.join(clean_dir, f"{name}.parquet"))
        if name == "salesorderheader":
            df = df.unionByName(df.limit(1).withColumns({"salesorder_id": F.lit(-1).cast("bigint"),
                                                         "status": F.lit(7).cast("smallint")}))
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    root2 = tempfile.mkdtemp(prefix="cartwheel-silver-")
    _, report2 = loads.silver_load(Silver(Extracts(spark, bad)), root2, strict=True)
    assert not report2.published and latest_run(spark, root2, "person") is None


def test_gold_publishes_and_keeps_keys_on_reload(spark, clean_dir):
    root = tempfile.mkdtemp(prefix="cartwheel-gold-")
    first, report = loads.gold_load(Silver(Extracts(spark, clean_dir)), root)
    assert report.published, report.failures
    run1 = latest_run(spark, root, "dim_customer")
    keys1 = {r["customer_id"]: r["customer_key"] for r in spark.read.parquet(table_path(root, run1, "dim_customer")).collect()}
    second, report2 = loads.gold_load(Silver(Extracts(spark, clean_dir)), root)
    assert report2.published
    run2 = latest_run(spark, root, "dim_customer")
    assert run2 != run1
    keys2 = {r["customer_id"]: r["customer_key"] for r in spark.read.parquet(table_path(root, run2, "dim_customer")).collect()}
    assert keys1 == keys2
    assert sorted(first.collect()) == sorted(second.collect())
    sales = spark.read.parquet(table_path(root, run2, "fact_sales"))
    assert "order_month" in sales.columns


def test_violations_agree_with_the_foreign_key_report(spark):
    silver = Silver(Extracts(spark, data_dir("odd")))
    rules = loads.silver_violations(silver.tables()).select("table_name", F.explode("rules").alias("rule")).groupBy("table_name", "rule").count()
    found = {(r["table_name"], r["rule"]): r["count"] for r in rules.where("rule like '% not in %'").collect()}
    wanted = {
        (r["child_table"], f"{r['fk_column']} not in {r['parent_table']}"): r["orphan_rows"]
        for r in loads.silver_fk_report(silver).collect() if r["orphan_rows"]
    }
    assert found == wanted


def test_refresh_keeps_keys_and_audit_sees_later_damage(spark, tmp_path):
    root, source = str(tmp_path), data_dir("sf0.001")
    first = loads.warehouse_refresh(spark, source, root).drop("duration_seconds").collect()
    keys = read_published(spark, f"{root}/gold", "dim_customer").select("customer_id", "customer_key").collect()
    assert loads.warehouse_refresh(spark, source, root).drop("duration_seconds").collect() == first
    gold = f"{root}/gold"
    again = read_published(spark, gold, "dim_customer")
    assert sorted(again.select("customer_id", "customer_key").collect()) == sorted(keys)
    # Every sales line is either published or in quarantine.
    lines = sum(read_published(spark, gold, name).count() for name in ("fact_sales", "fact_sales_quarantine"))
    assert lines == GoldTables(Silver(Extracts(spark, source))).fact_sales.count()
    before = {r["check_name"]: r["violation_count"] for r in loads.published_gold_audit(spark, gold).collect()}
    assert len(before) == 62 and before["dim_customer - duplicate customer_id"] == 0
    run = new_run_id()
    write_table(again.unionByName(again.limit(3)), table_path(gold, run, "dim_customer"))
    commit(spark, gold, run, ["dim_customer"])
    after = {r["check_name"]: r["violation_count"] for r in loads.published_gold_audit(spark, gold).collect()}
    assert after == before | {"dim_customer - duplicate customer_id": 3}
