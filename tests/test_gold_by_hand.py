"""The sales fact, its bridge, its rule reports and the segment reports on a few made-up orders, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.plans import customers, gold
from cartwheel.plans.silver import Silver
from cartwheel.sources.catalog import RAW_TABLES, raw_schema
from cartwheel.sources.extracts import Extracts

DAY = dt.datetime(2024, 3, 1)


def made_up_silver(spark, **tables: list[dict]) -> Silver:
    """Silver tables over made-up raw rows; columns that a row leaves out are null, tables left out are empty."""
    raw = Extracts(spark, "unused")
    for name in RAW_TABLES:
        schema = raw_schema(name)
        rows = [[Decimal(str(r[f.name])) if "decimal" in f.dataType.simpleString() and f.name in r else r.get(f.name) for f in schema] for r in tables.get(name, [])]
        raw._cache[name] = spark.createDataFrame(rows, schema)
    return Silver(raw)


def _order(order_id: int, customer: int, day: int, **more) -> dict:
    at = DAY + dt.timedelta(days=day)
    money = {"subtotal": 100, "taxamt": 8, "freight": 2.5, "totaldue": 110.5}
    return {"salesorder_id": order_id, "revisionnumber": 1, "status": 5, "customer_id": customer, "territory_id": 1, "orderdate": at, "duedate": at, "onlineorderflag": True} | money | more


def _line(order_id: int, line_id: int, qty: int, price, discount=0, product: int = 700) -> dict:
    return {"salesorder_id": order_id, "salesorderdetail_id": line_id, "orderqty": qty, "unitprice": price, "unitpricediscount": discount, "product_id": product, "specialoffer_id": 1}


@pytest.fixture(scope="module")
def tables(spark):
    silver = made_up_silver(
        spark,
        salesorderheader=[_order(1, 11, 0, shipdate=DAY + dt.timedelta(days=2)), _order(2, 99, 1), _order(3, 11, 2, status=7), _order(2, 99, 1, revisionnumber=0, status=1)],
        salesorderdetail=[_line(2, 5, 1, "0.125"), _line(1, 9, 3, 10, "0.15"), _line(1, 4, 2, 5, product=701), _line(3, 6, 1, 1), _line(1, 9, 3, 10, "0.15"), _line(1, 3, 0, 1)],
        salescustomer=[{"customer_id": 10, "territory_id": 1}, {"customer_id": 11, "territory_id": 1}],
        product=[{"product_id": 700, "name": "Bell", "listprice": 12, "standardcost": "4.005"}],
        specialoffer=[{"specialoffer_id": 1, "description": "None", "discountpct": 0, "startdate": DAY, "enddate": DAY}],
        salesterritory=[{"territory_id": 1, "name": "North"}],
        salesreason=[{"salesreason_id": 3, "name": "Price"}],
        orderreason=[{"salesorder_id": 1, "salesreason_id": 3}, {"salesorder_id": 1, "salesreason_id": 3}, {"salesorder_id": 1, "salesreason_id": 42}],
    )
    return gold.GoldTables(silver)


def test_sales_fact(tables):
    columns = ["sales_key", "salesorder_id", "salesorderdetail_id", "order_date_key", "ship_date_key", "customer_key", "product_key", "line_total", "discount_amount", "cost_amount", "gross_profit"]
    rows = [tuple(str(v) for v in r) for r in tables.fact_sales.orderBy("sales_key").select(*columns).collect()]
    # 4.005 becomes a cost of 4.01 in the product dimension; a half cent is rounded up.
    assert rows == [
        ("1", "1", "4", "20240301", "20240303", "2", "None", "10.00", "0.00", "0.00", "10.00"),
        ("2", "1", "9", "20240301", "20240303", "2", "1", "25.50", "4.50", "12.03", "13.47"),
        ("3", "2", "5", "20240302", "None", "None", "1", "0.13", "0.00", "4.01", "-3.89"),
    ]
    assert [tuple(r) for r in tables.fact_salesreason.collect()] == [(1, 1)]


def test_rule_reports_count_the_flaws(tables):
    def flaws(report) -> dict:
        return {r[0]: r[1] for r in report.collect() if r[1]}

    assert flaws(gold.gold_null_checks(tables)) == {"fact_sales - NULL customer_key": 1, "fact_sales - NULL product_key": 1}
    assert flaws(gold.gold_orphan_checks(tables)) == {"fact_sales → dim_customer": 1, "fact_sales → dim_product": 1}
    assert flaws(gold.gold_duplicate_checks(tables)) == {}
    assert flaws(gold.sales_fact_checks(tables.fact_sales)) == {}
    counted = {r["gold_table"]: (r["gold_rows"], r["silver_rows"], r["diff"]) for r in gold.gold_row_reconcile(tables).collect()}
    assert counted["fact_sales"] == (3, 4, -1) and counted["fact_salesreason"] == (1, 2, -1)
    assert counted["fact_customer_analytics"] == (1, 2, -1) and counted["fact_customer_btyd_inputs"][1:] == (None, None)


def test_segments_of_five_customers(spark):
    """Customer k bought k times, k * 10 each time, and last came 50 - 10 * k days before the end: scores 111 to 555."""
    orders, lines = [], []
    for k in range(1, 6):
        for i in range(k):
            number = 10 * k + i
            orders.append(_order(number, k, 10 * k - i))
            lines.append(_line(number, number, k, 10))
    silver = made_up_silver(
        spark, salesorderheader=orders, salesorderdetail=lines, salescustomer=[{"customer_id": k, "territory_id": 1} for k in range(1, 7)],
        product=[{"product_id": 700, "name": "Bell", "listprice": 12, "standardcost": 4}],
    )
    scores = {r["customer_id"]: (r["rfm_score"], r["customer_segment"]) for r in customers.rfm_segments(silver).collect()}
    assert scores == {1: ("111", "Hibernating"), 2: ("222", "Needs Attention"), 3: ("333", "Needs Attention"), 4: ("444", "Loyal Customers"), 5: ("555", "Champions")}
    revenue = {r[0]: (r[1], int(r[2])) for r in customers.segment_revenue(silver).collect()}
    assert revenue == {"Hibernating": (1, 10), "Needs Attention": (2, 130), "Loyal Customers": (1, 160), "Champions": (1, 250)}
    kept = {r[0]: (r[1], int(r[2]), float(r[3]), float(r[4])) for r in customers.segment_profit_retention(silver).collect()}
    assert kept["Needs Attention"] == (2, 78, 39.0, 1.0) and kept["Hibernating"] == (1, 6, 6.0, 0.0)
    shares = customers.segment_distribution_from(customers.rfm_segments(silver)).collect()
    assert {r[0]: float(r[2]) for r in shares} == {"Hibernating": 20.0, "Needs Attention": 40.0, "Loyal Customers": 20.0, "Champions": 20.0}
