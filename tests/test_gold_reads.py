"""Loads cleanse the tables that they receive once, however many others need them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cartwheel.operators.publish import require_published
from cartwheel.plans import loads
from cartwheel.plans.silver import Silver
from cartwheel.sources.catalog import RAW_TABLES, raw_schema
from cartwheel.sources.extracts import Extracts

DAY = dt.datetime(2024, 5, 1)


def _counted(df, read):
    """``df``, adding to ``read`` each row that a task takes from it."""

    def taken(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(taken, df.schema)


def test_received_orders_and_lines_are_read_once(spark, tmp_path):
    """Made-up orders: one comes in two revisions, one has no id, one no lines and one line comes twice."""
    order = {"revisionnumber": 1, "orderdate": DAY, "duedate": DAY, "status": 5, "customer_id": 1, "territory_id": 1}
    line = {"orderqty": 2, "product_id": 1, "specialoffer_id": 1, "unitprice": Decimal(3), "unitpricediscount": Decimal(0)}
    received = {
        "salescustomer": [{"customer_id": 1, "territory_id": 1}],
        "salesterritory": [{"territory_id": 1}],
        "product": [{"product_id": 1, "listprice": Decimal(3), "standardcost": Decimal(1)}],
        "specialoffer": [{"specialoffer_id": 1, "discountpct": Decimal(0), "startdate": DAY, "enddate": DAY}],
        "salesorderheader": [order | {"salesorder_id": i} for i in (1, 2, 3, None)] + [order | {"salesorder_id": 1, "revisionnumber": 2, "customer_id": None}],
        "salesorderdetail": [line | {"salesorder_id": i, "salesorderdetail_id": n} for i, n in ((1, 1), (2, 2), (2, 2), (2, 3), (None, 4), (9, 5))],
    }
    extracts = Extracts(spark, "")
    for name in RAW_TABLES:
        rows = [tuple(row.get(c) for c in raw_schema(name).names) for row in received.get(name, [])]
        extracts._cache[name] = spark.createDataFrame(rows, raw_schema(name))
    read = {name: spark.sparkContext.accumulator(0) for name in ("salesorderheader", "salesorderdetail")}
    for name, rows in read.items():
        extracts._cache[name] = _counted(extracts._cache[name], rows)

    counts, report = loads.gold_load(Silver(extracts), str(tmp_path))
    assert report.published, report.failures
    assert {name: rows.value for name, rows in read.items()} == {"salesorderheader": 5, "salesorderdetail": 6}
    rows = {r["table_name"]: (r["row_count"], r["quarantined_rows"]) for r in counts.collect()}
    # The order whose latest revision names no customer goes to quarantine; lines without an order are left out.
    assert rows["fact_sales"] == (2, 1)
    sales = require_published(spark, str(tmp_path), "fact_sales").orderBy("sales_key")
    assert [tuple(r) for r in sales.select("sales_key", "salesorder_id", "salesorderdetail_id").collect()] == [(2, 2, 2), (3, 2, 3)]
    value = require_published(spark, str(tmp_path), "fact_customer_analytics").select("total_orders", "total_revenue", "revenue_contribution").first()
    # All five lines count for the total; the customer bought two of them.
    assert tuple(value) == (1, 12, Decimal("0.400000"))


def test_silver_cleanses_persons_and_orders_once(spark, tmp_path):
    """Made-up rows: a person without a name, one without an id, e-mail addresses of both and an order in two revisions."""
    person = {"persontype": "IN", "firstname": " Ann ", "lastname": "Lee"}
    received = {
        "person": [person | {"businessentity_id": 1}, person | {"businessentity_id": 2, "lastname": None}, person],
        "emailaddress": [{"business_entity_id": i, "emailaddress_id": n, "emailaddress": "a@b"} for n, i in enumerate((1, 2, None))],
        "personaddress": [{"business_entity_id": i, "address_id": i} for i in (1, 2)],
        "specialoffer": [{"specialoffer_id": 1, "discountpct": Decimal(0), "startdate": DAY, "enddate": DAY}],
        "salesorderheader": [{"salesorder_id": 1, "revisionnumber": n, "orderdate": DAY, "status": 5} for n in (1, 2)],
    }
    extracts = Extracts(spark, "")
    for name in RAW_TABLES:
        rows = [tuple(row.get(c) for c in raw_schema(name).names) for row in received.get(name, [])]
        extracts._cache[name] = spark.createDataFrame(rows, raw_schema(name))
    read = {name: spark.sparkContext.accumulator(0) for name in ("person", "salesorderheader")}
    for name, rows in read.items():
        extracts._cache[name] = _counted(extracts._cache[name], rows)

    counts, report = loads.silver_load(Silver(extracts), str(tmp_path))
    assert report.published, report.failures
    # Once for the table itself, and once to count what was received.
    assert {name: rows.value for name, rows in read.items()} == {"person": 6, "salesorderheader": 4}
    loaded = {r["table_name"]: r["loaded_rows"] for r in counts.collect() if r["loaded_rows"]}
    assert loaded == {"person": 2, "emailaddress": 1, "personaddress": 1, "specialoffer": 1, "order_header": 1}
    assert require_published(spark, str(tmp_path), "specialoffer").first()["is_active"]
