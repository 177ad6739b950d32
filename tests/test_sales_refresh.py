"""The refreshed sales fact equals the rebuilt one, however its changes are cut into batches."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.publish import table_path
from cartwheel.operators.ranking import materialize
from cartwheel.operators.rules import union_all
from cartwheel.plans import gold
from cartwheel.plans.silver import Silver
from cartwheel.sources.extracts import Extracts
from cartwheel.streaming.sales_refresh import SalesFactTable, refresh_sales
from tests.conftest import data_dir


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.drop("sales_key").collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(spark, request):
    raw = Extracts(spark, data_dir(request.param))
    silver = Silver(raw)
    dims = gold.Dimensions.first_load(silver)
    dims = gold.Dimensions(*(materialize(d) for d in (dims.territory, dims.product, dims.specialoffer, dims.salesreason, dims.customer)))
    return raw["salesorderheader"], raw["salesorderdetail"], dims, _rows(gold.fact_sales(silver, dims))


def _between(rows, start: str, end: str):
    at = F.col("modifieddate")
    return rows.where((at >= F.lit(dt.datetime.fromisoformat(start))) & (at < F.lit(dt.datetime.fromisoformat(end))))


def test_refreshed_fact_equals_rebuilt_one(spark, source, tmp_path):
    headers, lines, dims, wanted = source
    cuts = ["1900-01-01", "2022-03-05", "2023-01-01", "2024-06-01", "2999-01-01"]
    batches = [(_between(headers, a, b), _between(lines, a, b)) for a, b in zip(cuts, cuts[1:])]
    root = str(tmp_path / "fact")
    before = {r[:2]: r[2] for r in refresh_sales(spark, batches[:2], root, dims).select("salesorder_id", "salesorderdetail_id", "sales_key").collect()}
    # A later run is offered everything again.
    after = materialize(refresh_sales(spark, batches, root, dims))
    assert _rows(after) == wanted
    keys = {r[:2]: r[2] for r in after.select("salesorder_id", "salesorderdetail_id", "sales_key").collect()}
    assert len(set(keys.values())) == after.count()
    assert before and all(keys.get(line, key) == key for line, key in before.items())
    # The last batch once more changes nothing, keys included.
    table = SalesFactTable(spark, root, dims)
    table.merge(*batches[-1])
    assert {r[:2]: r[2] for r in table.read().select("salesorder_id", "salesorderdetail_id", "sales_key").collect()} == keys


def _row(spark, schema, **values):
    """One raw row; whole numbers become decimals where the column asks for them."""
    row = {"revisionnumber": 1, "status": 1, "customer_id": 1, "territory_id": 1, "subtotal": 10, "taxamt": 1, "freight": 1, "totaldue": 12}
    row |= {"orderdate": dt.datetime(2024, 1, 5), "duedate": dt.datetime(2024, 1, 9), "onlineorderflag": True} | values
    typed = [Decimal(row[f.name]) if "decimal" in f.dataType.simpleString() and f.name in row else row.get(f.name) for f in schema]
    return spark.createDataFrame([typed], schema)


def test_changed_headers_move_their_lines(spark, source, tmp_path):
    """Made-up orders: a line waits for its header, follows it to another month, leaves with it and comes back."""
    headers, lines, dims, _ = source
    line = {"salesorder_id": 7, "salesorderdetail_id": 70, "orderqty": 2, "unitprice": 5, "unitpricediscount": 0, "product_id": -1, "specialoffer_id": -1}
    day = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(9)]
    table = SalesFactTable(spark, str(tmp_path / "fact"), dims)

    def merged(header=None, line=None) -> list:
        parts = dict(table.parts)
        table.merge(_row(spark, headers.schema, **header) if header else headers.limit(0), _row(spark, lines.schema, **line) if line else lines.limit(0))
        rewritten = {p for p, run in table.parts.items() if parts.get(p) != run and "month" in p}
        return [tuple(r) for r in table.read().select("order_date_key", "order_status").collect()] + [len(rewritten)]

    other = {"salesorder_id": 8, "orderdate": dt.datetime(2023, 5, 5)}
    assert merged(other, line | {"salesorder_id": 8, "salesorderdetail_id": 80, "modifieddate": day[0]} ) == [(20230505, 1), 1]
    assert merged(None, line | {"modifieddate": day[1]}) == [(20230505, 1), 0]
    first = {"salesorder_id": 7, "modifieddate": day[2]}
    assert sorted(merged(first)[:-1]) == [(20230505, 1), (20240105, 1)]
    assert merged(first | {"revisionnumber": 3, "status": 9, "modifieddate": day[3]}) == [(20230505, 1), 1]
    assert merged(first | {"revisionnumber": 2, "status": 5, "modifieddate": day[4]})[:-1] == [(20230505, 1)]
    moved = merged(first | {"revisionnumber": 4, "status": 5, "orderdate": dt.datetime(2024, 3, 5), "modifieddate": day[5]})
    assert sorted(moved[:-1]) == [(20230505, 1), (20240305, 5)] and moved[-1] == 1
    moved = merged(first | {"revisionnumber": 5, "status": 5, "orderdate": dt.datetime(2024, 4, 5), "modifieddate": day[6]})
    assert sorted(moved[:-1]) == [(20230505, 1), (20240405, 5)] and moved[-1] == 2


def test_a_change_rewrites_only_its_own_orders(spark, source, tmp_path):
    """Made-up orders of one month: a new revision of one of them writes no line or header of the others."""
    headers, lines, dims, _ = source
    line = {"orderqty": 2, "unitprice": 5, "unitpricediscount": 0, "product_id": -1, "specialoffer_id": -1, "modifieddate": dt.datetime(2024, 1, 5)}
    table = SalesFactTable(spark, str(tmp_path / "fact"), dims)
    first = [_row(spark, headers.schema, salesorder_id=i, modifieddate=dt.datetime(2024, 1, 5)) for i in (1, 2, 3)]
    sold = [_row(spark, lines.schema, salesorder_id=i, salesorderdetail_id=i, **line) for i in (1, 2, 3)]
    table.merge(union_all(first), union_all(sold))
    table.merge(_row(spark, headers.schema, salesorder_id=2, revisionnumber=2, status=5, modifieddate=dt.datetime(2024, 2, 5)), lines.limit(0))
    run = table.parts["sales_orders"][-1]
    written = [spark.read.parquet(table_path(table.root, run, name)) for name in ("sales_orders", "fact_sales")]
    assert [[r["salesorder_id"] for r in df.collect()] for df in written] == [[2], [2]]
    assert sorted(tuple(r) for r in table.read().select("salesorder_id", "order_status").collect()) == [(1, 1), (2, 5), (3, 1)]
