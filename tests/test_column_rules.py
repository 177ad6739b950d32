"""Column rules on made-up rows: missing required values and texts that are too long."""

from __future__ import annotations

from cartwheel.plans.column_rules import column_rule_violations, silver_column_rules


def test_column_rules(spark):
    customers = spark.createDataFrame(
        [(1, "AW00000011", "g"), (None, "AW000000112", None), (3, "AW00000011   ", "x" * 99), (4, None, "g")],
        "customer_id long, accountnumber string, rowguid string",
    )
    orders = spark.createDataFrame([("AW0000001111", "ok")], "accountnumber string, salesordernumber string")
    found = {tuple(r) for r in silver_column_rules({"customer": customers, "order_header": orders}).collect()}
    assert found == {
        ("customer", "customer_id", 1, None), ("customer", "accountnumber", None, 1), ("customer", "rowguid", 1, None),
        ("order_header", "accountnumber", None, 0), ("order_header", "salesordernumber", 0, 0),
    }
    broken = column_rule_violations("customer", customers, ["customer_id", "accountnumber"]).collect()
    assert [tuple(r) for r in broken] == [("customer", '{"accountnumber":"AW000000112"}', ["customer_id missing", "accountnumber too long", "rowguid missing"])]
