"""Customer equity by quarter against single fits and against fewer orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import btyd, equity
from cartwheel.plans.silver import Silver
from cartwheel.sources.extracts import Extracts
from tests.conftest import data_dir


def _silver_until(spark, day: dt.date | None) -> Silver:
    silver = Silver(Extracts(spark, data_dir("sf0.001")))
    if day:
        silver._memo["order_header"] = silver.order_header.where(F.col("orderdate") < F.lit(day + dt.timedelta(days=1)))
        # One more order of an unknown customer makes that day the latest one, so that the quarter counts.
        last = silver.order_header.limit(1).withColumns({
            "salesorder_id": F.lit(-1).cast("long"), "customer_id": F.lit(-1).cast("long"), "orderdate": F.lit(day).cast("timestamp_ntz"),
        })
        silver._memo["order_header"] = silver.order_header.unionByName(last)
    return silver


def test_quarters_stand_for_themselves(spark):
    rows = equity.customer_equity_trend(_silver_until(spark, None)).orderBy("as_of").collect()
    assert len(rows) > 8 and rows[0]["growth_factor"] is None
    for before, row in zip(rows, rows[1:]):
        assert row["growth_factor"] == pytest.approx(row["customer_equity"] / before["customer_equity"])
        assert row["customer_equity"] == pytest.approx(row["new_customer_equity"] + row["existing_customer_equity"])
    chosen = rows[5]
    silver = _silver_until(spark, chosen["as_of"])
    # Later orders change nothing.
    again = equity.customer_equity_trend(silver).orderBy("as_of").collect()
    assert len(again) == 6 and again[5]["customer_equity"] == pytest.approx(chosen["customer_equity"], rel=1e-3)
    # The same summaries, fits and values as the forecast makes for a single day.
    calibration, spend = btyd.btyd_calibration(silver, -1), btyd.repeat_spend(silver, -1)
    buying = btyd.bgnbd_fit(silver, -1)
    paying = spark.createDataFrame([btyd.fit_gamma_gamma(spend)]).select("p", "q", "gamma")
    value = btyd.expected_order_value(F.col("repeat_orders"), F.col("mean_repeat_value"))
    valued = btyd.expected_purchases_frame(calibration, buying, 365.0).join(spend.crossJoin(paying).select("customer_id", value.alias("value")), "customer_id")
    total = valued.agg(F.count(F.lit(1)), F.sum(F.col("expected") * F.col("value"))).first()
    assert total[0] == chosen["customers"] and total[1] == pytest.approx(chosen["customer_equity"], rel=1e-3)


def test_a_fit_that_does_not_end_is_an_error(spark):
    table = spark.createDataFrame([(1.0, 1)], "x double, w int")
    with pytest.raises(ArithmeticError):
        btyd.maximize_log_likelihood(table, lambda x, a: a * x, ["x"], [1.0], max_iter=3)
