"""Value of the whole customer base at each quarter end, with models fitted afresh for every quarter.

Orders are reduced to quarters in which a customer bought. Running sums over
these give each customer's purchase summary at every quarter end, so orders are
read once, not once a quarter. The models of all quarters are fitted together.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.ranking import materialize
from cartwheel.plans import btyd
from cartwheel.plans.sales import order_lines
from cartwheel.plans.silver import Silver

HORIZON_DAYS, LEAST_DAYS = 365, 365


def _quarter_end(day: Column) -> Column:
    return F.date_sub(F.add_months(F.trunc(day, "quarter"), 3), 1)


def quarter_end_summaries(silver: Silver) -> DataFrame:
    """Each known customer's purchases up to every quarter end from its first one on.

    Columns: as_of, customer_id, first, x (repeat purchase days), tx and T (days
    from the first purchase to the last one, and to the day after the quarter),
    n and m (orders after the first purchase day and their mean value).
    """
    lines = order_lines(silver, ["customer_id", "orderdate"])
    orders = lines.groupBy("customer_id", "salesorder_id").agg(F.to_date(F.first("orderdate")).alias("day"), F.sum("L").alias("value"))
    days = orders.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"))
    quarters = (
        days.groupBy("customer_id", _quarter_end(F.col("day")).alias("quarter"))
        .agg(
            F.min("day").alias("first"), F.max("day").alias("last"), F.count(F.lit(1)).alias("days"), F.sum("orders").alias("orders"),
            F.sum("value").alias("value"), F.min_by(F.struct("orders", "value"), "day").alias("on_first"),
        )
        .join(silver.customer.select("customer_id"), "customer_id")
    )
    span = silver.order_header.agg(F.to_date(F.min("orderdate")).alias("begin"), F.to_date(F.max("orderdate")).alias("end"))
    in_time = Window.partitionBy("customer_id").orderBy("quarter")
    so_far = quarters.crossJoin(F.broadcast(span)).select(
        "customer_id", "quarter", "last", "begin", "end",
        F.first("first").over(in_time).alias("first"),
        F.sum("days").over(in_time).alias("days"),
        (F.sum("orders").over(in_time) - F.first("on_first.orders").over(in_time)).alias("n"),
        (F.sum("value").over(in_time) - F.first("on_first.value").over(in_time)).alias("value"),
        F.coalesce(F.add_months(F.trunc(F.lead("quarter").over(in_time), "quarter"), -3), F.trunc("end", "quarter")).alias("until"),
    )
    starts = F.sequence(F.trunc("quarter", "quarter"), "until", F.expr("interval 3 months"))
    every = so_far.withColumn("as_of", F.explode(starts)).withColumn("as_of", _quarter_end(F.col("as_of")))
    every = every.where((F.col("as_of") <= F.col("end")) & (F.datediff("as_of", "begin") >= LEAST_DAYS))
    return every.select(
        "as_of", "customer_id", "first", (F.col("days") - 1).alias("x"), F.datediff("last", "first").alias("tx"),
        (F.datediff("as_of", "first") + 1).alias("T"), "n",
        F.when(F.col("n") > 0, F.col("value").cast("double") / F.col("n")).alias("m"),
    )


def fitted_by_quarter(summaries: DataFrame) -> DataFrame:
    """The parameters of both models for every quarter end, one row each."""
    # The fits read the rows many times: days are plain numbers there, and rows of a quarter lie together.
    day = F.unix_date("as_of").alias("day")
    quarters = {r["day"]: r["as_of"] for r in summaries.select(day, "as_of").distinct().collect()}
    patterns = materialize(summaries.groupBy(day, "x", "tx", "T").agg(F.count(F.lit(1)).alias("w")).sortWithinPartitions("day"))
    spend = materialize(summaries.where("n > 0 AND m > 0").select(day, "n", "m", F.lit(1).alias("w")).sortWithinPartitions("day"))
    spending = [r["day"] for r in spend.select("day").distinct().collect()]
    buying = btyd.maximize_log_likelihoods(patterns, btyd.bgnbd_log_likelihood, ["x", "tx", "T"], btyd.BGNBD_START, list(quarters), "day")
    values = btyd.maximize_log_likelihoods(spend, btyd.gamma_gamma_log_likelihood, ["n", "m"], btyd.GAMMA_GAMMA_START, spending, "day",
                                           totals=btyd.gamma_gamma_totals)
    rows = [(q, *map(float, buying[d][0]), *(map(float, values[d][0]) if d in values else (None,) * 3)) for d, q in quarters.items()]
    return summaries.sparkSession.createDataFrame(rows, "as_of date, r double, alpha double, a double, b double, p double, q double, gamma double")


def customer_equity_trend(silver: Silver) -> DataFrame:
    """Predicted value of all customers over the next year, seen from each quarter end, and its growth.

    Quarters begin to count a year after the first order. Only orders up to a
    quarter's end count for it, so later orders change no earlier row.
    """
    summaries = materialize(quarter_end_summaries(silver))
    known = summaries.join(F.broadcast(fitted_by_quarter(summaries)), "as_of").withColumns({
        "order_value": btyd.expected_order_value(F.col("n"), F.col("m")), "is_new": F.col("first") >= F.trunc("as_of", "quarter"),
    })

    def purchases(batches):
        for pdf in batches:
            yield pd.DataFrame({
                "as_of": pdf["as_of"], "is_new": pdf["is_new"], "value": btyd.conditional_expected(pdf, float(HORIZON_DAYS)) * pdf["order_value"].astype(float),
            })

    columns = ["as_of", "is_new", "order_value", "x", "tx", "T", "r", "alpha", "a", "b"]
    valued = known.select(*columns).mapInPandas(purchases, "as_of date, is_new boolean, value double")
    value = F.when(~F.isnan("value"), F.col("value"))
    sums = valued.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), value)), F.lit(0.0)).alias("new_customer_equity"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), value)), F.lit(0.0)).alias("existing_customer_equity"),
    )
    total = F.col("new_customer_equity") + F.col("existing_customer_equity")
    # One row a quarter: small enough for an ordered window.
    return sums.withColumn("customer_equity", total).select(
        "as_of", "customers", "customer_equity", "new_customer_equity", "existing_customer_equity",
        F.try_divide("customer_equity", F.lag("customer_equity").over(Window.orderBy("as_of"))).alias("growth_factor"),
    )
