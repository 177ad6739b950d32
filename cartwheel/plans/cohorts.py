"""Monthly acquisition cohorts and their retention, revenue and profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import calendar_months_between, divide, round_half_up
from cartwheel.plans.orders import cohort_assignment
from cartwheel.plans.sales import order_lines
from cartwheel.plans.silver import Silver


def fact_customer_cohort(silver: Silver) -> DataFrame:
    """One row per (cohort month, months since) with activity.

    Lines are reduced to order and then customer-month rows before meeting
    the per-customer cohort table, so a hot account costs one row per month;
    each customer-month is then a distinct active customer of its period.
    """
    lines = order_lines(silver, ["customer_id", "orderdate"])
    per_order = lines.groupBy("salesorder_id", "customer_id", F.to_date(F.trunc("orderdate", "month")).alias("month")).agg(
        F.sum("L").alias("rev"),
        F.sum(F.when(F.col("K").isNotNull(), F.col("L") - F.col("K"))).alias("profit"),
    )
    per_customer_month = per_order.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev"), F.sum("profit").alias("profit")
    )
    cohorts = cohort_assignment(silver)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    periods = (
        per_customer_month.join(cohorts, "customer_id")
        .withColumn("period_number", calendar_months_between("cohort_month", "month"))
        .groupBy("cohort_month", "period_number")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("rev").alias("revenue"),
            F.sum("orders").alias("orders"),
            F.sum("profit").alias("profit"),
        )
        .join(sizes, "cohort_month")
    )
    key = (F.year("cohort_month") * 100 + F.month("cohort_month")).cast("bigint") * 100000 + F.col("period_number")
    return periods.select(
        key.alias("cohort_key"),
        "cohort_month",
        F.col("period_number").cast("int"),
        F.col("cohort_size").cast("int"),
        F.col("active_customers").cast("int"),
        divide("active_customers", "cohort_size", 6, 10).alias("retention_rate"),
        round_half_up("revenue", 2).alias("cohort_revenue"),
        divide("revenue", "active_customers", 2).alias("revenue_per_customer"),
        F.col("orders").cast("int").alias("cohort_orders"),
        divide("orders", "active_customers", 2, 10).alias("orders_per_customer"),
        round_half_up("profit", 2).alias("cohort_gross_profit"),
        divide("profit", "active_customers", 2).alias("gross_profit_per_customer"),
    )
