"""Sales measures over order lines: KPIs, offer, reason and territory performance, monthly splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import discount_amount, divide
from cartwheel.plans.customers import costed_lines
from cartwheel.plans.orders import cohort_assignment
from cartwheel.plans.silver import Silver


def order_lines(silver: Silver, header_cols: list[str]) -> DataFrame:
    """Silver lines of existing orders with L and K, plus the chosen header columns."""
    orders = silver.order_header.select("salesorder_id", *header_cols)
    return costed_lines(silver).join(orders, "salesorder_id")


def _order_level(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Reduce lines to one row per order (within ``keys``), so distinct counts need no row expansion."""
    grain = list(dict.fromkeys([*keys, "salesorder_id", "customer_id"]))
    return lines.groupBy(*grain).agg(
        F.sum("L").alias("revenue"),
        F.sum("orderqty").alias("quantity"),
        F.sum("unitprice").alias("_price_sum"),
        F.sum("unitpricediscount").alias("_disc_sum"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("unitprice") * F.col("orderqty")).alias("_gross"),
        F.sum("K").alias("cost"),
        F.sum(discount_amount()).alias("discount_amount"),
    )


def _kpi_aggs() -> list[Column]:
    return [
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("_price_sum").alias("_price_sum"),
        F.sum("_disc_sum").alias("_disc_sum"),
        F.sum("_lines").alias("_lines"),
        F.sum("_gross").alias("_gross"),
        F.sum("cost").alias("cost"),
        F.sum("discount_amount").alias("discount_amount"),
    ]


def _kpi_select(df: DataFrame, keys: list[str]) -> DataFrame:
    rev = F.col("revenue")
    gp = rev - F.col("cost")
    return df.select(
        *keys,
        rev.cast("decimal(38,6)").alias("revenue"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("customers").cast("bigint").alias("customers"),
        divide("_price_sum", "_lines", 4, 18).alias("avg_unit_price"),
        divide("_disc_sum", "_lines", 6, 10).alias("avg_discount"),
        divide("_gross", "quantity", 4, 18).alias("avg_selling_price"),
        F.col("cost").cast("decimal(38,6)").alias("cost"),
        gp.cast("decimal(38,6)").alias("gross_profit"),
        divide(gp, rev, 6, 10).alias("gross_margin"),
        F.col("discount_amount").cast("decimal(38,6)").alias("discount_amount"),
        divide("discount_amount", rev, 6, 10).alias("discount_rate"),
    )


def sales_kpis(silver: Silver, by: list[str]) -> DataFrame:
    """The twelve sales measures grouped by ``by`` (line or header columns)."""
    lines = order_lines(silver, ["customer_id"])
    return _kpi_select(_order_level(lines, by).groupBy(*by).agg(*_kpi_aggs()), by)


def sales_kpis_total(silver: Silver) -> DataFrame:
    lines = order_lines(silver, ["customer_id"])
    return _kpi_select(_order_level(lines, []).agg(*_kpi_aggs()), [])


def offer_performance(silver: Silver) -> DataFrame:
    lines = order_lines(silver, [])
    return lines.groupBy("specialoffer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("salesorder_id").alias("orders"),
        F.sum("orderqty").cast("bigint").alias("quantity"),
        F.sum("L").cast("decimal(38,6)").alias("revenue"),
        F.sum(discount_amount()).cast("decimal(38,6)").alias("discount_amount"),
    )


def reason_performance(silver: Silver) -> DataFrame:
    """Orders citing each reason and the revenue of those orders (an order counts under each reason)."""
    order_rev = order_lines(silver, []).groupBy("salesorder_id").agg(F.sum("L").alias("rev"))
    links = silver.orderreason.select("salesorder_id", "salesreason_id").join(
        silver.order_header.select("salesorder_id"), "salesorder_id", "left_semi"
    )
    per = (
        links.join(order_rev, "salesorder_id", "left")
        .groupBy("salesreason_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("revenue"))
    )
    names = silver.salesreason.select("salesreason_id", F.col("name").alias("reason_name"))
    return per.join(names, "salesreason_id", "left").select(
        "salesreason_id", "reason_name", "orders", F.col("revenue").cast("decimal(38,6)").alias("revenue")
    )


def territory_performance(silver: Silver) -> DataFrame:
    lines = order_lines(silver, ["customer_id", "territory_id"])
    g = _order_level(lines, ["territory_id"]).groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
    )
    names = silver.territory.select("territory_id", F.col("name").alias("territory_name"))
    gp = F.col("revenue") - F.col("cost")
    return g.join(names, "territory_id", "left").select(
        "territory_id", "territory_name", "orders", "customers",
        F.col("revenue").cast("decimal(38,6)").alias("revenue"),
        F.col("cost").cast("decimal(38,6)").alias("cost"),
        gp.cast("decimal(38,6)").alias("gross_profit"),
        divide(gp, "revenue", 6, 10).alias("margin"),
    )


def new_vs_returning_revenue(silver: Silver) -> DataFrame:
    """Monthly buyers, orders and revenue of first-month versus returning customers."""
    per_order = order_lines(silver, ["customer_id", "orderdate"]).groupBy(
        "salesorder_id", "customer_id", F.to_date(F.trunc("orderdate", "month")).alias("month")
    ).agg(F.sum("L").alias("rev"))
    per_customer_month = per_order.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("rev")
    )
    typed = per_customer_month.join(cohort_assignment(silver), "customer_id").withColumn(
        "buyer_type", F.when(F.col("cohort_month") == F.col("month"), "new").otherwise("returning")
    )
    return typed.groupBy("month", "buyer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("rev").cast("decimal(38,6)").alias("revenue"),
    )


def rolling_customer_revenue(silver: Silver) -> DataFrame:
    """Per customer and active month: revenue over the trailing 1, 3, 6 and 12 months.

    Lines are reduced to customer-month rows first; the trailing sums are
    range windows over a month index, partitioned by customer.
    """
    cm = (
        order_lines(silver, ["customer_id", "orderdate"])
        .groupBy("customer_id", F.to_date(F.trunc("orderdate", "month")).alias("month"))
        .agg(F.sum("L").alias("revenue_1m"))
        .withColumn("_mi", F.year("month") * 12 + F.month("month"))
    )
    w = Window.partitionBy("customer_id").orderBy("_mi")
    out = cm.select(
        "customer_id", "month",
        F.col("revenue_1m").cast("decimal(38,6)").alias("revenue_1m"),
        *[
            F.sum("revenue_1m").over(w.rangeBetween(-(k - 1), 0)).cast("decimal(38,6)").alias(f"revenue_{k}m")
            for k in (3, 6, 12)
        ],
    )
    return out
