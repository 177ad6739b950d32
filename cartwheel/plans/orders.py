"""Order-header analytics: trailing value, risk, header-only RFM, shipping and yearly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import divide
from cartwheel.operators.selection import equal_count_tiles
from cartwheel.plans.silver import Silver


def trailing_customer_value(silver: Silver, months: int = 12) -> DataFrame:
    """Order count, total and mean amount due per customer over the trailing ``months``."""
    d = silver.observation_date.select(
        F.col("observation_date"),
        F.add_months("observation_date", -months).alias("window_start"),
    )
    window = (
        silver.order_header.crossJoin(F.broadcast(d))
        .filter((F.to_date("orderdate") >= F.col("window_start")) & (F.to_date("orderdate") <= F.col("observation_date")))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("totaldue").alias("total_due"))
    )
    return window.join(silver.customer.select("customer_id"), "customer_id").select(
        "customer_id", "order_count",
        F.col("total_due").cast("decimal(29,4)").alias("total_due"),
        divide("total_due", "order_count", 4, 29).alias("avg_total_due"),
    )


def customer_risk(silver: Silver) -> DataFrame:
    """Days since last order, order count and Σ discount / Σ unit price over the customer's lines."""
    orders = silver.order_header.select("salesorder_id", "customer_id", "orderdate")
    per_order_lines = silver.order_detail.groupBy("salesorder_id").agg(
        F.sum("unitpricediscount").alias("disc"), F.sum("unitprice").alias("price")
    )
    per_customer = (
        orders.join(per_order_lines, "salesorder_id", "left")
        .groupBy("customer_id")
        .agg(F.max("orderdate").alias("last"), F.count(F.lit(1)).alias("order_count"),
             F.sum("disc").alias("disc"), F.sum("price").alias("price"))
    )
    return (
        per_customer.join(silver.customer.select("customer_id"), "customer_id")
        .crossJoin(F.broadcast(silver.observation_date))
        .select(
            "customer_id",
            F.datediff("observation_date", F.to_date("last")).alias("recency"),
            "order_count",
            divide("disc", "price", 6, 10).alias("discount_proxy"),
        )
    )


def rfm_total_spend(silver: Silver, tiles: int = 5) -> DataFrame:
    """RFM scores from headers alone, monetary = Σ totaldue."""
    per_customer = (
        silver.order_header.groupBy("customer_id")
        .agg(F.max("orderdate").alias("last"), F.count(F.lit(1)).alias("frequency"),
             F.sum("totaldue").alias("monetary"))
        .join(silver.customer.select("customer_id"), "customer_id")
        .crossJoin(F.broadcast(silver.observation_date))
        .select("customer_id",
                F.datediff("observation_date", F.to_date("last")).alias("recency"),
                "frequency", F.col("monetary").cast("decimal(29,4)").alias("monetary"))
    )
    s = equal_count_tiles(per_customer, "customer_id", {"recency": "r_tile", "frequency": "f_score", "monetary": "m_score"}, tiles)
    r = (F.lit(tiles + 1) - F.col("r_tile")).cast("int")
    return s.select(
        "customer_id", F.col("recency").cast("int"), "frequency", "monetary",
        r.alias("r_score"), "f_score", "m_score",
        F.concat(r.cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias("rfm_score"),
    )


def time_to_ship(silver: Silver) -> DataFrame:
    return silver.order_header.select(
        "salesorder_id", F.datediff(F.to_date("shipdate"), F.to_date("orderdate")).alias("days_to_ship")
    )


def yearly_sales(silver: Silver) -> DataFrame:
    g = silver.order_header.groupBy(F.year("orderdate").alias("order_year")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("totaldue").alias("total_revenue")
    )
    return g.select(
        "order_year", "order_count",
        F.col("total_revenue").cast("decimal(29,4)").alias("total_revenue"),
        divide("total_revenue", "order_count", 4, 29).alias("avg_order_value"),
    )


def time_to_second_purchase(silver: Silver) -> DataFrame:
    """Days from the first to the second distinct purchase day per customer.

    Distinct (customer, day) rows are reduced map-side; the two smallest
    days per customer come from one aggregate, never a per-customer sort.
    """
    days = silver.order_header.select("customer_id", F.to_date("orderdate").alias("d")).distinct()
    first = days.groupBy("customer_id").agg(F.min("d").alias("first_order_date"))
    second = (
        days.join(first, "customer_id")
        .filter(F.col("d") > F.col("first_order_date"))
        .groupBy("customer_id", "first_order_date")
        .agg(F.min("d").alias("second_order_date"))
    )
    return second.select(
        "customer_id", "first_order_date", "second_order_date",
        F.datediff("second_order_date", "first_order_date").alias("days_to_second"),
    )


def cohort_assignment(silver: Silver) -> DataFrame:
    """Month of each ordering customer id's first order."""
    return silver.order_header.groupBy("customer_id").agg(
        F.trunc(F.min("orderdate"), "month").alias("cohort_month")
    ).select("customer_id", F.to_date("cohort_month").alias("cohort_month"))


def cohort_sizes(silver: Silver) -> DataFrame:
    return cohort_assignment(silver).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))


def order_value_percentiles(silver: Silver, percentiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of amount due (rank error about 1/accuracy)."""
    q = silver.order_header.agg(
        F.percentile_approx(F.col("totaldue").cast("double"), list(percentiles), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("percentile"), F.col("v").alias("totaldue_value"))
    return q.select(F.inline(pairs))


def approx_buyers_by_month(silver: Silver, rsd: float = 0.01) -> DataFrame:
    return silver.order_header.groupBy(F.to_date(F.trunc("orderdate", "month")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers")
    )


