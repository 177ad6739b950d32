"""Customer value, contribution, activity, RFM scores and segments.

The shared plan aggregates order lines to one row per order before any
customer-level work, so a store account with many large orders is reduced
map-side, and joins lines to their orders only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import divide, line_cost, line_total, round_half_up
from cartwheel.operators.ranking import materialize
from cartwheel.operators.selection import equal_count_tiles
from cartwheel.plans.silver import Silver


def costed_lines(silver: Silver) -> DataFrame:
    """Silver lines with L (line total) and K (qty × standard cost, null for unknown products)."""
    products = silver.product.select("product_id", "standardcost", "productsubcategory_id")
    return (
        silver.order_detail.select("salesorder_id", "salesorderdetail_id", "product_id", "specialoffer_id",
                                   "orderqty", "unitprice", "unitpricediscount")
        .join(products, "product_id", "left")
        .withColumns({"L": line_total(), "K": line_cost()})
    )


def order_totals(silver: Silver) -> DataFrame:
    """One row per order that has lines: ΣL, ΣK (known costs), Σqty and Σ(L − K) over known costs."""
    return costed_lines(silver).groupBy("salesorder_id").agg(
        F.sum("L").alias("revenue"),
        F.sum("K").alias("cost"),
        F.sum("orderqty").alias("quantity"),
        F.sum(F.when(F.col("K").isNotNull(), F.col("L") - F.col("K"))).alias("known_profit"),
    )


def order_product_lines(silver: Silver) -> DataFrame:
    """Lines reduced to one row per (order, product), joined to their order's customer.

    The reduction runs map-side before the only line-level join, so every
    customer measure below is computed from this one shuffle.
    """
    per_pair = costed_lines(silver).groupBy("salesorder_id", "product_id").agg(
        F.sum("L").alias("revenue"),
        F.sum("K").alias("cost"),
        F.sum("orderqty").alias("quantity"),
        F.first("productsubcategory_id", ignorenulls=True).alias("subcategory"),
    )
    orders = silver.order_header.select("salesorder_id", "customer_id")
    return per_pair.join(orders, "salesorder_id")


def customer_order_dates(silver: Silver) -> DataFrame:
    """Per customer id of the orders: first and last order date and distinct order days."""
    return silver.order_header.groupBy("customer_id").agg(
        F.to_date(F.min("orderdate")).alias("first_order_date"),
        F.to_date(F.max("orderdate")).alias("last_order_date"),
        F.countDistinct(F.to_date("orderdate")).alias("order_days"),
    )


def buyers(silver: Silver) -> DataFrame:
    """Known customers with at least one order."""
    ids = silver.order_header.select("customer_id").distinct()
    return silver.customer.select("customer_id").join(ids, "customer_id")


def shared_customer_metrics(silver: Silver) -> DataFrame:
    """``customer_metrics`` written once, for plans that read it in several branches."""
    return materialize(customer_metrics(silver))


def customer_metrics(silver: Silver) -> DataFrame:
    """Unrounded value, activity and breadth metrics per buying customer."""
    pairs = order_product_lines(silver)
    value = (
        pairs.groupBy("customer_id", "salesorder_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"), F.sum("quantity").alias("quantity"))
        .groupBy("customer_id")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("cost").alias("total_cost"),
        )
    )
    breadth = (
        pairs.groupBy("customer_id", "product_id")
        .agg(F.first("subcategory", ignorenulls=True).alias("subcategory"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("product_diversity"),
             F.countDistinct("subcategory").alias("category_diversity"))
    )
    m = (
        silver.customer.select("customer_id")
        .join(customer_order_dates(silver), "customer_id")
        .join(value, "customer_id", "left")
        .join(breadth, "customer_id", "left")
        .crossJoin(F.broadcast(silver.observation_date))
    )
    return m.select(
        "customer_id",
        "total_revenue",
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        "total_quantity",
        (F.col("total_revenue") - F.col("total_cost")).alias("gross_profit"),
        "first_order_date",
        "last_order_date",
        F.datediff("observation_date", "last_order_date").alias("days_since_last_purchase"),
        F.coalesce("product_diversity", F.lit(0)).alias("product_diversity"),
        F.coalesce("category_diversity", F.lit(0)).alias("category_diversity"),
        "order_days",
    )


def customer_value_from(m: DataFrame) -> DataFrame:
    rev, gp = F.col("total_revenue"), F.col("gross_profit")
    positive = rev > 0
    return m.select(
        "customer_id",
        round_half_up(rev, 2).alias("total_revenue"),
        F.col("total_orders").cast("int").alias("total_orders"),
        F.col("total_quantity").cast("int").alias("total_quantity"),
        F.when(F.col("total_orders") > 0, divide(rev, F.col("total_orders"), 2))
        .otherwise(F.lit(0)).cast("decimal(18,2)").alias("avg_order_value"),
        round_half_up(gp, 2).alias("gross_profit"),
        F.when(positive, divide(gp, rev, 6, 10)).otherwise(F.lit(0)).cast("decimal(10,6)").alias("profit_margin"),
        F.when(positive, round_half_up(rev, 2)).otherwise(F.lit(0)).cast("decimal(18,2)").alias("historical_clv_proxy"),
        F.when(positive, round_half_up(gp, 2)).otherwise(F.lit(0)).cast("decimal(18,2)").alias("historical_lifetime_profit"),
    )


def customer_value(silver: Silver) -> DataFrame:
    return customer_value_from(customer_metrics(silver))


def contribution_totals(silver: Silver) -> DataFrame:
    """One row: TR = ΣL over all silver lines, TP = Σ(L − K) over lines with a known product."""
    return costed_lines(silver).agg(
        F.sum("L").alias("TR"),
        F.sum(F.when(F.col("K").isNotNull(), F.col("L") - F.col("K"))).alias("TP"),
    )


def customer_contribution_from(m: DataFrame, totals: DataFrame) -> DataFrame:
    positive = F.col("total_revenue") > 0
    j = m.crossJoin(F.broadcast(totals))
    return j.select(
        "customer_id",
        F.when(positive, divide("total_revenue", "TR", 6, 10)).otherwise(F.lit(0))
        .cast("decimal(10,6)").alias("revenue_contribution"),
        F.when(positive, divide("gross_profit", "TP", 6, 10)).otherwise(F.lit(0))
        .cast("decimal(10,6)").alias("profit_contribution"),
    )


def customer_contribution(silver: Silver) -> DataFrame:
    return customer_contribution_from(customer_metrics(silver), contribution_totals(silver))


def customer_activity_from(m: DataFrame) -> DataFrame:
    span = F.datediff("last_order_date", "first_order_date")
    gap = F.when(F.col("order_days") > 1, divide(span, F.col("order_days") - 1, 2, 10))
    return m.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        F.col("days_since_last_purchase").cast("int"),
        F.col("product_diversity").cast("int"),
        F.col("category_diversity").cast("int"),
        gap.cast("decimal(10,2)").alias("avg_days_between_purchases"),
    )


def customer_activity(silver: Silver) -> DataFrame:
    return customer_activity_from(customer_metrics(silver))


def rfm_scores_from(m: DataFrame, tiles: int = 5) -> DataFrame:
    """Equal-count tiles of recency (reversed), frequency and monetary value."""
    base = m.select(
        "customer_id",
        F.col("days_since_last_purchase").cast("int").alias("recency"),
        F.col("total_orders").cast("int").alias("frequency"),
        F.when(F.col("total_orders") > 0, divide("total_revenue", "total_orders", 6, 24))
        .otherwise(F.lit(0)).cast("decimal(24,6)").alias("monetary6"),
    )
    scored = equal_count_tiles(base, "customer_id", {"recency": "r_tile", "frequency": "f_score", "monetary6": "m_score"}, tiles)
    r = (F.lit(tiles + 1) - F.col("r_tile")).cast("int")
    return scored.select(
        "customer_id", "recency", "frequency",
        round_half_up("monetary6", 2).alias("monetary"),
        r.alias("r_score"), "f_score", "m_score",
        F.concat(r.cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias("rfm_score"),
    )


def rfm_scores(silver: Silver) -> DataFrame:
    return rfm_scores_from(customer_metrics(silver))


# Segment rules in priority order: (name, r range, f range, m range), ranges inclusive.
SEGMENT_RULES: tuple[tuple[str, tuple[int, int], tuple[int, int], tuple[int, int]], ...] = (
    ("Champions", (5, 5), (5, 5), (4, 5)),
    ("Loyal Customers", (4, 5), (4, 5), (4, 5)),
    ("Potential Loyalists", (5, 5), (3, 4), (1, 5)),
    ("Recent Customers", (5, 5), (1, 2), (1, 5)),
    ("Cannot Lose Them", (2, 3), (4, 5), (4, 5)),
    ("Needs Attention", (2, 3), (2, 3), (1, 5)),
    ("Price Sensitive", (1, 5), (3, 5), (1, 2)),
    ("About To Sleep", (1, 2), (3, 5), (1, 5)),
    ("Hibernating", (1, 2), (1, 2), (1, 5)),
    ("Lost Customers", (1, 1), (1, 1), (1, 5)),
)
DEFAULT_SEGMENT = "Others"


def segment_of(r, f, m, rules=SEGMENT_RULES, default=DEFAULT_SEGMENT):
    """First matching rule's name as a Column expression, else ``default``."""
    expr = None
    for name, (r0, r1), (f0, f1), (m0, m1) in rules:
        cond = r.between(r0, r1) & f.between(f0, f1) & m.between(m0, m1)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def rfm_segments_from(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "customer_segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    )


def rfm_segments(silver: Silver) -> DataFrame:
    return rfm_segments_from(rfm_scores(silver))


def segment_revenue(silver: Silver) -> DataFrame:
    """Customers and revenue per RFM segment."""
    m = shared_customer_metrics(silver)
    seg = rfm_segments_from(rfm_scores_from(m)).select("customer_id", "customer_segment")
    return (
        seg.join(m.select("customer_id", "total_revenue"), "customer_id")
        .groupBy("customer_segment")
        .agg(F.count(F.lit(1)).alias("customers"),
             F.sum("total_revenue").cast("decimal(38,6)").alias("revenue"))
    )


def segment_profit_retention(silver: Silver) -> DataFrame:
    m = shared_customer_metrics(silver)
    seg = rfm_segments_from(rfm_scores_from(m)).select("customer_id", "customer_segment")
    g = (
        seg.join(m.select("customer_id", "gross_profit", "total_orders"), "customer_id")
        .groupBy("customer_segment")
        .agg(F.count(F.lit(1)).alias("customers"),
             F.sum("gross_profit").alias("gross_profit"),
             F.count_if(F.col("total_orders") >= 2).alias("repeaters"))
    )
    return g.select(
        "customer_segment", "customers",
        F.col("gross_profit").cast("decimal(38,6)").alias("gross_profit"),
        divide("gross_profit", "customers", 2).alias("profit_per_customer"),
        divide("repeaters", "customers", 6, 10).alias("repeat_rate"),
    )


def segment_distribution_from(analytics: DataFrame) -> DataFrame:
    counts = analytics.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customer_count"))
    total = analytics.agg(F.count(F.lit(1)).alias("_all"))
    return counts.crossJoin(F.broadcast(total)).select(
        "customer_segment", "customer_count",
        divide(F.col("customer_count") * 100, "_all", 2, 5).alias("pct_of_total"),
    )


def revenue_concentration(silver: Silver, tiles: int = 10) -> DataFrame:
    """Customers in equal-count revenue deciles (1 = top) with revenue share and cumulative share."""
    m = customer_metrics(silver).select(
        "customer_id", F.coalesce("total_revenue", F.lit(0)).cast("decimal(37,6)").alias("rev")
    )
    tiled = equal_count_tiles(m.withColumn("loss", -F.col("rev")), "customer_id", {"loss": "decile"}, tiles)
    per = tiled.groupBy("decile").agg(F.count(F.lit(1)).alias("customers"), F.sum("rev").alias("revenue"))
    # At most ``tiles`` rows: the running share is a window over a bounded table.
    w_all = Window.partitionBy(F.lit(1))
    w_run = w_all.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("revenue").over(w_all)
    return per.select(
        "decile", "customers",
        F.col("revenue").cast("decimal(38,6)").alias("revenue"),
        divide(F.col("revenue"), total, 6, 10).alias("revenue_share"),
        divide(F.sum("revenue").over(w_run), total, 6, 10).alias("cumulative_share"),
    )
