"""Sales measures at every level of the calendar, region and product hierarchies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.ranking import spread
from cartwheel.plans.sales import order_lines
from cartwheel.plans.silver import Silver

PERIOD = ["period_level", "period_start"]
REGION = ["region_level", "region_group", "territory_id"]
PRODUCT = ["product_level", "category_name", "productsubcategory_id"]
SUMS = ["revenue", "cost", "quantity"]


def _levels(names: list[str], *members: tuple[Column, ...]) -> Column:
    """One struct for each level of a hierarchy; its members above the level are null."""
    return F.explode(F.array(*[F.struct(*[c.alias(n) for c, n in zip(m, names)]) for m in members])).alias("_level")


def _first_purchases(region: list[str]) -> list[Column]:
    """For each period level, 1 on a customer's first row with its region, product and period, else 0.

    Ordered by region and month, rows of one member follow each other, so a
    row is the first one if the row before it has another member.
    """
    ordered = Window.partitionBy("customer_id", *PRODUCT).orderBy(*region, "month")
    members = [F.struct(F.lit(0), *region), F.struct(F.year("month"), *region), F.struct("month", *region)]
    return [(~F.lag(m).over(ordered).eqNullSafe(m)).cast("bigint") for m in members]


def sales_kpi_cube(silver: Silver) -> DataFrame:
    """Revenue, profit, quantity, orders and customers for each combination of levels and members.

    Lines are reduced to one row per order and product member, then to one per
    customer, product member, territory and month. There, a customer counts on
    the first of its rows with a member. So all measures are sums, and only
    the few totals by product member, territory and month are repeated for the
    levels of calendar and region. Profit takes the cost of unknown products as 0.
    """
    def total(df: DataFrame, keys: list[str], *more: str) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in (*SUMS, *more)])

    order = ["salesorder_id", "customer_id", "territory_id", "month"]
    lines = order_lines(silver, ["customer_id", "territory_id", "orderdate"]).select(
        "salesorder_id", "customer_id", "territory_id", F.to_date(F.trunc("orderdate", "month")).alias("month"), "productsubcategory_id",
        F.col("L").alias("revenue"), F.col("K").alias("cost"), F.col("orderqty").cast("bigint").alias("quantity"),
    )
    categories = silver.productsubcategory.select("productsubcategory_id", "category_name")
    rows = total(lines, [*order, "productsubcategory_id"]).join(categories, "productsubcategory_id", "left")

    none_text, none_id, none_day = F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("date")
    category, subcategory = F.col("category_name"), F.col("productsubcategory_id")
    products = _levels(
        PRODUCT,
        (F.lit("all"), none_text, none_id),
        (F.lit("category"), category, none_id),
        (F.lit("subcategory"), category, subcategory),
    )
    rows = total(rows.select(*order, *SUMS, products).select(*order, *SUMS, "_level.*"), [*order, *PRODUCT])

    groups = silver.territory.select("territory_id", F.col("group").alias("region_group"))
    rows = rows.join(groups, "territory_id", "left").withColumn("orders", F.lit(1))
    cell = [*PRODUCT, "territory_id", "region_group", "month"]
    rows = spread(total(rows, ["customer_id", *cell], "orders"), "customer_id", *PRODUCT)
    levels = {"all": [], "group": ["region_group"], "territory": ["region_group", "territory_id"]}
    counts = {f"{level}_{i}": first for level, region in levels.items() for i, first in enumerate(_first_purchases(region))}
    cells = total(rows.withColumns(counts), cell, "orders", *counts)

    region, territory = F.col("region_group"), F.col("territory_id")
    combined = [
        (F.lit(period), start, F.lit(level), *members, F.col(f"{level}_{i}"))
        for level, *members in (("all", none_text, none_id), ("group", region, none_id), ("territory", region, territory))
        for i, (period, start) in enumerate((("all", none_day), ("year", F.trunc("month", "year")), ("month", F.col("month"))))
    ]
    keys = [*PERIOD, *REGION, *PRODUCT]
    repeated = cells.select(*PRODUCT, *SUMS, "orders", _levels([*PERIOD, *REGION, "customers"], *combined))
    cube = total(repeated.select(*PRODUCT, *SUMS, "orders", "_level.*"), keys, "orders", "customers")
    return cube.select(
        *keys,
        F.col("revenue").cast("decimal(38,6)").alias("revenue"),
        (F.col("revenue") - F.coalesce("cost", F.lit(0))).cast("decimal(38,6)").alias("gross_profit"),
        "quantity",
        "orders",
        "customers",
    )
