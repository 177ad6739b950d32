"""Gold star schema: dimensions with stable surrogate keys, facts, and their validation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import date_key, discount_amount, round_half_up
from cartwheel.operators.keys import assign_keys, scd1_merge
from cartwheel.operators.ranking import materialize, total_before
from cartwheel.operators.rules import count_rules, orphan_rows, union_all
from cartwheel.plans import btyd, customers
from cartwheel.plans.cohorts import fact_customer_cohort
from cartwheel.plans.silver import Silver


def _dimension(rows: DataFrame, natural_key: str, key_col: str, existing: DataFrame | None,
               load_ts: Column | None, refresh_update_time: bool = False, bounded: bool = False) -> DataFrame:
    """First load: keys by rank of the natural key. Later loads: type-1 merge into ``existing``.

    ``bounded`` marks a lookup of declared fixed size (see ``assign_keys``).
    """
    if existing is None:
        keyed = assign_keys(rows, [natural_key], key_col, bounded=bounded)
        return keyed.select(key_col, *rows.columns)
    merged = scd1_merge(existing, rows, [natural_key], key_col, load_ts, refresh_update_time, bounded=bounded)
    return merged.select(key_col, *rows.columns, "dwh_load_date", "dwh_update_date")


def territory_rows(silver: Silver) -> DataFrame:
    return silver.territory.select(
        "territory_id",
        F.col("name").alias("territory_name"),
        F.col("countryregioncode").alias("country_code"),
        F.col("group").alias("region_group"),
    )


def dim_territory(silver: Silver, existing: DataFrame | None = None, load_ts: Column | None = None) -> DataFrame:
    return _dimension(territory_rows(silver), "territory_id", "territory_key", existing, load_ts, bounded=True)


def product_rows(silver: Silver) -> DataFrame:
    sub = silver.productsubcategory.select(
        "productsubcategory_id", F.col("name").alias("subcategory_name"), "category_name"
    )
    p = silver.product.join(sub, "productsubcategory_id", "left")
    return p.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("productnumber").alias("product_number"),
        "category_name",
        "subcategory_name",
        "color",
        "size",
        F.col("productline").alias("product_line"),
        "class",
        "style",
        round_half_up("listprice", 2).alias("list_price"),
        round_half_up("standardcost", 2).alias("standard_cost"),
        F.col("daystomanufacture").alias("days_to_manufacture"),
        F.col("sellenddate").isNull().alias("is_active"),
    )


def dim_product(silver: Silver, existing: DataFrame | None = None, load_ts: Column | None = None) -> DataFrame:
    return _dimension(product_rows(silver), "product_id", "product_key", existing, load_ts, bounded=True)


def specialoffer_rows(silver: Silver) -> DataFrame:
    o = silver.specialoffer.crossJoin(F.broadcast(silver.observation_date))
    start, end = F.to_date("startdate"), F.to_date("enddate")
    return o.select(
        "specialoffer_id",
        F.col("description").alias("offer_description"),
        round_half_up("discountpct", 2, 5).alias("discount_pct"),
        F.col("type").alias("offer_type"),
        F.col("category").alias("offer_category"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.col("minqty").alias("min_qty"),
        F.col("maxqty").alias("max_qty"),
        F.coalesce(F.col("observation_date").between(start, end), F.lit(False)).alias("is_active"),
    )


def dim_specialoffer(silver: Silver, existing: DataFrame | None = None, load_ts: Column | None = None) -> DataFrame:
    return _dimension(specialoffer_rows(silver), "specialoffer_id", "specialoffer_key", existing, load_ts, bounded=True)


def salesreason_rows(silver: Silver) -> DataFrame:
    return silver.salesreason.select(
        "salesreason_id", F.col("name").alias("reason_name"), F.col("reasontype").alias("reason_type")
    )


def dim_salesreason(silver: Silver, existing: DataFrame | None = None, load_ts: Column | None = None) -> DataFrame:
    return _dimension(salesreason_rows(silver), "salesreason_id", "salesreason_key", existing, load_ts, bounded=True)


def customer_rows(silver: Silver, territories: DataFrame) -> DataFrame:
    """One row per customer with contact name, first e-mail, first address and territory key.

    The first e-mail and address per person come from ``min_by`` aggregates
    (one row per person), so no per-person window or fan-out is needed.
    """
    email = silver.emailaddress.groupBy("businessentity_id").agg(
        F.min_by("emailaddress", "emailaddress_id").alias("email_address")
    )
    addr_cols = ["addressline1", "addressline2", "city", "stateprovince_name", "countryregioncode", "postalcode"]
    address = silver.personaddress.groupBy("businessentity_id").agg(
        F.min_by(F.struct(*addr_cols), "address_id").alias("a")
    )
    person = silver.person.select(
        F.col("businessentity_id").alias("person_id"), "firstname", "lastname", "persontype"
    )
    contacts = person.join(email.withColumnRenamed("businessentity_id", "person_id"), "person_id", "left").join(
        address.withColumnRenamed("businessentity_id", "person_id"), "person_id", "left"
    )
    accounts = silver.customer.select("customer_id", "person_id", "territory_id")
    # Accounts without a person stay out of the join, where they would all meet in one task.
    c = (
        accounts.where(F.col("person_id").isNotNull()).join(contacts, "person_id", "left")
        .unionByName(accounts.where(F.col("person_id").isNull()), allowMissingColumns=True)
        .join(territories.select("territory_id", "territory_key"), "territory_id", "left")
    )
    name = F.concat(F.coalesce("firstname", F.lit("")), F.lit(" "), F.coalesce("lastname", F.lit("")))
    return c.select(
        "customer_id",
        "person_id",
        name.alias("customer_name"),
        F.col("persontype").alias("person_type"),
        "email_address",
        F.col("a.addressline1").alias("address_line1"),
        F.col("a.addressline2").alias("address_line2"),
        F.col("a.city").alias("city"),
        F.col("a.stateprovince_name").alias("state_province"),
        F.col("a.countryregioncode").alias("country"),
        F.col("a.postalcode").alias("postal_code"),
        "territory_key",
    )


def dim_customer(silver: Silver, territories: DataFrame | None = None, existing: DataFrame | None = None,
                 load_ts: Column | None = None) -> DataFrame:
    territories = territories if territories is not None else dim_territory(silver)
    return _dimension(customer_rows(silver, territories), "customer_id", "customer_key", existing, load_ts,
                      refresh_update_time=True)


class Dimensions:
    """The five merged dimensions of one load, built once and shared by the facts."""

    def __init__(self, territory: DataFrame, product: DataFrame, specialoffer: DataFrame,
                 salesreason: DataFrame, customer: DataFrame):
        self.territory = territory
        self.product = product
        self.specialoffer = specialoffer
        self.salesreason = salesreason
        self.customer = customer

    @classmethod
    def first_load(cls, silver: Silver) -> "Dimensions":
        t = dim_territory(silver)
        return cls(t, dim_product(silver), dim_specialoffer(silver), dim_salesreason(silver), dim_customer(silver, t))


SALES_COLUMNS = (
    "sales_key", "salesorder_id", "salesorderdetail_id", "order_date_key", "due_date_key", "ship_date_key", "customer_key",
    "product_key", "territory_key", "specialoffer_key", "order_number", "purchase_order_number", "order_quantity",
    "currency_code", "exchange_rate", "unit_price", "unit_discount", "line_total", "discount_amount", "cost_amount",
    "gross_profit", "subtotal", "tax_amount", "freight", "total_due", "is_online_order", "order_status",
)


def sales_order_part(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """The sales fact's columns that a line takes from its order, for silver order headers."""
    known = orders.join(dims.customer.select("customer_id", "customer_key"), "customer_id", "left").join(
        dims.territory.select("territory_id", "territory_key"), "territory_id", "left"
    )
    return known.select(
        "salesorder_id",
        date_key("orderdate").alias("order_date_key"),
        date_key("duedate").alias("due_date_key"),
        date_key("shipdate").alias("ship_date_key"),
        "customer_key",
        "territory_key",
        F.col("salesordernumber").alias("order_number"),
        F.col("purchaseordernumber").alias("purchase_order_number"),
        round_half_up("subtotal", 2).alias("subtotal"),
        round_half_up("taxamt", 2).alias("tax_amount"),
        round_half_up("freight", 2).alias("freight"),
        round_half_up("totaldue", 2).alias("total_due"),
        F.col("onlineorderflag").alias("is_online_order"),
        F.col("status").alias("order_status"),
    )


def sales_line_part(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """The sales fact's columns of the lines themselves, for silver order lines."""
    known = lines.join(dims.product.select("product_id", "product_key", "standard_cost"), "product_id", "left").join(
        dims.specialoffer.select("specialoffer_id", "specialoffer_key"), "specialoffer_id", "left"
    )
    cost = F.col("orderqty") * F.coalesce(F.col("standard_cost"), F.lit(0))
    return known.select(
        "salesorder_id",
        "salesorderdetail_id",
        "product_key",
        "specialoffer_key",
        F.col("orderqty").cast("int").alias("order_quantity"),
        F.lit("USD").alias("currency_code"),
        F.lit(1).cast("decimal(10,6)").alias("exchange_rate"),
        round_half_up("unitprice", 2).alias("unit_price"),
        round_half_up("unitpricediscount", 2).alias("unit_discount"),
        round_half_up("linetotal", 2).alias("line_total"),
        round_half_up(discount_amount(), 2).alias("discount_amount"),
        round_half_up(cost, 2).alias("cost_amount"),
        round_half_up(F.col("linetotal") - cost, 2).alias("gross_profit"),
    )


def fact_sales(silver: Silver, dims: Dimensions) -> DataFrame:
    """Line-grain sales fact with date keys, dimension keys and money rounded to 2 places.

    Customer and territory keys are looked up once per order, before the
    orders meet their lines, so the line-level join is a single join on the
    order id; product and offer lookups are small dimension joins. Sales keys
    number the lines by order and line id: only the orders' line counts are
    ranked over all tasks, and lines are numbered within their order.
    """
    sizes = (
        silver.order_detail.groupBy("salesorder_id").agg(F.count(F.lit(1)).alias("lines"))
        .join(silver.order_header.select("salesorder_id"), "salesorder_id")
    )
    starts = total_before(sizes, [F.col("salesorder_id")], "lines", "lines_before").drop("lines")
    in_order = Window.partitionBy("salesorder_id").orderBy("salesorderdetail_id")
    orders = sales_order_part(silver.order_header, dims).join(starts, "salesorder_id")
    lines = sales_line_part(silver.order_detail, dims).withColumn("line_number", F.row_number().over(in_order))
    return lines.join(orders, "salesorder_id").withColumn("sales_key", F.col("lines_before") + F.col("line_number")).select(*SALES_COLUMNS)


def fact_salesreason(silver: Silver, sales: DataFrame, reasons: DataFrame) -> DataFrame:
    """Each order's distinct reasons attached to its lowest sales key."""
    first_line = sales.groupBy("salesorder_id").agg(F.min("sales_key").alias("sales_key"))
    return (
        silver.orderreason.select("salesorder_id", "salesreason_id").distinct()
        .join(first_line, "salesorder_id")
        .join(reasons.select("salesreason_id", "salesreason_key"), "salesreason_id")
        .select("sales_key", "salesreason_key")
    )


def _snapshot_key(snapshot: Column, customer_key: Column) -> Column:
    """A distinct bigint per (snapshot date, customer key)."""
    return date_key(snapshot).cast("bigint") * F.lit(10_000_000_000) + customer_key.cast("bigint")


def fact_customer_analytics(silver: Silver, customers_dim: DataFrame) -> DataFrame:
    m = customers.shared_customer_metrics(silver)
    value = customers.customer_value_from(m)
    share = customers.customer_contribution_from(m, customers.contribution_totals(silver))
    activity = customers.customer_activity_from(m)
    segments = customers.rfm_segments_from(customers.rfm_scores_from(m))
    keys = customers_dim.select("customer_id", "customer_key")
    j = (
        segments.join(keys, "customer_id")
        .join(value, "customer_id")
        .join(share, "customer_id")
        .join(activity, "customer_id")
        .crossJoin(F.broadcast(silver.observation_date))
    )
    return j.select(
        _snapshot_key(F.col("observation_date"), F.col("customer_key")).alias("customer_analytics_key"),
        F.col("customer_key").cast("int").alias("customer_key"),
        F.col("observation_date").alias("snapshot_date"),
        "total_revenue", "total_orders", "total_quantity", "avg_order_value", "gross_profit", "profit_margin",
        "revenue_contribution", "profit_contribution", "historical_clv_proxy", "historical_lifetime_profit",
        "first_order_date", "last_order_date", "days_since_last_purchase", "product_diversity",
        "category_diversity", "avg_days_between_purchases", "recency", "frequency", "monetary",
        "r_score", "f_score", "m_score", "rfm_score", "customer_segment",
    )


def fact_customer_btyd_inputs(silver: Silver, customers_dim: DataFrame,
                              holdout_days: int = btyd.HOLDOUT_DAYS) -> DataFrame:
    cal = btyd.btyd_calibration(silver, holdout_days)
    hold = btyd.btyd_holdout(silver, holdout_days)
    keys = customers_dim.select("customer_id", "customer_key")
    j = (
        cal.join(keys, "customer_id")
        .join(hold, "customer_id", "left")
        .crossJoin(F.broadcast(silver.observation_date))
    )
    return j.select(
        _snapshot_key(F.col("observation_date"), F.col("customer_key")).alias("btyd_key"),
        F.col("customer_key").cast("int").alias("customer_key"),
        "observation_date",
        F.lit(holdout_days).alias("duration_holdout"),
        "frequency", "recency", "T", "monetary_value", "frequency_holdout",
    )


class GoldTables:
    """Every gold table of one first load, built lazily from one set of silver plans unless given."""

    def __init__(self, silver: Silver | None, dims: Dimensions | None = None, facts: dict[str, DataFrame] | None = None):
        self.silver = silver
        self.dims = dims or Dimensions.first_load(silver)
        self._memo: dict[str, DataFrame] = dict(facts or {})

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def fact_sales(self) -> DataFrame:
        return self._get("fact_sales", lambda: materialize(fact_sales(self.silver, self.dims)))

    @property
    def fact_salesreason(self) -> DataFrame:
        return self._get("fact_salesreason",
                         lambda: fact_salesreason(self.silver, self.fact_sales, self.dims.salesreason))

    @property
    def fact_customer_analytics(self) -> DataFrame:
        return self._get("fact_customer_analytics",
                         lambda: fact_customer_analytics(self.silver, self.dims.customer))

    @property
    def fact_customer_cohort(self) -> DataFrame:
        return self._get("fact_customer_cohort", lambda: fact_customer_cohort(self.silver))

    @property
    def fact_customer_btyd_inputs(self) -> DataFrame:
        return self._get("fact_customer_btyd_inputs",
                         lambda: fact_customer_btyd_inputs(self.silver, self.dims.customer))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_territory": self.dims.territory,
            "dim_product": self.dims.product,
            "dim_specialoffer": self.dims.specialoffer,
            "dim_salesreason": self.dims.salesreason,
            "dim_customer": self.dims.customer,
            "fact_sales": self.fact_sales,
            "fact_salesreason": self.fact_salesreason,
            "fact_customer_analytics": self.fact_customer_analytics,
            "fact_customer_cohort": self.fact_customer_cohort,
            "fact_customer_btyd_inputs": self.fact_customer_btyd_inputs,
        }


# Validation rules over the gold tables -------------------------------------------------------

def gold_null_checks(g: GoldTables) -> DataFrame:
    def nulls(table, df, cols):
        return count_rules(df, [(f"{table} - NULL {c}", F.col(c).isNull()) for c in cols])
    return union_all([
        nulls("fact_sales", g.fact_sales,
              ["customer_key", "product_key", "territory_key", "specialoffer_key", "order_date_key", "due_date_key"]),
        nulls("fact_customer_analytics", g.fact_customer_analytics,
              ["customer_key", "snapshot_date", "rfm_score", "customer_segment"]),
        nulls("fact_customer_cohort", g.fact_customer_cohort, ["cohort_month"]),
        nulls("fact_customer_btyd_inputs", g.fact_customer_btyd_inputs, ["customer_key"]),
    ])


def _orphan_count(name: str, child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    orphans = orphan_rows(child.select(col), parent, [col], [parent_col], null_is_orphan=True)
    return orphans.agg(F.count(F.lit(1)).alias("orphan_count")).select(F.lit(name).alias("check_name"), "orphan_count")


def gold_orphan_checks(g: GoldTables) -> DataFrame:
    d = g.dims
    return union_all([
        _orphan_count("fact_sales → dim_customer", g.fact_sales, "customer_key", d.customer, "customer_key"),
        _orphan_count("fact_sales → dim_product", g.fact_sales, "product_key", d.product, "product_key"),
        _orphan_count("fact_sales → dim_territory", g.fact_sales, "territory_key", d.territory, "territory_key"),
        _orphan_count("fact_sales → dim_specialoffer", g.fact_sales, "specialoffer_key", d.specialoffer,
                      "specialoffer_key"),
        _orphan_count("fact_salesreason → fact_sales", g.fact_salesreason, "sales_key", g.fact_sales, "sales_key"),
        _orphan_count("fact_salesreason → dim_salesreason", g.fact_salesreason, "salesreason_key", d.salesreason,
                      "salesreason_key"),
        _orphan_count("fact_customer_analytics → dim_customer", g.fact_customer_analytics, "customer_key",
                      d.customer, "customer_key"),
        _orphan_count("fact_customer_btyd_inputs → dim_customer", g.fact_customer_btyd_inputs, "customer_key",
                      d.customer, "customer_key"),
    ])


def _duplicate_count(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_count")).select(
        F.lit(name).alias("check_name"), "duplicate_count"
    )


def gold_duplicate_checks(g: GoldTables) -> DataFrame:
    d = g.dims
    return union_all([
        _duplicate_count("dim_territory - duplicate territory_id", d.territory, ["territory_id"]),
        _duplicate_count("dim_product - duplicate product_id", d.product, ["product_id"]),
        _duplicate_count("dim_customer - duplicate customer_id", d.customer, ["customer_id"]),
        _duplicate_count("dim_specialoffer - duplicate specialoffer_id", d.specialoffer, ["specialoffer_id"]),
        _duplicate_count("dim_salesreason - duplicate salesreason_id", d.salesreason, ["salesreason_id"]),
        _duplicate_count("fact_sales - duplicate (salesorder_id + salesorderdetail_id)", g.fact_sales,
                         ["salesorder_id", "salesorderdetail_id"]),
        _duplicate_count("fact_customer_analytics - duplicate (customer_key + snapshot_date)",
                         g.fact_customer_analytics, ["customer_key", "snapshot_date"]),
        _duplicate_count("fact_customer_cohort - duplicate (cohort_month + period_number)",
                         g.fact_customer_cohort, ["cohort_month", "period_number"]),
        _duplicate_count("fact_customer_btyd_inputs - duplicate (customer_key + observation_date)",
                         g.fact_customer_btyd_inputs, ["customer_key", "observation_date"]),
    ])


def _outside(c: str, lo: int, hi: int) -> Column:
    return ~F.col(c).between(lo, hi)


def customer_analytics_checks(fact: DataFrame) -> DataFrame:
    c = F.col
    return count_rules(fact, [
        ("analytics - total_revenue < 0", c("total_revenue") < 0),
        ("analytics - total_orders <= 0", c("total_orders") <= 0),
        ("analytics - total_quantity < 0", c("total_quantity") < 0),
        ("analytics - avg_order_value < 0", c("avg_order_value") < 0),
        ("analytics - recency < 0", c("recency") < 0),
        ("analytics - frequency < 0", c("frequency") < 0),
        ("analytics - monetary <= 0", c("monetary") <= 0),
        ("analytics - r_score out of range 1-5", _outside("r_score", 1, 5)),
        ("analytics - f_score out of range 1-5", _outside("f_score", 1, 5)),
        ("analytics - m_score out of range 1-5", _outside("m_score", 1, 5)),
        ("analytics - rfm_score length != 3", F.length(F.rtrim(c("rfm_score"))) != 3),
        ("analytics - last_order_date < first_order_date", c("last_order_date") < c("first_order_date")),
    ])


def cohort_checks(fact: DataFrame) -> DataFrame:
    c = F.col
    return count_rules(fact, [
        ("cohort - cohort_size <= 0", c("cohort_size") <= 0),
        ("cohort - active_customers > cohort_size", c("active_customers") > c("cohort_size")),
        ("cohort - retention_rate < 0", c("retention_rate") < 0),
        ("cohort - retention_rate > 1", c("retention_rate") > 1),
        ("cohort - cohort_revenue < 0", c("cohort_revenue") < 0),
        ("cohort - period_number < 0", c("period_number") < 0),
    ])


def btyd_checks(fact: DataFrame) -> DataFrame:
    c = F.col
    return count_rules(fact, [
        ("btyd - frequency < 0", c("frequency") < 0),
        ("btyd - recency < 0", c("recency") < 0),
        ("btyd - T < 0", c("T") < 0),
        ("btyd - T < recency", c("T") < c("recency")),
        ("btyd - monetary_value <= 0", c("monetary_value") <= 0),
        ("btyd - frequency_holdout < 0", c("frequency_holdout") < 0),
        ("btyd - duration_holdout <= 0", c("duration_holdout") <= 0),
    ])


def sales_fact_checks(fact: DataFrame) -> DataFrame:
    c = F.col
    return count_rules(fact, [
        ("fact_sales - line_total <= 0", c("line_total") <= 0),
        ("fact_sales - unit_price <= 0", c("unit_price") <= 0),
        ("fact_sales - order_quantity <= 0", c("order_quantity") <= 0),
        ("fact_sales - discount_amount < 0", c("discount_amount") < 0),
        ("fact_sales - ship_date_key < order_date_key", c("ship_date_key") < c("order_date_key")),
        ("fact_sales - due_date_key < order_date_key", c("due_date_key") < c("order_date_key")),
        ("fact_sales - cost_amount < 0", c("cost_amount") < 0),
        ("fact_sales - gross_profit != line_total - cost_amount (tolerance ±0.01)",
         F.abs(c("gross_profit") - (c("line_total") - c("cost_amount"))) > 0.01),
    ])


def _count_row(name: str, df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias)).select(F.lit(name).alias("gold_table"), alias)


def gold_row_reconcile(g: GoldTables) -> DataFrame:
    s = g.silver
    pairs = [
        ("dim_territory", g.dims.territory, s.territory),
        ("dim_product", g.dims.product, s.product),
        ("dim_specialoffer", g.dims.specialoffer, s.specialoffer),
        ("dim_salesreason", g.dims.salesreason, s.salesreason),
        ("dim_customer", g.dims.customer, s.customer),
        ("fact_sales", g.fact_sales, s.order_detail),
        ("fact_salesreason", g.fact_salesreason, s.orderreason),
        ("fact_customer_analytics", g.fact_customer_analytics, s.customer),
        ("fact_customer_cohort", g.fact_customer_cohort, None),
        ("fact_customer_btyd_inputs", g.fact_customer_btyd_inputs, None),
    ]
    rows = []
    for name, gold, silver in pairs:
        gold_count = _count_row(name, gold, "gold_rows")
        if silver is None:
            rows.append(gold_count.withColumn("silver_rows", F.lit(None).cast("bigint")))
        else:
            rows.append(gold_count.join(_count_row(name, silver, "silver_rows"), "gold_table"))
    return union_all(rows).select(
        "gold_table", "gold_rows", "silver_rows", (F.col("gold_rows") - F.col("silver_rows")).alias("diff")
    )
