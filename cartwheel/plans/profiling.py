"""Profiling of the raw extracts as they stand: nulls, keys, domains, ranges and orphans.

Every profile is one or two aggregates; counting several conditions of one
table happens in a single pass with ``count_if``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import divide, line_total
from cartwheel.operators.rules import repeated_keys, union_all
from cartwheel.sources.extracts import Extracts


def preview(df: DataFrame, order_by: list, n: int = 100) -> DataFrame:
    """First ``n`` rows in the given order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def preview_latest_orders(raw: Extracts, n: int = 100) -> DataFrame:
    h = raw["salesorderheader"].select("salesorder_id", "revisionnumber", "orderdate", "customer_id", "status", "totaldue")
    return preview(h, [F.col("orderdate").desc(), F.col("salesorder_id").desc(), F.col("revisionnumber").desc()], n)


def null_profile(df: DataFrame) -> DataFrame:
    """Rows and nulls per column, in column order, from one aggregate."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_total").cast("bigint").alias("total_rows"),
                 F.col(f"_n{i}").cast("bigint").alias("null_count"))
        for i, c in enumerate(df.columns)
    ]))
    return counts.select(rows)


def duplicate_keys(raw: Extracts) -> DataFrame:
    return repeated_keys(raw["salesorderdetail"], ["salesorder_id", "salesorderdetail_id"]).select(
        "salesorder_id", "salesorderdetail_id", F.col("occurrences").cast("bigint")
    )


def value_counts(df: DataFrame, cols: list[str], count_col: str = "row_count") -> DataFrame:
    """Frequency of each value (or value pair) exactly as stored; null is a group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


NAME_PARTS = ["title", "firstname", "middlename", "lastname", "suffix"]


def whitespace_audit(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """(key, column) pairs whose non-null text changes when blanks are stripped at either end."""
    stacked = df.select(
        key,
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])),
    )
    return stacked.filter(F.col("v").isNotNull() & (F.col("v") != F.trim("v"))).select(
        key, "column_name",
        F.char_length("v").alias("original_length"),
        F.char_length(F.trim("v")).alias("trimmed_length"),
    )


PERSON_TYPES = ["IN", "SC", "EM", "VC", "SP", "GC"]


def person_type_funnel(raw: Extracts) -> DataFrame:
    """Persons, linked customers, orders and revenue per exact person type.

    Headers are pre-reduced per customer (Σ totaldue) and per (customer,
    order) before meeting the persons, so a busy store account never
    gathers its orders into one row.
    """
    p = raw["person"].filter(F.col("persontype").isin(*PERSON_TYPES)).select("businessentity_id", "persontype")
    c = raw["salescustomer"].select("customer_id", "person_id")
    pc = p.join(c, p.businessentity_id == c.person_id, "left").select("businessentity_id", "persontype", "customer_id")
    due = raw["salesorderheader"].groupBy("customer_id").agg(F.sum("totaldue").alias("due"))
    per_type = pc.join(due, "customer_id", "left").groupBy("persontype").agg(
        F.countDistinct("businessentity_id").alias("person_count"),
        F.countDistinct("customer_id").alias("customer_count"),
        F.sum("due").cast("decimal(29,4)").alias("total_revenue"),
    )
    order_ids = raw["salesorderheader"].select("customer_id", "salesorder_id").distinct()
    orders = (
        pc.select("customer_id", "persontype").filter(F.col("customer_id").isNotNull())
        .join(order_ids, "customer_id")
        .groupBy("persontype").agg(F.countDistinct("salesorder_id").alias("order_count"))
    )
    return per_type.join(orders, "persontype", "left").select(
        "persontype", "person_count", "customer_count",
        F.coalesce("order_count", F.lit(0)).alias("order_count"), "total_revenue",
    )


def order_status_profile(raw: Extracts) -> DataFrame:
    return raw["salesorderheader"].groupBy("status").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("orderdate").alias("first_order_date"),
        F.max("orderdate").alias("last_order_date"),
        F.sum("totaldue").cast("decimal(29,4)").alias("total_due"),
    )


def channel_profile(raw: Extracts) -> DataFrame:
    return raw["salesorderheader"].groupBy("onlineorderflag").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("totaldue").cast("decimal(29,4)").alias("total_revenue"),
        F.avg(F.col("totaldue").cast("double")).alias("avg_order_value"),
        F.count_if(F.col("salesperson_id").isNull()).cast("bigint").alias("null_salesperson"),
    )


def date_order_violations(raw: Extracts) -> DataFrame:
    h = raw["salesorderheader"].agg(
        F.count_if(F.col("duedate") < F.col("orderdate")).cast("bigint").alias("due_before_order"),
        F.count_if(F.col("shipdate") < F.col("orderdate")).cast("bigint").alias("ship_before_order"),
    )
    o = raw["specialoffer"].agg(
        F.count_if(F.col("enddate") < F.col("startdate")).cast("bigint").alias("offer_end_before_start")
    )
    return h.crossJoin(o)


def negative_amounts(raw: Extracts) -> DataFrame:
    cols = ["subtotal", "taxamt", "freight", "totaldue"]
    return raw["salesorderheader"].agg(
        *[F.count_if(F.col(c) < 0).cast("bigint").alias(f"negative_{c}") for c in cols]
    )


def formula_mismatches(raw: Extracts, tolerance: float = 0.01) -> DataFrame:
    tol = F.lit(tolerance).cast("decimal(10,4)")
    h = raw["salesorderheader"].agg(
        F.count_if(F.abs(F.col("totaldue") - (F.col("subtotal") + F.col("taxamt") + F.col("freight"))) > tol)
        .cast("bigint").alias("header_total_mismatches")
    )
    d = raw["salesorderdetail"].agg(
        F.count_if(F.abs(F.col("linetotal") - line_total()) > tol).cast("bigint").alias("line_total_mismatches")
    )
    return h.crossJoin(d)


def _orphan_values(name: str, child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    values = child.select(col).dropna().distinct()
    parents = parent.select(F.col(parent_col).alias("_p")).distinct()
    j = values.join(parents, values[col] == parents["_p"], "left")
    return j.agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.count_if(F.col("_p").isNull()).cast("bigint").alias("orphan_values"),
    ).select(F.lit(name).alias("relationship"), "distinct_values", "orphan_values")


def orphan_key_profile(raw: Extracts) -> DataFrame:
    return union_all([
        _orphan_values("salesorderheader.customer_id→salescustomer", raw["salesorderheader"], "customer_id",
                       raw["salescustomer"], "customer_id"),
        _orphan_values("salesorderdetail.product_id→product", raw["salesorderdetail"], "product_id",
                       raw["product"], "product_id"),
        _orphan_values("salesorderdetail.salesorder_id→salesorderheader", raw["salesorderdetail"], "salesorder_id",
                       raw["salesorderheader"], "salesorder_id"),
    ])


def _orphan_children(name: str, child: DataFrame, keys: list[str], fk: str, persons: DataFrame,
                     skip_null: bool) -> DataFrame:
    rows = child.select(*keys, fk)
    if skip_null:
        rows = rows.filter(F.col(fk).isNotNull())
    ids = persons.select(F.col("businessentity_id").alias("_p")).distinct()
    j = rows.join(ids, rows[fk] == ids["_p"], "left").withColumn("_orphan", F.col("_p").isNull())
    per_key = j.groupBy(*keys).agg(F.max("_orphan").alias("_orphan"))
    return per_key.agg(
        F.count(F.lit(1)).alias("child_keys"), F.count_if("_orphan").cast("bigint").alias("orphan_keys")
    ).select(F.lit(name).alias("relationship"), "child_keys", "orphan_keys")


def orphan_row_profile(raw: Extracts) -> DataFrame:
    persons = raw["person"]
    return union_all([
        _orphan_children("salescustomer.person_id→person", raw["salescustomer"], ["customer_id"], "person_id",
                         persons, True),
        _orphan_children("emailaddress.business_entity_id→person", raw["emailaddress"],
                         ["business_entity_id", "emailaddress_id"], "business_entity_id", persons, False),
        _orphan_children("personaddress.business_entity_id→person", raw["personaddress"],
                         ["business_entity_id", "address_id", "addresstype_id"], "business_entity_id", persons, False),
    ])


def bridge_orphan_profile(raw: Extracts) -> DataFrame:
    links = raw["orderreason"].select("salesorder_id", "salesreason_id")
    orders = raw["salesorderheader"].select(F.col("salesorder_id").alias("_o")).distinct()
    reasons = raw["salesreason"].select(F.col("salesreason_id").alias("_r")).distinct()
    j = (
        links.join(orders, links.salesorder_id == orders._o, "left")
        .join(reasons, links.salesreason_id == reasons._r, "left")
    )
    return j.agg(
        F.count(F.lit(1)).alias("bridge_rows"),
        F.count_if(F.col("_o").isNull()).cast("bigint").alias("orphan_orders"),
        F.count_if(F.col("_r").isNull()).cast("bigint").alias("orphan_reasons"),
    )


def numeric_profile(raw: Extracts) -> DataFrame:
    d = raw["salesorderdetail"]
    return d.agg(
        F.min("orderqty").alias("min_qty"),
        F.max("orderqty").alias("max_qty"),
        F.avg(F.col("orderqty").cast("double")).alias("avg_qty"),
        F.count_if(F.col("orderqty") <= 0).cast("bigint").alias("invalid_qty"),
        F.count_if(F.col("unitprice") < 0).cast("bigint").alias("negative_price"),
        F.count_if(F.col("unitpricediscount") < 0).cast("bigint").alias("negative_discount"),
        F.count_if(F.col("unitpricediscount") >= F.col("unitprice")).cast("bigint").alias("discount_exceeds_price"),
    )


def basket_size_profile(raw: Extracts) -> DataFrame:
    per_order = raw["salesorderdetail"].groupBy("salesorder_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(
        F.min("n").alias("min_lines"),
        F.max("n").alias("max_lines"),
        F.avg(F.col("n").cast("double")).alias("avg_lines"),
        F.count_if(F.col("n") == 1).cast("bigint").alias("single_line_orders"),
        F.count_if(F.col("n") > 10).cast("bigint").alias("large_orders"),
    )


def margin_profile(raw: Extracts) -> DataFrame:
    p = raw["product"].filter(F.col("listprice") > 0)
    # (20,4) / (19,4) keeps 18 decimal places, so the later 6-place rounding is exact in practice.
    margin = (F.col("listprice") - F.col("standardcost")).cast("decimal(20,4)") / F.col("listprice")
    m = p.select(margin.alias("m"))
    return m.agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("m").alias("_sum"),
        F.min("m").alias("_min"),
        F.max("m").alias("_max"),
        F.count_if(F.col("m") < 0).cast("bigint").alias("negative_margins"),
    ).select(
        "product_count",
        divide("_sum", "product_count", 6, 10).alias("avg_margin"),
        F.round("_min", 6).cast("decimal(10,6)").alias("min_margin"),
        F.round("_max", 6).cast("decimal(10,6)").alias("max_margin"),
        "negative_margins",
    )


def product_mix(raw: Extracts, by: str = "productline") -> DataFrame:
    return raw["product"].groupBy(by).agg(
        F.count(F.lit(1)).alias("product_count"),
        F.sum("listprice").alias("_sum"),
        F.count(F.col("listprice")).alias("_n"),
        F.count_if(F.col("productsubcategory_id").isNotNull()).cast("bigint").alias("categorised"),
    ).select(by, "product_count", divide("_sum", "_n", 4, 19).alias("avg_list_price"), "categorised")


def product_lifecycle(raw: Extracts) -> DataFrame:
    return raw["product"].agg(
        F.count_if(F.col("sellenddate").isNull()).cast("bigint").alias("active"),
        F.count_if(F.col("sellenddate").isNotNull()).cast("bigint").alias("ended"),
        F.count_if(F.col("sellenddate") < F.col("sellstartdate")).cast("bigint").alias("end_before_start"),
    )


def product_sales_coverage(raw: Extracts) -> DataFrame:
    sold = raw["salesorderdetail"].select(F.col("product_id").alias("_sold")).distinct()
    p = raw["product"].select("product_id").join(sold, F.col("product_id") == F.col("_sold"), "left")
    return p.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("_sold").isNotNull()).cast("bigint").alias("with_sales"),
    ).select("total_products", "with_sales", (F.col("total_products") - F.col("with_sales")).alias("without_sales"))


def exclusivity_profile(df: DataFrame, a: str = "person_id", b: str = "store_id") -> DataFrame:
    ca, cb = F.col(a).isNotNull(), F.col(b).isNotNull()
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(ca & cb).cast("bigint").alias("both_keys"),
        F.count_if(~ca & ~cb).cast("bigint").alias("neither_key"),
        F.count_if(ca).cast("bigint").alias("with_person"),
        F.count_if(cb).cast("bigint").alias("with_store"),
    )


def email_format_profile(df: DataFrame, col: str = "emailaddress") -> DataFrame:
    c = F.col(col)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~c.like("%@%")).cast("bigint").alias("missing_at"),
        F.count_if(~c.like("%@%.%")).cast("bigint").alias("missing_dot_after_at"),
    )
