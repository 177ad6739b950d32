"""Silver layer: cleansing recipes over the raw extracts.

Each recipe is a pure DataFrame function. ``Silver`` wires them to one set
of extracts and memoises the resulting plans so that downstream jobs share
one definition of every cleansed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import line_total, round_half_up, trim_spaces
from cartwheel.operators.ranking import spread
from cartwheel.sources.extracts import Extracts


def _trimmed(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: trim_spaces(c) for c in cols})


def person_type_kept(persontype: Column) -> Column:
    """IN (individual) or SC (store contact), ignoring case and trailing blanks."""
    return F.upper(F.rtrim(persontype)).isin("IN", "SC")


def silver_person(person: DataFrame) -> DataFrame:
    kept = person.filter(
        person_type_kept(F.col("persontype"))
        & F.col("firstname").isNotNull()
        & F.col("lastname").isNotNull()
    )
    return _trimmed(kept, ["title", "firstname", "middlename", "lastname", "suffix"])


def silver_emailaddress(email: DataFrame, persons: DataFrame) -> DataFrame:
    keys = persons.select(F.col("businessentity_id").alias("business_entity_id"))
    kept = (
        email.filter(F.col("emailaddress").contains("@"))
        .join(keys, "business_entity_id", "left_semi")
        .dropDuplicates(["business_entity_id", "emailaddress_id"])
    )
    return _trimmed(kept, ["emailaddress"]).withColumnRenamed("business_entity_id", "businessentity_id")


def silver_personaddress(address: DataFrame, persons: DataFrame) -> DataFrame:
    keys = persons.select(F.col("businessentity_id").alias("business_entity_id"))
    kept = address.join(keys, "business_entity_id", "left_semi")
    kept = _trimmed(kept, ["addressline1", "addressline2", "city", "postalcode"])
    return kept.withColumnRenamed("business_entity_id", "businessentity_id")


def silver_customer(customer: DataFrame) -> DataFrame:
    return customer.withColumns({
        "accountnumber": trim_spaces("accountnumber"),
        "store_id": F.when(F.col("person_id").isNull(), F.col("store_id")),
    })


ORDER_HEADER_TEXT = ["salesordernumber", "purchaseordernumber", "accountnumber", "creditcardapprovalcode", "comment"]


def latest_revisions(header: DataFrame) -> DataFrame:
    """The highest revision of each order (copies of a revision are identical).

    ``row_number() = 1`` lets Spark insert a partial per-partition top-1
    before the shuffle, so late revisions cost no more than one row per
    order and task.
    """
    w = Window.partitionBy("salesorder_id").orderBy(F.col("revisionnumber").desc())
    return header.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def clean_order_headers(current: DataFrame) -> DataFrame:
    """Orders of a valid status with their text trimmed (each order once)."""
    return _trimmed(current.filter(F.col("status").between(1, 6)), ORDER_HEADER_TEXT)


def silver_order_header(header: DataFrame) -> DataFrame:
    return clean_order_headers(latest_revisions(header))


def clean_order_lines(detail: DataFrame) -> DataFrame:
    """Valid lines with the tracking number trimmed and the line total recomputed (no de-duplication)."""
    return (
        detail.filter((F.col("orderqty") > 0) & (F.col("unitpricediscount") < 1))
        .withColumns({"carriertrackingnumber": trim_spaces("carriertrackingnumber"), "linetotal": line_total()})
    )


def silver_order_detail(detail: DataFrame) -> DataFrame:
    """One valid line per id. Repeated ids are exact copies, so filtering before
    de-duplicating gives the same rows while letting the filter reach the scan.

    Copies share their order too, so lines are shuffled by order alone, and
    joins and groupings by order need no further shuffle.
    """
    return spread(clean_order_lines(detail), "salesorder_id").dropDuplicates(["salesorder_id", "salesorderdetail_id"])


PRODUCT_TEXT = ["name", "productnumber", "color", "size", "sizeunitmeasurecode",
                "weightunitmeasurecode", "productline", "class", "style"]


def silver_product(product: DataFrame) -> DataFrame:
    margin = F.when(
        F.col("listprice") > 0,
        round_half_up((F.col("listprice") - F.col("standardcost")) / F.col("listprice") * 100, 4, 19),
    )
    return _trimmed(product, PRODUCT_TEXT).withColumns({
        "margin_pct": margin.cast("decimal(19,4)"),
        "is_active": F.col("sellenddate").isNull(),
    })


def offer_active(start: Column, end: Column, as_of: Column) -> Column:
    """True when ``as_of`` lies within the offer's start and end dates, inclusive."""
    return as_of.between(F.to_date(start), F.to_date(end))


def silver_specialoffer(offer: DataFrame, as_of: DataFrame) -> DataFrame:
    """Valid offers; ``as_of`` is a one-row frame with column ``as_of`` (a date)."""
    valid = offer.filter(
        F.col("discountpct").between(0, 1) & (F.col("enddate") >= F.col("startdate"))
    )
    valid = _trimmed(valid, ["description", "type", "category"])
    return valid.crossJoin(F.broadcast(as_of)).withColumn(
        "is_active", F.coalesce(offer_active(F.col("startdate"), F.col("enddate"), F.col("as_of")), F.lit(False))
    ).drop("as_of")


def silver_territory(territory: DataFrame) -> DataFrame:
    trimmed = _trimmed(territory, ["name", "countryregioncode", "group_name"])
    return trimmed.withColumnRenamed("group_name", "group")


def silver_productsubcategory(subcategory: DataFrame) -> DataFrame:
    return _trimmed(subcategory, ["name", "category_name"])


def silver_salesreason(reason: DataFrame) -> DataFrame:
    return _trimmed(reason, ["name", "reasontype"])


def silver_orderreason(links: DataFrame) -> DataFrame:
    return links.distinct()


def observation_date(orders: DataFrame) -> DataFrame:
    """One row: the date of the latest order, standing in for today."""
    return orders.agg(F.to_date(F.max("orderdate")).alias("observation_date"))


class Silver:
    """Cleansed tables of one set of extracts, built lazily and shared."""

    def __init__(self, extracts: Extracts):
        self.raw = extracts
        self.spark = extracts.spark
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def person(self) -> DataFrame:
        return self._get("person", lambda: silver_person(self.raw["person"]))

    @property
    def emailaddress(self) -> DataFrame:
        return self._get("emailaddress", lambda: silver_emailaddress(self.raw["emailaddress"], self.person))

    @property
    def personaddress(self) -> DataFrame:
        return self._get("personaddress", lambda: silver_personaddress(self.raw["personaddress"], self.person))

    @property
    def customer(self) -> DataFrame:
        return self._get("customer", lambda: silver_customer(self.raw["salescustomer"]))

    @property
    def order_header(self) -> DataFrame:
        return self._get("order_header", lambda: silver_order_header(self.raw["salesorderheader"]))

    @property
    def order_detail(self) -> DataFrame:
        return self._get("order_detail", lambda: silver_order_detail(self.raw["salesorderdetail"]))

    @property
    def product(self) -> DataFrame:
        return self._get("product", lambda: silver_product(self.raw["product"]))

    @property
    def specialoffer(self) -> DataFrame:
        return self._get(
            "specialoffer",
            lambda: silver_specialoffer(
                self.raw["specialoffer"], self.observation_date.select(F.col("observation_date").alias("as_of"))
            ),
        )

    @property
    def territory(self) -> DataFrame:
        return self._get("territory", lambda: silver_territory(self.raw["salesterritory"]))

    @property
    def productsubcategory(self) -> DataFrame:
        return self._get("productsubcategory", lambda: silver_productsubcategory(self.raw["productsubcategory"]))

    @property
    def salesreason(self) -> DataFrame:
        return self._get("salesreason", lambda: silver_salesreason(self.raw["salesreason"]))

    @property
    def orderreason(self) -> DataFrame:
        return self._get("orderreason", lambda: silver_orderreason(self.raw["orderreason"]))

    @property
    def observation_date(self) -> DataFrame:
        return self._get("observation_date", lambda: observation_date(self.order_header))

    def tables(self) -> dict[str, DataFrame]:
        """The twelve silver tables by their published names."""
        return {
            "person": self.person,
            "emailaddress": self.emailaddress,
            "personaddress": self.personaddress,
            "customer": self.customer,
            "order_header": self.order_header,
            "order_detail": self.order_detail,
            "product": self.product,
            "specialoffer": self.specialoffer,
            "territory": self.territory,
            "productsubcategory": self.productsubcategory,
            "salesreason": self.salesreason,
            "orderreason": self.orderreason,
        }
