"""Declared schemas, keys and relationships of the twelve raw extracts of the order system.

Schemas are stated as DDL in source column order; keys and foreign keys are
data so that loaders, validators and discovery jobs share one definition.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

M = "decimal(19,4)"

RAW_SCHEMAS_DDL: dict[str, str] = {
    "salesorderdetail": (
        "salesorder_id bigint, salesorderdetail_id bigint, carriertrackingnumber string, "
        f"orderqty smallint, product_id bigint, specialoffer_id bigint, unitprice {M}, "
        f"unitpricediscount {M}, linetotal decimal(38,6), rowguid string, modifieddate timestamp_ntz"
    ),
    "salesorderheader": (
        "salesorder_id bigint, revisionnumber smallint, orderdate timestamp_ntz, duedate timestamp_ntz, "
        "shipdate timestamp_ntz, status smallint, onlineorderflag boolean, salesordernumber string, "
        "purchaseordernumber string, accountnumber string, customer_id bigint, salesperson_id bigint, "
        "territory_id bigint, billtoaddress_id bigint, shiptoaddress_id bigint, shipmethod_id bigint, "
        "creditcard_id bigint, creditcardapprovalcode string, currencyrate_id bigint, "
        f"subtotal {M}, taxamt {M}, freight {M}, totaldue {M}, comment string, rowguid string, "
        "modifieddate timestamp_ntz"
    ),
    "salescustomer": (
        "customer_id bigint, person_id bigint, store_id bigint, territory_id bigint, "
        "accountnumber string, rowguid string, modifieddate timestamp_ntz"
    ),
    "person": (
        "businessentity_id bigint, persontype string, namestyle boolean, title string, firstname string, "
        "middlename string, lastname string, suffix string, emailpromotion int, "
        "additionalcontactinfo string, demographics string, rowguid string, modifieddate timestamp_ntz"
    ),
    "emailaddress": (
        "business_entity_id bigint, emailaddress_id bigint, emailaddress string, rowguid string, "
        "modifieddate timestamp_ntz"
    ),
    "personaddress": (
        "business_entity_id bigint, address_id bigint, addresstype_id bigint, addresstype string, "
        "addressline1 string, addressline2 string, city string, stateprovince_id bigint, "
        "stateprovincecode string, stateprovince_name string, countryregioncode string, "
        "postalcode string, rowguid string, modifieddate timestamp_ntz"
    ),
    "orderreason": "salesorder_id bigint, salesreason_id bigint, modifieddate timestamp_ntz",
    "product": (
        "product_id bigint, name string, productnumber string, makeflag boolean, finishedgoodsflag boolean, "
        "color string, safetystocklevel smallint, reorderpoint smallint, "
        f"standardcost {M}, listprice {M}, size string, sizeunitmeasurecode string, "
        "weightunitmeasurecode string, weight decimal(8,2), daystomanufacture int, productline string, "
        "class string, style string, productsubcategory_id bigint, productmodel_id bigint, "
        "sellstartdate timestamp_ntz, sellenddate timestamp_ntz, discontinueddate timestamp_ntz, "
        "rowguid string, modifieddate timestamp_ntz"
    ),
    "productsubcategory": (
        "productsubcategory_id bigint, productcategory_id bigint, name string, category_name string, "
        "rowguid string, modifieddate timestamp_ntz"
    ),
    "specialoffer": (
        "specialoffer_id bigint, description string, discountpct decimal(10,4), type string, "
        "category string, startdate timestamp_ntz, enddate timestamp_ntz, minqty int, maxqty int, "
        "rowguid string, modifieddate timestamp_ntz"
    ),
    "salesterritory": (
        "territory_id bigint, name string, countryregioncode string, group_name string, "
        f"salesytd {M}, saleslastyear {M}, costytd {M}, costlastyear {M}, rowguid string, "
        "modifieddate timestamp_ntz"
    ),
    "salesreason": "salesreason_id bigint, name string, reasontype string, modifieddate timestamp_ntz",
}

# The twelve raw tables in load order: lookups first, then masters, then transactions.
RAW_TABLES: tuple[str, ...] = (
    "salesterritory",
    "salesreason",
    "productsubcategory",
    "specialoffer",
    "product",
    "person",
    "emailaddress",
    "personaddress",
    "salescustomer",
    "salesorderheader",
    "salesorderdetail",
    "orderreason",
)

# Declared primary keys of the raw tables (business keys of the source system).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "salesorderheader": ("salesorder_id",),
    "salesorderdetail": ("salesorder_id", "salesorderdetail_id"),
    "salescustomer": ("customer_id",),
    "person": ("businessentity_id",),
    "emailaddress": ("business_entity_id", "emailaddress_id"),
    "personaddress": ("business_entity_id", "address_id", "addresstype_id"),
    "orderreason": ("salesorder_id", "salesreason_id"),
    "product": ("product_id",),
    "productsubcategory": ("productsubcategory_id",),
    "specialoffer": ("specialoffer_id",),
    "salesterritory": ("territory_id",),
    "salesreason": ("salesreason_id",),
}

# Declared foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("salescustomer", "person_id", "person", "businessentity_id"),
    ("salescustomer", "territory_id", "salesterritory", "territory_id"),
    ("salesorderheader", "customer_id", "salescustomer", "customer_id"),
    ("salesorderheader", "territory_id", "salesterritory", "territory_id"),
    ("salesorderdetail", "salesorder_id", "salesorderheader", "salesorder_id"),
    ("salesorderdetail", "product_id", "product", "product_id"),
    ("salesorderdetail", "specialoffer_id", "specialoffer", "specialoffer_id"),
    ("product", "productsubcategory_id", "productsubcategory", "productsubcategory_id"),
    ("emailaddress", "business_entity_id", "person", "businessentity_id"),
    ("personaddress", "business_entity_id", "person", "businessentity_id"),
    ("orderreason", "salesorder_id", "salesorderheader", "salesorder_id"),
    ("orderreason", "salesreason_id", "salesreason", "salesreason_id"),
)

# Short descriptions used by the discovery and data-dictionary jobs.
TABLE_DESCRIPTIONS: dict[str, str] = {
    "salesorderdetail": "Order lines: product, quantity, price and discount per line",
    "salesorderheader": "Orders: dates, status, channel, customer, territory and amounts",
    "salescustomer": "Customer accounts linking to a person or a store",
    "person": "People behind customer accounts and contacts",
    "emailaddress": "E-mail addresses of persons",
    "personaddress": "Addresses linked to persons, with state and country",
    "orderreason": "Purchase reasons given for orders (many to many)",
    "product": "Product catalogue with cost, list price and lifecycle dates",
    "productsubcategory": "Product subcategories with their category",
    "specialoffer": "Discount offers with terms and validity dates",
    "salesterritory": "Sales territories with country and region group",
    "salesreason": "Purchase reason lookup",
}


def raw_schema(name: str) -> StructType:
    """The declared schema of raw table ``name``."""
    return StructType.fromDDL(RAW_SCHEMAS_DDL[name])
