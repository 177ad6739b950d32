"""Declared column rules of the silver tables: required values and longest texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartwheel.operators.rules import union_all

#: Columns that may be null, in all tables or in the one named.
OPTIONAL = {
    "title", "middlename", "suffix", "additionalcontactinfo", "demographics", "addressline2", "person_id", "store_id",
    "accountnumber", "maxqty", "carriertrackingnumber", "shipdate", "purchaseordernumber", "salesperson_id", "creditcard_id",
    "creditcardapprovalcode", "currencyrate_id", "comment", "color", "size", "sizeunitmeasurecode", "weightunitmeasurecode",
    "weight", "productline", "class", "style", "product.productsubcategory_id", "productmodel_id", "sellenddate",
    "discontinueddate", "margin_pct",
}
#: Most characters of a text, trailing blanks not counted; None for no limit. Other texts have ``MOST_CHARACTERS``.
LIMITS = {
    "description": 255, "comment": 128, "addressline1": 60, "addressline2": 60, "city": 30,
    "productnumber": 25, "salesordernumber": 25, "purchaseordernumber": 25, "carriertrackingnumber": 25,
    "color": 15, "postalcode": 15, "creditcardapprovalcode": 15, "order_header.accountnumber": 15,
    "suffix": 10, "customer.accountnumber": 10, "title": 8, "size": 5,
    "countryregioncode": 3, "stateprovincecode": 3, "sizeunitmeasurecode": 3, "weightunitmeasurecode": 3,
    "persontype": 2, "productline": 2, "class": 2, "style": 2,
    "rowguid": None, "additionalcontactinfo": None, "demographics": None,
}
MOST_CHARACTERS = 50
STAMPS = {"dwh_load_date", "dwh_update_date"}


def column_rules(table: str, df: DataFrame) -> list[tuple[str, Column | None, Column | None]]:
    """(column, true where a required value is missing, true where a text is too long); None where no rule applies."""
    rules = []
    for field in df.schema:
        name, value = field.name, F.col(field.name)
        if name in STAMPS:
            continue
        optional = name in OPTIONAL or f"{table}.{name}" in OPTIONAL
        most = LIMITS.get(f"{table}.{name}", LIMITS.get(name, MOST_CHARACTERS)) if isinstance(field.dataType, StringType) else None
        rules.append((name, None if optional else value.isNull(), None if most is None else F.length(F.rtrim(value)) > most))
    return rules


def _count(rule: Column | None) -> Column:
    return F.lit(None).cast("bigint") if rule is None else F.count_if(F.coalesce(rule, F.lit(False)))


def silver_column_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing and overlong values per column of each silver table, counted in one pass over the table."""
    reports = []
    for table, df in tables.items():
        rules = column_rules(table, df)
        counts = df.agg(*(
            F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), _count(missing).alias("missing_values"), _count(long).alias("too_long_values")).alias(f"r{i}")
            for i, (name, missing, long) in enumerate(rules)
        ))
        reports.append(counts.select(F.inline(F.array(*(f"r{i}" for i in range(len(rules)))))))
    return union_all(reports)


def column_rule_violations(table: str, df: DataFrame, key: list[str]) -> DataFrame:
    """(table_name, row_key, rules): the rows of ``df`` that break column rules, with each column and what is wrong with it."""
    broken = []
    for name, missing, long in column_rules(table, df):
        broken += [F.when(rule, F.lit(f"{name} {what}")) for rule, what in ((missing, "missing"), (long, "too long")) if rule is not None]
    rows = df.select(F.lit(table).alias("table_name"), F.to_json(F.struct(*key)).alias("row_key"), F.array_compact(F.array(*broken)).alias("rules"))
    return rows.where(F.size("rules") > 0)
