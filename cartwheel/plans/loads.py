"""Layer loads: bronze copy, gated silver load and versioned gold load, with their reconciliations.

Loads write each run into a fresh folder and publish it with one commit
record only after validation, so readers never see a partial load and no
job overwrites a folder it reads.
"""

from __future__ import annotations

import copy
import datetime as dt
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.publish import commit, latest_run, new_run_id, path_exists, read_published, require_published, table_path, write_table
from cartwheel.operators.ranking import spread
from cartwheel.operators.rules import count_rules, key_repeat_summary, orphan_rows, union_all
from cartwheel.plans import gold as G
from cartwheel.plans.calendar import dim_date_for
from cartwheel.plans.silver import Silver, person_type_kept
from cartwheel.sources.catalog import PRIMARY_KEYS, RAW_TABLES
from cartwheel.sources.extracts import Extracts, SchemaMismatch, check_stored_schema, extract_path, read_extract

log = logging.getLogger(__name__)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class LoadReport:
    """What a load did: rows and seconds per table, whether it was published, and failures."""

    run_id: str
    rows: dict[str, int] = field(default_factory=dict)
    seconds: dict[str, float] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)
    published: bool = False


# Bronze ---------------------------------------------------------------------------------------

def default_mappings(spark: SparkSession) -> DataFrame:
    """The ingestion control table: every raw table active, in dependency order."""
    rows = [(i + 1, name, name, (i + 1) * 10, True) for i, name in enumerate(RAW_TABLES)]
    return spark.createDataFrame(rows, "mapping_id int, source_table string, dest_table string, load_order int, is_active boolean")


def bronze_full_load(spark: SparkSession, source_dir: str, bronze_root: str,
                     mappings: DataFrame | None = None, load_ts: dt.datetime | None = None) -> tuple[DataFrame, LoadReport]:
    """Copy each active extract unchanged into bronze with one UTC load time for the run.

    Mappings run by ``load_order`` (null as 999), then ``mapping_id``. Each
    table is one scan-and-write job with no shuffle into this run's folder;
    the run is then committed, so it replaces the previous bronze copy for
    readers without deleting or appending to it. A table whose stored schema
    differs from its declaration fails alone and gives a null row count.
    """
    mappings = mappings if mappings is not None else default_mappings(spark)
    load_ts = load_ts or utc_now()
    report = LoadReport(run_id=new_run_id())
    # The control table holds one row per mapped table: a bounded list for the driver to iterate.
    plan = (
        mappings.filter(F.col("is_active"))
        .orderBy(F.coalesce("load_order", F.lit(999)), "mapping_id")
        .select("source_table", "dest_table")
        .collect()
    )
    out = []
    for m in plan:
        start = time.monotonic()
        path = extract_path(source_dir, m.source_table)
        try:
            check_stored_schema(spark, path, m.source_table)
        except SchemaMismatch as err:
            report.failures[m.source_table] = str(err)
            out.append((m.source_table, None))
            continue
        df = read_extract(spark, source_dir, m.source_table).withColumn(
            "dwh_load_date", F.lit(load_ts).cast("timestamp_ntz")
        )
        n = write_table(df, table_path(bronze_root, report.run_id, m.dest_table))
        report.rows[m.source_table] = n
        report.seconds[m.source_table] = time.monotonic() - start
        out.append((m.source_table, n))
        log.info("bronze %s: %d rows in %.2fs", m.source_table, n, report.seconds[m.source_table])
    commit(spark, bronze_root, report.run_id, list(report.rows))
    report.published = True
    return spark.createDataFrame(out, "table_name string, rows_loaded bigint"), report


def bronze_row_reconcile(raw: Extracts, bronze_root: str) -> DataFrame:
    """Raw and published bronze row counts per table; a missing bronze table counts 0 rows."""
    spark = raw.spark
    frames = []
    for name, df in raw.items():
        src = df.agg(F.count(F.lit(1)).alias("source_rows"))
        run = latest_run(spark, bronze_root, name)
        path = table_path(bronze_root, run, name) if run else None
        if path and path_exists(spark, path):
            bronze = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("bronze_rows"))
        else:
            bronze = spark.range(1).select(F.lit(0).cast("bigint").alias("bronze_rows"))
        frames.append(src.crossJoin(bronze).select(F.lit(name).alias("table_name"), "source_rows", "bronze_rows"))
    return union_all(frames).withColumn(
        "status", F.when(F.col("source_rows") == F.col("bronze_rows"), "Match").otherwise("Mismatch")
    )


# Silver gate reports --------------------------------------------------------------------------

def _rule_rows(table: str, df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    counted = count_rules(df, rules, "column_name", "violations")
    return counted.select(F.lit(table).alias("table_name"), "column_name", "violations")


def silver_rules() -> dict[str, list[tuple[str, Column]]]:
    """The declared check rules of each silver table: a column's name, and what is true of rows that break its rule."""
    c = F.col
    return {
        "person": [
            ("persontype", ~person_type_kept(c("persontype"))),
            ("emailpromotion", ~c("emailpromotion").between(0, 2)),
        ],
        "specialoffer": [
            ("discountpct", ~c("discountpct").between(0, 1)),
            ("enddate", c("enddate") < c("startdate")),
        ],
        "product": [
            ("standardcost", c("standardcost") < 0),
            ("listprice", c("listprice") < 0),
            ("sellenddate", c("sellenddate") < c("sellstartdate")),
        ],
        "order_header": [
            ("status", ~c("status").between(1, 6)),
            ("subtotal", c("subtotal") < 0),
            ("taxamt", c("taxamt") < 0),
            ("freight", c("freight") < 0),
            ("totaldue", c("totaldue") < 0),
            ("duedate", c("duedate") < c("orderdate")),
            ("shipdate", c("shipdate") < c("orderdate")),
        ],
        "order_detail": [
            ("orderqty", c("orderqty") <= 0),
            ("unitprice", c("unitprice") < 0),
            ("unitpricediscount", (c("unitpricediscount") < 0) | (c("unitpricediscount") >= 1)),
        ],
        "emailaddress": [("emailaddress", ~c("emailaddress").contains("@"))],
    }


def silver_check_report(silver: Silver) -> DataFrame:
    """Rows breaking each of the 18 declared check rules; a rule evaluating to null passes."""
    kept_ids = silver.person.select(F.col("businessentity_id").alias("business_entity_id"))
    inputs = {name: silver.raw[source] for name, source in SILVER_SOURCES.items()}
    inputs["person"] = silver.person
    inputs["emailaddress"] = silver.raw["emailaddress"].join(kept_ids, "business_entity_id", "left_semi")
    return union_all([_rule_rows(SILVER_SOURCES[name], inputs[name], rules) for name, rules in silver_rules().items()])


def silver_key_report(silver: Silver) -> DataFrame:
    """Repeated primary keys in the rows the silver load receives, before de-duplication."""
    raw = silver.raw
    kept_ids = silver.person.select(F.col("businessentity_id").alias("business_entity_id"))
    inputs = {name: raw[name] for name in RAW_TABLES}
    inputs["person"] = silver.person
    inputs["emailaddress"] = raw["emailaddress"].join(kept_ids, "business_entity_id", "left_semi")
    inputs["personaddress"] = raw["personaddress"].join(kept_ids, "business_entity_id", "left_semi")
    return union_all([
        key_repeat_summary(df, list(PRIMARY_KEYS[name])).select(F.lit(name).alias("table_name"), "duplicate_keys", "surplus_rows")
        for name, df in inputs.items()
    ])


# Declared silver relationships: (child, column, parent, parent column).
SILVER_FOREIGN_KEYS = (
    ("customer", "person_id", "person", "businessentity_id"),
    ("customer", "territory_id", "territory", "territory_id"),
    ("order_header", "customer_id", "customer", "customer_id"),
    ("order_header", "territory_id", "territory", "territory_id"),
    ("order_detail", "salesorder_id", "order_header", "salesorder_id"),
    ("order_detail", "product_id", "product", "product_id"),
    ("order_detail", "specialoffer_id", "specialoffer", "specialoffer_id"),
    ("product", "productsubcategory_id", "productsubcategory", "productsubcategory_id"),
    ("emailaddress", "businessentity_id", "person", "businessentity_id"),
    ("personaddress", "businessentity_id", "person", "businessentity_id"),
    ("orderreason", "salesorder_id", "order_header", "salesorder_id"),
    ("orderreason", "salesreason_id", "salesreason", "salesreason_id"),
)


def silver_fk_report(silver: Silver, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Silver rows whose non-null foreign key matches no parent, per declared relationship."""
    t = tables or silver.tables()
    return union_all([
        orphan_rows(t[child].select(col), t[parent], [col], [pcol])
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
        .select(F.lit(child).alias("child_table"), F.lit(col).alias("fk_column"),
                F.lit(parent).alias("parent_table"), "orphan_rows")
        for child, col, parent, pcol in SILVER_FOREIGN_KEYS
    ])


# Raw source of each silver table.
SILVER_SOURCES = {
    "person": "person", "emailaddress": "emailaddress", "personaddress": "personaddress",
    "customer": "salescustomer", "order_header": "salesorderheader", "order_detail": "salesorderdetail",
    "product": "product", "specialoffer": "specialoffer", "territory": "salesterritory",
    "productsubcategory": "productsubcategory", "salesreason": "salesreason", "orderreason": "orderreason",
}


def silver_counts(silver: Silver) -> DataFrame:
    """Raw rows read and recipe rows per silver table."""
    t = silver.tables()
    return union_all([
        silver.raw[src].agg(F.count(F.lit(1)).alias("source_rows")).crossJoin(
            t[name].agg(F.count(F.lit(1)).alias("loaded_rows"))
        ).select(F.lit(name).alias("table_name"), "source_rows", "loaded_rows")
        for name, src in SILVER_SOURCES.items()
    ])


def gate_passes(silver: Silver) -> bool:
    """True when every check, key and foreign-key count of the silver gate is zero."""
    bad = (
        silver_check_report(silver).select(F.col("violations").alias("n"))
        .unionByName(silver_key_report(silver).select((F.col("duplicate_keys") + F.col("surplus_rows")).alias("n")))
        .unionByName(silver_fk_report(silver).select(F.col("orphan_rows").alias("n")))
        .agg(F.sum("n").alias("n"))
        .collect()[0]["n"]
    )
    return not bad


def silver_key(name: str) -> list[str]:
    return [k.replace("business_entity_id", "businessentity_id") for k in PRIMARY_KEYS[SILVER_SOURCES[name]]]


def silver_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, rules): every silver row that breaks check or foreign-key rules, with all that it breaks."""
    checks, found = silver_rules(), []
    for name, df in tables.items():
        broken = [F.when(rule, F.lit(column)) for column, rule in checks.get(name, [])]
        links = [(column, parent, key) for child, column, parent, key in SILVER_FOREIGN_KEYS if child == name]
        for i, (column, parent, key) in enumerate(links):
            known = spread(tables[parent].select(F.col(key).alias(f"_parent{i}")), f"_parent{i}").distinct()
            df = df.join(known, F.col(column) == F.col(f"_parent{i}"), "left")
            lost = F.col(column).isNotNull() & F.col(f"_parent{i}").isNull()
            broken.append(F.when(lost, F.lit(f"{column} not in {parent}")))
        if broken:
            found.append(df.select(
                F.lit(name).alias("table_name"),
                F.to_json(F.struct(*silver_key(name))).alias("row_key"),
                F.array_compact(F.array(*broken)).alias("rules"),
            ).where(F.size("rules") > 0))
    return union_all(found)


def silver_load(silver: Silver, silver_root: str, load_ts: dt.datetime | None = None,
                strict: bool = False) -> tuple[DataFrame, LoadReport]:
    """Write every silver table, check what was written, then publish all tables or none.

    Recipes that need another silver table, such as the persons of e-mail
    addresses, read it as written instead of cleansing it again.
    A key that a written table holds more than once stops the load. Rows that
    break a check or foreign-key rule are published, and listed in the table
    ``violations``. With ``strict``, any such row, and any repeated key or
    broken rule in the rows the load received, stops it too.
    """
    spark, report = silver.spark, LoadReport(run_id=new_run_id())
    stamp = F.lit(load_ts or utc_now()).cast("timestamp_ntz")
    written, building = {}, copy.copy(silver)
    building._memo = dict(silver._memo)
    for name in SILVER_SOURCES:
        start, path = time.monotonic(), table_path(silver_root, report.run_id, name)
        report.rows[name] = write_table(getattr(building, name).withColumn("dwh_load_date", stamp), path)
        written[name] = spark.read.parquet(path)
        building._memo[name] = written[name].drop("dwh_load_date")
        report.seconds[name] = time.monotonic() - start
        log.info("silver %s: %d rows in %.2fs", name, report.rows[name], report.seconds[name])
    path = table_path(silver_root, report.run_id, "violations")
    write_table(silver_violations(written), path)
    flagged = {r["table_name"]: r["count"] for r in spark.read.parquet(path).groupBy("table_name").count().collect()}
    repeats = union_all([
        key_repeat_summary(df, silver_key(name)).select(F.lit(name).alias("name"), "duplicate_keys")
        for name, df in written.items()
    ])
    report.failures = {r["name"]: f"{r['duplicate_keys']} repeated keys" for r in repeats.where("duplicate_keys > 0").collect()}
    if strict and not gate_passes(silver):
        report.failures["strict"] = "the received rows break rules"
    if report.failures:
        log.warning("silver validation failed, nothing published: %s", report.failures)
    else:
        commit(spark, silver_root, report.run_id, [*written, "violations"])
        report.published = True
    received = union_all([
        silver.raw[source].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
        for name, source in SILVER_SOURCES.items()
    ])
    rows = [(r["name"], r["n"], report.rows[r["name"]], flagged.get(r["name"], 0)) for r in received.collect()]
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, loaded_rows bigint, flagged_rows bigint"), report


class PublishedExtracts(Extracts):
    """The raw tables as last published in a bronze layer."""

    def __init__(self, spark: SparkSession, bronze_root: str):
        super().__init__(spark, bronze_root)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = require_published(self.spark, self.source_dir, name).drop("dwh_load_date")
        return self._cache[name]


class PublishedSilver(Silver):
    """The silver tables as last published, in place of recipes over raw extracts."""

    def __init__(self, spark: SparkSession, silver_root: str):
        self.spark, self.root = spark, silver_root
        self._memo = {}

    def _get(self, name, build):
        if name not in self._memo and name in SILVER_SOURCES:
            found = require_published(self.spark, self.root, name).drop("dwh_load_date")
            # As the recipe gives them: lines lie by order.
            self._memo[name] = spread(found, "salesorder_id") if name == "order_detail" else found
        return super()._get(name, build)


def expected_silver_rows(silver: Silver) -> DataFrame:
    raw, c = silver.raw, F.col
    kept = raw["person"].filter(person_type_kept(c("persontype"))).select(
        c("businessentity_id").alias("business_entity_id")
    )
    exp = {
        "person": raw["person"].filter(person_type_kept(c("persontype"))),
        "emailaddress": raw["emailaddress"].filter(c("emailaddress").contains("@")).join(kept, "business_entity_id", "left_semi"),
        "personaddress": raw["personaddress"].join(kept, "business_entity_id", "left_semi"),
        "specialoffer": raw["specialoffer"].filter(c("discountpct").between(0, 1) & (c("enddate") >= c("startdate"))),
        "order_header": raw["salesorderheader"].filter(c("status").between(1, 6)),
        "order_detail": raw["salesorderdetail"].filter((c("orderqty") > 0) & (c("unitpricediscount") < 1)),
    }
    return union_all([
        exp.get(name, raw[src]).agg(F.count(F.lit(1)).alias("expected_rows")).select(F.lit(name).alias("table_name"), "expected_rows")
        for name, src in SILVER_SOURCES.items()
    ])


def silver_row_reconcile(silver: Silver) -> DataFrame:
    counts = silver_counts(silver)
    return counts.join(expected_silver_rows(silver), "table_name").select(
        "table_name",
        F.col("source_rows").alias("bronze_rows"),
        "expected_rows",
        F.col("loaded_rows").alias("actual_rows"),
        F.when(F.col("expected_rows") == F.col("loaded_rows"), "Match").otherwise("Mismatch").alias("status"),
        (F.col("source_rows") - F.col("loaded_rows")).alias("dropped_rows"),
    )


# Gold -----------------------------------------------------------------------------------------

DIMENSIONS = ("dim_territory", "dim_product", "dim_specialoffer", "dim_salesreason", "dim_customer")
FACTS = ("fact_sales", "fact_salesreason", "fact_customer_analytics", "fact_customer_cohort", "fact_customer_btyd_inputs")

#: The columns that name a row of each gold table.
GOLD_KEYS = {
    "dim_date": ["date_key"], "dim_territory": ["territory_key"], "dim_product": ["product_key"],
    "dim_specialoffer": ["specialoffer_key"], "dim_salesreason": ["salesreason_key"], "dim_customer": ["customer_key"],
    "fact_sales": ["sales_key"], "fact_salesreason": ["sales_key", "salesreason_key"],
    "fact_customer_analytics": ["customer_analytics_key"], "fact_customer_cohort": ["cohort_month", "period_number"],
    "fact_customer_btyd_inputs": ["btyd_key"],
}


def _gold_foreign_keys(t: dict[str, DataFrame]) -> DataFrame:
    """The eleven gold foreign keys; null child keys pass."""
    checks = [
        ("fact_sales", "order_date_key", "dim_date", "date_key"),
        ("fact_sales", "due_date_key", "dim_date", "date_key"),
        ("fact_sales", "ship_date_key", "dim_date", "date_key"),
        ("fact_sales", "customer_key", "dim_customer", "customer_key"),
        ("fact_sales", "product_key", "dim_product", "product_key"),
        ("fact_sales", "territory_key", "dim_territory", "territory_key"),
        ("fact_sales", "specialoffer_key", "dim_specialoffer", "specialoffer_key"),
        ("fact_salesreason", "sales_key", "fact_sales", "sales_key"),
        ("fact_salesreason", "salesreason_key", "dim_salesreason", "salesreason_key"),
        ("fact_customer_analytics", "customer_key", "dim_customer", "customer_key"),
        ("fact_customer_btyd_inputs", "customer_key", "dim_customer", "customer_key"),
    ]
    return union_all([
        orphan_rows(t[child].select(col), t[parent], [col], [pcol]).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(f"{child}.{col}").alias("rule"), "n")
        for child, col, parent, pcol in checks
    ])


#: What the gold tables take from silver orders and their lines.
ORDER_COLUMNS = [
    "salesorder_id", "customer_id", "territory_id", "orderdate", "duedate", "shipdate", "status", "onlineorderflag",
    "salesordernumber", "purchaseordernumber", "subtotal", "taxamt", "freight", "totaldue",
]
LINE_COLUMNS = [
    "salesorder_id", "salesorderdetail_id", "product_id", "specialoffer_id", "orderqty", "unitprice", "unitpricediscount", "linetotal",
]


@contextmanager
def orders_held(silver: Silver) -> Iterator[Silver]:
    """The same silver tables, with orders and lines cleansed once and held on the executors' disks meanwhile.

    Lines are held as they were shuffled, by order, so no fact that joins or
    groups them by order moves them again.
    """
    held = {
        "order_header": silver.order_header.select(*ORDER_COLUMNS).persist(StorageLevel.DISK_ONLY),
        "order_detail": silver.order_detail.select(*LINE_COLUMNS).persist(StorageLevel.DISK_ONLY),
    }
    shared = copy.copy(silver)
    shared._memo = silver._memo | held
    try:
        yield shared
    finally:
        for df in held.values():
            df.unpersist()


def gold_load(silver: Silver, gold_root: str, load_ts: dt.datetime | None = None) -> tuple[DataFrame, LoadReport]:
    """Build the calendar, merge five dimensions, rebuild five facts, validate, then publish all or none.

    Dimensions merge into the latest published version, so existing keys
    persist and new natural keys get the next keys. Every table is written
    to this run's folder and read back before the next layer uses it, which
    cuts the lineage and means validation reads exactly what was written.
    Sales lines without one of their keys go to ``fact_sales_quarantine``,
    which names the missing keys.
    """
    with orders_held(silver) as shared:
        return _gold_load(shared, gold_root, load_ts)


def _gold_load(silver: Silver, gold_root: str, load_ts: dt.datetime | None) -> tuple[DataFrame, LoadReport]:
    """The steps of ``gold_load``, over tables that may be read many times."""
    spark = silver.spark
    load_ts = load_ts or utc_now()
    ts = F.lit(load_ts).cast("timestamp")
    report = LoadReport(run_id=new_run_id())

    def existing(name):
        return read_published(spark, gold_root, name)

    def store(name, df, partition_by=None):
        start = time.monotonic()
        path = table_path(gold_root, report.run_id, name)
        report.rows[name] = write_table(df, path, partition_by)
        report.seconds[name] = time.monotonic() - start
        return spark.read.parquet(path)

    def stamped(df):
        if "dwh_update_date" in df.columns:
            return df
        return df.withColumns({"dwh_load_date": ts, "dwh_update_date": ts})

    written = {"dim_date": store("dim_date", dim_date_for(silver.order_header))}
    territory = store("dim_territory", stamped(G.dim_territory(silver, existing("dim_territory"), ts)))
    written["dim_territory"] = territory
    written["dim_product"] = store("dim_product", stamped(G.dim_product(silver, existing("dim_product"), ts)))
    written["dim_specialoffer"] = store("dim_specialoffer",
                                        stamped(G.dim_specialoffer(silver, existing("dim_specialoffer"), ts)))
    written["dim_salesreason"] = store("dim_salesreason",
                                       stamped(G.dim_salesreason(silver, existing("dim_salesreason"), ts)))
    written["dim_customer"] = store("dim_customer",
                                    stamped(G.dim_customer(silver, territory, existing("dim_customer"), ts)))
    dims = G.Dimensions(written["dim_territory"], written["dim_product"], written["dim_specialoffer"],
                        written["dim_salesreason"], written["dim_customer"])
    gold = G.GoldTables(silver, dims)
    keys = ["customer_key", "product_key", "territory_key", "specialoffer_key", "order_date_key", "due_date_key"]
    sales = gold.fact_sales.withColumns({
        "order_month": (F.col("order_date_key") / 100).cast("int"), "dwh_load_date": ts,
        "missing_keys": F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in keys])),
    })
    complete = F.size("missing_keys") == 0
    # Lines of a month come together before they are written, large months in several files.
    by_month = sales.where(complete).drop("missing_keys").hint("rebalance", "order_month")
    written["fact_sales"] = store("fact_sales", by_month, ["order_month"])
    quarantined = write_table(sales.where(~complete), table_path(gold_root, report.run_id, "fact_sales_quarantine"))
    gold._memo["fact_sales"] = written["fact_sales"]
    for name in FACTS[1:]:
        written[name] = store(name, getattr(gold, name).withColumn("dwh_load_date", ts))

    repeated = union_all([
        key_repeat_summary(written[name].select(*keys), keys).select(F.lit(f"{name}: repeated {', '.join(keys)}").alias("rule"), F.col("surplus_rows").alias("n"))
        for name, keys in GOLD_KEYS.items()
    ])
    problems = _gold_foreign_keys(written).unionByName(repeated).filter(F.col("n") > 0).collect()
    if problems:
        report.failures = {r["rule"]: f"{r['n']} rows" for r in problems}
        log.warning("gold validation failed, nothing published: %s", report.failures)
    else:
        commit(spark, gold_root, report.run_id, [*written, "fact_sales_quarantine"])
        report.published = True
    rows = [(name, report.rows[name], quarantined if name == "fact_sales" else 0) for name in written]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, quarantined_rows bigint"), report


def published_gold_audit(spark: SparkSession, gold_root: str) -> DataFrame:
    """Every validation rule of the gold layer, counted over the tables as they are published.

    Nothing is rebuilt, so damage done after a load shows too.
    """
    dims = G.Dimensions(*[require_published(spark, gold_root, name) for name in DIMENSIONS])
    g = G.GoldTables(None, dims, {name: require_published(spark, gold_root, name) for name in FACTS})
    reports = [
        G.gold_null_checks(g), G.gold_orphan_checks(g), G.gold_duplicate_checks(g),
        G.customer_analytics_checks(g.fact_customer_analytics), G.cohort_checks(g.fact_customer_cohort),
        G.btyd_checks(g.fact_customer_btyd_inputs), G.sales_fact_checks(g.fact_sales),
    ]
    every = union_all([r.toDF("check_name", "violation_count") for r in reports])
    return every.withColumn("passed", F.col("violation_count") == 0)


def warehouse_refresh(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Load bronze, silver and gold under ``root``, each from the layer published before; rows and seconds per table.

    Where a table or layer fails, the next one builds on its last good version.
    """
    load_ts = utc_now()
    bronze, silver, gold = (f"{root.rstrip('/')}/{layer}" for layer in ("bronze", "silver", "gold"))
    reports = {"bronze": bronze_full_load(spark, source_dir, bronze, load_ts=load_ts)[1]}
    reports["silver"] = silver_load(Silver(PublishedExtracts(spark, bronze)), silver, load_ts)[1]
    reports["gold"] = gold_load(PublishedSilver(spark, silver), gold, load_ts)[1]
    rows = [
        (layer, name, n, report.seconds[name])
        for layer, report in reports.items() if report.published for name, n in report.rows.items()
    ]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, duration_seconds double")
