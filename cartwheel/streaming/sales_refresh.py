"""The sales fact kept current from batches of changed orders and lines, without rebuilding it.

The fact is stored by order month. What a batch writes grows with its changes,
not with the fact:

1. Of every order that the batch touches, the current header is added to the
   stored ones; the highest revision counts.
2. All lines of these orders, stored and new ones, take over that header and are
   added to the month in which they now stand. Orders that had lines in the fact
   before are listed as replaced, so readers leave out what earlier runs hold of
   them. Lines without a valid order wait beside the fact; only these few are
   written anew each time.

One commit record lists the parts that a batch wrote and how far it has come,
so readers see a batch wholly or not at all. A run that stopped goes on from
the last record; rows that it meets again change nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.publish import commit, committed_parts, new_run_id, path_exists, table_path
from cartwheel.plans.gold import SALES_COLUMNS, Dimensions, sales_line_part, sales_order_part
from cartwheel.plans.silver import clean_order_headers, clean_order_lines

FACT, ORDERS, KNOWN, REPLACED = "fact_sales", "sales_orders", "known_orders", "replaced_orders"
MONTHS, WAITING = f"{FACT}/part=month-", f"{FACT}/part=waiting"
_SALES_DDL = (
    "sales_key bigint, salesorder_id bigint, salesorderdetail_id bigint, order_date_key int, due_date_key int, ship_date_key int, "
    "customer_key int, product_key int, territory_key int, specialoffer_key int, order_number string, purchase_order_number string, "
    "order_quantity int, currency_code string, exchange_rate decimal(10,6), unit_price decimal(18,2), unit_discount decimal(18,2), "
    "line_total decimal(18,2), discount_amount decimal(18,2), cost_amount decimal(18,2), gross_profit decimal(18,2), "
    "subtotal decimal(18,2), tax_amount decimal(18,2), freight decimal(18,2), total_due decimal(18,2), is_online_order boolean, "
    "order_status smallint, run_id string"
)
_ORDERS_DDL = (
    "salesorder_id bigint, revisionnumber smallint, orderdate timestamp_ntz, duedate timestamp_ntz, shipdate timestamp_ntz, "
    "status smallint, onlineorderflag boolean, salesordernumber string, purchaseordernumber string, accountnumber string, "
    "customer_id bigint, territory_id bigint, creditcardapprovalcode string, subtotal decimal(19,4), taxamt decimal(19,4), "
    "freight decimal(19,4), totaldue decimal(19,4), comment string, month_before int"
)
_HEADER_COLUMNS = [c.split()[0] for c in _ORDERS_DDL.split(", ")][:-1]
_ORDER_COLUMNS = [
    "order_date_key", "due_date_key", "ship_date_key", "customer_key", "territory_key", "order_number", "purchase_order_number",
    "subtotal", "tax_amount", "freight", "total_due", "is_online_order", "order_status",
]


def _month() -> Column:
    """The month in which an order's lines stand in the fact; null if it is no valid order."""
    return F.when(F.col("status").between(1, 6), F.year("orderdate") * 100 + F.month("orderdate"))


class SalesFactTable:
    """A stored sales fact that batches of changes are merged into. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str, dims: Dimensions):
        self.spark, self.root, self.dims = spark, root.rstrip("/"), dims
        self.parts = committed_parts(spark, self.root)
        self.last_key = self._read(_SALES_DDL, *self._stored(FACT)).agg(F.max("sales_key")).first()[0] or 0

    def _stored(self, prefix: str) -> list[str]:
        """The tables, or parts of a table, whose name begins so."""
        return [p for p in self.parts if p.startswith(prefix)]

    def _read(self, schema: str, *parts: str, newest: bool = False) -> DataFrame:
        """What all runs, or only the newest ones, wrote of ``parts``; a run that only took lines out of a month has no folder for it."""
        runs = {p: self.parts.get(p, ())[-1 if newest else 0:] for p in parts}
        paths = [table_path(self.root, run, p) for p in parts for run in runs[p]]
        paths = [p for p in paths if path_exists(self.spark, p)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _keep(self, rows: DataFrame, run: str, table: str, schema: str) -> DataFrame:
        """``rows`` written and read again, so that joins with them are planned by their true size."""
        rows.write.mode("errorifexists").parquet(table_path(self.root, run, table))
        return self.spark.read.schema(schema).parquet(table_path(self.root, run, table))

    def _current(self, months: list[str]) -> DataFrame:
        """The lines that stand in ``months``, parts of the fact, without those of orders that a later run replaced."""
        lines = self._read(_SALES_DDL, *months)
        later = self._read("salesorder_id bigint, run_id string", REPLACED).toDF("replaced", "later")
        return lines.join(later, (F.col("salesorder_id") == F.col("replaced")) & (F.col("run_id") < F.col("later")), "left_anti")

    def read(self) -> DataFrame:
        """The fact as last published."""
        return self._current(self._stored(MONTHS)).select(*SALES_COLUMNS)

    def mark(self) -> dt.datetime | None:
        """The newest change time that is recorded as applied."""
        path = f"{self.root}/_commits"
        return self.spark.read.schema("mark timestamp_ntz").json(path).agg(F.max("mark")).first()[0] if self.parts else None

    def merge(self, headers: DataFrame, lines: DataFrame) -> None:
        """Merge one batch of raw order headers and lines, and publish the result. Either may be empty."""
        changes = [df.select("salesorder_id", "modifieddate") for df in (headers, lines)]
        changes = changes[0].unionByName(changes[1])
        mark = changes.agg(F.max("modifieddate")).first()[0]
        if mark is None:
            return
        run = new_run_id()
        orders = self._merge_headers(run, headers, changes.select("salesorder_id"))
        moves = orders.select(F.explode(F.array(_month(), "month_before")).alias("m"), (F.col("m") == F.col("month_before")).alias("before"))
        moves = moves.where("m IS NOT NULL").groupBy("m").agg(F.max("before").alias("before")).collect()
        self._merge_lines(run, lines, orders, [f"{MONTHS}{r['m']}" for r in moves if r["before"]])
        written = [f"{MONTHS}{r['m']}" for r in moves] + [WAITING, ORDERS, REPLACED]
        commit(self.spark, self.root, run, written, mark)
        self.parts |= {p: (*self.parts.get(p, ()), run) for p in written}

    def _merge_headers(self, run: str, headers: DataFrame, ids: DataFrame) -> DataFrame:
        """The current header of every order in ``ids`` that has one, written, with the month in which its lines stood before."""
        held = self._read(_ORDERS_DDL, ORDERS).select(*_HEADER_COLUMNS)
        # Few orders of a batch are held already: only their ids meet all stored ones.
        known = self._keep(held.select("salesorder_id").join(ids, "salesorder_id", "left_semi").distinct(), run, KNOWN, "salesorder_id bigint")
        held = held.join(known, "salesorder_id", "left_semi")
        every = held.withColumn("held", F.lit(1)).unionByName(headers.select(*_HEADER_COLUMNS, F.lit(0).alias("held")))
        before = F.max(F.when(F.col("held") == 1, F.struct("revisionnumber", _month().alias("month"))))
        newest = every.groupBy("salesorder_id").agg(
            F.max_by(F.struct(*_HEADER_COLUMNS[1:]), F.struct("revisionnumber", "held")).alias("h"), before.alias("before")
        )
        return self._keep(newest.select("salesorder_id", "h.*", F.col("before.month").alias("month_before")), run, ORDERS, _ORDERS_DDL)

    def _merge_lines(self, run: str, lines: DataFrame, orders: DataFrame, months: list[str]) -> None:
        """Write all lines of ``orders``, which stood in ``months`` or waited, and those that go on waiting."""
        stood = orders.where("month_before IS NOT NULL").select("salesorder_id", F.lit(run).alias("run_id"))
        stood = self._keep(stood, run, REPLACED, "salesorder_id bigint, run_id string")
        waiting = self._read(_SALES_DDL, WAITING, newest=True)
        held = self._current(months).join(stood.select("salesorder_id"), "salesorder_id", "left_semi").unionByName(waiting).select(*SALES_COLUMNS)
        key = ["salesorder_id", "salesorderdetail_id"]
        fresh = sales_line_part(clean_order_lines(lines).dropDuplicates(key), self.dims).join(held.select(*key), key, "left_anti")
        # Distinct, and larger than all keys given so far; not without gaps.
        fresh = fresh.withColumn("sales_key", F.lit(self.last_key + 1) + F.monotonically_increasing_id())
        valid = sales_order_part(clean_order_headers(orders), self.dims).select("salesorder_id", F.struct(*_ORDER_COLUMNS).alias("now"))
        gone = orders.where(~F.coalesce(F.col("status").between(1, 6), F.lit(False))).select("salesorder_id")
        current = valid.unionByName(gone, allowMissingColumns=True).withColumn("touched", F.lit(True))
        # Lines of orders without any header are waiting already, or new and without an order's columns.
        rows = held.unionByName(fresh, allowMissingColumns=True).join(current, "salesorder_id", "left")
        rows = rows.withColumns({c: F.when(F.col("touched"), F.col(f"now.{c}")).otherwise(F.col(c)) for c in _ORDER_COLUMNS})
        month = F.concat(F.lit("month-"), F.floor(F.col("order_date_key") / 100))
        rows = rows.select(*SALES_COLUMNS, F.lit(run).alias("run_id"), F.coalesce(month, F.lit("waiting")).alias("part"))
        largest = Observation()
        # Rows of a part come together first, large parts in several files.
        rows = rows.observe(largest, F.max("sales_key").alias("key")).hint("rebalance", "part")
        rows.write.partitionBy("part").mode("errorifexists").parquet(table_path(self.root, run, FACT))
        self.last_key = max(self.last_key, largest.get["key"] or 0)


def refresh_sales(spark: SparkSession, batches: Iterable[tuple[DataFrame, DataFrame]], root: str, dims: Dimensions) -> DataFrame:
    """Merge ``batches`` of raw (headers, lines), which come in the order of their change times, into the fact under ``root``.

    Rows older than the recorded mark were applied by an earlier run and are
    left out; those at the mark may be new, so they are merged again.
    """
    table = SalesFactTable(spark, root, dims)
    mark = table.mark()
    for batch in batches:
        pending = batch if mark is None else [df.where(F.col("modifieddate") >= F.lit(mark)) for df in batch]
        table.merge(*pending)
    return table.read()
