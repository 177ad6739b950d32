"""Undeclared structure of tables, found from their values: keys, references and dependent columns.

Keys and dependencies are sought like counterexamples. A pass groups rows by
the columns in question and brings back, for each column set, two different
rows that agree in it. Such a pair rules out every other set and dependency
that it contradicts, so that few are left to be checked in full. Columns are
compared by 64-bit hashes and groups of several by 128 bits, so that passes shuffle a few
numbers a row, whatever the texts' length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cartwheel.operators.rules import union_all

#: Column sets checked in one pass, before the rows found rule out others.
SETS_A_PASS = 16
#: Tables examined at the same time.
TABLES_AT_ONCE = 4

Tables = Iterable[tuple[str, DataFrame]]
Reference = tuple[str, str, str, str]


class _HashedRows:
    """A table's rows as one hash a column (``c0``, ``c1``, ...) and one for the whole row (``row``)."""

    def __init__(self, df: DataFrame):
        self.names = df.columns
        columns = [F.col(f"`{c}`") for c in self.names]
        # A hash skips nulls, so the row's hash also covers where they are.
        whole = F.xxhash64(*columns, *[c.isNull() for c in columns])
        self.rows = df.select(whole.alias("row"), *[F.xxhash64(c).alias(f"c{i}") for i, c in enumerate(columns)])
        self.nulls = df.select([F.count_if(c.isNull()) for c in columns])

    def group_key(self, number: int, columns: Iterable[int]) -> list[Column]:
        own = [F.col(f"c{i}") for i in columns]
        # One column's hash says all that is known of it; hashing it again would only make rows longer.
        a, b = (own[0], F.lit(0).cast("long")) if len(own) == 1 else (F.xxhash64(*own), F.xxhash64(F.lit(1), *own))
        return [F.lit(number).alias("number"), a.alias("a"), b.alias("b")]

    def measured(self, sets: list[tuple[int, ...]]) -> tuple[list[Row], list[frozenset[int]]]:
        """Each set's numbers of distinct and of repeated values, and the columns in which pairs of rows agree.

        A value is repeated if two different rows hold it.
        """
        keys = F.explode(F.array(*[F.struct(*self.group_key(i, s)) for i, s in enumerate(sets)]))
        groups = self.rows.select(keys.alias("key"), "row").groupBy("key").agg(F.min("row").alias("one"), F.max("row").alias("other"))
        pair = F.when(F.col("one") != F.col("other"), F.struct("one", "other"))
        facts = groups.groupBy("key.number").agg(
            F.count(F.lit(1)).alias("held"), F.count(pair).alias("repeated"), F.min(pair).alias("first"), F.max(pair).alias("last")
        )
        facts = sorted(facts.collect())
        pairs = {tuple(p) for r in facts for p in (r["first"], r["last"]) if p}
        if not pairs:
            return facts, []
        wanted = self.rows.where(F.col("row").isin(sorted({x for p in pairs for x in p}))).dropDuplicates(["row"])
        found = {r["row"]: r[1:] for r in wanted.collect()}
        return facts, [frozenset(i for i, (x, y) in enumerate(zip(found[a], found[b])) if x == y) for a, b in pairs]


def _smallest_keys(df: DataFrame) -> list[tuple[list[str], int]]:
    """The keys with the fewest columns, with the number of distinct rows."""
    table = _HashedRows(df)
    filled = [i for i, nulls in enumerate(table.nulls.first()) if not nulls]
    if not filled:
        return []
    facts, agreeing = table.measured([tuple(filled)])
    if not facts or facts[0]["repeated"]:
        return []
    for size in range(1, len(filled) + 1):
        keys, left = [], list(combinations(filled, size))
        while left := [s for s in left if not any(same.issuperset(s) for same in agreeing)]:
            batch, left = left[:SETS_A_PASS], left[SETS_A_PASS:]
            facts, more = table.measured(batch)
            agreeing += more
            keys += [([table.names[i] for i in batch[r["number"]]], r["held"]) for r in facts if not r["repeated"]]
        if keys:
            return keys
    return []


def _dependencies(df: DataFrame) -> list[tuple[str, str, int, int]]:
    """(determinant, dependent, determinant's values, repeated ones) for single columns."""
    table = _HashedRows(df)
    facts, agreeing = table.measured([(i,) for i in range(len(table.names))])
    varied = {r["number"] for r in facts if r["held"] > 1}
    left = {}
    for r in facts:
        a = r["number"]
        if r["repeated"]:
            never_apart = varied.intersection(*[same for same in agreeing if a in same]) - {a}
            if never_apart:
                left[a] = sorted(never_apart)
    if not left:
        return []
    places = range(max(map(len, left.values())))
    keys = []
    for a, dependents in left.items():
        values = [F.col(f"c{dependents[p]}") if p < len(dependents) else F.lit(None).cast("long") for p in places]
        keys.append(F.struct(F.struct(*table.group_key(a, [a])).alias("key"), *[v.alias(f"v{p}") for p, v in enumerate(values)]))
    groups = table.rows.select(F.explode(F.array(*keys)).alias("at")).select("at.*").groupBy("key")
    apart = groups.agg(*[(F.min(f"v{p}") != F.max(f"v{p}")).alias(f"v{p}") for p in places])
    broken = {r["number"]: r[1:] for r in apart.groupBy("key.number").agg(*[F.max(f"v{p}") for p in places]).collect()}
    return [
        (table.names[r["number"]], table.names[b], r["held"], r["repeated"])
        for r in facts
        for p, b in enumerate(left.get(r["number"], []))
        if not broken[r["number"]][p]
    ]


def _of_each(spark: SparkSession, tables: Tables, examine: Callable[[DataFrame], list[tuple]]) -> list[tuple]:
    """``examine``'s findings with the table's name before them; several tables at a time keep the cluster busy."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        found = [(name, pool.submit(inheritable_thread_target(spark)(examine), df)) for name, df in tables]
        return [(name, *row) for name, rows in found for row in rows.result()]


def key_discovery(spark: SparkSession, tables: Tables, declared: dict[str, tuple[str, ...]]) -> DataFrame:
    """The smallest column sets that identify a row in each table.

    Rows that repeat exactly count once, and a key's columns hold no nulls.
    All keys with the fewest columns are listed; a table without rows or
    without a key gives no row.
    """
    rows = [(t, names, len(names), n, set(names) == set(declared.get(t, ()))) for t, names, n in _of_each(spark, tables, _smallest_keys)]
    return spark.createDataFrame(rows, "table_name string, key_columns array<string>, key_size int, distinct_rows long, is_declared boolean")


def column_dependencies(spark: SparkSession, tables: Tables) -> DataFrame:
    """Pairs of columns of which the first's value always settles the second's.

    Nulls are equal to each other. Left out are determinants that differ in
    every row, exact repeats aside, and dependents with one value throughout.
    """
    schema = "table_name string, determinant string, dependent string, determinant_values long, repeated_values long"
    return spark.createDataFrame(_of_each(spark, tables, _dependencies), schema)


def relationship_discovery(tables: Tables, declared: Iterable[Reference], percent: int = 95) -> DataFrame:
    """Pairs of columns of which the second holds the values of at least ``percent`` % of the first's rows.

    Compared are all long integers with each other and all texts with each
    other, as stored and without nulls. Each column's rows are counted by
    value first; then every value meets the columns that hold it, at most one
    entry a column, and adds its rows to each pair of them.
    """
    places, counted = [], []
    for name, df in tables:
        for kind in (LongType, StringType):
            own = [f.name for f in df.schema.fields if isinstance(f.dataType, kind)]
            if own:
                cells = F.array(*[F.struct(F.lit(len(places) + i).alias("place"), F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(own)])
                held = df.select(F.explode(cells).alias("cell")).select("cell.*").where("value IS NOT NULL").groupBy("place", "value").count()
                counted.append(held.withColumn("text", F.lit(kind is StringType)))
                places += [(name, c) for c in own]
    holders = union_all(counted).groupBy("text", "value").agg(F.collect_list(F.struct("place", "count")).alias("held"))
    pairs = holders.select(F.explode("held").alias("child"), "held").select("child", F.explode("held").alias("parent"))
    shared = pairs.groupBy(F.col("child.place").alias("child"), F.col("parent.place").alias("parent")).agg(
        F.sum("child.count").alias("rows"), F.count(F.lit(1)).alias("values"), F.max("child.count").alias("most")
    )
    # One row for each pair of columns: a column paired with itself gives its totals.
    whole = F.col("child") == F.col("parent")
    own = F.map_from_entries(F.collect_list(F.when(whole, F.struct("child", F.struct("rows", "values", "most")))))
    totals = shared.agg(own.alias("of"))
    child, parent = F.col("of")[F.col("child")], F.col("of")[F.col("parent")]
    number = {p: i for i, p in enumerate(places)}
    known = [number[c, cc] * len(places) + number[p, pc] for c, cc, p, pc in declared if (c, cc) in number and (p, pc) in number]
    tables_of, columns_of = (F.array(*[F.lit(p[i]) for p in places]) for i in (0, 1))
    return shared.where(~whole).crossJoin(F.broadcast(totals)).where(F.col("rows") * 100 >= child["rows"] * percent).select(
        tables_of[F.col("child")].alias("child_table"),
        columns_of[F.col("child")].alias("child_column"),
        tables_of[F.col("parent")].alias("parent_table"),
        columns_of[F.col("parent")].alias("parent_column"),
        child["rows"].alias("child_rows"),
        (child["rows"] - F.col("rows")).alias("orphan_rows"),
        child["values"].alias("child_values"),
        parent["values"].alias("parent_values"),
        (parent["most"] == 1).alias("parent_is_key"),
        (F.col("child") * len(places) + F.col("parent")).isin(known).alias("is_declared"),
    )
