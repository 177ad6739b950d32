"""Discovery measurements agree with direct counts over the same files."""

from __future__ import annotations

from cartwheel import jobs
from cartwheel.sources.catalog import FOREIGN_KEYS, PRIMARY_KEYS, RAW_TABLES
from tests.compare import duck_connection
from tests.conftest import data_dir


def test_key_relationship_and_column_profiles(spark):
    folder = data_dir("odd")
    con = duck_connection(folder)
    keys = {(r["table_name"], r["column_name"]): r for r in jobs.key_profile(spark, folder).collect()}
    for table, cols in PRIMARY_KEYS.items():
        rows, distinct = con.execute(
            f"SELECT (SELECT count(*) FROM {table}), (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {table}))"
        ).fetchone()
        for i, c in enumerate(cols):
            r = keys[(table, c)]
            assert (r["ordinal"], r["row_count"], r["distinct_keys"], r["is_unique"]) == (i + 1, rows, distinct, rows == distinct)
    rel = {(r["child_table"], r["fk_column"]): r for r in jobs.relationship_profile(spark, folder).collect()}
    for child, col, parent, pcol in FOREIGN_KEYS:
        orphans = con.execute(
            f"SELECT count(*) FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
        ).fetchone()[0]
        assert rel[(child, col)]["orphan_rows"] == orphans
        assert rel[(child, col)]["child_fk_count"] == sum(1 for f in FOREIGN_KEYS if f[0] == child)
        assert rel[(child, col)]["parent_fk_count"] == sum(1 for f in FOREIGN_KEYS if f[2] == parent)
    roles = {r["table_name"]: r["role"] for r in jobs.table_roles(spark, folder).collect()}
    assert roles["person"] == "Hub (Dimension)" and roles["salesorderdetail"] == "Spoke (Fact)"
    cols = {(r["table_name"], r["column_name"]): r for r in jobs.column_profile(spark, folder).collect()}
    for table in RAW_TABLES:
        for name, dtype, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            nulls = con.execute(f"SELECT count(*) FILTER (WHERE {name} IS NULL) FROM {table}").fetchone()[0]
            assert cols[(table, name)]["null_count"] == nulls
            if dtype == "VARCHAR":
                longest = con.execute(f"SELECT max(length({name})) FROM {table}").fetchone()[0]
                assert cols[(table, name)]["max_length"] == longest


def test_inventory_and_temporal_columns(spark):
    folder = data_dir("sf0.001")
    con = duck_connection(folder)
    inv = {r["table_name"]: r for r in jobs.table_inventory(spark, folder).collect()}
    for table in RAW_TABLES:
        assert inv[table]["row_count"] == con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        assert inv[table]["tables_in_layer"] == 12
    temporal = {(r["table_name"], r["column_name"]): r for r in jobs.temporal_columns(spark, folder).collect()}
    assert temporal[("salesorderheader", "orderdate")]["date_role"] == "Transaction Date"
    assert temporal[("salesorderheader", "shipdate")]["date_role"] == "Fulfillment Date"
    assert temporal[("person", "modifieddate")]["date_role"] == "Audit Date"
    lo, hi = con.execute("SELECT min(orderdate), max(orderdate) FROM salesorderheader").fetchone()
    assert (temporal[("salesorderheader", "orderdate")]["min_value"], temporal[("salesorderheader", "orderdate")]["max_value"]) == (lo, hi)
