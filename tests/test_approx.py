"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from cartwheel import jobs
from cartwheel.sources.catalog import RAW_TABLES
from tests.compare import duck_connection
from tests.conftest import data_dir


def test_column_cardinality_within_5_percent(spark):
    folder = data_dir("sf0.01")
    con = duck_connection(folder)
    got = {(r["table_name"], r["column_name"]): r["approx_distinct"]
           for r in jobs.approx_column_cardinality(spark, folder).collect()}
    for table in RAW_TABLES:
        cols = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        exact = con.execute("SELECT " + ", ".join(f"count(DISTINCT {c})" for c in cols) + f" FROM {table}").fetchone()
        for c, e in zip(cols, exact):
            assert abs(got[(table, c)] - e) <= 0.05 * e, (table, c, got[(table, c)], e)
