"""Row-set comparison of Spark results with DuckDB expected results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from cartwheel.sources.catalog import RAW_TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every raw table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{float_digits}g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    return v


def normalise(rows, float_digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, columns, float_digits: int = 9):
    got, want = normalise(spark_rows, float_digits), normalise(duck_rows, float_digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"columns {columns}: {sum((got - want).values())} unexpected, {sum((want - got).values())} missing\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
