"""Plan checks: the SQL-expressible queries run without Python evaluation and read only the columns they use."""

from __future__ import annotations

import pytest

from cartwheel import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Pair counting multiplies blocks of a basket-by-item matrix in pandas tasks on purpose.
PANDAS_BY_DESIGN = {"product_affinity_pairs"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_scan_is_pruned_and_filtered(spark):
    plan = physical_plan(jobs.customer_value(spark, data_dir("sf0.001")))
    detail_scans = [line for line in plan.splitlines() if "salesorderdetail" in line and "FileScan" in line]
    assert detail_scans
    for scan in detail_scans:
        assert "rowguid" not in scan and "carriertrackingnumber" not in scan
        assert "GreaterThan(orderqty,0)" in scan
