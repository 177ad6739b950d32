"""The bronze copy keeps every raw row and column, adds one load time per run, and reconciles."""

from __future__ import annotations

import tempfile
from collections import Counter


from cartwheel.operators.publish import latest_run, table_path
from cartwheel.plans import loads
from cartwheel.sources.catalog import RAW_TABLES
from cartwheel.sources.extracts import Extracts, read_extract
from tests.conftest import data_dir


def test_bronze_round_trip(spark):
    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="cartwheel-bronze-")
    loaded, report = loads.bronze_full_load(spark, folder, root)
    counts = {r["table_name"]: r["rows_loaded"] for r in loaded.collect()}
    assert set(counts) == set(RAW_TABLES) and not report.failures
    status = {r["table_name"]: r["status"] for r in loads.bronze_row_reconcile(Extracts(spark, folder), root).collect()}
    assert set(status.values()) == {"Match"}
    raw = read_extract(spark, folder, "salesorderheader")
    bronze = spark.read.parquet(table_path(root, latest_run(spark, root, "salesorderheader"), "salesorderheader"))
    assert bronze.columns == raw.columns + ["dwh_load_date"]
    assert bronze.select("dwh_load_date").distinct().count() == 1
    assert Counter(bronze.drop("dwh_load_date").collect()) == Counter(raw.collect())
    assert counts["salesorderheader"] == raw.count()
    # A second run replaces the published copy instead of appending to it.
    first = latest_run(spark, root, "salesorderheader")
    loads.bronze_full_load(spark, folder, root)
    second = latest_run(spark, root, "salesorderheader")
    assert second != first
    assert spark.read.parquet(table_path(root, second, "salesorderheader")).count() == raw.count()
