"""Order revisions as a table of changes: every batch adds its new rows, readers merge.

Each batch is a folder of the revisions that it brought and the table did not
hold yet. A commit record makes it visible, so a write that was interrupted
leaves nothing behind that readers see, and the batch can be applied again.
Nothing stored is rewritten. Readers take the highest revision of every order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.publish import commit, commits, new_run_id, path_exists
from cartwheel.plans.silver import latest_revisions, silver_order_header
from cartwheel.sources.catalog import RAW_SCHEMAS_DDL

CHANGES = "order_changes"


def read_changes(spark: SparkSession, state_root: str) -> DataFrame:
    """The raw header rows of all committed batches."""
    path, schema = f"{state_root.rstrip('/')}/{CHANGES}", f"{RAW_SCHEMAS_DDL['salesorderheader']}, run_id string"
    found = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return found.join(commits(spark, state_root, CHANGES), "run_id", "left_semi").drop("run_id")


def add_changes(spark: SparkSession, state_root: str, batch: DataFrame) -> dt.datetime | None:
    """Add the revisions of ``batch``, raw header rows, that are newer than those held.

    Returns the newest ``modifieddate`` of the batch, which its commit record
    holds too, or None for an empty batch. Applying a batch twice adds nothing.
    """
    mark = batch.agg(F.max("modifieddate")).first()[0]
    if mark is None:
        return None
    newest = latest_revisions(batch)
    # Only ids and revisions of the orders in this batch are read from the table.
    held = (
        read_changes(spark, state_root).select("salesorder_id", "revisionnumber")
        .join(batch.select("salesorder_id"), "salesorder_id", "left_semi")
        .groupBy("salesorder_id").agg(F.max("revisionnumber").alias("held"))
    )
    fresh = newest.join(held, "salesorder_id", "left").where("held is null or revisionnumber > held").drop("held")
    run = new_run_id()
    fresh.write.mode("errorifexists").parquet(f"{state_root.rstrip('/')}/{CHANGES}/run_id={run}")
    commit(spark, state_root, run, [CHANGES], mark)
    return mark


def read_current_orders(spark: SparkSession, state_root: str) -> DataFrame:
    """The silver order headers that the changes add up to."""
    return silver_order_header(read_changes(spark, state_root))
