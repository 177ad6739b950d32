"""Incremental header loads restartable from a recorded high-water mark of ``modifieddate``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.publish import commits
from cartwheel.streaming.upsert import CHANGES, add_changes, read_current_orders


def high_water_mark(spark: SparkSession, state_root: str) -> dt.datetime | None:
    """The largest ``modifieddate`` recorded as applied, or None before the first batch."""
    return commits(spark, state_root, CHANGES).agg(F.max("mark")).first()[0]


def apply_batches(spark: SparkSession, batches: Iterable[DataFrame], state_root: str) -> DataFrame:
    """Merge change batches in time order into the silver order-header table.

    Rows below the recorded high-water mark were applied by an earlier run
    and are skipped, so a restarted load resumes where it stopped. Rows at the
    mark may be new, as one day can be cut across two batches, so they are
    merged again; applying a row twice changes nothing. The same record
    publishes a batch and moves the mark.
    """
    mark = high_water_mark(spark, state_root)
    for batch in batches:
        pending = batch if mark is None else batch.filter(F.col("modifieddate") >= F.lit(mark))
        mark = add_changes(spark, state_root, pending) or mark
    return read_current_orders(spark, state_root)
