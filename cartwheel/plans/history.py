"""Order revisions over time as a type-2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_status_history(header: DataFrame) -> DataFrame:
    """One row per (order, revision) with its validity interval; copies count once.

    Revisions of one order are few, so the per-order window is small and
    no hot key exists.
    """
    revs = header.select("salesorder_id", "revisionnumber", "status", "shipdate", "modifieddate").dropDuplicates(
        ["salesorder_id", "revisionnumber"]
    )
    w = Window.partitionBy("salesorder_id").orderBy("revisionnumber")
    nxt = F.lead("modifieddate").over(w)
    return revs.select(
        "salesorder_id", "revisionnumber", "status", "shipdate",
        F.col("modifieddate").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead("revisionnumber").over(w).isNull().alias("is_current"),
    )
