"""History of each customer's RFM segment, from a snapshot at the end of every month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import divide
from cartwheel.operators.ranking import global_rank, materialize, tile_of_rank
from cartwheel.plans.customers import costed_lines, segment_of
from cartwheel.plans.silver import Silver


def month_end_measures(silver: Silver) -> DataFrame:
    """(snapshot, customer_id, recency, frequency, monetary6) of every customer who had ordered by then.

    Orders are reduced to months in which a customer bought. Running sums over
    these hold until the customer's next such month, so each one is repeated
    for the month ends in between.
    """
    orders = silver.order_header.select("salesorder_id", "customer_id", "orderdate")
    values = costed_lines(silver).groupBy("salesorder_id").agg(F.sum("L").alias("revenue"))
    months = (
        orders.join(values, "salesorder_id", "left")
        .groupBy("customer_id", F.last_day("orderdate").alias("month_end"))
        .agg(F.to_date(F.max("orderdate")).alias("last_order"), F.count("revenue").alias("orders"), F.sum("revenue").alias("revenue"))
        .join(silver.customer.select("customer_id"), "customer_id")
    )
    latest = silver.order_header.agg(F.last_day(F.max("orderdate")).alias("latest"))
    by_month = Window.partitionBy("customer_id").orderBy("month_end")
    until = F.coalesce(F.add_months(F.lead("month_end").over(by_month), -1), F.col("latest"))
    so_far = months.crossJoin(F.broadcast(latest)).select(
        "customer_id", "last_order", "month_end",
        F.sum("orders").over(by_month).alias("frequency"),
        F.sum("revenue").over(by_month).cast("decimal(38,6)").alias("revenue"),
        until.alias("until"),
    )
    firsts = F.sequence(F.trunc("month_end", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    return so_far.withColumn("snapshot", F.explode(firsts)).withColumn("snapshot", F.last_day("snapshot")).select(
        "snapshot", "customer_id",
        F.datediff("snapshot", "last_order").alias("recency"),
        F.col("frequency").cast("int").alias("frequency"),
        F.when(F.col("frequency") > 0, divide("revenue", "frequency", 6, 24)).otherwise(F.lit(0)).cast("decimal(24,6)").alias("monetary6"),
    )


def customer_segment_history(silver: Silver, tiles: int = 5) -> DataFrame:
    """One row for each span of month ends in which a customer stayed in one segment.

    All snapshots are ranked at once over all tasks; a snapshot's own ranks
    follow from the number of customers in the snapshots before it.
    """
    rows = materialize(month_end_measures(silver))
    # One row a month: small enough for an ordered window and a broadcast.
    before = Window.orderBy("snapshot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("snapshot").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select("snapshot", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rows = rows.join(F.broadcast(sizes), "snapshot")

    def score(df: DataFrame, value: str, name: str) -> DataFrame:
        ranked = global_rank(df, [F.col("snapshot"), F.col(value), F.col("customer_id")], "_rank")
        return ranked.withColumn(name, tile_of_rank(F.col("_rank") - F.col("_before"), F.col("_n"), tiles)).drop("_rank", value)

    for value, name in (("recency", "r"), ("frequency", "f"), ("monetary6", "m")):
        rows = score(rows, value, name)
    segment: Column = segment_of(F.lit(tiles + 1) - F.col("r"), F.col("f"), F.col("m"))
    in_time = Window.partitionBy("customer_id").orderBy("snapshot")
    changes = (
        rows.select("customer_id", "snapshot", segment.alias("customer_segment"))
        .withColumn("_last", F.lag("customer_segment").over(in_time))
        .where(F.col("_last").isNull() | (F.col("_last") != F.col("customer_segment")))
    )
    following = F.lead("snapshot").over(in_time)
    return changes.select(
        "customer_id",
        F.row_number().over(in_time).alias("version_number"),
        "customer_segment",
        F.col("snapshot").alias("effective_from"),
        following.alias("effective_to"),
        following.isNull().alias("is_current"),
    )


def segment_at_purchase(silver: Silver, history: DataFrame) -> DataFrame:
    """Every sales line with the segment its customer was in before the day of the order.

    ``history`` is the result of ``customer_segment_history``. Each customer's
    order days and version starts stand in one row of time, on which the last
    version seen is carried forward; a version that starts on an order's own
    day comes after it. Days, not orders, are carried, so a customer with very
    many orders is no heavy task.
    """
    orders = silver.order_header.select("salesorder_id", "customer_id", F.to_date("orderdate").alias("order_date"))
    version = F.struct("version_number", "customer_segment").alias("version")
    starts = history.select("customer_id", F.col("effective_from").alias("order_date"), version)
    days = orders.select("customer_id", "order_date").distinct().withColumn("version", F.lit(None).cast(starts.schema["version"].dataType))
    in_time = Window.partitionBy("customer_id").orderBy("order_date", F.col("version").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = days.unionByName(starts).select("customer_id", "order_date", F.col("version").isNull().alias("is_day"), F.last("version", True).over(in_time).alias("at"))
    known = known.where("is_day AND at IS NOT NULL").drop("is_day")
    lines = silver.order_detail.select("salesorder_id", "salesorderdetail_id", F.col("linetotal").alias("line_total"))
    return lines.join(orders.join(known, ["customer_id", "order_date"], "left"), "salesorder_id").select(
        "salesorder_id", "salesorderdetail_id", "customer_id", "order_date", "line_total", "at.version_number", "at.customer_segment"
    )
