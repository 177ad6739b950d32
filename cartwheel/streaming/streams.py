"""Structured Streaming jobs over order extracts arriving as files.

Each job reads a folder of Parquet files with the declared schema, keeps
its progress and state in a checkpoint folder, and can be stopped and
restarted at any point without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.publish import commit, latest_run, new_run_id, table_path
from cartwheel.operators.ranking import materialize
from cartwheel.plans.silver import clean_order_lines
from cartwheel.sources.catalog import RAW_SCHEMAS_DDL
from cartwheel.streaming.upsert import add_changes, read_current_orders


def file_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS_DDL[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_order_upsert(spark: SparkSession, stream_dir: str, state_root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep current order headers from a stream of header changes; returns the table after the run.

    Every micro-batch adds its new revisions to the table of changes. A batch
    replayed after a failure adds nothing that is held already.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        add_changes(batch.sparkSession, state_root, batch)

    query = (
        file_stream(spark, stream_dir, "salesorderheader", max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current_orders(spark, state_root)


def run_line_dedup(spark: SparkSession, stream_dir: str, output: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each valid order line once, however late its resent copies arrive.

    Invalid lines are dropped before de-duplication, so the state holds every
    valid line id seen (no watermark, since a
    copy may come at any distance); the file sink and checkpoint together
    make the appends exactly-once across restarts.
    """
    lines = file_stream(spark, stream_dir, "salesorderdetail", max_files_per_trigger)
    query = (
        clean_order_lines(lines).dropDuplicates(["salesorderdetail_id"])
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(RAW_SCHEMAS_DDL["salesorderdetail"]).parquet(output)


def run_daily_revenue(spark: SparkSession, stream_dir: str, orders: DataFrame, state_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running lines and revenue per order day from streamed lines matched to current orders.

    Lines are de-duplicated by id in state and joined to the (static)
    current order headers; the per-day totals are kept in aggregation state
    with no watermark, so lines arriving long after their order still
    count. Each micro-batch publishes the complete per-day table as a new
    version.
    """
    # Every micro-batch joins the orders' days, so these are derived once and stored.
    days = materialize(orders.select("salesorder_id", F.to_date("orderdate").alias("order_date")))
    lines = clean_order_lines(file_stream(spark, stream_dir, "salesorderdetail", max_files_per_trigger)).dropDuplicates(
        ["salesorderdetail_id"]
    )
    totals = (
        lines.join(days, "salesorder_id")
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("linetotal").cast("decimal(38,6)").alias("revenue"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        run = new_run_id()
        batch.write.mode("errorifexists").parquet(table_path(state_root, run, "daily_revenue"))
        commit(spark, state_root, run, ["daily_revenue"])

    query = (
        totals.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    run = latest_run(spark, state_root, "daily_revenue")
    return spark.read.parquet(table_path(state_root, run, "daily_revenue"))
