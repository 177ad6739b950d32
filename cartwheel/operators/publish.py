"""Versioned table folders with an append-only commit log.

A load writes every table of a run into a fresh folder ``<root>/runs/<run_id>/<table>``
and never touches a folder it reads. Only after validation does it append
one record to ``<root>/_commits``; readers take, for each table,
the newest committed run that holds it.
One writer per root is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def new_run_id(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def table_path(root: str, run_id: str, table: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}/{table}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` to the new folder ``path`` and return the rows written, counted during the write.

    The folder must not exist yet: tables are only ever written into fresh
    run folders, so nothing already stored is replaced or deleted.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def commit(spark: SparkSession, root: str, run_id: str, tables: list[str], mark: dt.datetime | None = None) -> None:
    """Append the commit record that makes run ``run_id`` the published version.

    ``mark`` records how far a load that takes changes in time order has come.
    """
    record = spark.range(1, numPartitions=1).select(
        F.lit(run_id).alias("run_id"),
        F.array(*map(F.lit, tables)).cast("array<string>").alias("tables"),
        F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").alias("committed_at"),
        F.lit(mark).cast("timestamp_ntz").alias("mark"),
    )
    record.write.mode("append").json(f"{root.rstrip('/')}/_commits")


def commits(spark: SparkSession, root: str, table: str) -> DataFrame:
    """(run_id, mark) of every committed run under ``root`` that holds ``table``."""
    path, schema = f"{root.rstrip('/')}/_commits", "run_id string, tables array<string>, mark timestamp_ntz"
    found = spark.read.schema(schema).json(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return found.where(F.array_contains("tables", table)).select("run_id", "mark")


def committed_parts(spark: SparkSession, root: str) -> dict[str, tuple[str, ...]]:
    """The committed runs, oldest first, that hold or touch each table, or part of a table, under ``root``.

    A run that writes parts of a table only, such as some of its months,
    commits them as ``table/column=value``, the folders in which they lie.
    """
    path, schema = f"{root.rstrip('/')}/_commits", "run_id string, tables array<string>"
    if not path_exists(spark, path):
        return {}
    runs = spark.read.schema(schema).json(path).select("run_id", F.explode("tables").alias("part")).groupBy("part").agg(F.sort_array(F.collect_set("run_id")))
    return {r[0]: tuple(r[1]) for r in runs.collect()}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_run(spark: SparkSession, root: str, table: str) -> str | None:
    """The newest committed run under ``root`` that holds ``table``, or None if there is none."""
    return commits(spark, root, table).agg(F.max("run_id").alias("r")).collect()[0]["r"]


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    run = latest_run(spark, root, table)
    if run is None:
        return None
    return spark.read.parquet(table_path(root, run, table))


def require_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """As ``read_published``, but a table that was never published is an error."""
    found = read_published(spark, root, table)
    if found is None:
        raise LookupError(f"{table} is not published under {root}")
    return found
