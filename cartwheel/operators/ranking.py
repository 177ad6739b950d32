"""Exact global ranks and running totals without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task. Here
rows are range-partitioned on the (unique) sort key, sorted within each
partition and tagged with their position; the tagged data is checkpointed to
the session's shared checkpoint folder because range bounds are sampled and
could differ on recomputation. Per-partition counts (one row per partition,
a bounded size) give each partition its offset, which is broadcast back.
Ties in the sort value are split by the key columns, so one hot value never
lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import work_dir

_PID = "_rank_pid"
_POS = "_rank_pos"
_OFF = "_rank_offset"
_TOTAL = "_rank_total"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and continue from the written copy.

    Used where one derived table feeds several branches of a plan, so the
    work behind it runs once; it also cuts the lineage, so a lost executor
    re-reads the copy instead of recomputing it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into all of the session's shuffle partitions.

    Adaptive execution merges partitions by their stored size. Narrow rows are
    stored in a few bytes but take far more memory when tasks sort, join and
    group them, so such rows keep the full number of partitions.
    """
    return df.repartition(_partitions(df, None), *keys)


def global_rank(
    df: DataFrame,
    order_by: list[Column | str],
    rank_col: str = "rank",
    num_partitions: int | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ``order_by`` order.

    ``order_by`` must give a total order (end it with a unique key). The
    result equals ``row_number().over(Window.orderBy(*order_by))`` but is
    computed across all partitions. ``total_col`` optionally adds the row
    count of ``df`` to every row.
    """
    work_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    tagged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny and bounded by n.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFF),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias(_TOTAL),
    )
    ranked = tagged.join(F.broadcast(offsets), _PID).withColumn(
        rank_col, F.col(_OFF) + F.col(_POS) + F.lit(1)
    )
    if total_col:
        ranked = ranked.withColumn(total_col, F.col(_TOTAL))
    return ranked.drop(_PID, _POS, _OFF, _TOTAL)


def total_before(df: DataFrame, order_by: list[Column | str], value: str, total_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``total_col``: the sum of ``value`` over all rows that come earlier in ``order_by`` order.

    As in ``global_rank``, ``order_by`` must give a total order and no task
    holds more than its share of it.
    """
    work_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(_partitions(df, num_partitions), *order_by)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy(_PID).agg(F.sum(value).alias("_n")).select(_PID, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_OFF))
    within = Window.partitionBy(_PID).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    summed = tagged.withColumn(_POS, F.coalesce(F.sum(value).over(within), F.lit(0))).join(F.broadcast(offsets), _PID)
    return summed.withColumn(total_col, F.col(_OFF) + F.col(_POS)).drop(_PID, _POS, _OFF)


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Equal-count tile (1..tiles) holding ``rank`` among ``total`` rows.

    With q = total div tiles and r = total mod tiles the first r tiles hold
    q + 1 rows and the rest q, which is the rule of SQL ``NTILE``.
    """
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return (
        F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )
