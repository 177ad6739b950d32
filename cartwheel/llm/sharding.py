"""Shards for a corpus by jump consistent hashing, in DataFrame functions alone.

A key jumps forward through the shard numbers: from shard b it goes to
floor((b + 1) / r), r being a uniform number that only the key and b decide,
and stays at the last shard below the shard count. So no ring table is needed,
each shard gets an equal share of the keys, and when a shard is appended,
exactly the keys whose next jump lands in it move, all of them into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.stages import stored


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of ``key``; a null key counts as a key of its own."""
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    held = F.coalesce(key.cast("string"), F.lit("\0null"))

    def jump(at: Column, _: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(held, at), 11) + 1) / F.lit(float(2**53))
        to = F.floor((at + 1) / r)
        return F.when(to < shards, to).otherwise(at)

    # Each jump gains one shard at least, so this many reach the end; a key that has ended stays.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), jump).cast("int")


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every row of ``df`` a shard and a gapless place in it.

    Returns one narrow row for each row of ``df``: the key column, ``size``
    (bytes of the text as UTF-8, plus 1), ``text_crc32``, ``shard``, ``slot``
    (0, 1, ... in its shard) and ``grown_shard`` (the shard if there were one
    more). A null text counts as empty. Rows with equal keys, repeated rows
    and null keys share a shard and get a slot each. Other columns of ``df``
    play no part, whatever their names.

    Slots need no task that holds a whole shard: rows are counted by the piece
    of the input that they lie in, and only within such a piece numbered.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        df.select(
            F.col(key).alias("key"),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.monotonically_increasing_id().alias("at"),
        )
        .withColumn("shard", jump_shard(F.col("key"), shards))
        .withColumn("grown_shard", jump_shard(F.col("key"), shards + 1))
        # The upper bits of "at" number the input's pieces, the lower ones the rows of each.
        .withColumn("piece", F.shiftright("at", 33))
    )
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "piece")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("at"))
    return (
        rows.withColumn("place", place)
        .join(starts, ["shard", "piece"])
        .select(
            F.col("key").alias(key),
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("place") - 1).alias("slot"),
            "grown_shard",
        )
    )
