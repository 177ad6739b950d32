"""Rows that differ between two versions of a table.

Both versions are first reduced to one digest per range of keys. Rows are
shuffled and compared only in the ranges whose digests differ, so comparing two
nearly equal versions costs little more than reading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.publish import table_path


def _digests(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows and sum of row hashes per key range; a null and its place count, as hashing alone would skip them."""
    nulls = [F.col(c).isNull() for c in cols]
    return df.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.xxhash64(*cols, *nulls).cast("decimal(20,0)")).alias("_hash")
    )


def row_differences(old: DataFrame, new: DataFrame, key: list[str], ignored: tuple[str, ...] = (), span: int = 1024) -> DataFrame:
    """One row per key that was added, removed or changed from ``old`` to ``new``.

    ``key`` identifies a row in each version and holds no nulls; its first
    column is an integer, and ``span`` of its values make a range. ``change``
    is added, removed or changed; ``changed_columns`` names what differs in a
    changed row, in the column order of ``new``, and is null otherwise. Two
    nulls are equal. A column that one version lacks counts as null there.
    Equal digests of 64 bits stand for equal ranges.
    """
    types = {**dict(old.dtypes), **dict(new.dtypes)}
    values = [c for c in dict.fromkeys([*new.columns, *old.columns]) if c not in {*key, *ignored}]
    cols = [*key, *values]

    def aligned(df: DataFrame) -> DataFrame:
        own = set(df.columns)
        return df.select(*[(F.col(c) if c in own else F.lit(None)).cast(types[c]).alias(c) for c in cols],
                         F.floor(F.col(key[0]) / span).alias("_range"))

    old, new = aligned(old), aligned(new)
    before, after = _digests(old, cols).alias("b"), _digests(new, cols).alias("a")
    unlike = before.join(after, "_range", "full").where(
        ~(F.col("b._rows").eqNullSafe(F.col("a._rows")) & F.col("b._hash").eqNullSafe(F.col("a._hash")))
    ).select("_range")

    def opened(df: DataFrame, side: str) -> DataFrame:
        return df.join(unlike, "_range", "left_semi").select(*key, F.struct(F.lit(True).alias("_there"), *values).alias(side))

    pairs = opened(old, "_old").join(opened(new, "_new"), key, "full")
    names = F.array_compact(F.array(*[
        F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in values
    ]).cast("array<string>"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size(names) > 0, "changed")
    return pairs.select(*key, change.alias("change"), F.when(change == "changed", names).alias("changed_columns")).where("change is not null")


def published_run_diff(spark, root: str, table: str, old_run: str, new_run: str, key: list[str], ignored: tuple[str, ...] = ()) -> DataFrame:
    """``row_differences`` of ``table`` between two runs published under ``root``; both are only read."""
    old, new = (spark.read.parquet(table_path(root, run, table)) for run in (old_run, new_run))
    return row_differences(old, new, key, ignored)
