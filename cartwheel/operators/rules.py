"""Rule reports: one scan per table, one (name, count) row per rule.

Each rule is a boolean Column that is true on a violating row. All rules of
one table are counted in a single aggregate (``count_if``), so the table is
scanned once however many rules it has; the counts are then unpivoted into
rows. A rule that evaluates to null does not count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rules(
    df: DataFrame,
    rules: list[tuple[str, Column]],
    name_col: str = "check_name",
    count_col: str = "violation_count",
) -> DataFrame:
    """One row per rule: its name and the number of rows where it is true."""
    aggs = [F.count_if(F.coalesce(rule, F.lit(False))).alias(f"r{i}") for i, (_, rule) in enumerate(rules)]
    counts = df.agg(*aggs)
    stack = F.inline(
        F.array(*[
            F.struct(F.lit(name).alias(name_col), F.col(f"r{i}").cast("bigint").alias(count_col))
            for i, (name, _) in enumerate(rules)
        ])
    )
    return counts.select(stack)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring more than once, with their row counts."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def key_repeat_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: duplicate_keys (values occurring more than once) and surplus_rows."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def orphan_rows(child: DataFrame, parent: DataFrame, child_cols: list[str], parent_cols: list[str],
                null_is_orphan: bool = False) -> DataFrame:
    """Child rows whose key matches no parent key.

    With ``null_is_orphan`` a null child key counts as an orphan; otherwise
    rows with a null key are skipped.
    """
    keys = parent.select(*[F.col(p).alias(f"_pk{i}") for i, p in enumerate(parent_cols)]).distinct()
    cond = [F.col(c) == F.col(f"_pk{i}") for i, c in enumerate(child_cols)]
    candidates = child
    if not null_is_orphan:
        candidates = child.dropna(subset=child_cols)
    return candidates.join(keys, reduce(lambda a, b: a & b, cond), "left_anti")
