"""Surrogate keys, type-1 dimension merges and idempotent appends.

Parquet tables have no identity columns or MERGE statement, so these are
expressed as joins: a new key is the current maximum key plus the rank of
the new natural key, and a merge is a full outer join with presence flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.ranking import global_rank


def assign_keys(
    df: DataFrame,
    natural_key: list[str],
    key_col: str,
    start_after: Column | None = None,
    key_type: str = "int",
    bounded: bool = False,
) -> DataFrame:
    """Add ``key_col`` = rank of the natural key ascending, from 1 (+ ``start_after``).

    ``bounded`` is for lookup tables of a declared fixed size (territories,
    offers, reasons, the product catalogue): their rows are numbered by a
    single ordered window, which is cheaper than the distributed rank and
    safe because the row count does not grow with the data.
    """
    order = [F.col(c).asc_nulls_first() for c in natural_key]
    if bounded:
        ranked = df.withColumn("_key_rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = global_rank(df, order, "_key_rank")
    offset = start_after if start_after is not None else F.lit(0)
    return ranked.withColumn(key_col, (F.col("_key_rank") + offset).cast(key_type)).drop("_key_rank")


def scd1_merge(
    target: DataFrame | None,
    source: DataFrame,
    natural_key: list[str],
    key_col: str,
    load_ts: Column | None = None,
    refresh_update_time: bool = False,
    key_type: str = "int",
    bounded: bool = False,
) -> DataFrame:
    """Overwrite-in-place (type 1) merge of ``source`` into ``target``.

    A natural key in both keeps the target's surrogate key and load time and
    takes every source attribute, nulls included. A key only in the source
    gets max(target key) + its rank among the new keys. A key only in the
    target stays unchanged. A natural key that
    ``source`` holds more than once is an error.

    Audit columns: ``dwh_load_date`` is kept for matched rows and set to
    ``load_ts`` for new ones; ``dwh_update_date`` is set to ``load_ts`` on new
    rows and, with ``refresh_update_time``, on every matched row.
    """
    repeated = source.groupBy(*natural_key).count().where("count > 1").first()
    if repeated:
        raise ValueError(f"the source of a merge holds a key more than once: {repeated.asDict()}")
    load_ts = load_ts if load_ts is not None else F.current_timestamp()
    attrs = [c for c in source.columns if c not in natural_key and c not in (key_col,)]
    if target is None:
        fresh = assign_keys(source, natural_key, key_col, key_type=key_type, bounded=bounded)
        return fresh.select(
            key_col, *natural_key, *attrs,
            load_ts.alias("dwh_load_date"), load_ts.alias("dwh_update_date"),
        )
    tgt_cols = {c: F.col(f"t.{c}") for c in target.columns}
    if "dwh_load_date" not in tgt_cols:
        tgt_cols["dwh_load_date"] = F.lit(None).cast("timestamp")
    if "dwh_update_date" not in tgt_cols:
        tgt_cols["dwh_update_date"] = F.lit(None).cast("timestamp")
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in natural_key]
    joined = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    # The largest existing key is one aggregate row, broadcast to every task.
    max_key = target.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("_max_key"))
    merged = joined.select(
        *[F.coalesce(F.col(f"t.{k}"), F.col(f"s.{k}")).alias(k) for k in natural_key],
        F.col(f"t.{key_col}").alias("_old_key"),
        *[F.when(in_s, F.col(f"s.{a}")).otherwise(tgt_cols.get(a, F.lit(None))).alias(a) for a in attrs],
        F.when(in_t, tgt_cols["dwh_load_date"]).otherwise(load_ts).alias("dwh_load_date"),
        (
            F.when(~in_t, load_ts)
            .when(F.lit(refresh_update_time) & in_s, load_ts)
            .otherwise(tgt_cols["dwh_update_date"])
        ).alias("dwh_update_date"),
        in_t.alias("_in_t"),
    )
    kept = merged.filter(F.col("_in_t")).withColumn(key_col, F.col("_old_key").cast(key_type))
    new = merged.filter(~F.col("_in_t")).crossJoin(F.broadcast(max_key))
    new = assign_keys(new, natural_key, key_col, start_after=F.col("_max_key"), key_type=key_type, bounded=bounded)
    cols = [key_col, *natural_key, *attrs, "dwh_load_date", "dwh_update_date"]
    return kept.select(*cols).unionByName(new.select(*cols))


def append_if_absent(target: DataFrame, rows: DataFrame, natural_key: list[str]) -> DataFrame:
    """Target rows unchanged plus the rows whose natural key the target lacks.

    Applying the same rows again adds nothing.
    """
    fresh = rows.join(target.select(*natural_key), natural_key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))
