"""Type-1 merges keep keys, apply every attribute (nulls included) and are idempotent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.operators.keys import append_if_absent, assign_keys, scd1_merge



def at(day: dt.datetime):
    return F.lit(day).cast("timestamp")


def test_merge_updates_inserts_and_keeps(spark):
    first = spark.createDataFrame([(30, "c"), (10, "a"), (20, "b")], "id long, name string")
    target = scd1_merge(None, first, ["id"], "k", at(dt.datetime(2024, 1, 1)))
    assert {(r.id, r.k) for r in target.collect()} == {(10, 1), (20, 2), (30, 3)}
    source = spark.createDataFrame([(20, None), (40, "d"), (5, "e")], "id long, name string")
    merged = scd1_merge(target, source, ["id"], "k", at(dt.datetime(2024, 2, 1)), refresh_update_time=True)
    got = {r.id: (r.k, r.name, r.dwh_load_date, r.dwh_update_date) for r in merged.collect()}
    assert got[20][:2] == (2, None)
    assert got[20][2] == dt.datetime(2024, 1, 1) and got[20][3] == dt.datetime(2024, 2, 1)
    assert got[10][:2] == (1, "a") and got[10][3] == dt.datetime(2024, 1, 1)
    assert got[5][0] == 4 and got[40][0] == 5
    again = scd1_merge(merged, source, ["id"], "k", at(dt.datetime(2024, 2, 1)), refresh_update_time=True)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_assign_keys_rank_natural_key(spark):
    df = spark.createDataFrame([(i,) for i in (9, 3, 7)], "id long")
    assert {(r.id, r.k) for r in assign_keys(df, ["id"], "k").collect()} == {(3, 1), (7, 2), (9, 3)}


def test_append_if_absent_idempotent(spark):
    target = spark.createDataFrame([(2, "t")], "id long, src string")
    rows = spark.createDataFrame([(1, "r"), (2, "r"), (3, "r")], "id long, src string")
    once = append_if_absent(target, rows, ["id"])
    twice = append_if_absent(once, rows, ["id"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(
        [(1, "r"), (2, "t"), (3, "r")]
    )
