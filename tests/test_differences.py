"""Differences between two versions of a table against a comparison in plain Python."""

from __future__ import annotations

import random

from cartwheel.operators.differences import published_run_diff, row_differences
from cartwheel.operators.publish import table_path, write_table

SCHEMA = "order long, line long, serial long, amount decimal(9,2), note string, other string"


def _expected(old, new):
    a, b = ({r[:2]: r[3:] for r in rows} for rows in (old, new))
    found = set()
    for k in a.keys() | b.keys():
        if k not in a or k not in b:
            found.add((*k, "removed" if k in a else "added", None))
        elif a[k] != b[k]:
            found.add((*k, "changed", tuple(n for n, x, y in zip(("amount", "note", "other"), a[k], b[k]) if x != y)))
    return found


def _found(df):
    rows = [(r[0], r[1], r[2], r[3] and tuple(r[3])) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_differences_of_two_published_runs(spark, tmp_path):
    rng = random.Random(4)
    # Made-up lines; nulls change places between two columns, one order holds a third of all lines.
    keys = [(o, n) for o in range(-20, 400, 3) for n in range(2)] + [(50, n) for n in range(10, 150)]
    old = [(*k, i, None, rng.choice(["a", None]), rng.choice(["a", None])) for i, k in enumerate(keys)]
    new = [(*r[:2], r[2] + 7, r[3], *((r[5], r[4]) if rng.random() < 0.1 else r[4:])) for r in old if rng.random() > 0.05]
    new += [(1000, 1, 0, None, None, None)]
    for run, rows in (("first", old), ("second", new)):
        write_table(spark.createDataFrame(rows, SCHEMA), table_path(str(tmp_path), run, "lines"))

    def diff(a, b):
        return _found(published_run_diff(spark, str(tmp_path), "lines", a, b, ["order", "line"], ("serial",)))

    want = _expected(old, new)
    assert {c for *_, c, _ in want} == {"added", "removed", "changed"}
    assert diff("first", "second") == want
    assert diff("second", "first") == _expected(new, old)
    assert diff("first", "first") == set()
    narrow = [spark.createDataFrame(rows, SCHEMA) for rows in (old, new)]
    assert _found(row_differences(*narrow, ["order", "line"], ("serial",), span=5)) == want


def test_new_columns_and_empty_versions(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    new = spark.createDataFrame([(1, "a", 5), (2, "b", None)], "id long, name string, size int")
    assert [tuple(r) for r in row_differences(old, new, ["id"]).collect()] == [(1, "changed", ["size"])]
    assert {r["change"] for r in row_differences(old.limit(0), new, ["id"]).collect()} == {"added"}
    assert row_differences(old.limit(0), old.limit(0), ["id"]).count() == 0
