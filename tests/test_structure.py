"""Keys, references and dependencies found in small random tables equal those of a plain search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from cartwheel import jobs
from cartwheel.plans import structure
from cartwheel.sources.catalog import FOREIGN_KEYS
from tests.conftest import data_dir

COLUMNS = ["a", "b", "c", "d", "e"]
SCHEMA = "a long, b string, c long, d string, e long"


def _rows(seed: int) -> list[tuple]:
    """Made-up rows with few values, nulls in places, repeats, and a column that follows from another."""
    rng = random.Random(seed)
    rows = []
    for i in range(rng.choice([1, 6, 12])):
        a, b = rng.randrange(4), rng.choice("xyz")
        rows.append((a, b, rng.randrange(5), None if seed % 2 and i == 0 else "p" if a > 1 else "q", None if b == "x" else 7))
    return rows + rows[:2]


@pytest.fixture(scope="module")
def tables(spark):
    rows = {f"t{seed}": _rows(seed) for seed in range(6)} | {"none": []}
    return rows, [(name, spark.createDataFrame(r, SCHEMA).repartition(2)) for name, r in rows.items()]


def test_smallest_keys(spark, tables):
    rows, frames = tables
    wanted = set()
    for name, own in rows.items():
        own = set(own)
        filled = [i for i in range(5) if own and all(r[i] is not None for r in own)]
        for size in range(1, 6):
            keys = [s for s in combinations(filled, size) if len({tuple(r[i] for i in s) for r in own}) == len(own)]
            wanted |= {(name, tuple(COLUMNS[i] for i in s), size, len(own), s == (0, 1)) for s in keys}
            if keys:
                break
    declared = {name: ("b", "a") for name in rows}
    found = structure.key_discovery(spark, frames, declared).collect()
    assert {(r[0], tuple(r[1]), *r[2:]) for r in found} == wanted and len(found) == len(wanted)


def test_dependent_columns(spark, tables):
    rows, frames = tables
    wanted = set()
    for name, own in rows.items():
        own = set(own)
        for a, b in permutations(range(5), 2):
            held = Counter(r[a] for r in own)
            repeated = sum(n > 1 for n in held.values())
            if repeated and len({r[b] for r in own}) > 1 and len({(r[a], r[b]) for r in own}) == len(held):
                wanted.add((name, COLUMNS[a], COLUMNS[b], len(held), repeated))
    found = [tuple(r) for r in structure.column_dependencies(spark, frames).collect()]
    assert set(found) == wanted and len(found) == len(wanted) > 3


def test_references(tables):
    rows, frames = tables
    cells = {(t, c): [r[i] for r in own if r[i] is not None] for t, own in rows.items() for i, c in enumerate(COLUMNS)}
    declared, wanted = ("t1", "a", "t2", "a"), set()
    for child, parent in permutations(cells, 2):
        own, other = cells[child], cells[parent]
        orphans = sum(v not in other for v in own)
        if own and (len(own) - orphans) * 100 >= 95 * len(own):
            is_key = len(set(other)) == len(other)
            wanted.add((*child, *parent, len(own), orphans, len(set(own)), len(set(other)), is_key, (*child, *parent) == declared))
    found = [tuple(r) for r in structure.relationship_discovery(frames, [declared]).collect()]
    assert set(found) == wanted and len(found) == len(wanted)


def test_declared_references_are_found(spark):
    folder = data_dir("sf0.001")
    found = {tuple(r)[:4] for r in jobs.relationship_discovery(spark, folder).where("is_declared").collect()}
    held = {(r[0], r[1], r[2], r[3]) for r in jobs.relationship_profile(spark, folder).where("contained").collect()}
    assert held <= found <= set(FOREIGN_KEYS)


def test_one_column_is_grouped_by_its_own_hash(spark):
    table = structure._HashedRows(spark.createDataFrame([(1, "x"), (1, None), (None, "y")], "a long, b string"))
    for row in table.rows.select("c1", *table.group_key(0, [1])).collect():
        assert (row["a"], row["b"]) == (row["c1"], 0)
