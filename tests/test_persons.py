"""Persons with nearly equal names, and segments at purchase, against plain searches."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.operators.groups import connected_groups
from cartwheel.plans.persons import duplicate_persons
from tests.conftest import data_dir


def _close(a: str, b: str) -> bool:
    """At most one letter inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    return a == b or any(a[:i] + a[i + 1 :] == b[:i] + b[i + 1 :] or a == b[:i] + b[i + 1 :] for i in range(len(b)) if len(b) - len(a) < 2)


def _grouped(nodes, links) -> dict:
    group = {n: n for n in nodes}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {n: new if g == old else g for n, g in group.items()}
    return group


def test_groups_along_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    random.Random(2).shuffle(links)
    group = _grouped({n for link in links for n in link}, links)
    found = connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((n, g) for n, g in group.items() if n != g)
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_nearly_equal_names_at_one_place(spark):
    # Made-up names over few letters, so that many differ by one; one place holds most persons.
    rng = random.Random(5)
    people = [(i, 0, "".join(rng.choices("Aabé", k=rng.randint(1, 4))), "".join(rng.choices("xY", k=3))) for i in range(90)]
    people += [(3, 1, *people[3][2:]), (500, 0, None, "x"), (501, 0, "Ab", "xyx")]
    lives = [(i, "FR", rng.choice(["1", "1", "2", "3", None])) for i in range(90)] + [(i, "DE", "1") for i in range(0, 90, 9)] + [(500, "FR", "1")]
    places = {}
    for i, country, code in lives:
        if code:
            places.setdefault(i, set()).add((country, code))
    nodes = {(i, c): f"{a} {b}".lower() for i, c, a, b in people if a}
    links = [(a, b) for a, b in combinations(nodes, 2) if places.get(a[0], set()) & places.get(b[0], set()) and _close(nodes[a], nodes[b])]
    group = _grouped(nodes, links)
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    wanted = sorted((*n, g[0], sizes[g]) for n, g in group.items() if sizes[g] > 1)
    persons = spark.createDataFrame(people, "businessentity_id long, copy_number int, firstname string, lastname string")
    addresses = spark.createDataFrame(lives * 2, "businessentity_id long, countryregioncode string, postalcode string")
    found = duplicate_persons(persons, addresses)
    assert found.columns == ["businessentity_id", "copy_number", "group_id", "group_size"]
    assert sorted(map(tuple, found.collect())) == wanted and len(sizes) > 5


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_segments_known_before_the_order(spark, sample):
    folder = data_dir(sample)
    versions = {}
    for r in jobs.customer_segment_history(spark, folder).collect():
        versions.setdefault(r["customer_id"], []).append((r["effective_from"], r["version_number"], r["customer_segment"]))
    orders = {r[0]: r[1:] for r in jobs.silver_order_header(spark, folder).select("salesorder_id", "customer_id", F.to_date("orderdate")).collect()}
    wanted = []
    for order, line, total in jobs.silver_order_detail(spark, folder).select("salesorder_id", "salesorderdetail_id", "linetotal").collect():
        if order in orders:
            customer, day = orders[order]
            earlier = [v for v in versions.get(customer, []) if v[0] < day]
            wanted.append((order, line, customer, day, total, *(max(earlier)[1:] if earlier else (None, None))))
    found = [tuple(r) for r in jobs.segment_at_purchase(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert any(r[5] for r in found)
