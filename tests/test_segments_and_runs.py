"""Segment rules, the person-type funnel, and published runs, on small hand-made inputs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.keys import scd1_merge
from cartwheel.operators.publish import commit, read_published, table_path, write_table
from cartwheel.plans.customers import rfm_segments_from
from cartwheel.plans.profiling import person_type_funnel


def test_score_triples_per_segment(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    found = rfm_segments_from(spark.createDataFrame(triples, "r_score int, f_score int, m_score int")).collect()
    assert Counter(x["customer_segment"] for x in found) == {
        "Champions": 2, "Loyal Customers": 6, "Potential Loyalists": 8, "Recent Customers": 10, "Cannot Lose Them": 8,
        "Needs Attention": 20, "Price Sensitive": 22, "About To Sleep": 11, "Hibernating": 15, "Others": 23,
    }


def test_person_type_funnel(spark):
    tables = {
        "person": spark.createDataFrame([(1, "IN"), (2, "IN"), (3, "EM"), (4, "XX")], "businessentity_id long, persontype string"),
        "salescustomer": spark.createDataFrame([(10, 1), (11, 1), (12, 4), (13, None)], "customer_id long, person_id long"),
        "salesorderheader": spark.createDataFrame([(100, 10), (101, 10), (102, 11), (103, 12), (104, 13)], "salesorder_id long, customer_id long")
        .withColumn("totaldue", F.lit("2.5").cast("decimal(19,4)")),
    }
    found = {r["persontype"]: tuple(r)[1:] for r in person_type_funnel(tables).collect()}
    assert found.keys() == {"IN", "EM"}
    assert found["IN"][:3] == (2, 2, 3) and float(found["IN"][3]) == 7.5
    assert found["EM"] == (1, 0, 0, None)


def test_merge_refuses_repeated_source_keys(spark):
    source = spark.createDataFrame([(1, "a"), (1, "b")], "id long, name string")
    with pytest.raises(ValueError, match="more than once"):
        scd1_merge(None, source, ["id"], "key")


def test_newest_run_of_each_table(spark, tmp_path):
    root = str(tmp_path / "layer")
    for run, tables in (("1", {"a": 1, "b": 1}), ("2", {"b": 2})):
        for name, rows in tables.items():
            write_table(spark.range(rows), table_path(root, run, name))
        commit(spark, root, run, list(tables))
    assert read_published(spark, root, "a").count() == 1
    assert read_published(spark, root, "b").count() == 2
    assert read_published(spark, root, "c") is None


