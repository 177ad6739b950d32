"""Segment history, purchase chances, model-based forecasts and value profiles."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.operators.publish import commit, read_published, table_path, write_table
from cartwheel.plans.btyd import conditional_expected, btyd_calibration, btyd_holdout, p_alive_expr
from cartwheel.plans.customers import rfm_segments
from cartwheel.plans.discovery import value_profile
from cartwheel.plans.profiling import margin_profile
from cartwheel.plans.propensity import ranking_report
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_segment_history_equals_segments_of_the_time(spark, folder):
    versions = jobs.customer_segment_history(spark, folder).collect()
    snapshots = sorted({v["effective_from"] for v in versions})
    for day in (snapshots[len(snapshots) // 2], snapshots[-1]):
        silver = jobs.silver_of(spark, folder)
        silver._memo["order_header"] = silver.order_header.where(F.to_date("orderdate") <= F.lit(day))
        then = {r["customer_id"]: r["customer_segment"] for r in rfm_segments(silver).collect()}
        valid = [v for v in versions if v["effective_from"] <= day and (v["effective_to"] is None or day < v["effective_to"])]
        assert {v["customer_id"]: v["customer_segment"] for v in valid} == then and len(valid) == len(then)
    by_place = {(v["customer_id"], v["version_number"]): v for v in versions}
    assert len(by_place) == len(versions)
    for (customer, number), v in by_place.items():
        following = by_place.get((customer, number + 1))
        assert v["is_current"] == (following is None)
        if following:
            assert v["effective_to"] == following["effective_from"] and v["customer_segment"] != following["customer_segment"]


def test_purchase_propensity(spark, folder, tmp_path):
    scores = jobs.purchase_propensity(spark, folder, str(tmp_path / "gold"))
    rows = {r["customer_id"]: r for r in scores.collect()}
    assert all(0 <= r["purchase_probability"] <= 1 for r in rows.values())
    bought = {r["customer_id"] for r in btyd_holdout(jobs.silver_of(spark, folder)).collect()}
    assert {c for c, r in rows.items() if r["purchased"]} == bought & rows.keys()
    assert read_published(spark, str(tmp_path / "gold"), "purchase_propensity_report").count() == 1


def test_ranking_report_counts_ties_half(spark):
    scores = spark.createDataFrame(
        [(1, 0.9, True), (2, 0.5, True), (3, 0.5, False), (4, 0.1, False)], "customer_id long, purchase_probability double, purchased boolean"
    )
    assert ranking_report(scores).first()["ranking"] == pytest.approx(3.5 / 4)
    assert ranking_report(scores.where("purchased")).first()["ranking"] is None


def test_value_forecast_joins_the_gold_layer(spark, tmp_path):
    folder = data_dir("sf0.01")
    root = str(tmp_path / "gold")
    write_table(spark.range(3), table_path(root, "first", "dim_customer"))
    commit(spark, root, "first", ["dim_customer"])
    rows = jobs.customer_lifetime_value_forecast(spark, folder, root).collect()
    assert read_published(spark, root, "dim_customer").count() == 3
    assert sum(r["share_of_equity"] for r in rows) == pytest.approx(1)
    for r in rows:
        assert r["predicted_value"] == pytest.approx(r["expected_purchases"] * r["expected_order_value"])


def test_expected_purchases_stand_beside_the_observed(spark):
    folder = data_dir("sf0.01")
    silver = jobs.silver_of(spark, folder)
    seen = {r["customer_id"]: r["frequency_holdout"] for r in btyd_holdout(silver).collect()}
    rows = jobs.expected_holdout_purchases(spark, folder).collect()
    assert {r["customer_id"] for r in rows} == {r["customer_id"] for r in btyd_calibration(silver).collect()}
    assert all(r["expected"] >= 0 and r["actual"] == seen.get(r["customer_id"], 0) for r in rows)


def test_expected_purchases_when_all_customers_leave_alike():
    """With very large a and b each purchase is the last one with the same chance p."""
    p, t, rows = 0.2, 91.0, {"x": [0.0, 3.0], "tx": [0.0, 200.0], "T": [300.0, 250.0], "r": [0.4] * 2, "alpha": [90.0] * 2}
    found = conditional_expected(pd.DataFrame(rows | {"a": [p * 1e7] * 2, "b": [(1 - p) * 1e7] * 2}), t)
    for x, tx, age, r, alpha, got in zip(*rows.values(), found):
        alive = 1 / (1 + p / (1 - p) * ((alpha + age) / (alpha + tx)) ** (r + x)) if x else 1
        assert got == pytest.approx(alive / p * (1 - ((alpha + age) / (alpha + age + p * t)) ** (r + x)), rel=1e-4)


def test_probability_alive(spark):
    r, alpha, a, b = 0.25, 4.0, 0.8, 2.5
    rows = spark.createDataFrame([(0, 0, 40, r, alpha, a, b), (2, 30, 40, r, alpha, a, b)], "x int, tx int, T int, r double, alpha double, a double, b double")
    never, twice = (x[0] for x in rows.select(p_alive_expr(F.col("x"), F.col("tx"), F.col("T"))).collect())
    assert never == 1
    assert twice == pytest.approx(1 / (1 + a / (b + 1) * (44 / 34) ** (r + 2)))


def test_churn_scores_follow_their_quintiles(spark, folder):
    for r in jobs.churn_risk_scores(spark, folder).collect():
        score = (r["recency_tile"] - 1 + 5 - r["frequency_tile"] + r["discount_tile"] - 1) / 12
        assert r["churn_score"] == pytest.approx(score, abs=1e-4)
        assert r["risk_band"] == ("High" if score >= 2 / 3 else "Medium" if score >= 1 / 3 else "Low")


def test_margins(spark):
    products = spark.createDataFrame([("10", "6"), ("3", "4"), ("0", "1")], "listprice string, standardcost string")
    products = products.select(*[F.col(c).cast("decimal(19,4)") for c in products.columns])
    found = margin_profile({"product": products}).first()
    assert [str(x) for x in found] == ["2", "0.033333", "-0.333333", "0.400000", "1"]


def test_value_profile(spark):
    table = spark.createDataFrame([(1, " a", True), (-3, "  ", None), (0, "", False), (None, None, True)], "n int, t string, flag boolean")
    rows = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in value_profile([("some", table), ("none", table.limit(0))]).collect()}
    n = rows["some", "n"]
    assert (n[0], float(n[1]), float(n[2]), n[4:]) == (3, -3, 1, (1, 1, None, None)) and n[3] == pytest.approx(-2 / 3)
    assert rows["some", "t"] == (3, None, None, None, None, None, 2, 2)
    assert rows["none", "n"] == (0, None, None, None, 0, 0, None, None)
    assert rows["none", "t"] == (0, None, None, None, None, None, 0, 0)
    assert len(rows) == 4
