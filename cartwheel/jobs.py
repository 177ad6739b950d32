"""Runnable jobs: one function per query, each taking a session and the folder of raw extracts.

Every job reads the twelve raw order-system extracts from ``source_dir`` (one
Parquet file or folder per table, named for the table) and returns a lazy
DataFrame; nothing is collected. Jobs that write (bronze, silver and gold
loads) put their output under the session's shared checkpoint folder
(``spark.checkpoint.dir``) unless given an explicit output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.publish import commit, new_run_id, table_path, write_table
from cartwheel.operators.ranking import materialize
from cartwheel.operators.rules import union_all
from cartwheel.plans import (
    basket, btyd, calendar, cohorts, cube, column_rules, customers, discovery, equity, gold, history, loads, orders, profiling, propensity, sales,
    segment_history, structure,
)
from cartwheel.plans.calendar import dim_date_for
from cartwheel.plans.silver import Silver
from cartwheel.session import work_dir
from cartwheel.sources.catalog import FOREIGN_KEYS, PRIMARY_KEYS
from cartwheel.sources.extracts import Extracts


def silver_of(spark: SparkSession, source_dir: str) -> Silver:
    return Silver(Extracts(spark, source_dir))


def output_root(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` inside the shared work folder."""
    return f"{work_dir(spark)}/cartwheel-output/{job}/{new_run_id()}"


# Silver tables ----------------------------------------------------------------------------------

def silver_order_header(spark, source_dir):
    return silver_of(spark, source_dir).order_header


def silver_order_detail(spark, source_dir):
    return silver_of(spark, source_dir).order_detail


def silver_person(spark, source_dir):
    return silver_of(spark, source_dir).person


def silver_emailaddress(spark, source_dir):
    return silver_of(spark, source_dir).emailaddress


def silver_personaddress(spark, source_dir):
    return silver_of(spark, source_dir).personaddress


def silver_customer(spark, source_dir):
    return silver_of(spark, source_dir).customer


def silver_product(spark, source_dir):
    return silver_of(spark, source_dir).product


def silver_specialoffer(spark, source_dir):
    return silver_of(spark, source_dir).specialoffer


def silver_territory(spark, source_dir):
    return silver_of(spark, source_dir).territory


def observation_date(spark, source_dir):
    return silver_of(spark, source_dir).observation_date


# Customer analytics -----------------------------------------------------------------------------

def customer_value(spark, source_dir):
    return customers.customer_value(silver_of(spark, source_dir))


def customer_contribution(spark, source_dir):
    return customers.customer_contribution(silver_of(spark, source_dir))


def customer_activity(spark, source_dir):
    return customers.customer_activity(silver_of(spark, source_dir))


def rfm_scores(spark, source_dir):
    return customers.rfm_scores(silver_of(spark, source_dir))


def rfm_segments(spark, source_dir):
    return customers.rfm_segments(silver_of(spark, source_dir))


def segment_revenue(spark, source_dir):
    return customers.segment_revenue(silver_of(spark, source_dir))


def segment_profit_retention(spark, source_dir):
    return customers.segment_profit_retention(silver_of(spark, source_dir))


def segment_distribution(spark, source_dir):
    return customers.segment_distribution_from(gold.GoldTables(silver_of(spark, source_dir)).fact_customer_analytics)


def revenue_concentration(spark, source_dir):
    return customers.revenue_concentration(silver_of(spark, source_dir))


def cohort_assignment(spark, source_dir):
    return orders.cohort_assignment(silver_of(spark, source_dir))


def cohort_sizes(spark, source_dir):
    return orders.cohort_sizes(silver_of(spark, source_dir))


def btyd_calibration(spark, source_dir):
    return btyd.btyd_calibration(silver_of(spark, source_dir))


def btyd_holdout(spark, source_dir):
    return btyd.btyd_holdout(silver_of(spark, source_dir))


def trailing_customer_value(spark, source_dir):
    return orders.trailing_customer_value(silver_of(spark, source_dir))


def customer_risk(spark, source_dir):
    return orders.customer_risk(silver_of(spark, source_dir))


def rfm_total_spend(spark, source_dir):
    return orders.rfm_total_spend(silver_of(spark, source_dir))


def time_to_ship(spark, source_dir):
    return orders.time_to_ship(silver_of(spark, source_dir))


def time_to_second_purchase(spark, source_dir):
    return orders.time_to_second_purchase(silver_of(spark, source_dir))


def yearly_sales(spark, source_dir):
    return orders.yearly_sales(silver_of(spark, source_dir))


def order_value_percentiles(spark, source_dir):
    return orders.order_value_percentiles(silver_of(spark, source_dir))


def approx_buyers_by_month(spark, source_dir):
    return orders.approx_buyers_by_month(silver_of(spark, source_dir))


# Sales ------------------------------------------------------------------------------------------

def sales_kpis_total(spark, source_dir):
    return sales.sales_kpis_total(silver_of(spark, source_dir))


def sales_kpis_by_product(spark, source_dir):
    return sales.sales_kpis(silver_of(spark, source_dir), ["product_id"])


def sales_kpis_by_order(spark, source_dir):
    return sales.sales_kpis(silver_of(spark, source_dir), ["salesorder_id"])


def offer_performance(spark, source_dir):
    return sales.offer_performance(silver_of(spark, source_dir))


def reason_performance(spark, source_dir):
    return sales.reason_performance(silver_of(spark, source_dir))


def territory_performance(spark, source_dir):
    return sales.territory_performance(silver_of(spark, source_dir))


def new_vs_returning_revenue(spark, source_dir):
    return sales.new_vs_returning_revenue(silver_of(spark, source_dir))


def rolling_customer_revenue(spark, source_dir):
    return sales.rolling_customer_revenue(silver_of(spark, source_dir))


# Buy-till-you-die models --------------------------------------------------------------------------

def bgnbd_fit(spark, source_dir):
    return btyd.bgnbd_fit(silver_of(spark, source_dir))


def expected_holdout_purchases(spark, source_dir):
    return btyd.expected_holdout_purchases(silver_of(spark, source_dir))


def probability_alive(spark, source_dir):
    return btyd.probability_alive(silver_of(spark, source_dir))


# Star schema ------------------------------------------------------------------------------------

def dim_territory(spark, source_dir):
    return gold.dim_territory(silver_of(spark, source_dir))


def dim_product(spark, source_dir):
    return gold.dim_product(silver_of(spark, source_dir))


def dim_specialoffer(spark, source_dir):
    return gold.dim_specialoffer(silver_of(spark, source_dir))


def dim_salesreason(spark, source_dir):
    return gold.dim_salesreason(silver_of(spark, source_dir))


def dim_customer(spark, source_dir):
    return gold.dim_customer(silver_of(spark, source_dir))


def _gold_tables(spark, source_dir) -> gold.GoldTables:
    return gold.GoldTables(silver_of(spark, source_dir))


def fact_sales(spark, source_dir):
    return _gold_tables(spark, source_dir).fact_sales


def fact_salesreason(spark, source_dir):
    return _gold_tables(spark, source_dir).fact_salesreason


def fact_customer_analytics(spark, source_dir):
    return _gold_tables(spark, source_dir).fact_customer_analytics


def fact_customer_cohort(spark, source_dir):
    return cohorts.fact_customer_cohort(silver_of(spark, source_dir))


def fact_customer_btyd_inputs(spark, source_dir):
    return _gold_tables(spark, source_dir).fact_customer_btyd_inputs


def gold_null_checks(spark, source_dir):
    return gold.gold_null_checks(_gold_tables(spark, source_dir))


def gold_orphan_checks(spark, source_dir):
    return gold.gold_orphan_checks(_gold_tables(spark, source_dir))


def gold_duplicate_checks(spark, source_dir):
    return gold.gold_duplicate_checks(_gold_tables(spark, source_dir))


def gold_row_reconcile(spark, source_dir):
    return gold.gold_row_reconcile(_gold_tables(spark, source_dir))


def customer_analytics_checks(spark, source_dir):
    return gold.customer_analytics_checks(_gold_tables(spark, source_dir).fact_customer_analytics)


def cohort_checks(spark, source_dir):
    return gold.cohort_checks(_gold_tables(spark, source_dir).fact_customer_cohort)


def btyd_checks(spark, source_dir):
    return gold.btyd_checks(_gold_tables(spark, source_dir).fact_customer_btyd_inputs)


def sales_fact_checks(spark, source_dir):
    return gold.sales_fact_checks(_gold_tables(spark, source_dir).fact_sales)


# Loads and their reconciliations ----------------------------------------------------------------

def bronze_full_load(spark, source_dir, bronze_root: str | None = None):
    out, _ = loads.bronze_full_load(spark, source_dir, bronze_root or output_root(spark, "bronze"))
    return out


def bronze_row_reconcile(spark, source_dir, bronze_root: str | None = None):
    if bronze_root is None:
        bronze_root = output_root(spark, "bronze")
        loads.bronze_full_load(spark, source_dir, bronze_root)
    return loads.bronze_row_reconcile(Extracts(spark, source_dir), bronze_root)


def silver_check_report(spark, source_dir):
    return loads.silver_check_report(silver_of(spark, source_dir))


def silver_key_report(spark, source_dir):
    return loads.silver_key_report(silver_of(spark, source_dir))


def silver_fk_report(spark, source_dir):
    return loads.silver_fk_report(silver_of(spark, source_dir))


def silver_column_rules(spark, source_dir, report_root: str | None = None):
    """Counts per column, published beside a list of the rows that break a rule."""
    tables = silver_of(spark, source_dir).tables()
    broken = union_all([column_rules.column_rule_violations(name, df, loads.silver_key(name)) for name, df in tables.items()])
    reports = {"silver_column_rules": column_rules.silver_column_rules(tables), "column_rule_violations": broken}
    return _published(spark, report_root or output_root(spark, "silver_column_rules"), reports)[0]


def silver_load(spark, source_dir, silver_root: str | None = None):
    out, _ = loads.silver_load(silver_of(spark, source_dir), silver_root or output_root(spark, "silver"))
    return out


def silver_row_reconcile(spark, source_dir):
    return loads.silver_row_reconcile(silver_of(spark, source_dir))


def gold_load(spark, source_dir, gold_root: str | None = None):
    out, _ = loads.gold_load(silver_of(spark, source_dir), gold_root or output_root(spark, "gold"))
    return out


def warehouse_refresh(spark, source_dir, root: str | None = None):
    return loads.warehouse_refresh(spark, source_dir, root or output_root(spark, "warehouse"))


# Profiling of the raw extracts ------------------------------------------------------------------

def _raw(spark, source_dir) -> Extracts:
    return Extracts(spark, source_dir)


def preview_latest_orders(spark, source_dir):
    return profiling.preview_latest_orders(_raw(spark, source_dir))


def null_profile(spark, source_dir):
    return profiling.null_profile(_raw(spark, source_dir)["salesorderheader"])


def duplicate_keys(spark, source_dir):
    return profiling.duplicate_keys(_raw(spark, source_dir))


def value_counts(spark, source_dir):
    return profiling.value_counts(_raw(spark, source_dir)["person"], ["persontype"])


def distinct_values(spark, source_dir):
    return profiling.distinct_values(_raw(spark, source_dir)["salesorderheader"], "status")


def whitespace_audit(spark, source_dir):
    return profiling.whitespace_audit(_raw(spark, source_dir)["person"], "businessentity_id", profiling.NAME_PARTS)


def person_type_funnel(spark, source_dir):
    return profiling.person_type_funnel(_raw(spark, source_dir))


def order_status_profile(spark, source_dir):
    return profiling.order_status_profile(_raw(spark, source_dir))


def channel_profile(spark, source_dir):
    return profiling.channel_profile(_raw(spark, source_dir))


def date_order_violations(spark, source_dir):
    return profiling.date_order_violations(_raw(spark, source_dir))


def negative_amounts(spark, source_dir):
    return profiling.negative_amounts(_raw(spark, source_dir))


def formula_mismatches(spark, source_dir):
    return profiling.formula_mismatches(_raw(spark, source_dir))


def orphan_key_profile(spark, source_dir):
    return profiling.orphan_key_profile(_raw(spark, source_dir))


def orphan_row_profile(spark, source_dir):
    return profiling.orphan_row_profile(_raw(spark, source_dir))


def bridge_orphan_profile(spark, source_dir):
    return profiling.bridge_orphan_profile(_raw(spark, source_dir))


def numeric_profile(spark, source_dir):
    return profiling.numeric_profile(_raw(spark, source_dir))


def basket_size_profile(spark, source_dir):
    return profiling.basket_size_profile(_raw(spark, source_dir))


def margin_profile(spark, source_dir):
    return profiling.margin_profile(_raw(spark, source_dir))


def product_mix(spark, source_dir):
    return profiling.product_mix(_raw(spark, source_dir))


def finished_goods_mix(spark, source_dir):
    return profiling.product_mix(_raw(spark, source_dir), by="finishedgoodsflag")


def product_lifecycle(spark, source_dir):
    return profiling.product_lifecycle(_raw(spark, source_dir))


def product_sales_coverage(spark, source_dir):
    return profiling.product_sales_coverage(_raw(spark, source_dir))


def exclusivity_profile(spark, source_dir):
    return profiling.exclusivity_profile(_raw(spark, source_dir)["salescustomer"])


def email_format_profile(spark, source_dir):
    return profiling.email_format_profile(_raw(spark, source_dir)["emailaddress"])


# Discovery --------------------------------------------------------------------------------------

def table_inventory(spark, source_dir):
    return discovery.table_inventory(_raw(spark, source_dir))


def table_classification(spark, source_dir):
    return discovery.table_classification(_raw(spark, source_dir))


def temporal_columns(spark, source_dir):
    return discovery.temporal_columns(_raw(spark, source_dir))


def key_profile(spark, source_dir):
    return discovery.key_profile(_raw(spark, source_dir))


def relationship_profile(spark, source_dir):
    return discovery.relationship_profile(_raw(spark, source_dir))


def table_roles(spark, source_dir):
    return discovery.table_roles(_raw(spark, source_dir))


def column_profile(spark, source_dir):
    return discovery.column_profile(_raw(spark, source_dir))


def source_overview(spark, source_dir):
    return discovery.source_overview(_raw(spark, source_dir))


def data_dictionary(spark, source_dir):
    return discovery.data_dictionary(_raw(spark, source_dir))


def approx_column_cardinality(spark, source_dir):
    return discovery.approx_column_cardinality(_raw(spark, source_dir))


def source_value_profile(spark, source_dir):
    return discovery.value_profile(_raw(spark, source_dir).items())


def key_discovery(spark, source_dir):
    return structure.key_discovery(spark, _raw(spark, source_dir).items(), PRIMARY_KEYS)


def relationship_discovery(spark, source_dir):
    return structure.relationship_discovery(_raw(spark, source_dir).items(), FOREIGN_KEYS)


def column_dependencies(spark, source_dir):
    return structure.column_dependencies(spark, _raw(spark, source_dir).items())


# Models, baskets and history --------------------------------------------------------------------

def gamma_gamma_spend(spark, source_dir):
    return btyd.gamma_gamma_spend(silver_of(spark, source_dir))


def _published(spark, root: str, tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Write ``tables`` to the gold layer as one committed run and return them as read back."""
    run = new_run_id()
    for name, df in tables.items():
        write_table(df, table_path(root, run, name))
    commit(spark, root, run, list(tables))
    return [spark.read.parquet(table_path(root, run, name)) for name in tables]


def customer_lifetime_value_forecast(spark, source_dir, gold_root: str | None = None):
    """Forecast per customer, written back to the gold layer."""
    forecast = btyd.customer_lifetime_value_forecast(silver_of(spark, source_dir))
    return _published(spark, gold_root or output_root(spark, "gold"), {"fact_customer_value_forecast": forecast})[0]


def customer_equity_trend(spark, source_dir):
    return equity.customer_equity_trend(silver_of(spark, source_dir))


def purchase_propensity(spark, source_dir, gold_root: str | None = None):
    """Chance of a purchase per customer, written to the gold layer beside a report of how well the scores rank."""
    scores = materialize(propensity.purchase_propensity(silver_of(spark, source_dir)))
    tables = {"fact_purchase_propensity": scores, "purchase_propensity_report": propensity.ranking_report(scores)}
    return _published(spark, gold_root or output_root(spark, "gold"), tables)[0]


def customer_segment_history(spark, source_dir):
    return segment_history.customer_segment_history(silver_of(spark, source_dir))


def segment_at_purchase(spark, source_dir):
    silver = silver_of(spark, source_dir)
    return segment_history.segment_at_purchase(silver, segment_history.customer_segment_history(silver))


def sales_kpi_cube(spark, source_dir):
    return cube.sales_kpi_cube(silver_of(spark, source_dir))


def churn_risk_scores(spark, source_dir):
    return btyd.churn_risk_scores(silver_of(spark, source_dir))


def frequent_product_sets(spark, source_dir):
    return basket.frequent_product_sets(silver_of(spark, source_dir))


def product_affinity_pairs(spark, source_dir):
    return basket.product_affinity_pairs(silver_of(spark, source_dir))


def order_status_history(spark, source_dir):
    return history.order_status_history(_raw(spark, source_dir)["salesorderheader"])


def dim_date(spark, source_dir):
    return dim_date_for(silver_of(spark, source_dir).order_header)


def dim_date_summary(spark, source_dir):
    return calendar.dim_date_summary(dim_date_for(silver_of(spark, source_dir).order_header))
