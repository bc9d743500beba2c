"""Every retention query as a function of ``(spark, location)``.

``location`` is the folder holding the eight uploads as ``<name>.parquet``.
Each function reads them with their declared schemas and returns the
query's result as a lazy DataFrame (jobs that store tables or write files do
that work when called and return a scan of what they wrote).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from comeback.config import DEFAULT_CONFIG as CFG
from comeback.operators import  profile, return_drivers, sellers
from comeback.plans import jobs
from comeback.sources import tables


def _in(spark: SparkSession, location: str) -> tables.Inputs:
    return tables.load_inputs(spark, location)


def _out(spark: SparkSession, location: str, job: str) -> str:
    tag = os.path.basename(os.path.normpath(location)) or "input"
    return os.path.join(jobs.default_output_root(spark), tag, job)


# Sources and sinks.
def read_input_table(spark, location):
    return tables.read_input_table(spark, location, "shop_orders")


def read_category_lookup(spark, location):
    return tables.read_category_lookup(spark, location)


def load_raw_uploads(spark, location):
    return jobs.load_raw_uploads(spark, location)


def export_retention_results(spark, location):
    return jobs.export_retention_results(_in(spark, location), _out(spark, location, "export"), CFG)


def result_shapes(spark, location):
    out = _out(spark, location, "export")
    jobs.export_retention_results(_in(spark, location), out, CFG)
    return jobs.result_shapes(spark, out)


def profiling_report_run(spark, location):
    return jobs.profiling_report_run(_in(spark, location), CFG)


# Customer master and headline figures.
def build_customer_master_table(spark, location):
    return jobs.build_customer_master_table(_in(spark, location), CFG)


def seller_repeat_rate(spark, location):
    i = _in(spark, location)
    return sellers.seller_repeat_rate(jobs.purchases_of(i, CFG), i.order_lines, CFG.min_customers)


# Clean orders, shared buyers and the campaign built on them.
def build_clean_orders_table(spark, location):
    return jobs.build_clean_orders_table(_in(spark, location))


def also_bought_products(spark, location):
    return jobs.also_bought_products(_in(spark, location), CFG)


def reengagement_campaign_build(spark, location):
    return jobs.build_reengagement_campaign_table(_in(spark, location), CFG)


def build_customer_value_forecast_table(spark, location):
    return jobs.build_customer_value_forecast_table(_in(spark, location), CFG)


def build_dashboard_cube_table(spark, location):
    return jobs.build_dashboard_cube_table(_in(spark, location), CFG)


def build_cohort_retention_table(spark, location):
    return jobs.build_cohort_retention_table(_in(spark, location), CFG)


# Whole runs.
def retention_refresh_run(spark, location):
    return jobs.retention_refresh_run(_in(spark, location), _out(spark, location, "refresh"), CFG)


def findings_report_build(spark, location):
    out = _out(spark, location, "findings")
    jobs.export_retention_results(_in(spark, location), out, CFG)
    return jobs.findings_report_build(spark, out, CFG)


# What goes with a return, and who will return.
def repeat_driver_model(spark, location):
    i = _in(spark, location)
    facts = return_drivers.first_order_facts(
        i.shop_orders, i.buyers, i.order_payments, i.order_lines, i.products, i.category_translation, i.order_reviews, CFG
    )
    return return_drivers.repeat_driver_model(facts)


def review_words_and_return(spark, location):
    i = _in(spark, location)
    return return_drivers.review_words_and_return(i.shop_orders, i.buyers, i.order_reviews, CFG)


def _propensity_inputs(i: tables.Inputs):
    from comeback.operators.propensity import PropensityInputs

    return PropensityInputs(i.shop_orders, i.buyers, i.order_payments, i.order_reviews, i.order_lines, i.products)


def repeat_purchase_propensity(spark, location):
    from comeback.operators import propensity

    return propensity.repeat_purchase_propensity(_propensity_inputs(_in(spark, location)), CFG)


def repeat_purchase_propensity_lift(spark, location):
    from comeback.operators import propensity

    return propensity.propensity_lift(_propensity_inputs(_in(spark, location)), CFG)
