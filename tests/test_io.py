"""Sources and sinks: declared-schema scans, the lookup's stray header, CSV round trips, stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from comeback.config import DEFAULT_CONFIG
from comeback.plans import jobs
from comeback.sources import tables
from comeback.sources.schemas import SCHEMAS


def test_declared_schema_scan_keeps_every_row(spark, data_dir):
    loc = os.path.join(data_dir, "sf0.01")
    df = tables.read_input_table(spark, loc, "shop_orders")
    assert df.schema == SCHEMAS["shop_orders"]
    assert df.count() == spark.read.parquet(os.path.join(loc, "shop_orders.parquet")).count()


def test_missing_column_is_reported(spark):
    df = spark.createDataFrame([("o1",)], "order_id string")
    with pytest.raises(tables.SchemaError, match="missing required column"):
        tables.conform(df, SCHEMAS["shop_orders"], "shop_orders")


def test_lookup_drops_only_the_header_row(spark):
    rows = [("product_category_name", "product_category_name_english"), ("beleza_saude", "health_beauty"), ("x", None)]
    got = tables.category_lookup(spark.createDataFrame(rows, "string_field_0 string, string_field_1 string")).collect()
    assert [tuple(r) for r in got] == [("beleza_saude", "health_beauty"), ("x", None)]


def test_rerun_of_a_stored_table_overwrites(spark, data_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS io_test")
    i = tables.load_inputs(spark, os.path.join(data_dir, "sf0.001"))
    first = jobs.build_customer_master_table(i, DEFAULT_CONFIG, "io_test").count()
    second = jobs.build_customer_master_table(i, DEFAULT_CONFIG, "io_test").count()
    assert first == second > 0
    assert spark.table("io_test.customer_master").select(F.countDistinct("customer_unique_id")).first()[0] == first
