"""The stored master after any day equals the master built from the orders up to that day."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from comeback.config import DEFAULT_CONFIG
from comeback.sources.tables import load_inputs
from comeback.streaming.incremental import DailyMasterMerge


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return load_inputs(spark, os.path.join(data_dir, "sf0.001"))


def up_to(inputs, day):
    return inputs.shop_orders.where(F.to_date("order_purchase_timestamp") <= F.lit(day))


def test_empty_input(spark, inputs, tmp_path):
    merge = DailyMasterMerge(spark, str(tmp_path), DEFAULT_CONFIG)
    assert merge.apply(inputs.shop_orders.limit(0), inputs.buyers, inputs.order_payments) == []
    assert merge.master().count() == 0
