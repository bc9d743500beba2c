"""Shared fixtures: a local Spark session and the folder of test uploads.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` and the small ``odd`` copy.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

UPLOADS = (
    "shop_orders",
    "buyers",
    "order_payments",
    "order_lines",
    "products",
    "category_translation",
    "order_reviews",
    "sellers",
)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_over(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each upload under ``location`` as a view of its name."""
    con = duckdb.connect()
    for t in UPLOADS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(location, t)}.parquet')")
    return con
