"""Repeat-purchase propensity: held-out accuracy on rows with a known pattern, and the scored list."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from comeback.config import DEFAULT_CONFIG
from comeback.operators import propensity
from comeback.plans import queries as q


def _pattern_rows(spark, n=4000):
    # Made-up histories: people who gave five stars and were delivered on time
    # come back; the rest mostly do not.  A working model must find that.
    base = spark.range(n).select(
        "id",
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("customer_unique_id"),
        (F.col("id") % 5 + 1).cast("double").alias("review_score"),
        ((F.col("id") * 7) % 3 == 0).cast("double").alias("delivered_late"),
        ((F.col("id") * 13) % 200 + 20).cast("double").alias("order_value"),
    )
    labelled = base.select(
        "*",
        F.lit(1.0).alias("payment_installments"),
        F.lit(1.0).alias("paid_by_card"),
        F.lit(1.0).alias("item_count"),
        F.lit(1.0).alias("category_count"),
        F.lit(0.1).alias("freight_share"),
        F.lit(1.0).alias("has_review"),
        F.lit(10.0).alias("delivery_days"),
        ((F.col("id") * 31) % 365).cast("double").alias("days_since_purchase"),
        ((F.col("review_score") >= 5) & (F.col("delivered_late") == 0)).cast("double").alias("label"),
    )
    return labelled


def test_held_out_accuracy_on_a_known_pattern(spark):
    auc = propensity.holdout_auc(_pattern_rows(spark))
    assert auc > 0.9


def test_features_count_one_order_once(spark):
    # Made-up rows: a person with one order, a second one with two.
    known = dt.datetime(2018, 1, 20)
    facts = spark.createDataFrame(
        [
            ("a", "o1", dt.datetime(2018, 1, 5), 50.0, 1.0, 1.0, 1.0, 1.0, 0.1, 5.0, 8.0, 0.0, known, known),
            ("b", "o2", dt.datetime(2018, 1, 6), 20.0, 1.0, 0.0, 2.0, 1.0, 0.2, None, 9.0, 1.0, known, known),
            ("b", "o3", dt.datetime(2018, 2, 6), 20.0, 1.0, 0.0, 2.0, 1.0, 0.2, 4.0, 9.0, 1.0, known, known),
            ("c", "o4", dt.datetime(2018, 3, 1), 70.0, 3.0, 1.0, 1.0, 1.0, 0.0, None, None, None, None, None),
        ],
        "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, paid double, "
        "installments double, card double, items double, categories double, freight_share double, score double, "
        "delivery_days double, late double, reviewed_at timestamp_ntz, delivered_at timestamp_ntz",
    )
    got = {r["customer_unique_id"]: r for r in propensity.history_features(facts, dt.date(2018, 3, 1)).collect()}
    assert set(got) == {"a"}
    assert got["a"]["days_since_purchase"] == 55.0 and got["a"]["review_score"] == 5.0
    labelled = propensity.labelled_features(facts, dt.date(2018, 1, 6), 60)
    assert {r["customer_unique_id"]: r["label"] for r in labelled.collect()} == {"a": 0.0}


def test_scored_list_holds_every_one_time_buyer_once(spark, data_dir):
    loc = os.path.join(data_dir, "sf0.01")
    got = q.repeat_purchase_propensity(spark, loc)
    rows = got.collect()
    con = duckdb.connect()
    snapshot = DEFAULT_CONFIG.snapshot_date.isoformat()
    want = con.execute(
        f"""
        WITH o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp
                   FROM read_parquet('{loc}/shop_orders.parquet') WHERE order_status = 'delivered'),
             b AS (SELECT DISTINCT customer_id, customer_unique_id FROM read_parquet('{loc}/buyers.parquet')
                   WHERE customer_unique_id IS NOT NULL)
        SELECT customer_unique_id FROM o JOIN b USING (customer_id)
        WHERE order_purchase_timestamp < TIMESTAMP '{snapshot} 00:00:00'
        GROUP BY customer_unique_id HAVING count(*) = 1
        """
    ).fetchall()
    assert sorted(r["customer_unique_id"] for r in rows) == sorted(w[0] for w in want)
    ranks = sorted(r["propensity_rank"] for r in rows)
    assert ranks == list(range(1, len(rows) + 1))
    by_rank = sorted(rows, key=lambda r: r["propensity_rank"])
    assert all(a["propensity"] >= b["propensity"] for a, b in zip(by_rank, by_rank[1:]))
    assert all(0.0 <= r["propensity"] <= 1.0 for r in rows)
