"""The order populations every analysis starts from.

* delivered orders: ``order_status`` equal to the configured status, exactly
  (case and padding count); repeated rows count each time; any date.
* window purchases: delivered orders with purchase time inside the half-open
  analysis window, joined to ``buyers`` on ``customer_id`` (one row per
  matching pair).  Payments are not consulted.
* purchases: the same for known people only, each order once.
* paid pairs: window purchases of known people joined to every payment row
  of their order with a positive value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.config import RetentionConfig

PERSON = "customer_unique_id"
TS = "order_purchase_timestamp"


def ts_literal(day: dt.date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal (pushed down to Parquet)."""
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def date_literal(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def delivered_orders(orders: DataFrame, cfg: RetentionConfig) -> DataFrame:
    return orders.where(F.col("order_status") == F.lit(cfg.status))


def in_window(df: DataFrame, cfg: RetentionConfig, ts: str = TS) -> DataFrame:
    """Rows with ``ts`` in ``[cfg.start, cfg.end)``, written as a range so Parquet can skip row groups."""
    return df.where((F.col(ts) >= ts_literal(cfg.start)) & (F.col(ts) < ts_literal(cfg.end)))


def window_purchases(orders: DataFrame, buyers: DataFrame, cfg: RetentionConfig) -> DataFrame:
    """Delivered in-window orders with their person: ``customer_unique_id, order_id, order_purchase_timestamp``.

    ``buyers`` grows with ``orders``, so this is a shuffle join; it is never
    forced to broadcast.
    """
    o = in_window(delivered_orders(orders, cfg), cfg).select("order_id", "customer_id", TS)
    b = buyers.select("customer_id", PERSON)
    return o.join(b, "customer_id").select(PERSON, "order_id", TS)


def purchases(orders: DataFrame, buyers: DataFrame, cfg: RetentionConfig, *columns: str) -> DataFrame:
    """Each in-window delivered order of a known person once: person, ``order_id``, purchase time and ``columns`` of either table.

    Copies of order and buyer rows share their buyer key, by which the join has already
    placed the rows, so dropping them adds no shuffle.
    """
    o = in_window(delivered_orders(orders, cfg), cfg)
    b = buyers.where(F.col(PERSON).isNotNull())
    o = o.select("order_id", "customer_id", TS, *[c for c in columns if c in orders.columns])
    b = b.select("customer_id", PERSON, *[c for c in columns if c not in orders.columns])
    return o.join(b, "customer_id").dropDuplicates(["customer_id", "order_id"]).select(PERSON, "order_id", TS, *columns)


def first_purchases(bought: DataFrame, *columns: str) -> DataFrame:
    """Per person of ``bought`` (see :func:`purchases`) the first purchase and the time of the second: person, ``order_id``,
    ``first_at``, ``second_at`` and ``columns`` of the first. Equal times go by ``order_id``.

    Each task keeps two rows a person before the shuffle, however active the person is.
    """
    nth = F.row_number().over(Window.partitionBy(PERSON).orderBy(TS, "order_id"))
    two = bought.withColumn("nth", nth).where(F.col("nth") <= 2)
    first = F.struct("order_id", F.col(TS).alias("first_at"), *columns)
    return (
        two.groupBy(PERSON)
        .agg(F.max(F.when(F.col("nth") == 1, first)).alias("first"), F.max(F.when(F.col("nth") == 2, F.col(TS))).alias("second_at"))
        .select(PERSON, "first.*", "second_at")
    )


def paid_once(payments: DataFrame) -> DataFrame:
    """Exact sum of each order's positive payments, each payment number counted once: ``order_id, paid_value``."""
    # Placed by order first, so that neither the copies nor the sums need a shuffle of their own.
    placed = payments.where(F.col("payment_value") > 0).select("order_id", "payment_sequential", "payment_value").repartition("order_id")
    return placed.dropDuplicates(["order_id", "payment_sequential"]).groupBy("order_id").agg(F.sum("payment_value").cast("decimal(18,2)").alias("paid_value"))


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Positive payments reduced to one row per order: their sum and their row count.

    Joining this instead of the payment rows keeps every pair's contribution
    (sum and count multiply out the same way) while shuffling one row per order.
    """
    return (
        payments.where(F.col("payment_value") > 0)
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"), F.count(F.lit(1)).alias("paid_rows"))
    )


def paid_orders(orders: DataFrame, buyers: DataFrame, payments: DataFrame, cfg: RetentionConfig) -> DataFrame:
    """One row per (person, order): revenue and number of paid pairs, purchase time.

    Repeated order or buyer rows multiply the pairs of their order, as the
    pairs definition requires.
    """
    p2 = window_purchases(orders, buyers, cfg).where(F.col(PERSON).isNotNull())
    pairs = p2.join(paid_per_order(payments), "order_id")
    # The join leaves rows hash-partitioned by order_id, which already
    # clusters (person, order_id): this aggregation adds no shuffle.
    return pairs.groupBy(PERSON, "order_id").agg(
        F.sum("paid").alias("revenue"),
        F.sum("paid_rows").alias("pairs"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )
