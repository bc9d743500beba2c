"""Whom to write to after a first order, when, and what to offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.config import RetentionConfig
from comeback.operators.populations import PERSON, paid_orders

HIGH_VALUE_NEW = "High Value New"


def reengagement_campaign(
    rfm: DataFrame, orders: DataFrame, buyers: DataFrame, payments: DataFrame, lines: DataFrame, also_bought: DataFrame, cfg: RetentionConfig,
    wait_days: int = 7, last_day: int = 14,
) -> DataFrame:
    """One row per High Value New person of ``rfm``: their only order, when it was delivered, the days to write, and products to offer.

    Offers are what ``also_bought`` lists for any product of the order, without the order's own, in ascending order.
    Without a delivery time the three dates are null; the person stays.
    """
    people = rfm.where(F.col("customer_segment") == HIGH_VALUE_NEW).select(PERSON)
    theirs = paid_orders(orders, buyers, payments, cfg).select(PERSON, "order_id").join(people, PERSON, "left_semi")
    delivered = orders.groupBy("order_id").agg(F.to_date(F.max("order_delivered_customer_date")).alias("delivered_on"))
    offers = also_bought.groupBy("product_id").agg(F.collect_set("also_product_id").alias("offers"))
    bought = lines.select("order_id", "product_id").join(theirs.select("order_id"), "order_id", "left_semi").distinct()
    # An order has few lines and a product few offers, so both lists stay short.
    per_order = bought.join(offers, "product_id", "left").groupBy("order_id").agg(
        F.collect_list("product_id").alias("own"), F.flatten(F.collect_list("offers")).alias("offers")
    )
    nothing = F.array().cast("array<string>")
    return theirs.join(delivered, "order_id", "left").join(per_order, "order_id", "left").select(
        PERSON,
        "order_id",
        "delivered_on",
        F.date_add("delivered_on", wait_days).alias("send_from"),
        F.date_add("delivered_on", last_day).alias("send_until"),
        F.coalesce(F.array_sort(F.array_except("offers", "own")), nothing).alias("offered_products"),
    )
