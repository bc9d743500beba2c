"""One clean row per order, and the orders that cannot be used with what is wrong with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.operators.customers import MONEY
from comeback.operators.populations import PERSON, TS, paid_once

CLEAN_COLUMNS = ("order_id", PERSON, "order_status", TS, "paid_value", "items", "items_value")
REJECTED_COLUMNS = ("order_id", "customer_id", PERSON, "order_status", TS, "paid_value", "faults")


def checked_orders(orders: DataFrame, buyers: DataFrame, payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct order with person, paid total and items attached, and ``faults``, empty for a usable order.

    Faults are ``missing_customer_id`` (no known person), ``missing_date`` (no purchase time) and ``missing_payment`` (nothing
    paid). The status is in lower case without spaces around it. Copies of order, buyer and payment rows change nothing.
    """
    people = buyers.select("customer_id", PERSON).dropDuplicates(["customer_id"])
    once = orders.select("order_id", "customer_id", "order_status", TS).join(people, "customer_id", "left").dropDuplicates(["order_id"])
    items = lines.groupBy("order_id").agg(
        F.count("*").alias("items"), F.sum(F.col("price") + F.col("freight_value")).cast(MONEY).alias("items_value")
    )
    faults = {"missing_customer_id": PERSON, "missing_date": TS, "missing_payment": "paid_value"}
    return (
        once.join(paid_once(payments), "order_id", "left")
        .join(items, "order_id", "left")
        .withColumns(
            {
                "order_status": F.lower(F.trim("order_status")),
                "items": F.coalesce("items", F.lit(0)).cast("long"),
                "items_value": F.coalesce("items_value", F.lit(0)).cast(MONEY),
                "faults": F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in faults.items()])),
            }
        )
    )
