"""The dashboard's figures for every mix of month, state, segment and category."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.operators.customers import MONEY
from comeback.operators.populations import PERSON, TS
from comeback.operators.repeat_drivers import line_categories

LABELS = ("purchase_month", "customer_state", "customer_segment", "category")


def _levels(rows: DataFrame, always: tuple[str, ...], free: tuple[str, ...]) -> DataFrame:
    """Figures for each choice of ``free`` labels to keep beside ``always``, from rows of one person's orders with equal labels."""
    kept = [[*always, *some, PERSON] for size in range(len(free) + 1) for some in combinations(free, size)]
    per_person = rows.groupingSets([[F.col(c) for c in own] for own in kept], *always, *free, PERSON).agg(
        F.grouping_id().alias("level"), F.sum("orders").alias("orders"), F.sum("sales").alias("sales")
    )
    return per_person.groupBy("level", *always, *free).agg(
        F.sum("orders").alias("orders"), F.count("*").alias("customers"), F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        F.sum("sales").cast(MONEY).alias("sales_value"),
    )


def dashboard_cube(bought: DataFrame, rfm: DataFrame, lines: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Orders, people, people with two or more of these orders, and sales per combination of labels; a null label means all.

    ``bought`` holds each purchase once with ``customer_state``. An order has one month, state and segment, so its person's orders can be added
    up over these. It can have several categories; levels with and without category are therefore counted apart. People are counted once at each level
    without a list of distinct values.
    """
    segment = F.coalesce("customer_segment", F.lit("Unscored")).alias("customer_segment")
    orders = bought.join(rfm.select(PERSON, "customer_segment"), PERSON, "left").select(
        PERSON, "order_id", F.to_date(F.trunc(F.col(TS), "MM")).alias("purchase_month"), "customer_state", segment
    )
    sold = line_categories(lines, products, translation).groupBy("order_id", "category").agg(F.sum(F.col("price") + F.col("freight_value")).alias("sales"))
    each, own = orders.join(sold, "order_id"), [PERSON, *LABELS[:3]]
    by_category = each.groupBy(*own, "category").agg(F.count("*").alias("orders"), F.sum("sales").alias("sales"))
    whole = each.groupBy("order_id", *own).agg(F.sum("sales").alias("sales")).groupBy(*own).agg(F.count("*").alias("orders"), F.sum("sales").alias("sales"))
    levels = _levels(by_category, ("category",), LABELS[:3]).unionByName(_levels(whole, (), LABELS[:3]), allowMissingColumns=True)
    return levels.select(*LABELS, "orders", "customers", "repeat_customers", "sales_value")
