"""What each customer will buy and pay in the months to come.

People who ordered often in the last half year are expected to go on at that pace. For all others, a Poisson regression takes the history up to a day: whether
they came back before, how long ago the last order was, how it was delivered and reviewed. It learns from the day half a year earlier, whose outcome is known by then. Revenue is expected orders
times the person's mean order, drawn towards everybody's mean the fewer orders there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.config import RetentionConfig
from comeback.operators.populations import PERSON, TS, paid_once, purchases, ts_literal
from comeback.session import pinned

FEATURES = ("again", "log_months_away", "months_away", "late", "score", "reviewed")
# Orders within half a year that make a person a regular.
REGULAR = 5
# With fewer orders than this to learn from, everybody is expected to buy at the mean rate.
LEAST_LESSONS = 50
DELIVERED, ESTIMATED = "order_delivered_customer_date", "order_estimated_delivery_date"


def purchase_facts(orders: DataFrame, buyers: DataFrame, payments: DataFrame, reviews: DataFrame, cfg: RetentionConfig) -> DataFrame:
    """Each purchase with what was paid, when it was delivered and how it was reviewed."""
    bought = purchases(orders, buyers, cfg, DELIVERED, ESTIMATED)
    scores = reviews.groupBy("order_id").agg(F.min(F.struct("review_creation_date", "review_score")).alias("review"))
    return bought.join(paid_once(payments), "order_id", "left").join(scores, "order_id", "left").select(
        PERSON, TS, DELIVERED, ESTIMATED, F.coalesce("paid_value", F.lit(0)).alias("paid"),
        F.col("review.review_creation_date").alias("reviewed_at"), F.col("review.review_score").alias("score"),
    )


def histories(facts: DataFrame, as_of: dt.date, horizon_days: int) -> DataFrame:
    """One row per person with a purchase before ``as_of``, from what was known at the start of that day."""
    day = ts_literal(as_of)

    def known(value: Column, at: str) -> Column:
        return F.when(F.col(at) < day, value)

    late = known(F.col(DELIVERED) > F.col(ESTIMATED), DELIVERED)
    last = F.struct(late.alias("late"), known(F.col("score"), "reviewed_at").alias("score"))
    per_person = facts.where(F.col(TS) < day).groupBy(PERSON).agg(
        F.count("*").alias("orders"), F.sum("paid").alias("paid"), F.count_if(F.col(TS) >= ts_literal(as_of - dt.timedelta(days=horizon_days))).alias("lately"), F.max(TS).alias("last_at"), F.max_by(last, TS).alias("last")
    )
    months = F.datediff(F.to_date(day), "last_at") / 30.0
    return per_person.select(
        PERSON, "orders", "lately", F.col("paid").cast("double").alias("paid"), (F.col("orders") > 1).cast("double").alias("again"), F.log1p(months).alias("log_months_away"),
        months.alias("months_away"), F.coalesce(F.col("last.late").cast("double"), F.lit(0.0)).alias("late"),
        F.coalesce(F.col("last.score").cast("double"), F.lit(0.0)).alias("score"), F.col("last.score").isNotNull().cast("double").alias("reviewed"),
    )


def expected_purchases(facts: DataFrame, as_of: dt.date, horizon_days: int = 184, own_weight: float = 1.0) -> DataFrame:
    """``expected_orders`` and ``expected_revenue`` of everybody who bought before ``as_of``, for the ``horizon_days`` from then on.

    Purchases, deliveries and reviews from that day on have no part in it.
    """
    facts = facts.where(F.col(TS) < ts_literal(as_of))
    earlier = as_of - dt.timedelta(days=horizon_days)
    later = facts.where(F.col(TS) >= ts_literal(earlier)).groupBy(PERSON).agg(F.count("*").cast("double").alias("followed"))
    lessons = pinned(histories(facts, earlier, horizon_days).where(F.col("lately") < REGULAR).join(later, PERSON, "left").fillna({"followed": 0.0}))
    people, followed = lessons.agg(F.count("*"), F.sum("followed")).first()
    now = histories(facts, as_of, horizon_days)
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if (followed or 0) >= LEAST_LESSONS:
        poisson = GeneralizedLinearRegression(family="poisson", link="log", labelCol="followed", regParam=0.1, predictionCol="expected_orders")
        now = poisson.fit(features.transform(lessons)).transform(features.transform(now))
    else:
        now = now.withColumn("expected_orders", F.lit((followed or 0.0) / max(people, 1)))
    expected = F.when(F.col("lately") >= REGULAR, F.col("lately").cast("double")).otherwise(F.col("expected_orders"))
    now = now.withColumn("expected_orders", expected)
    paid, orders = facts.agg(F.sum("paid").cast("double"), F.count("*")).first()
    mean = (F.col("paid") + own_weight * (paid or 0.0) / max(orders, 1)) / (F.col("orders") + own_weight)
    return now.select(F.lit(as_of).cast("date").alias("as_of"), PERSON, "expected_orders", (F.col("expected_orders") * mean).alias("expected_revenue"))


def customer_value_forecast(facts: DataFrame, days: tuple[dt.date, ...] = (dt.date(2018, 3, 1), dt.date(2018, 9, 1))) -> DataFrame:
    """Forecasts as of each of ``days``: an earlier one proves the method, the last one is for use."""
    facts, parts = pinned(facts), None
    for day in days:
        part = expected_purchases(facts, day)
        parts = part if parts is None else parts.unionByName(part)
    return parts
