"""Repeat-purchase propensity: which one-time buyers are likely to buy again.

A person's history up to a cut-off day becomes one row of features (what
the single order cost, how it was paid, what it held, how delivery and the
review went, how long ago it was).  The label is whether the person bought
again within ``horizon_days`` after the cut-off.  A logistic regression
(Spark ML, trained over the distributed feature rows) learns from a cut-off
one horizon before the snapshot, where the outcome is known, and then scores
everyone who has bought exactly once by the snapshot.  The scored list,
ranked by propensity, is the win-back list.

Every step is a join or aggregation keyed by order or person, so the work
spreads with the data; the model itself has a handful of coefficients.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.config import RetentionConfig
from comeback.functions.ranking import global_positions, ntile_of
from comeback.operators.populations import PERSON, TS, delivered_orders, purchases, ts_literal
from comeback.session import pinned

FEATURES = (
    "order_value",
    "payment_installments",
    "paid_by_card",
    "item_count",
    "category_count",
    "freight_share",
    "has_review",
    "review_score",
    "delivery_days",
    "delivered_late",
    "days_since_purchase",
)

PROPENSITY_COLUMNS = (
    PERSON,
    "last_purchase_date",
    "days_since_purchase",
    "order_value",
    "review_score",
    "propensity",
    "propensity_rank",
)


@dataclass(frozen=True)
class PropensityInputs:
    orders: DataFrame
    buyers: DataFrame
    payments: DataFrame
    reviews: DataFrame
    lines: DataFrame
    products: DataFrame


def order_facts(i: PropensityInputs, cfg: RetentionConfig) -> DataFrame:
    """One row per delivered order of a known person with the facts the features use.

    Copies of an order row, of a buyer row or of a line are one fact.
    """
    orders = delivered_orders(i.orders, cfg).select(
        "order_id",
        "customer_id",
        TS,
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ).dropDuplicates(["order_id"])
    people = i.buyers.select("customer_id", PERSON).where(F.col(PERSON).isNotNull()).dropDuplicates(["customer_id"])
    pay = (
        i.payments.dropDuplicates(["order_id", "payment_sequential"])
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").alias("paid"),
            F.max("payment_installments").alias("installments"),
            F.max((F.col("payment_type") == "credit_card").cast("int")).alias("card"),
        )
    )
    items = (
        i.lines.dropDuplicates(["order_id", "order_item_id"])
        .join(i.products.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.countDistinct("product_category_name").alias("categories"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
        )
    )
    reviews = (
        i.reviews.dropDuplicates(["order_id", "review_id"])
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("score"), F.max("review_creation_date").alias("reviewed_at"))
    )
    return (
        orders.join(people, "customer_id")
        .join(pay, "order_id", "left")
        .join(items, "order_id", "left")
        .join(reviews, "order_id", "left")
        .select(
            PERSON,
            "order_id",
            TS,
            F.coalesce(F.col("paid").cast("double"), F.lit(0.0)).alias("paid"),
            F.coalesce(F.col("installments").cast("double"), F.lit(0.0)).alias("installments"),
            F.coalesce(F.col("card").cast("double"), F.lit(0.0)).alias("card"),
            F.coalesce(F.col("items").cast("double"), F.lit(0.0)).alias("items"),
            F.coalesce(F.col("categories").cast("double"), F.lit(0.0)).alias("categories"),
            F.when(F.col("price") + F.col("freight") > 0, F.col("freight") / (F.col("price") + F.col("freight")))
            .otherwise(F.lit(0.0))
            .cast("double")
            .alias("freight_share"),
            F.col("score").cast("double").alias("score"),
            "reviewed_at",
            F.col("order_delivered_customer_date").alias("delivered_at"),
            F.datediff(F.col("order_delivered_customer_date"), F.col(TS)).cast("double").alias("delivery_days"),
            (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double").alias("late"),
        )
    )


def history_features(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Features, as of the start of ``as_of``, of the people with exactly one order before it."""
    before = facts.where((F.col(TS) < ts_literal(as_of)) & F.col(TS).isNotNull())
    # A delivery or review from that day on is not known yet.
    for date, columns in (("reviewed_at", ["score"]), ("delivered_at", ["delivery_days", "late"])):
        before = before.withColumns({c: F.when(F.col(date) < ts_literal(as_of), F.col(c)) for c in columns})
    per_person = before.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.max(TS).alias("last_ts"),
        F.first("paid", ignorenulls=True).alias("order_value"),
        F.first("installments", ignorenulls=True).alias("payment_installments"),
        F.first("card", ignorenulls=True).alias("paid_by_card"),
        F.first("items", ignorenulls=True).alias("item_count"),
        F.first("categories", ignorenulls=True).alias("category_count"),
        F.first("freight_share", ignorenulls=True).alias("freight_share"),
        F.first("score", ignorenulls=True).alias("raw_score"),
        F.first("delivery_days", ignorenulls=True).alias("raw_delivery_days"),
        F.first("late", ignorenulls=True).alias("raw_late"),
    )
    return per_person.where(F.col("n_orders") == 1).select(
        PERSON,
        F.to_date("last_ts").alias("last_purchase_date"),
        "order_value",
        "payment_installments",
        "paid_by_card",
        "item_count",
        "category_count",
        "freight_share",
        F.col("raw_score").isNotNull().cast("double").alias("has_review"),
        F.coalesce(F.col("raw_score"), F.lit(0.0)).alias("review_score"),
        F.coalesce(F.col("raw_delivery_days"), F.lit(0.0)).alias("delivery_days"),
        F.coalesce(F.col("raw_late"), F.lit(0.0)).alias("delivered_late"),
        F.datediff(F.lit(as_of.isoformat()).cast("date"), F.to_date("last_ts")).cast("double").alias("days_since_purchase"),
    )


def labelled_features(facts: DataFrame, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """One-time buyers as of ``cutoff`` with ``label`` 1.0 if they bought again within the horizon."""
    until = cutoff + dt.timedelta(days=horizon_days)
    again = (
        facts.where((F.col(TS) >= ts_literal(cutoff)) & (F.col(TS) < ts_literal(until)))
        .select(PERSON)
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    return history_features(facts, cutoff).join(again, PERSON, "left").fillna({"label": 0.0})


def _with_weights(df: DataFrame) -> DataFrame:
    """Weight each class by the other's share, so rare repeaters count as much as the rest."""
    rate = df.agg(F.avg("label")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return df.withColumn("weight", F.lit(1.0))
    return df.withColumn("weight", F.when(F.col("label") == 1.0, F.lit(1.0 - rate)).otherwise(F.lit(rate)))


def fit_propensity(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the scaler-free logistic regression (Spark ML standardizes internally)."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=reg, elasticNetParam=0.0, maxIter=50
    )
    return Pipeline(stages=[assembler, lr]).fit(_with_weights(train))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``features`` with ``propensity``, the modelled chance of buying again."""
    return model.transform(features).select(
        *features.columns, vector_to_array(F.col("probability"))[1].alias("propensity")
    )


def holdout_auc(labelled: DataFrame, test_share: float = 0.3, reg: float = 0.01) -> float:
    """Area under the ROC curve on people held out of training (split by a hash of the person)."""
    bucket = F.abs(F.xxhash64(F.col(PERSON))) % 1000
    train = labelled.where(bucket >= int(test_share * 1000))
    test = labelled.where(bucket < int(test_share * 1000))
    model = fit_propensity(train, reg)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(score(model, test))


def repeat_purchase_propensity(i: PropensityInputs, cfg: RetentionConfig, horizon_days: int = 180) -> DataFrame:
    """Every one-time buyer as of the snapshot, ranked by modelled chance of buying again.

    Training rows: one-time buyers as of ``snapshot - horizon`` labelled by
    whether they bought within the horizon.  Scored rows: one-time buyers as
    of the snapshot.  Rank 1 is the most likely; ties go by person.
    """
    facts = order_facts(i, cfg).persist()
    cutoff = cfg.snapshot_date - dt.timedelta(days=horizon_days)
    train = labelled_features(facts, cutoff, horizon_days).persist()
    model = fit_propensity(train)
    train.unpersist()
    scored = score(model, history_features(facts, cfg.snapshot_date))
    n = scored.count()
    ranked = global_positions(
        scored,
        [F.col("propensity").desc(), F.col(PERSON).asc()],
        "__place",
        n_rows=n,
        partitions=cfg.rank_partitions,
    )
    return ranked.select(
        PERSON,
        "last_purchase_date",
        F.col("days_since_purchase").cast("long").alias("days_since_purchase"),
        F.col("order_value").cast("decimal(18,2)").alias("order_value"),
        F.when(F.col("has_review") > 0, F.col("review_score")).alias("review_score"),
        F.col("propensity"),
        (F.col("__place") + 1).cast("long").alias("propensity_rank"),
    )


def propensity_lift(
    i: PropensityInputs, cfg: RetentionConfig, as_of: dt.date = dt.date(2018, 3, 1), until: dt.date = dt.date(2018, 9, 1), groups: int = 10
) -> DataFrame:
    """How much better than random order the ranking finds returning one-time buyers, where the outcome is known.

    Everybody with one purchase before ``as_of`` is ranked by what was known on that day, and the ranking is cut into ``groups`` of near-equal size, the likeliest
    first. Each group is judged by purchases from ``as_of`` until ``until``. ``lift`` is its return rate over that of all ranked people.
    """
    since = i.orders.where(F.col(TS) >= ts_literal(cfg.start))
    # Without the orders from that day on, neither training nor scores can know them.
    known = replace(i, orders=since.where(F.col(TS) < ts_literal(as_of)))
    ranked = pinned(repeat_purchase_propensity(known, cfg.with_(snapshot_date=as_of)).select(PERSON, "propensity_rank"))
    later = purchases(since, i.buyers, cfg.with_(start=as_of, end=until)).select(PERSON).distinct().withColumn("returned", F.lit(1))
    decile = ntile_of(F.col("propensity_rank") - 1, ranked.count(), groups)
    counts = ranked.join(later, PERSON, "left").groupBy(decile.alias("decile")).agg(F.count("*").alias("customers"), F.count("returned").alias("returned_customers"))
    n, r, everybody = F.col("customers"), F.col("returned_customers"), Window.partitionBy()  # over the few groups
    return counts.select(
        "decile", "customers", "returned_customers", (100 * r / n).alias("return_rate_pct"),
        F.try_divide(r * F.sum(n).over(everybody), n * F.sum(r).over(everybody)).alias("lift"),
    )
