"""What about a first order goes with coming back: a model of all facts together, and the words of reviews."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comeback.config import RetentionConfig
from comeback.operators.populations import PERSON, first_purchases, paid_once, purchases
from comeback.operators.repeat_drivers import order_categories
from comeback.session import pinned

DELIVERED, ESTIMATED = "order_delivered_customer_date", "order_estimated_delivery_date"
RETURN_DAYS, OBSERVED_UNTIL = 90, dt.date(2018, 9, 1)
FACTS = ("late_delivery", "low_review", "high_value", "december")


def observed_first_orders(orders: DataFrame, buyers: DataFrame, cfg: RetentionConfig, *columns: str, days: int = RETURN_DAYS, until: dt.date = OBSERVED_UNTIL) -> DataFrame:
    """First purchases that could be watched for ``days`` before ``until``, with ``returned``: whether another one followed in that time."""
    first = first_purchases(purchases(orders, buyers, cfg.with_(end=until), *columns), *columns)
    watched = F.to_date("first_at") < F.lit(until - dt.timedelta(days=days)).cast("date")
    return first.where(watched).withColumn("returned", F.coalesce(F.datediff("second_at", "first_at") <= days, F.lit(False)))


def first_order_facts(
    orders: DataFrame, buyers: DataFrame, payments: DataFrame, lines: DataFrame, products: DataFrame, translation: DataFrame, reviews: DataFrame,
    cfg: RetentionConfig, high_value: int = 300,
) -> DataFrame:
    """People by what is true of their first order: ``facts`` (sorted names), ``customers`` and how many of them ``returned``."""
    first = observed_first_orders(orders, buyers, cfg, DELIVERED, ESTIMATED)
    low = reviews.where("review_score <= 2").select("order_id").distinct().withColumn("low", F.lit(True))
    categories = order_categories(lines, products, translation).groupBy("order_id").agg(F.collect_set(F.concat(F.lit("category:"), "category")).alias("categories"))
    joined = first.join(paid_once(payments), "order_id", "left").join(low, "order_id", "left").join(categories, "order_id", "left")
    true = dict(zip(FACTS, (F.col(DELIVERED) > F.col(ESTIMATED), F.col("low"), F.col("paid_value") >= high_value, F.month("first_at") == 12)))
    named = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in true.items()]))
    facts = F.array_sort(F.concat(named, F.coalesce("categories", F.array().cast("array<string>"))))
    return joined.groupBy(facts.alias("facts")).agg(F.count("*").alias("customers"), F.count_if("returned").alias("returned"))


def _loss_and_slopes(patterns: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss over all people with its first and second derivatives, summed over pairs of features that are true together."""
    each = F.array(*[F.lit(float(w)) for w in weights])
    score = F.aggregate("active", F.lit(0.0), lambda total, i: total + F.element_at(each, i + 1))
    chance = 1 / (1 + F.exp(-F.col("score")))
    # log(1 + exp(x)) without overflow
    soft = F.greatest("score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("score")))
    rows = patterns.withColumn("score", score).select(
        "active",
        (F.col("customers") * soft - F.col("returned") * F.col("score")).alias("loss"),
        (F.col("customers") * chance - F.col("returned")).alias("slope"),
        (F.col("customers") * chance * (1 - chance)).alias("bend"),
    )
    pairs = rows.select(F.explode("active").alias("i"), "active", "loss", "slope", "bend").select("i", F.explode("active").alias("j"), "loss", "slope", "bend")
    sums = pairs.where("i <= j").groupBy("i", "j").agg(F.sum("loss"), F.sum("slope"), F.sum("bend")).collect()  # a number for each pair of features
    slope, bend, loss = np.zeros(len(weights)), np.zeros((len(weights),) * 2), 0.0
    for i, j, part, first, second in sums:
        bend[i, j] = bend[j, i] = second
        if i == j:
            slope[i] = first
        if i == j == 0:
            loss = part
    return loss, slope, bend


def fit_patterns(patterns: DataFrame, features: int, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression of ``returned`` out of ``customers`` on the features numbered in ``active``.

    Feature 0, true for everybody, is the intercept and goes free; ``penalty`` times half the sum of the others' squares is added to the log loss.
    Newton steps lead to the one minimum; a step that does not lower the loss is halved.
    """
    ridge = np.full(features, penalty)
    ridge[0] = 0.0

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, bend = _loss_and_slopes(patterns, weights)
        return loss + (ridge * weights**2).sum() / 2, slope + ridge * weights, bend + np.diag(ridge)

    weights = np.zeros(features)
    now = at(weights)
    for _ in range(100):
        step = np.linalg.solve(now[2], now[1])
        if np.abs(step).max() < 1e-7:
            break
        new = at(weights - step)
        while new[0] > now[0] + 1e-9 * abs(now[0]):
            step /= 2
            new = at(weights - step)
        weights, now = weights - step, new
    return weights


def repeat_driver_model(patterns: DataFrame) -> DataFrame:
    """Per fact of ``patterns`` (see :func:`first_order_facts`): people it holds for, and how it multiplies the odds of a return, others held equal.

    The model is fitted on people counted by what is true of them, so its work does not grow with their number. If everybody or
    nobody returned, there is nothing to explain and no row.
    """
    spark, patterns = patterns.sparkSession, pinned(patterns)
    schema = "feature string, customers long, odds_ratio double"
    everybody = patterns.agg(F.sum("customers"), F.sum("returned")).first()
    if not everybody[1] or everybody[0] == everybody[1]:
        return spark.createDataFrame([], schema)
    counts = dict.fromkeys(FACTS, 0)
    # The categories' names come from the lookup, which lists a few dozen.
    counts |= {r.fact: r.n for r in patterns.select(F.explode("facts").alias("fact"), "customers").groupBy("fact").agg(F.sum("customers").alias("n")).collect()}
    number = F.create_map(*[F.lit(x) for i, name in enumerate(counts) for x in (name, i + 1)])
    active = F.concat(F.array(F.lit(0)), F.transform("facts", lambda name: F.element_at(number, name)))
    weights = fit_patterns(pinned(patterns.select(active.alias("active"), "customers", "returned")), len(counts) + 1)
    return spark.createDataFrame([(name, n, float(np.exp(w))) for (name, n), w in zip(counts.items(), weights[1:])], schema)


@F.arrow_udf(T.StringType())
def _decomposed(texts: pa.Array) -> pa.Array:
    """Letters and their accents as characters of their own."""
    return pc.utf8_normalize(texts, "NFD")


def words_of(text: Column) -> Column:
    """The runs of letters and digits of ``text``, in lower case and without accents."""
    return F.regexp_extract_all(F.regexp_replace(_decomposed(F.lower(text)), r"\p{M}+", ""), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def review_words_and_return(orders: DataFrame, buyers: DataFrame, reviews: DataFrame, cfg: RetentionConfig) -> DataFrame:
    """Per word in reviews of first orders: people who used it, those of them who returned, and how far that departs from all who wrote.

    Case and accents don't matter; a word is a run of letters and digits. ``lift`` is the word's return rate over that of everybody who used any word, null if
    nobody returned. ``chi_square`` tests the difference, null if it cannot be computed.
    """
    first = observed_first_orders(orders, buyers, cfg).select(PERSON, "order_id", "returned")
    written = first.join(reviews.select("order_id", "review_comment_message"), "order_id")
    used = written.select(PERSON, "returned", F.explode(F.array_distinct(words_of(F.col("review_comment_message")))).alias("word")).distinct()
    used = pinned(used)
    people = used.select(PERSON, "returned").distinct().agg(F.count("*"), F.count_if("returned")).first()
    all_n, all_r = (F.lit(float(x)) for x in people)
    n, r = F.col("customers").cast("double"), F.col("returned_customers").cast("double")
    off = r * all_n - n * all_r
    per_word = used.groupBy("word").agg(F.count("*").alias("customers"), F.count_if("returned").alias("returned_customers"))
    return per_word.select(
        "*",
        F.try_divide(r * all_n, n * all_r).alias("lift"),
        F.try_divide(all_n * off * off, n * (all_n - n) * all_r * (all_n - all_r)).alias("chi_square"),
    )
