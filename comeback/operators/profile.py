"""One row per person combining value, segment, cohort and time to second purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comeback.config import RetentionConfig
from comeback.operators import cohorts, purchases, segments
from comeback.operators.populations import PERSON


def customer_retention_profile(
    orders: DataFrame, buyers: DataFrame, master: DataFrame, cfg: RetentionConfig
) -> DataFrame:
    """Per master person: orders, revenue, recency, RFM score and segment, cohort month, days to second purchase.

    All four sides are keyed by person, so the joins line up on one
    partitioning of the person key.
    """
    scored = segments.scored_master(master, cfg).select(
        PERSON, "total_orders", "total_revenue", "days_since_last_purchase", "rfm_score", "customer_segment"
    )
    cohort_of = cohorts.first_months(orders, buyers, cfg)
    gaps = purchases.first_to_second_purchase(orders, buyers, cfg).select(PERSON, "days_to_second_purchase")
    return scored.join(cohort_of, PERSON, "left").join(gaps, PERSON, "left").select(
        PERSON,
        "total_orders",
        "total_revenue",
        "days_since_last_purchase",
        "rfm_score",
        "customer_segment",
        "cohort_month",
        "days_to_second_purchase",
    )
