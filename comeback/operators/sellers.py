"""Which sellers' buyers come back to the marketplace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.numeric import percent
from comeback.operators.populations import PERSON, TS


def seller_repeat_rate(bought: DataFrame, lines: DataFrame, min_customers: int = 100) -> DataFrame:
    """Per seller with more than ``min_customers`` buyers: buyers, those who bought again later from anyone, and their share.

    ``bought`` holds each purchase once (person, order_id, purchase time). It is enough to know each buyer's first purchase from the seller and
    last purchase anywhere; both are combined in each task before they move.
    """
    last = bought.groupBy(PERSON).agg(F.max(TS).alias("last_at"))
    from_seller = bought.join(lines.select("order_id", "seller_id"), "order_id").groupBy(PERSON, "seller_id").agg(F.min(TS).alias("from_seller_at"))
    n, again = F.col("total_customers"), F.col("returning_customers")
    found = from_seller.join(last, PERSON).groupBy("seller_id").agg(
        F.count("*").alias("total_customers"), F.count_if(F.col("last_at") > F.col("from_seller_at")).alias("returning_customers")
    )
    return found.where(n > min_customers).withColumn("repeat_rate_pct", percent(again, n))
