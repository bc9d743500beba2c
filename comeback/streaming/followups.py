"""A live list of new customers to write to after their first delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comeback.config import DEFAULT_CONFIG, RetentionConfig
from comeback.operators.populations import PERSON, TS, first_purchases, purchases
from comeback.sources.store import replace_table
from comeback.streaming.deltas import BATCH, read_log, write_batch
from comeback.streaming.jobs import file_stream, run_available

DELIVERED = "order_delivered_customer_date"
_EARLIEST = T.StructType(
    [T.StructField(c, T.StringType()) for c in (PERSON, "order_id")] + [T.StructField(c, T.TimestampNTZType()) for c in (TS, DELIVERED)]
)


def followups(bought: DataFrame, wait_days: int = 7) -> DataFrame:
    """People to write to ``wait_days`` after their first purchase was delivered, unless they bought again before; and when they did afterwards.

    Whoever did not buy again before that time first returns with the second purchase, so a person's two earliest purchases decide everything.
    """
    at = F.col(DELIVERED) + F.make_dt_interval(F.lit(wait_days))
    first = first_purchases(bought, DELIVERED).withColumn("followup_at", at)
    due = F.col("followup_at").isNotNull() & (F.col("second_at").isNull() | (F.col("second_at") >= F.col("followup_at")))
    return first.where(due).select(PERSON, "order_id", "followup_at", F.col("second_at").alias("returned_at"))


def first_order_followups(
    spark: SparkSession, orders_folder: str, buyers: DataFrame, checkpoint: str, log_dir: str, cfg: RetentionConfig = DEFAULT_CONFIG, database: str | None = None
) -> DataFrame:
    """Take in the orders that have arrived and bring the stored table ``first_order_followups`` up to date.

    Of each batch only every person's two earliest purchases are kept, in a folder that a repeated batch writes anew. Late and repeated
    orders therefore end in the same table as orders in time, and a stopped run goes on where it was.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        nth = F.row_number().over(Window.partitionBy(PERSON).orderBy(TS, "order_id"))
        earliest = purchases(batch, buyers, cfg, DELIVERED).withColumn("nth", nth).where(F.col("nth") <= 2)
        write_batch(earliest.select(*_EARLIEST.fieldNames()), log_dir, batch_id)

    run_available(file_stream(spark, orders_folder, "shop_orders").writeStream.foreachBatch(store), checkpoint)
    bought = read_log(spark, log_dir, _EARLIEST).drop(BATCH).dropDuplicates([PERSON, "order_id"])
    return replace_table(followups(bought), "first_order_followups", database=database)
