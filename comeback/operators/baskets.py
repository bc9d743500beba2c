"""Products that the same people buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.operators.populations import PERSON
from comeback.session import pinned

# Products of one person that one task pairs with as many others.
CHUNK = 1000


def also_bought(bought: DataFrame, lines: DataFrame, top: int = 5, least_common: int = 2, chunk: int = CHUNK) -> DataFrame:
    """For each product the ``top`` others with the most similar buyers among ``bought`` (person, order_id).

    ``common_customers`` bought both products, ``least_common`` at least (2 or more); ``similarity`` is their share of all people who bought either.

    Pairs are counted person by person. A pair that only one person bought never counts, so the person with the most products makes no pairs: each
    product only carries a mark that this person bought it, which completes the pairs made by others. Anyone else with many products is split into
    chunks that meet two by two in different tasks.
    """
    if least_common < 2:
        raise ValueError("least_common must be 2 or more")
    baskets = pinned(bought.join(lines.select("order_id", "product_id"), "order_id").select(PERSON, "product_id").distinct())
    sizes = baskets.groupBy(PERSON).agg(F.count("*").alias("size"))
    most = sizes.agg(F.max(F.struct("size", PERSON)).alias("most")).select(f"most.{PERSON}").first()[0]
    is_most = F.col(PERSON).eqNullSafe(F.lit(most))
    products = baskets.groupBy("product_id").agg(F.count("*").alias("buyers"), F.max(is_most).cast("long").alias("marked"))
    others = baskets.where(~is_most).join(sizes.where("size > 1"), PERSON).join(products, "product_id")
    chunks = F.ceil(F.col("size") / chunk).cast("int")
    item = F.struct("product_id", "buyers", "marked")
    left = others.select(PERSON, item.alias("a"), F.pmod(F.xxhash64("product_id"), chunks).cast("int").alias("chunk"))
    right = others.select(PERSON, item.alias("b"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"))
    pairs = left.join(right, [PERSON, "chunk"]).where("a.product_id < b.product_id").groupBy("a", "b").agg(F.count("*").alias("n"))
    common = F.col("n") + F.col("a.marked") * F.col("b.marked")
    counted = pairs.select("a", "b", common.alias("common")).where(F.col("common") >= least_common)
    both = F.array(F.struct(F.col("a.product_id").alias("product_id"), F.col("b.product_id").alias("also_product_id")),
                   F.struct(F.col("b.product_id").alias("product_id"), F.col("a.product_id").alias("also_product_id")))
    either = F.col("a.buyers") + F.col("b.buyers") - F.col("common")
    ways = counted.select(F.explode(both).alias("way"), "common", (F.col("common") / either).alias("similarity")).select("way.*", "common", "similarity")
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("similarity"), "also_product_id"))
    return ways.withColumn("position", place).where(F.col("position") <= top).select(
        "product_id", F.col("position").cast("long").alias("position"), "also_product_id", F.col("common").alias("common_customers"), "similarity"
    )
