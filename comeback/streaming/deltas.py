"""Exactly-once sinks for micro-batch outputs.

``foreachBatch`` may run a batch again after a failure.  Each batch's output
is written to its own ``batch_id=N`` folder with overwrite, so a rerun
replaces what the first attempt wrote instead of adding to it.  Results are
then counted over all batch folders, or are the latest row per key (upsert
logs).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, f"{BATCH}={int(batch_id)}"))


def last_batch(spark: SparkSession, root: str, whole: bool = False) -> int:
    """The highest batch under ``root``, or of those known to be written ``whole``; -1 if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path(root))] if fs.exists(path(root)) else []
    names = [n for n in names if n.startswith(f"{BATCH}=") and (not whole or fs.exists(path(os.path.join(root, n, "_SUCCESS"))))]
    return max((int(n.split("=")[1]) for n in names), default=-1)


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root`` (empty, with ``schema``, when there are none)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType(), True)])
    if last_batch(spark, root) < 0:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(root)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch for each key: the current state of an upsert log."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return log.withColumn("__k", F.row_number().over(w)).where(F.col("__k") == 1).drop("__k", BATCH)
