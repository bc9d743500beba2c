"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.session import checkpoint_dir

# Up to so many keys (16 MB of longs) are sent to every executor; more keys are joined by shuffle.
BROADCAST_KEYS = 2_000_000

_made: list[tuple[SparkSession, str]] = []


def new_folder(spark: SparkSession) -> str:
    """A folder name of its own under ``spark.checkpoint.dir``; the folder is deleted when the process ends."""
    folder = f"{checkpoint_dir(spark)}/comeback-{uuid.uuid4().hex}"
    _made.append((spark, folder))
    return folder


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once and return a scan of it: its lineage ends there and survives lost executors."""
    folder = new_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def rows_with_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``keys``, a stored table.

    A key list of checked size goes to the rows, so wide rows that drop out never move;
    a longer one meets them by shuffle.
    """
    keys = keys.select(column)
    few = keys.count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if few else keys, column, "left_semi")


@atexit.register
def _delete_made() -> None:
    for spark, folder in _made:
        try:
            jvm = spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        except Exception:  # the session has ended before the process
            return
