"""Session settings the operators rely on."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_gone_at_exit: list[tuple[SparkSession, str]] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    On a cluster this must be a shared folder named by ``spark.checkpoint.dir``.
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before ranking at scale")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="comeback-checkpoints-"))
    return sc.getCheckpointDir()


def pinned(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and return a scan of it, for results that several steps read.

    The folder is deleted when the process ends.
    """
    folder = f"{checkpoint_dir(df.sparkSession)}/pinned-{uuid.uuid4().hex}"
    delete_at_exit(df.sparkSession, folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def delete_at_exit(spark: SparkSession, folder: str) -> None:
    """Delete ``folder``, which this process has made or is about to make, when the process ends."""
    _gone_at_exit.append((spark, folder))


@atexit.register
def _delete() -> None:
    for spark, folder in _gone_at_exit:
        try:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        except Exception:  # the session has ended before the process
            return
