"""Stored derived tables in the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comeback.session import delete_at_exit

# Folders that this process wrote, by the table that points at them.
_written: dict[str, str] = {}


def qualified(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def _new_version(spark: SparkSession, name: str, database: str | None) -> str:
    home = spark.sql(f"DESCRIBE DATABASE {database or spark.catalog.currentDatabase()}").where("info_name = 'Location'").first()[1]
    return f"{home}/{name}-{uuid.uuid4().hex}"


def _point(spark: SparkSession, target: str, folder: str, schema: T.StructType) -> DataFrame:
    """Let the catalog's table ``target`` read ``folder`` from now on.

    A table of the same columns gets its new place in one step, so readers always find it.
    """
    same = spark.catalog.tableExists(target) and [(f.name, f.dataType) for f in spark.table(target).schema] == [(f.name, f.dataType) for f in schema]
    if same:
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(target)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        spark.catalog.createTable(target, path=folder, source="parquet", schema=schema)
    return spark.table(target)


def _supersede(spark: SparkSession, target: str, version: str) -> None:
    """Earlier versions that this process wrote go when it ends, as results of the same process may still read them."""
    if target in _written:
        delete_at_exit(spark, _written[target])
    _written[target] = version


def replace_table(df: DataFrame, name: str, *, database: str | None = None) -> DataFrame:
    """Create or replace a stored table from ``df`` and return a scan of it.

    Each run writes a folder of its own beside earlier ones and then points the catalog at it. What an
    earlier session or a stopped run has left in the warehouse therefore never stands in the way, readers of the
    earlier files can finish, and a rerun ends with the same table. Folders that other processes left are for the warehouse's owner to delete.
    """
    spark, target = df.sparkSession, qualified(name, database)
    version = _new_version(spark, name, database)
    df.write.parquet(version)
    _supersede(spark, target, version)
    return _point(spark, target, version, df.schema)


def replace_pair(
    df: DataFrame, usable: str, accepted: tuple[str, tuple[str, ...]], rejected: tuple[str, tuple[str, ...]], *, database: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Store the rows of ``df`` in two tables, (name, columns) each, by whether the condition ``usable`` holds.

    One pass writes both into one version, so neither table can change without the other.
    """
    spark = df.sparkSession
    version = _new_version(spark, accepted[0], database)
    df.withColumn("usable", F.expr(usable)).write.partitionBy("usable").parquet(version)
    _supersede(spark, qualified(accepted[0], database), version)
    return tuple(
        _point(spark, qualified(name, database), f"{version}/usable={kind}", df.select(*columns).schema)
        for kind, (name, columns) in (("true", accepted), ("false", rejected))
    )


def stored(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    return spark.table(qualified(name, database))
