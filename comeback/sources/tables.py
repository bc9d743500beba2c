"""Declared-schema scans of the uploads and stored derived tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comeback.sources.schemas import LOOKUP_HEADER, SCHEMAS


class SchemaError(ValueError):
    """A source lacks a required column or holds one of an unreadable type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _readable(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    if isinstance(declared, (T.TimestampNTZType, T.TimestampType)):
        return isinstance(found, (T.TimestampNTZType, T.TimestampType, T.DateType))
    if isinstance(declared, _INTEGRAL):
        return isinstance(found, _INTEGRAL) and _rank(found) <= _rank(declared)
    if isinstance(declared, T.DecimalType):
        if isinstance(found, T.DecimalType):
            return (found.precision - found.scale) <= (declared.precision - declared.scale) and found.scale <= declared.scale
        return isinstance(found, _INTEGRAL) and _rank(found) <= 2
    if isinstance(declared, T.StringType):
        return isinstance(found, (T.StringType, T.VarcharType, T.CharType))
    return False


def _rank(t: T.DataType) -> int:
    for i, cls in enumerate(_INTEGRAL):
        if isinstance(t, cls):
            return i
    return 99


def conform(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Bind ``df`` to ``schema`` by column name.

    Extra columns are dropped; a missing required column or one whose type
    cannot be read as declared raises :class:`SchemaError`.  Only cheap,
    lossless casts are applied, so Parquet filter pushdown still reaches the scan.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise SchemaError(f"{name}: missing required column(s) {missing}")
    bad = [
        f"{f.name} ({found[f.name].simpleString()} is not {f.dataType.simpleString()})"
        for f in schema.fields
        if not _readable(found[f.name], f.dataType)
    ]
    if bad:
        raise SchemaError(f"{name}: unreadable column(s) {bad}")
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name)
        if found[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan the upload ``name`` under ``location`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown input table {name!r}")
    return conform(spark.read.parquet(table_path(location, name)), SCHEMAS[name], name)


def read_input_table(spark: SparkSession, location: str, name: str = "shop_orders") -> DataFrame:
    """Every row of one upload exactly as stored, typed as declared."""
    return read_table(spark, location, name)


def category_lookup(translation: DataFrame) -> DataFrame:
    """The category lookup without the stray header row the upload took for data.

    Returns ``category`` (the stored name) and ``category_english``; nulls kept,
    no trimming or recasing.  A null stored name is not the header text and is
    kept, although it can never match a product category.
    """
    return translation.where(
        F.col("string_field_0").isNull() | (F.col("string_field_0") != F.lit(LOOKUP_HEADER))
    ).select(
        F.col("string_field_0").alias("category"),
        F.col("string_field_1").alias("category_english"),
    )


def read_category_lookup(spark: SparkSession, location: str) -> DataFrame:
    return category_lookup(read_table(spark, location, "category_translation"))


@dataclass(frozen=True)
class Inputs:
    """Lazy declared-schema scans of the eight uploads under one location."""

    spark: SparkSession
    location: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.location, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)


def load_inputs(spark: SparkSession, location: str) -> Inputs:
    return Inputs(spark, location)
