"""Preparation of a text corpus in five steps, each written as Parquet before the next one reads it.

Texts in no known language go first. Lines that many sites share are cut out, one document of
each group of near copies stays, documents that hold benchmark items go, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm import contamination, language, near_copies, site_lines, subword
from comeback.llm.scratch import rows_with_keys, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those in none of the labelled languages.

    If the model has not learnt a text's own label, or any language, it can't tell, and the text stays.
    """
    held_out, letters = language.held_out(), F.col("text").rlike(r"\p{L}")
    model = language.train(docs.where(~held_out))
    if not model.languages:
        return docs.where(letters)
    found = language.predict(docs, language.with_least_evidence(model, docs.where(held_out)))
    unlearnt = F.coalesce(~F.col("lang").isin(model.languages), F.lit(False)) & letters
    return found.where((F.col("lang_pred") != language.UNKNOWN) | unlearnt).select(docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out lines that ten or more sources share."""
    return site_lines.remove_widespread_lines(docs).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_copies.near_copies(docs, words=5, percent=80)
    first = stored(groups.where("component_id = doc_id").select("doc_id"))
    return rows_with_keys(docs, first, "doc_id").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = stored(contamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the subword ids of each text."""
    return subword.encode(docs, subword.model_path())


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", cut_shared_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("subword ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, step in STAGES:
        docs = stored(step(spark, docs, sf_dir))
    return docs
