"""Removal of boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm.scratch import rows_with_keys, stored

#: A sketch with 2**8 registers errs by about 7 percent; counts within a third of the limit are taken again exactly.
SKETCH_BITS, MARGIN = 8, 1 / 3


def _line_key(line: F.Column) -> F.Column:
    """A hash of a line, surrounding white space aside."""
    return F.xxhash64(F.trim(F.translate(line, "\r\t", "  ")))


def _line_keys(text: F.Column) -> F.Column:
    return F.transform(F.split(text, "\n"), _line_key)


def widespread_lines(documents: DataFrame, sites: int = 10) -> DataFrame:
    """Hashes of lines that stand on at least ``sites`` distinct sources; blank lines and unknown sources don't count.

    One HyperLogLog sketch per line merges before and after the shuffle. Only lines whose
    estimate is near the limit get an exact distinct count.
    """
    blank = F.xxhash64(F.lit(""))
    lines = documents.where("source is not null").select("source", F.explode(F.array_distinct(_line_keys(F.col("text")))).alias("line"))
    lines = lines.where(F.col("line") != blank)
    spread = stored(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS)).alias("estimate"))
        .where(F.col("estimate") >= sites * (1 - MARGIN))
    )
    sure = F.col("estimate") > sites * (1 + MARGIN)
    unsure = stored(spread.where(~sure).select("line"))
    exact = rows_with_keys(lines, unsure, "line").distinct().groupBy("line").count().where(F.col("count") >= sites)
    return spread.where(sure).select("line").unionByName(exact.select("line"))


def remove_widespread_lines(documents: DataFrame, sites: int = 10) -> DataFrame:
    """Take lines that at least ``sites`` sources share out of each text; adds ``n_lines_removed``.

    They go whatever their share of the text. Only a text without any other line is a copy of a spread document, not
    a page with boilerplate, and stays whole: choosing among copies is not the business of this step.
    Null and empty texts stay as they are. Columns other than ``n_chars``, which follows the text, don't change. ``documents``
    has doc_id, text and source.
    """
    documents = documents.drop("n_lines_removed")
    common = stored(widespread_lines(documents, sites))
    held = documents.select("doc_id", F.explode(F.array_distinct(_line_keys(F.col("text")))).alias("line"))
    held = stored(rows_with_keys(held, common, "line").groupBy("doc_id").agg(F.collect_set("line").alias("__lines")))
    # Texts meet their lines by one shuffle at every size: both sides grow with the corpus.
    joined = documents.join(held.hint("merge"), "doc_id", "left")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("__lines", _line_key(line)))
    joined = joined.withColumn("__kept", F.when(F.col("__lines").isNotNull(), kept))
    shorter = F.array_join("__kept", "\n")
    joined = joined.withColumn("__use", F.coalesce(F.exists("__kept", lambda line: _line_key(line) != F.xxhash64(F.lit(""))), F.lit(False)))
    changed = {
        "n_lines_removed": F.when(F.col("__use"), F.size(F.split("text", "\n")) - F.size("__kept")).otherwise(0),
        "text": F.when(F.col("__use"), shorter).otherwise(F.col("text")),
    }
    if "n_chars" in documents.columns:
        length = F.length(shorter).cast(documents.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("__use"), length).otherwise(F.col("n_chars"))
    return joined.withColumns(changed).select(*documents.columns, "n_lines_removed")


def texts_without_shared_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    return remove_widespread_lines(documents).select("doc_id", "source", "n_lines_removed", "text")
