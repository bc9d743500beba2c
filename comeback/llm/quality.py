"""Quality of documents from their own words and from the sites they stand on.

A classifier trained on labelled documents gives each text a probability. Its mean over a site and over a
section of the site, shrunk towards the whole corpus where there are few documents, tells what else to expect there;
a document's posterior joins both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comeback.llm.scratch import stored
from comeback.llm.words import slices, word_hashes

BUCKETS = 1 << 16


@dataclass
class QualityModel:
    words: np.ndarray  # log odds for good documents
    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray


def distinct_words(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Per text the buckets of its distinct words, and how many words it has."""
    flat, at = word_hashes(texts, fold_case=True)
    bucket = (flat >> np.uint64(48)).astype(np.uint16)
    return [np.unique(bucket[a:b]) for a, b in zip(at[:-1], at[1:])], np.diff(at)


def signs(own: list[np.ndarray], length: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Per text: mean, lowest tenth and least of its distinct words' log odds, repetition and length; zeros without words."""
    rows = np.zeros((len(own), 5))
    for i, (buckets, n) in enumerate(zip(own, length)):
        if n:
            odds = np.sort(words[buckets])
            rows[i] = odds.mean(), odds[: max(1, len(odds) // 10)].mean(), odds[:3].mean(), len(buckets) / n, np.log(n)
    return rows


def fit(own: list[np.ndarray], length: np.ndarray, good: np.ndarray) -> QualityModel:
    """Word odds from one half of the labelled texts, their weights from the other half, then both halves for the odds."""

    def odds(use: np.ndarray) -> np.ndarray:
        count = np.ones((2, BUCKETS))
        for i in np.flatnonzero(use):
            count[int(good[i]), own[i]] += 1
        return np.log(count[1] / (good[use].sum() + 2)) - np.log(count[0] / ((~good[use]).sum() + 2))

    half = np.arange(len(own)) % 2 == 0
    x = np.where(half[:, None], signs(own, length, odds(~half)), signs(own, length, odds(half)))
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack(((x - mean) / scale, np.ones(len(x))))
    w = np.zeros(z.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w += np.linalg.solve((z.T * (p * (1 - p))) @ z + 0.1 * np.eye(len(w)), z.T @ (good - p) - 0.1 * w)
    return QualityModel(odds(np.ones(len(own), bool)), w, mean, scale)


def train(documents: DataFrame, labels: DataFrame, most: int = 6000) -> QualityModel | None:
    """Fit on at most ``most`` documents with labels; good ones have quality 1 and aren't toxic. None without labels of both kinds.

    Tasks reduce the texts to their distinct words' buckets, at most 128 KB each; no text comes to the driver.
    """
    known = labels.where("quality is not null").select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            own, length = distinct_words(part.column("text"))
            columns = [part.column("doc_id"), part.column("good"), pa.array(length, pa.int64()), pa.array([o.tobytes() for o in own], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "good", "length", "own"])

    texts = documents.where("text is not null").select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "good", "text").mapInArrow(reduced, "doc_id long, good boolean, length long, own binary").toPandas()
    rows = rows.sort_values("doc_id", kind="stable").drop_duplicates("doc_id")
    if rows["good"].nunique() < 2:
        return None
    return fit([np.frombuffer(o, np.uint16) for o in rows["own"]], rows["length"].to_numpy(), rows["good"].to_numpy(bool))


def score(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``evidence``, the probability of a good document from its whole text, and drop the text; a text without words gives 0."""
    fields = [f for f in documents.schema.fields if f.name not in ("text", "evidence")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            if model is None:
                p = np.full(part.num_rows, 0.5)
            else:
                x = signs(*distinct_words(part.column("text")), model.words)
                z = (x - model.mean) / model.scale @ model.weights[:-1] + model.weights[-1]
                p = np.where(x.any(1), 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in fields), pa.array(p)], names=[*(f.name for f in fields), "evidence"])

    return documents.mapInArrow(scored, T.StructType([*fields, T.StructField("evidence", T.DoubleType())]))


def _strength(groups: DataFrame) -> float:
    """How many documents the prior is worth: the within-group variance over that between groups (by moments)."""
    r = groups.agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"), F.sum(F.col("s") ** 2 / F.col("n")).alias("between"), F.count("*").alias("k"), F.sum(F.col("n") ** 2).alias("nn")
    ).first()
    if not r.n or r.k < 2 or r.n <= r.k:
        return 10.0
    within = max(r.ss - r.between, 1e-9) / (r.n - r.k)
    between = (r.between - r.s**2 / r.n - (r.k - 1) * within) / max(r.n - r.nn / r.n, 1e-9)
    return float(min(max(within / max(between, 1e-9), 1.0), 1e6))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """Add ``posterior`` to documents (host, path, evidence): the evidence with the expected quality of its path as prior.

    A path's mean is shrunk to its host's, and a host's to the corpus's. Null hosts and paths are groups of their own.
    """
    sums = [F.count("*").alias("n"), F.sum("evidence").alias("s"), F.sum(F.col("evidence") ** 2).alias("ss")]
    paths = stored(scored.groupBy("host", "path").agg(*sums))
    hosts = stored(paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "s", "ss"))))
    whole = hosts.agg(F.sum("s") / F.sum("n")).first()[0] or 0.5
    m_host, m_path = _strength(hosts), _strength(paths)
    host = hosts.select(F.col("host").alias("h"), ((F.col("s") + m_host * whole) / (F.col("n") + m_host)).alias("host_mean"))
    means = paths.join(host, F.col("host").eqNullSafe(F.col("h"))).select(
        F.col("host").alias("h"), F.col("path").alias("p"), ((F.col("s") + m_path * F.col("host_mean")) / (F.col("n") + m_path)).alias("path_mean")
    )
    odds = lambda p: F.log(F.greatest(p, F.lit(1e-6)) / F.greatest(1 - p, F.lit(1e-6)))
    joined = scored.join(means, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    total = odds(F.col("evidence")) + odds(F.col("path_mean")) - odds(F.lit(float(whole)))
    return joined.withColumn("posterior", 1 / (1 + F.exp(-total))).drop("h", "p", "path_mean")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Each document's quality, with its source as host and the source's texts of one language as path."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{location}/labels.parquet"))
    rows = documents.selectExpr("doc_id", "source host", "lang path", "text")
    return site_posteriors(stored(score(rows, model))).withColumn("keep", F.col("posterior") >= 0.5)
