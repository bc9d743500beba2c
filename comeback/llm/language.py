"""Language identification of whole texts with string kernels.

Two texts are alike by the letter n-grams that occur in both (a blended spectrum kernel on presence,
normalised by length). A bounded sample of labelled texts trains one ridge regression per language
in the space that a few landmark texts span (Nystroem). The kernel is linear in the n-grams,
so the trained model folds into one weight per n-gram and language, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comeback.llm.words import slices

UNKNOWN = "und"
#: N-grams of these lengths fall into this many buckets.
LENGTHS, BUCKETS = (1, 2, 3, 4), 1 << 16
#: Texts whose n-grams are held at a time in training.
_AT_ONCE = 32


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row per bucket, a column per language
    offset: np.ndarray
    least: float = -np.inf  # texts with less evidence are in no known language


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, which n-gram buckets occur in it, and whether it has letters.

    Letters count in lower case; whatever stands between words counts as one space.
    """
    found = np.zeros((len(texts), BUCKETS), np.float32)
    joined = [f" {(t or '').lower()} " for t in texts]
    code = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in joined])
    letter = _letters()[code]
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1] | (text[1:] != text[:-1])
    code, text = np.where(letter, code, 32)[keep].astype(np.uint64), text[keep]
    some = np.zeros(len(texts), bool)
    some[text[code != 32]] = True
    gram = np.zeros(len(code), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        if len(code) < n:
            break
        gram = gram[: len(code) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + code[n - 1 :] + np.uint64(n)
        if n in LENGTHS:
            whole = text[: len(gram)] == text[n - 1 :]
            bucket = ((gram ^ (gram >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)
            found[text[: len(gram)][whole], bucket[whole].astype(np.int64)] = 1
    return found, some


def normalised(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def judged(found: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the place of its language, the score, and the evidence: what its n-grams weigh for the language on average."""
    gain = normalised(found) @ model.weights
    value = np.clip(gain + model.offset, 1e-6, 1)
    best = value.argmax(1)
    return best, value.max(1) / value.sum(1), gain[np.arange(len(best)), best] / np.sqrt(np.maximum(found.sum(1), 1))


def fit(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Train on labelled texts; the first ``landmarks`` are landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    marked = texts[:landmarks]
    marks = np.empty((len(marked), BUCKETS), np.float32)
    for i in range(0, len(marked), _AT_ONCE):
        marks[i : i + _AT_ONCE] = normalised(presence(marked[i : i + _AT_ONCE])[0])
    # Only the likeness to the landmarks is kept of each text, not its n-grams.
    alike = np.concatenate([normalised(presence(texts[i : i + _AT_ONCE])[0]) @ marks.T for i in range(0, len(texts), _AT_ONCE)])
    size, basis = np.linalg.eigh((marks @ marks.T).astype(float))
    use = size > 1e-6 * size.max()
    to_space = basis[:, use] / np.sqrt(size[use])
    z = alike @ to_space
    y = np.array(languages)[:, None] == np.array(names)
    share = y.mean(0)
    centre = z.mean(0)
    zc = z - centre
    w = np.linalg.solve(zc.T @ zc + ridge * len(z) * np.eye(z.shape[1]), zc.T @ (y - share))
    return LanguageModel(names, marks.T @ (to_space @ w).astype(np.float32), (share - centre @ w).astype(np.float32))


def labelled_sample(documents: DataFrame, per_language: int, most_texts: int) -> pd.DataFrame:
    """Texts of every labelled language by a hash of their ids: ``per_language`` of each, fewer if that came to more than ``most_texts``."""
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    languages = known.select("lang").distinct().count()
    each = max(1, min(per_language, most_texts // max(languages, 1)))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang", F.row_number().over(order).alias("place")).where(F.col("place") <= each).select("doc_id")
    rows = known.select("doc_id", "text", "lang").join(F.broadcast(ids), "doc_id", "left_semi")
    return rows.toPandas().sort_values("doc_id", kind="stable").drop_duplicates("doc_id")


def train(documents: DataFrame, per_language: int = 300, most_texts: int = 6000) -> LanguageModel:
    """Fit on a bounded sample of ``documents`` (doc_id, text, lang) that holds every language; rows without text or language take no part."""
    sample = labelled_sample(documents, per_language, most_texts)
    # Languages take turns, so that each has a text among the landmarks.
    sample = sample.iloc[sample.groupby("lang").cumcount().argsort(kind="stable")]
    return fit(sample["text"].tolist(), sample["lang"].tolist(), max(256, 2 * sample["lang"].nunique()))


def with_least_evidence(model: LanguageModel, documents: DataFrame) -> LanguageModel:
    """Let ``model`` reject texts with less than half the evidence that all but a thousandth of labelled ``documents`` have.

    The documents must not be among those it was trained on. All of them count.
    """
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isin(model.languages)).select("text", "lang")

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for wide in slices(batches, "text", 1 << 20):
            for begin in range(0, wide.num_rows, 128):
                part = wide.slice(begin, 128)
                found, some = presence(part.column("text").to_pylist())
                best, _, evidence = judged(found, model)
                right = some & (np.array(model.languages, object)[best] == np.array(part.column("lang").to_pylist(), object))
                # Half precision leaves few different values to count, however many documents there are.
                yield pa.RecordBatch.from_arrays([pa.array(evidence[right].astype(np.float16).astype(float))], names=["evidence"])

    lowest = known.mapInArrow(weighed, "evidence double").agg(F.percentile("evidence", F.lit(0.001))).first()[0]
    return model if lowest is None else replace(model, least=lowest / 2)


def predict(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole ``text`` of each row.

    A text that is null, has no letters or less evidence than the model asks for, and any text if the model knows
    no language, gets ``und`` and 0. Columns of the same names are replaced.
    """
    df = df.drop("lang_pred", "score")
    schema = T.StructType([*df.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    names = np.array([*model.languages, UNKNOWN], object)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for wide in slices(batches, "text", 1 << 20):
            for begin in range(0, wide.num_rows, 128):
                part = wide.slice(begin, 128)
                found, some = presence(part.column("text").to_pylist())
                best, score = np.full(len(some), len(names) - 1), np.zeros(len(some))
                if model.languages:
                    likely, sure, evidence = judged(found, model)
                    some &= evidence >= model.least
                    best, score = np.where(some, likely, best), np.where(some, sure, 0.0)
                columns = [*part.columns, pa.array(names[best], pa.string()), pa.array(score.astype(float))]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "lang_pred", "score"])

    return df.mapInArrow(predicted, schema)


def held_out() -> F.Column:
    """A quarter of the documents, by id, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def predicted_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, by a model that has seen none of the held-out ones."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    model = train(documents.where(~held_out()))
    return predict(documents.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
