"""Removal of long passages that occur more than once in a corpus.

If 35 words stand in two places, then so do all shorter runs inside them. Runs of 15 words are hashed
only where a word's position modulo 21 is in a difference cover: whatever the distance between the two
places, one run inside the passage begins at a covered position in both. Anchors that occur once
therefore rule out everything around them, and only windows that hold a repeated anchor are extended
to their full length and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm.scratch import rows_with_keys, stored
from comeback.llm.words import run_hashes, run_starts, slices, word_hashes

#: Every difference modulo the period is one between two members.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
_COVERED = np.isin(np.arange(PERIOD), COVER)


def repeated(places: DataFrame) -> DataFrame:
    """Rows of ``places`` (hash, ...) whose hash occurs at least twice.

    Counts are combined before the shuffle; the join can split a very common hash.
    """
    common = places.groupBy("hash").count().where("count > 1").select("hash")
    return places.join(common, "hash", "left_semi")


def _positions(places: DataFrame) -> DataFrame:
    """One row per document with its positions in order; a document has no more positions than words."""
    return places.groupBy("doc_id").agg(F.sort_array(F.collect_list("position")).alias("positions"))


def _anchors(documents: DataFrame, window: int) -> DataFrame:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = window - PERIOD + 1
        for part in slices(batches, "text"):
            words, at = word_hashes(part.column("text"))
            start, text = run_starts(at, length)
            position = start - at[text]
            use = _COVERED[position % PERIOD] & (np.diff(at)[text] >= window)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            if use.any():
                hashes = run_hashes(words, length)[start[use]].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(ids[text[use]], pa.int64()), pa.array(position[use], pa.int32())], names=["hash", "doc_id", "position"])

    return documents.mapInArrow(anchors, "hash long, doc_id long, position int")


def _windows(documents: DataFrame, window: int) -> DataFrame:
    """Every full window of the documents that holds one of the repeated anchors in ``positions``."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, at = word_hashes(part.column("text"))
            anchors = part.column("positions")
            near = np.zeros(len(words) + 1, np.int64)
            anchor = anchors.flatten().to_numpy() + np.repeat(at[:-1], anchors.value_lengths().to_numpy())
            text = np.repeat(np.arange(part.num_rows), anchors.value_lengths().to_numpy())
            np.add.at(near, np.maximum(anchor - PERIOD + 1, at[text]), 1)
            np.add.at(near, anchor + 1, -1)
            start, text = run_starts(at, window)
            use = near.cumsum()[start] > 0
            ids = part.column("doc_id").to_numpy()
            if use.any():
                hashes = run_hashes(words, window)[start[use]].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(ids[text[use]], pa.int64()), pa.array((start - at[text])[use], pa.int32())], names=["hash", "doc_id", "position"])

    return documents.mapInArrow(windows, "hash long, doc_id long, position int")


def _without(documents: DataFrame, window: int) -> DataFrame:
    """Join the words that no window in ``positions`` covers."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts, counts, removed = [], [], []
            for text, positions in zip(part.column("text"), part.column("positions"), strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                if positions.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    start = positions.values.to_numpy()
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + window, -1)
                    keep = edge.cumsum()[:-1] == 0
                    counts.append(len(words))
                    removed.append(len(words) - int(keep.sum()))
                    words = compress(words, keep)
                else:
                    counts.append(len(words))
                    removed.append(0)
                texts.append(b" ".join(words))
            columns = [part.column("own_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_words", "n_removed"])

    return documents.mapInArrow(kept, "doc_id long, kept string, n_words long, n_removed long")


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also start anywhere else, in any document.

    All windows are judged on the given texts, so every copy of a passage goes. Returns, for each row of ``documents`` (doc_id, text), ``kept`` (the
    other words, joined by one space), ``n_words`` and ``n_removed``. A null text has no words.
    A doc_id may be null or stand for several texts. Equal rows repeat each other's words, so their windows go.
    Words are compared by 64-bit hashes of their runs. ``window`` is at least 21.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    # Inside, a document is known by its id and text together.
    documents = documents.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.col("text"), F.col("doc_id").cast("long").alias("own_id"))
    anchors = stored(_positions(repeated(_anchors(documents, window))))
    nearby = rows_with_keys(documents, anchors, "doc_id").join(anchors, "doc_id")
    places = stored(_positions(repeated(_windows(nearby, window))))
    touched = rows_with_keys(documents, places, "doc_id").join(places, "doc_id")
    untouched = documents.join(places.select("doc_id"), "doc_id", "left_anti").withColumn("positions", F.lit(None).cast("array<int>"))
    return _without(touched.unionByName(untouched), window)


def passages_removed(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its words, how many of them stand in passages of 35 words that occur twice, and a digest of the rest."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
