"""Encoding of texts into subword ids of a SentencePiece model, and decoding."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comeback.llm.words import slices

MARKER = "▁"
TABLE_CHUNKS = 400_000
_CHUNK = re.compile(" ( *[^ ]*)")


class ChunkTable:
    """Ids of each distinct marked word met so far.

    A chunk is a run of whitespace markers and what follows up to the next one. No piece of the
    model joins a marker to what stands before it, so no merge crosses a chunk's edge and a text's ids are
    those of its chunks in order. The table starts anew beyond ``TABLE_CHUNKS`` chunks.
    """

    def __init__(self, model: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = (self.model.id_to_piece(i).lstrip(MARKER) for i in range(self.model.get_piece_size()))
        self.splits = not any(MARKER in p for p in pieces) and self.model.encode(" a") != self.model.encode("a")
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def chunks(self, text: str) -> list[str]:
        if not text:
            return []
        if not self.splits:
            return [text]
        text = text.replace(MARKER, " ")
        return _CHUNK.findall(" " + text) if "  " in text or text[0] == " " or text[-1] == " " else text.split(" ")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's begin (one entry more than texts)."""
        split = [self.chunks(t) for t in texts]
        if len(self.number) > TABLE_CHUNKS:
            self.clear()
        new = list({c for c in chain.from_iterable(split) if c not in self.number})
        if new:
            # A lone marker is what is left of a space with nothing after it.
            found = [e or [self.model.piece_to_id(MARKER)] for e in self.model.encode(new, num_threads=1)]
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32)))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum([len(e) for e in found])))
        counts = np.array([0, *map(len, split)]).cumsum()
        row = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, counts[-1])
        length = self.ends[row + 1] - self.ends[row]
        after = np.concatenate(([0], np.cumsum(length)))
        place = np.repeat(self.ends[row] - after[:-1], length) + np.arange(after[-1])
        return self.ids[place], after[counts]


def encode(df: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the model's ids of each whole text without begin or end ids.

    Null and empty texts get an empty array. Every row and column of ``df`` stays; a column that
    has the name ``ids`` is replaced. ``model`` is a file that every executor can read.
    """
    df = df.drop(ids) if ids != text else df
    schema = T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model)
        for part in slices(batches, text):
            flat, at = table.encode([t or "" for t in part.column(text).to_pylist()])
            column = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, ids])

    return df.mapInArrow(encoded, schema)


def decode(df: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``, what the model's ids in ``ids`` stand for; a null array gives an empty text."""
    df = df.drop(text)
    schema = T.StructType([*df.schema.fields, T.StructField(text, T.StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                column = [pieces.decode(x) if x else "" for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(column, pa.string())], names=[*part.schema.names, text])

    return df.mapInArrow(decoded, schema)


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Per document: number and digest of its ids, and the digest of the text they decode to."""
    model = model_path()
    documents = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(documents, model).drop("text"), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
