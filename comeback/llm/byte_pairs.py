"""Encoding of texts into ids of a byte-level vocabulary, and decoding, by queries of an embedded DuckDB per task.

A text is cut by the vocabulary's split pattern. The bytes of each distinct word become rows (word, position, token), all positions in one order.
A recursive query joins neighbouring tokens with the table of merges and contracts each word's pair of
the lowest rank, until no word has such a pair. Where that pair occurs several times in a word, all occurrences are
contracted at once, from the left: a token only ever arises from lower ranks, so none of them can be overtaken by
a pair that the others bring about. Decoding joins ids with the vocabulary and puts the bytes together by position.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comeback.llm.words import slices

#: The pattern that the vocabulary's words were cut by.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words that a task remembers, and bytes whose words it contracts in one query.
KNOWN_WORDS, QUERY_BYTES = 1_000_000, 300_000

CONTRACT = """
WITH RECURSIVE word_tokens(word, position, token) USING KEY (position) AS (
    SELECT word, position, token FROM word_bytes
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT word, position, token, merged, number
            FROM (
                SELECT word, position, token, row_number() OVER in_order AS number,
                       CASE WHEN lead(word) OVER in_order = word THEN lead(token) OVER in_order END AS next_token
                FROM word_tokens WHERE token >= 0
                WINDOW in_order AS (ORDER BY position)
            ) LEFT JOIN merges ON first_token = token AND second_token = next_token
        ), unfinished AS (
            SELECT word, min(merged) AS lowest, min(number) - 1 AS start FROM pairs GROUP BY word HAVING min(merged) IS NOT NULL
        )
        -- In a stretch of overlapping pairs every other one is contracted; the token after it is swallowed.
        SELECT word, position,
               CASE WHEN (number - greatest(start, before)) % 2 = 0 THEN -1 WHEN merged = lowest THEN merged ELSE token END
        FROM (
            SELECT *, coalesce(max(number) FILTER (merged IS DISTINCT FROM lowest) OVER (
                          ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
            FROM pairs JOIN unfinished USING (word)
        )
    )
)
SELECT word, token FROM word_tokens WHERE token >= 0 ORDER BY position
"""

DECODE = """
SELECT text, string_agg(bytes, '' ORDER BY position) AS bytes, count(*) AS known
FROM text_tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """The merge table and the vocabulary in a DuckDB of this process, and the ids of the words met so far."""

    def __init__(self, path: str):
        import duckdb
        import regex

        self.split = regex.compile(PATTERN).findall
        self.ranks = read_ranks(path)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._load_merges()
        self._load_vocabulary()
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _load_merges(self) -> None:
        """Every way to put a token together from two others."""
        ranks = self.ranks
        rows = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        merges = pa.table(list(np.array(rows, np.int32).reshape(-1, 3).T), names=["first_token", "second_token", "merged"])
        self.db.register("merge_rows", merges)
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")

    def _load_vocabulary(self) -> None:
        """Tokens as strings with a character of the same number for each byte."""
        rows = pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "bytes": [t.decode("latin-1") for t in self.ranks]})
        self.db.register("vocabulary_rows", rows)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary_rows")

    def contract(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` in order, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        position = np.arange(len(data), dtype=np.int32)
        self.db.register("word_bytes", pa.table([word, position, self.of_byte[data]], names=["word", "position", "token"]))
        found = self.db.execute(CONTRACT).fetchnumpy()
        return np.asarray(found["token"], np.int32), np.bincount(np.asarray(found["word"]), minlength=len(words))

    def learn(self, words: list[str]) -> None:
        """Find the ids of words not met before, so many bytes at a time."""
        coded = [w.encode() for w in words]
        total = np.cumsum([len(w) for w in coded])
        begin = 0
        while begin < len(words):
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + QUERY_BYTES, "right")))
            ids, counts = self.contract(coded[begin:end])
            self.number.update(zip(words[begin:end], range(len(self.number), len(self.number) + end - begin)))
            self.ids = np.concatenate((self.ids, ids))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(counts)))
            begin = end

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's begin (one entry more than texts)."""
        split = [self.split(t) for t in texts]
        if len(self.number) > KNOWN_WORDS:
            self.clear()
        self.learn(list(set(chain.from_iterable(split)).difference(self.number)))
        counts = np.array([0, *map(len, split)]).cumsum()
        word = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, counts[-1])
        length = self.ends[word + 1] - self.ends[word]
        after = np.concatenate(([0], np.cumsum(length)))
        place = np.repeat(self.ends[word] - after[:-1], length) + np.arange(after[-1])
        return self.ids[place], after[counts]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each row's ids stand for."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        flat = ids.flatten()
        text = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        self.db.register("text_tokens", pa.table([text, np.arange(len(text), dtype=np.int32), flat], names=["text", "position", "token"]))
        found = self.db.sql(DECODE).to_arrow_table()
        if sum(found["known"].to_pylist()) != len(text):
            raise ValueError("ids that the vocabulary does not hold")
        out = [b""] * len(ids)
        for row, value in zip(found["text"].to_pylist(), found["bytes"].to_pylist(), strict=True):
            out[row] = value.encode("latin-1")
        return pa.array(out, pa.binary())


@cache
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary per Python worker, so that its next task knows the words of the last."""
    return Vocabulary(path)


def encode(df: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the ids of each whole text; text that looks like a special token is ordinary text.

    Null and empty texts get an empty array. Every row and column of ``df`` stays, repeated rows too; a column that
    has the name ``ids`` is replaced. ``ranks`` is a rank file that every executor can read.
    """
    df = df.drop(ids) if ids != text else df
    schema = T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for part in slices(batches, text):
            flat, at = words.encode([t or "" for t in part.column(text).to_pylist()])
            column = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, ids])

    return df.mapInArrow(encoded, schema)


def decode(df: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``ids`` stand for; a null or empty array gives no bytes.

    Ids of a cut text may end inside a character, so the result is binary. Unknown ids are an error.
    """
    df = df.drop(decoded)
    schema = T.StructType([*df.schema.fields, T.StructField(decoded, T.BinaryType())])

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, words.decode(part.column(ids))], names=[*part.schema.names, decoded])

    return df.mapInArrow(put_together, schema)


def ranks_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_pair_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Per document: number and digest of its byte-level ids, and the digest of the bytes they decode to."""
    ranks = ranks_path()
    documents = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(documents, ranks).drop("text"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
