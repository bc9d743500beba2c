"""Nearest neighbours by Euclidean distance, over lists of nearby vectors scanned some dimensions at a time.

Vectors are dealt to the nearest of a set of centres, and a query looks into the lists of its nearest
centres only. Within a list all vectors are rotated at random, so the first dimensions tell the full
distance up to a known error. After each block of columns a candidate is dropped if its distance so far
makes it all but certain that it is no closer than the tenth nearest met until then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.llm.scratch import stored

#: Vectors that the centres are fitted on, at most; share of true neighbours whose lists are probed; columns read between tests.
FITTED_ON, RECALL, COLUMNS = 20_000, 0.97, 16
#: Confidence of the test: with 2.1, fewer than one in a thousand true neighbours is dropped.
CONFIDENCE = 2.1
ROWS_AT_ONCE, QUERIES_AT_ONCE = 16_384, 2_048


def centres_of(x: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of a sample, from distinct vectors on: equal centres would leave lists empty."""
    x = x.astype(np.float32)
    distinct = x[np.sort(np.unique(x, axis=0, return_index=True)[1])]
    centres = distinct[np.random.default_rng(1).permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        own = nearest(x, centres, 1)[:, 0]
        count = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def nearest(x: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    apart = (centres**2).sum(1) - 2 * x @ centres.T
    return np.argsort(apart, axis=1, kind="stable")[:, :n]


def probes_for(x: np.ndarray, centres: np.ndarray, recall: float, k: int) -> int:
    """How many lists to look into so that ``recall`` of the true neighbours within a sample are there."""
    own, asked = nearest(x, centres, 1)[:, 0], x[:500]
    place = np.argsort(nearest(asked, centres, len(centres)), axis=1)
    near = nearest(asked, x, k + 1)[:, 1:]
    return 1 + int(np.quantile(np.take_along_axis(place, own[near], 1), recall)) if near.size else len(centres)


def scan(query: np.ndarray, rotated_query: np.ndarray, x: np.ndarray, rotated: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest rows; rows must be in order of ``ids``."""
    size = x.shape[1]
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    begin, step = 0, 64
    while begin < len(x):
        left = np.arange(begin, min(begin + step, len(x)))
        apart = np.zeros(len(left), np.float32)
        limit = best[-1] ** 2 if len(best) == k else np.inf
        for column in range(0, size, COLUMNS):
            read = min(column + COLUMNS, size)
            apart += ((rotated[left, column:read] - rotated_query[column:read]) ** 2).sum(1)
            slack = (1 + CONFIDENCE / np.sqrt(read)) ** 2 * read / size if read < size else 1
            use = apart <= limit * slack * 1.0001 + 1e-9
            left, apart = left[use], apart[use]
        begin, step = begin + step, 1024
        exact = np.sqrt(((x[left].astype(float) - query.astype(float)) ** 2).sum(1))
        best_ids, best = np.concatenate((best_ids, ids[left])), np.concatenate((best, exact))
        order = np.lexsort((best_ids, best))[:k]
        best_ids, best = best_ids[order], best[order]
    return best_ids, best


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each of ``queries`` (both vec_id, embedding), a row never to itself.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance of the original vectors; ties
    go to the smaller vec_id. Vectors that are null, zero or empty, hold null or non-finite components, or differ in length from
    most others take no part. Every vector is indexed; centres and the number of lists to probe are fitted on at most 20,000 of them.
    Queries whose lists hold fewer than ``k`` others look into more lists, in the end all.
    """
    usable = (
        F.expr("coalesce(exists(embedding, x -> x != 0), false) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
        & F.col("vec_id").isNotNull()
    )
    vectors, queries = (df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("embedding")).where(usable) for df in (vectors, queries))
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    size, count = lengths
    vectors, queries = (df.where(F.size("embedding") == size) for df in (vectors, queries))
    sample = np.array([r.embedding for r in vectors.orderBy(F.xxhash64("vec_id")).limit(FITTED_ON).toLocalIterator()], np.float32)
    centres = centres_of(sample, int(min(4096, max(1, count**0.5 / 2), len(sample))))
    probes = probes_for(sample, centres, recall, k)
    rotation = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))[0].astype(np.float32)

    def dealt(n: int):
        def to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    own = nearest(_matrix(batch.column("embedding")), centres, n)
                    row = pa.array(np.repeat(np.arange(batch.num_rows), own.shape[1]))
                    yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(row), batch.column("embedding").take(row), pa.array(own.ravel(), pa.int32())], names=["vec_id", "embedding", "list"])

        return to_lists

    schema = "vec_id long, embedding array<float>, list int"
    dealt_rows = stored(vectors.mapInArrow(dealt(1), schema))
    def scanned(own: pa.Table, wanted: pa.Table) -> pa.Table:
        own = own.sort_by("vec_id")
        found = []
        if own.num_rows and wanted.num_rows:
            x, q, ids = _matrix(own.column("embedding")), _matrix(wanted.column("embedding")), own.column("vec_id").to_numpy()
            rotated, turned = x @ rotation, q @ rotation
            for i, query_id in enumerate(wanted.column("vec_id").to_numpy()):
                near, score = scan(q[i], turned[i], x, rotated, ids, k + 1)
                use = near != query_id
                found.append((np.full(use.sum(), query_id), near[use], score[use]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def search(queries: DataFrame, probes: int) -> DataFrame:
        asked = stored(queries.mapInArrow(dealt(probes), schema))
        # Long lists and lists asked by many queries are cut into blocks; every block of one meets every block of the other.
        cuts = F.broadcast(
            dealt_rows.groupBy("list").agg(F.ceil(F.count("*") / ROWS_AT_ONCE).cast("int").alias("r"))
            .join(asked.groupBy("list").agg(F.ceil(F.count("*") / QUERIES_AT_ONCE).cast("int").alias("q")), "list")
        )  # one row per list, 4,096 at most
        block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        rows = dealt_rows.join(cuts, "list").select("vec_id", "embedding", "list", block("r").alias("i"), every("q").alias("j"))
        asked = asked.join(cuts, "list").select("vec_id", "embedding", "list", every("r").alias("i"), block("q").alias("j"))
        keys = ["list", "i", "j"]
        found = rows.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(scanned, "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    found = search(queries, probes)
    while probes < len(centres):
        enough = found.where(F.col("rank") == k).select("query_id")
        few = stored(queries.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti"))
        if few.isEmpty():
            break
        probes = min(4 * probes, len(centres))
        found = found.join(enough, "query_id", "left_semi").select(found.columns).unionByName(search(few, probes))
    return found


def hundredth_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest of all vectors to every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{location}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
