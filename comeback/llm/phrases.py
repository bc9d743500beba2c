"""Phrases whose words stand together more often than their parts do.

From each word of a corpus runs a path of up to four words. A task sorts the paths of a piece of the corpus and builds
an acyclic automaton from them in that order: a path adds only the states after those it shares with the path before, and counts
how often it was taken. Automata are cut into ranges of prefixes, whose bounds come from a sample of paths, so a very common
word or pair of words takes up several ranges. For each range one task unites the automata of all pieces. The sum of what passes through a
state is the count of its phrase. Only states on the edge of a range are completed from other ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.llm.scratch import stored
from comeback.llm.words import slices, word_hashes

LONGEST = 4
# Bytes of text whose paths one automaton holds, paths of one range, and texts sampled for the ranges' bounds.
PIECE_BYTES, RANGE_PATHS, SAMPLED_TEXTS = 8 << 20, 2_000_000, 4_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
_BETWEEN = _PIECE_ENDS | np.isin(np.arange(256), [9, 32])


def word_paths(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The path from each word of all texts: labels of the word and of up to three that follow in its piece, else 0.

    Also returns the distinct words in the order of their labels, 1 and on, and their hashes, which rise with the labels.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.zeros(0, np.uint8)
    if at[0] < at[-1]:
        data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]]]
    inside = ~_BETWEEN[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at - at[0]] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(begin):
        return np.zeros((0, LONGEST), np.int32), pa.array([], pa.string()), np.zeros(0, np.uint64)
    offsets = np.concatenate(([0], np.cumsum(end - begin))).astype(np.int32)
    words = pa.StringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    hashes = word_hashes(pa.array([" ".join(words.dictionary.to_pylist())], pa.large_string()))[0]
    order = np.argsort(hashes, kind="stable")
    label = np.empty(len(order), np.int32)
    label[order] = np.arange(1, len(order) + 1)
    piece = np.cumsum(_PIECE_ENDS[data] | edge[:-1])[begin]
    paths = np.zeros((len(begin), LONGEST), np.int32)
    paths[:, 0] = label[words.indices.to_numpy()]
    for k in range(1, LONGEST):
        paths[:-k, k] = np.where(piece[k:] == piece[:-k], paths[k:, 0], 0)
    return paths, words.dictionary.take(pa.array(order)), hashes[order]


def _keys(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers that order paths by their labels."""
    return tuple(paths[..., k].astype(np.int64) << 32 | paths[..., k + 1] for k in (0, 2))


def count_paths(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct paths in order, with the sums of their weights."""
    high, low = _keys(paths)
    order = np.lexsort((low, high))
    high = high[order]
    low = low[order]
    new = np.flatnonzero(np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))[: len(order)])
    return paths[order[new]], np.add.reduceat(weights[order], new) if len(new) else weights


def _places(paths: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where each bound, a path of hashes, belongs among sorted ``paths``."""
    labels = np.zeros(bounds.shape, np.int64)
    known = np.ones(len(bounds), bool)
    for k in range(LONGEST):
        place = np.searchsorted(hashes, bounds[:, k])
        labels[:, k] = np.where(known & (bounds[:, k] > 0), place + 1, 0)
        known &= (bounds[:, k] > 0) & (hashes[np.minimum(place, len(hashes) - 1)] == bounds[:, k])
    (high, low), (own_high, own_low) = _keys(paths), _keys(labels)
    first, last = np.searchsorted(high, own_high), np.searchsorted(high, own_high, "right")
    return np.array([a + np.searchsorted(low[a:b], x) for a, b, x in zip(first, last, own_low)], np.int64)


def _smallest(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(int(values.max()))).tobytes()


def _read(values: bytes, count: int) -> np.ndarray:
    return np.frombuffer(values, f"u{len(values) // count}")


def pack(paths: np.ndarray, weights: np.ndarray, words: pa.Array) -> tuple[bytes, bytes, bytes, bytes]:
    """The automaton of sorted paths: states each one shares with the last, labels of its new states, weights, and the labels' words."""
    same = np.zeros(paths.shape, bool)
    same[1:] = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1)
    labels, own = np.unique(paths[~same], return_inverse=True)
    text = "\n".join(words.take(pa.array(labels[labels > 0] - 1)).to_pylist())
    return same.sum(axis=1).astype(np.uint8).tobytes(), _smallest(own + (labels[0] > 0)), _smallest(weights), text.encode()


def unpack(shared: bytes, labels: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The paths and weights of an automaton."""
    own = np.arange(LONGEST) >= np.frombuffer(shared, np.uint8)[:, None]
    paths = np.zeros(own.shape, np.int32)
    paths[own] = _read(labels, int(own.sum()))
    last = np.maximum.accumulate(np.where(own, np.arange(len(own), dtype=np.int32)[:, None], np.int32(0)), axis=0)
    return np.take_along_axis(paths, last, axis=0), _read(weights, len(own)).astype(np.int64)


def _bounds(documents: DataFrame) -> np.ndarray:
    """Paths of hashes that cut the corpus into ranges of about ``RANGE_PATHS`` paths, by a sample of texts. They only balance the work."""
    every, count = 16, documents.count()
    share = min(1.0, SAMPLED_TEXTS / max(count, 1))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            paths, _, hashes = word_paths(part.column("text"))
            found = np.concatenate((np.zeros(1, np.uint64), hashes))[paths[::every]]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, k].view(np.int64)) for k in range(LONGEST)], names=list("abcd"))

    rows = documents.select("text").sample(share, seed=1).mapInArrow(sampled, "a long, b long, c long, d long").toArrow()
    found = np.stack([rows[c].to_numpy() for c in "abcd"], axis=1).view(np.uint64)
    ranges = max(documents.sparkSession.sparkContext.defaultParallelism, int(len(found) * every / share / RANGE_PATHS))
    found = found[np.lexsort(found.T[::-1])]
    return np.unique(found[np.arange(1, ranges) * len(found) // ranges], axis=0) if len(found) else found


def phrase_counts(documents: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Per language, phrases of one to four words that occur ``least`` times or more, (lang, phrase, words, a), and all words' number, (lang, n)."""
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    bounds = _bounds(documents)

    def automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", PIECE_BYTES):
            rows = []
            for lang in part.column("lang").unique():
                paths, words, hashes = word_paths(part.filter(pc.equal(part.column("lang"), lang)).column("text"))
                if not len(paths):
                    continue
                paths, weights = count_paths(paths, np.ones(len(paths), np.int64))
                cuts = [0, *_places(paths, hashes, bounds), len(paths)]
                rows += [(lang.as_py(), i, *pack(paths[a:b], weights[a:b], words)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            if rows:
                kinds = [pa.string(), pa.int32(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["lang", "range", "shared", "labels", "weights", "words"])

    def unite(key: tuple, group: pa.Table) -> pa.Table:
        lists = [w.decode().split("\n") for w in group["words"].to_pylist()]
        words = pa.array([w for own in lists for w in own], pa.string()).dictionary_encode()
        number, begin, paths, weights = words.indices.to_numpy() + np.int32(1), 0, [], []
        for own, *packed in zip(lists, *(group[c].to_pylist() for c in ("shared", "labels", "weights"))):
            found, times = unpack(*packed)
            paths.append(np.concatenate((np.zeros(1, np.int32), number[begin : begin + len(own)]))[found])
            weights.append(times)
            begin += len(own)
        paths, weights = np.concatenate(paths), np.concatenate(weights)  # the single automata are let go before the sort
        paths, weights = count_paths(paths, weights)
        hashes = np.concatenate((np.zeros(1, np.uint64), word_hashes(pa.array([" ".join(words.dictionary.to_pylist())], pa.large_string()))[0]))
        text, place = np.array(["", *words.dictionary.to_pylist()], object), key[1].as_py()
        phrases, sizes, counts = [None], [0], [int(weights.sum())]
        new = np.zeros(len(paths), bool)
        new[0] = True
        for size in range(1, LONGEST + 1):
            new[1:] |= paths[1:, size - 1] != paths[:-1, size - 1]
            state = np.flatnonzero(new)
            total, through = np.add.reduceat(weights, state), paths[state, :size]
            keep = total >= least
            for bound in bounds[max(place - 1, 0) : place + 1]:
                keep |= (hashes[through] == bound[:size]).all(axis=1)
            keep &= through[:, -1] > 0
            phrases += [" ".join(p) for p in text[through[keep]]]
            sizes += [size] * int(keep.sum())
            counts += total[keep].tolist()
        return pa.table([pa.repeat(key[0], len(sizes)), pa.array(phrases, pa.string()), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], names=["lang", "phrase", "words", "a"])

    packed = documents.mapInArrow(automata, "lang string, range int, shared binary, labels binary, weights binary, words binary")
    found = packed.groupBy("lang", "range").applyInArrow(unite, "lang string, phrase string, words int, a long")
    total = stored(found.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | F.col("phrase").isNull()))
    return total.where("phrase is not null"), total.where("phrase is null").select("lang", F.col("a").alias("n"))


def _part(words: Column, begin: int, size: int) -> Column:
    return F.array_join(F.slice(words, begin + 1, size), " ")


def collocations(documents: DataFrame, least: int = 30, most: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The ``most`` phrases of two to four words per language whose words hold together best.

    Texts are cut at punctuation and line ends into pieces, and these at spaces into words, A-Z as a-z. A phrase that occurs ``a`` times, ``least`` or more,
    is cut into a first part and a rest, which occur ``l`` and ``r`` times; its ``score`` is 2,000,000 a / (l + r), rounded down, at
    its weakest cut. Phrases inside a longer one that occurs ``inside_percent`` as often or more are left out. ``n`` is the number of words of the
    language; a null ``lang`` is ``und``. Null and empty texts add nothing; repeated documents count each time.
    """
    counts, totals = phrase_counts(documents, least)
    words = F.split("phrase", " ")
    exact = "decimal(38,0)"
    longer = counts.where("words > 1").withColumn("w", words)
    cuts, inner = [], []
    for size in range(2, LONGEST + 1):
        cut = [F.struct(F.lit(k).alias("k"), F.lit(first).alias("first"), _part(F.col("w"), *place).alias("part")) for k in range(1, size) for first, place in ((True, (0, k)), (False, (k, size - k)))]
        cuts.append(F.when(F.col("words") == size, F.array(*cut)))
        within = [_part(F.col("w"), b, s) for s in range(2, size) for b in range(size - s + 1)]
        inner.append(F.when(F.col("words") == size, F.array(*within) if within else F.array().cast("array<string>")))
    # The automaton of cut phrases is composed with that of all counts: a part's state gives its count.
    parts = longer.select("lang", "phrase", "a", F.explode(F.coalesce(*cuts)).alias("cut")).select("lang", "phrase", "a", "cut.*")
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    looked_up = parts.join(known, ["lang", "part"]).select("lang", "phrase", "a", "k", "first", "times", F.lit(None).cast("long").alias("around"))
    around = longer.select("lang", F.explode(F.coalesce(*inner)).alias("phrase"), F.col("a").alias("around"))
    each = looked_up.unionByName(around, allowMissingColumns=True).groupBy("lang", "phrase").agg(
        F.max("a").alias("a"),
        F.max("around").alias("around"),
        *[F.max(F.when((F.col("k") == k) & (F.col("first") == first), F.col("times"))).alias(f"{side}{k}") for k in range(1, LONGEST) for side, first in (("l", True), ("r", False))],
    )
    scores = []
    for k in range(1, LONGEST):
        left, right = F.col(f"l{k}"), F.col(f"r{k}")
        score = F.call_function("div", F.col("a").cast(exact) * 2_000_000, left.cast(exact) + right.cast(exact)).cast("long")
        scores.append(F.when(left.isNotNull(), F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))))
    covered = F.coalesce(F.col("around").cast(exact) * 100 >= F.col("a").cast(exact) * inside_percent, F.lit(False))
    scored = each.where(~covered).select("lang", "phrase", "a", F.least(*scores).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 closest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{location}/documents.parquet"))
