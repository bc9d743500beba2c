"""Documents that hold items of a benchmark, word for word or slightly edited.

A random walk over a text (the CGK embedding) reads a word at each step and stays on it or goes on to the next, as a random bit of
that word says. Walks over two texts that differ by few edits read the same words at most steps, so edit distance becomes Hamming
distance, and a hash of sampled steps is often equal. Such hashes are taken from every word of the items and of the windows
of a text that are as long as an item; the walks are repeated until the target recall is reached for the item's length. Each window found
is verified by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm.words import mix, run_hashes, slices, word_hashes

#: The least share of items with as many edits as allowed, spread evenly, that the walks find; items held by a task at a time.
RECALL, ITEMS_AT_ONCE = 0.99, 5000
#: Words that a walk passes over at most.
MOST_WORDS = 5
#: Characters of scripts written without spaces; each is a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_FILTER_BITS = 22
_U = np.uint64


@dataclass
class Items:
    ids: np.ndarray
    words: list[np.ndarray]
    keys: np.ndarray  # in order
    owner: np.ndarray  # item and offset of each key
    offset: np.ndarray
    walks: list[tuple[int, int]]  # words and number of each walk that keys are made of


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pc.any(pc.match_substring_regex(texts, UNSPACED)).as_py():
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
    return word_hashes(texts, fold_case=True)


def walk_plan(size: int, share: float) -> tuple[int, int]:
    """Words that a walk passes over, and the number of walks, for items of ``size`` words.

    An item without allowed edits is read word by word, once. Else edits leave runs of untouched words between them; a walk finds the item if it
    stays inside one. The number of walks follows from the chance of that where edits are spread evenly, which leaves the shortest runs.
    """
    edits = int(share * size)
    if not edits:
        return -size, 1
    runs = [(size - edits + i) // (edits + 1) for i in range(edits + 1)]
    length = max(2, min(max(runs), MOST_WORDS))
    coins = 2 * length - 3
    missed = 1.0
    for run in runs:
        inside = sum(comb(coins, passed) for passed in (length - 2, length - 1) if passed < run) / 2**coins
        missed *= (1 - inside) ** max(1, run - length + 1)
    return length, ceil(log(1 - RECALL) / log(missed)) if missed < 1 else 1


def walk_keys(words: np.ndarray, length: int, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the steps sampled by a walk from each word on, and the last word it reads; below zero if it passes too few or too many.

    A negative ``length`` stands for a walk that goes on at every step.
    """
    last = np.arange(len(words))
    if length < 0:
        keys = np.zeros(len(words), np.uint64)
        runs = run_hashes(words, -length)
        keys[: len(runs)] = runs
        last += -length - 1
        return keys, np.where(last < len(words), last, -1)
    steps, chance = 2 * length - 2, np.random.default_rng((length, number))
    coins = words * _U(int(chance.integers(2**62)) * 2 + 1)
    factors = chance.integers(2**62, size=steps, dtype=np.uint64) * _U(2) + _U(1)
    factors[chance.integers(1, steps) if steps > 3 else 0] *= _U(steps <= 3)  # this step isn't sampled
    padded, keys = np.append(words, _U(0)), words * factors[0]
    coins = np.append(coins, _U(0))
    for step in range(1, steps):
        last = last + (coins[last] >> _U(63 - step) & _U(1)).astype(np.int64)
        if factors[step]:
            keys += padded[last] * factors[step]
    passed = last - np.arange(len(words))
    return mix(keys), np.where((passed >= length - 2) & (last < len(words)), np.where(passed < length, last, -1), -1)


def index_items(ids: np.ndarray, texts: list[str], share: float) -> Items:
    flat, at = _words(pa.array(texts, pa.string()))
    sizes = np.diff(at)
    plans = {int(size): walk_plan(int(size), share) for size in np.unique(sizes[sizes > 0])}
    item = np.repeat(np.arange(len(sizes)), sizes)
    length, repeats = (np.array([plans[int(n)][k] for n in sizes[item]], np.int64) for k in (0, 1))
    walks = sorted({(size, number) for size, count in plans.values() for number in range(count)})
    found = []
    for size, number in walks:
        keys, last = walk_keys(flat, size, number)
        use = np.flatnonzero((length == size) & (repeats > number) & (last >= 0) & (last < at[item + 1]))
        found.append((keys[use], item[use], use - at[item[use]]))
    keys, owner, offset = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
    order = np.argsort(keys, kind="stable")
    return Items(np.asarray(ids), [flat[a:b] for a, b in zip(at[:-1], at[1:])], keys[order], owner[order], offset[order], walks)


def edits_within(item: np.ndarray, text: np.ndarray, most: int) -> int | None:
    """Fewest word edits between ``item`` and any stretch of ``text``, if not above ``most``."""
    if np.isin(item, text).sum() < len(item) - most:
        return None
    row = np.zeros(len(text) + 1, np.int64)
    step = np.arange(len(text) + 1)
    for i, word in enumerate(item):
        new = np.minimum(row + 1, np.concatenate(([i + 1], row[:-1] + (text != word))))
        row = np.minimum.accumulate(new - step) + step
    return int(row.min()) if row.min() <= most else None


def _matches(words: np.ndarray, at: np.ndarray, items: Items, share: float) -> dict[tuple[int, int], int]:
    """Fewest edits for each text and item that are near each other."""
    known = np.zeros(1 << _FILTER_BITS, bool)
    known[(items.keys >> _U(64 - _FILTER_BITS)).astype(np.int64)] = True
    found: dict[tuple[int, int], int] = {}
    tried = set()
    for length, number in items.walks:
        keys, last = walk_keys(words, length, number)
        likely = np.flatnonzero(known[(keys >> _U(64 - _FILTER_BITS)).astype(np.int64)] & (last >= 0))
        low, high = np.searchsorted(items.keys, keys[likely]), np.searchsorted(items.keys, keys[likely], "right")
        for place, a, b in zip(likely[high > low], low[high > low], high[high > low]):
            text = int(np.searchsorted(at, place, "right")) - 1
            if last[place] >= at[text + 1]:
                continue
            for k in range(a, b):
                item, begin = int(items.owner[k]), int(place - items.offset[k])
                if (item, begin) in tried or found.get((text, item)) == 0:
                    continue
                tried.add((item, begin))
                wanted = items.words[item]
                most = int(share * len(wanted))
                edits = edits_within(wanted, words[max(begin - most, at[text]) : min(begin + len(wanted) + most, at[text + 1])], most)
                if edits is not None:
                    found[text, item] = min(edits, found.get((text, item), edits))
    return found


def contaminated(documents: DataFrame, benchmark: DataFrame, share: float = 0.15) -> DataFrame:
    """Pairs (doc_id, item_id, edits): the whole text holds the item with at most ``share`` of its words edited.

    Of items with as many edits as allowed about ``RECALL`` are found, with fewer edits more. A-Z counts as a-z. Null texts and items without words match nothing; an item too short for an edit
    matches word for word. Documents are read once for each 5,000 items of ``benchmark`` (item_id, text).
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    blocks = max(1, -(-benchmark.count() // (ITEMS_AT_ONCE // 2)))

    def search(items: Items) -> DataFrame:
        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                if not items.walks:
                    continue
                words, at = _words(part.column("text"))
                found = _matches(words, at, items, share)
                ids = part.column("doc_id").take(pa.array([t for t, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([int(items.ids[i]) for _, i in found], pa.int64()), pa.array(found.values(), pa.int32())], names=["doc_id", "item_id", "edits"]
                )

        return documents.mapInArrow(pairs, "doc_id long, item_id long, edits int")

    result = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        found = search(index_items(rows["item_id"].to_numpy(), rows["text"].tolist(), share))
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the number of edited words."""
    return contaminated(spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/benchmark.parquet"))
