"""Groups of documents whose word shingles overlap almost entirely.

Two sets that reach a high similarity differ in at most k shingles, k following from their size. The
domain of shingles is dealt into groups of three parts, so many that some group has at most
one difference; leaving out each part of a group in turn then gives a signature that both sets share.
Sets are signed once per band of sizes, and sets near a band's edge in the next one as well.
Below 90 percent such parts would hold so few shingles that one common passage makes candidates. There a
signature joins the least of all shingles under several orders (MinHash), which similar sets alone often share.
Of documents that share a signature, only those whose sketches are close enough become candidates: in a large corpus
some signature of almost any text also stands in an unrelated one, and such links would chain the corpus together.
Candidates are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.llm.graph import components
from comeback.llm.scratch import rows_with_keys, stored
from comeback.llm.words import mix, run_hashes, slices, word_hashes

#: Sets above this size are signed by a sample of the domain. The differences then allowed for are so many standard
#: deviations above their mean, so that about one in a million pairs right at a similarity of 90 percent
#: share no signature. Smaller sets that are similar always share one.
SIGNED_SHINGLES, DEVIATIONS, BAND_RATIO = 800, 5, 1.5
#: Below 90 percent, the share of pairs right at the similarity that may have no common signature.
MISSED = 1e-6
MOST_DEALS = 32
#: Shingles that one task compares at a time, for each of two blocks.
BLOCK_SHINGLES = 1_000_000
#: Sets under one signature beyond which all of them are candidates of each other, without a look at their sketches.
MOST_SKETCHED = 20_000
_U = np.uint64
_SKETCH_BITS = 2048


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct shingles of each text, hashed and in order; a shorter text is one shingle, one without words has none."""
    flat, at = word_hashes(texts, fold_case=True)
    runs = run_hashes(flat, words)
    return [
        np.unique(runs[a : b - words + 1]) if b - a >= words else run_hashes(flat[a:b], b - a) if b > a else flat[:0]
        for a, b in zip(at[:-1], at[1:])
    ]


@dataclass(frozen=True)
class Band:
    """How sets of up to ``largest`` shingles are signed."""

    largest: int
    sample: int  # one shingle in so many is used
    groups: int
    spare: int  # so many groups of a set may be too empty to tell sets apart


@cache
def _band(number: int, percent: int) -> Band:
    largest = int(BAND_RATIO**number)
    sample = 1 << max(0, int(np.ceil(np.log2(largest / SIGNED_SHINGLES))))
    differences = 2 * largest * (100 - percent) // (100 + percent)
    if not differences:
        return Band(largest, 1, 0, 0)
    if sample > 1:
        differences = int(differences / sample + DEVIATIONS * (differences / sample) ** 0.5) + 1
    needed, spare = differences // 2 + 1, 0
    least = largest / BAND_RATIO * percent / 100 / sample
    for _ in range(20):
        third = least / (needed + spare) / 3
        empty = (needed + spare) * (3 * np.exp(-2 * third) - 2 * np.exp(-3 * third))
        spare = int(empty + empty**0.5)
    return Band(largest, sample, needed + spare, spare)


@cache
def _orders(percent: int) -> np.ndarray:
    """Odd factors that each put hashes in another order; a row of them makes a signature that a sixth of pairs at ``percent`` share."""
    alike = percent / 100
    joined = max(1, int(np.log(1 / 6) / np.log(alike)))
    rows = int(np.ceil(np.log(MISSED) / np.log(1 - alike**joined)))
    return np.random.default_rng(percent).integers(0, 2**31, (rows, joined), np.uint32) * np.uint32(2) + np.uint32(1)


def _least_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    if 100 * len(shingles) < percent * (len(shingles) + 1):  # too small for any different set to be similar
        return np.zeros(0, np.uint64)
    orders, short = _orders(percent), (shingles >> _U(32)).astype(np.uint32)
    least = np.full(orders.size, 2**32 - 1, np.uint32)
    for begin in range(0, len(short), 128):
        np.minimum(least, (short[begin : begin + 128, None] * orders.ravel()).min(0), out=least)
    found = np.arange(len(orders), dtype=np.uint64)
    for column in least.reshape(orders.shape).T:
        found = mix(found * _U(0x9E3779B97F4A7C15) + column)
    return found


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Values of which any two different sets with Jaccard similarity of ``percent`` share at least one."""
    if percent < 90:
        return _least_signatures(shingles, percent)
    size, found = len(shingles), []
    number = int(np.log(max(size, 1)) / np.log(BAND_RATIO))
    while _band(number, percent).largest < size:
        number += 1
    for name in (number, number + 1):
        band = _band(name, percent)
        if not size or not band.groups or name > number and 100 * size // percent <= _band(number, percent).largest:
            continue
        used = shingles[shingles & _U(band.sample - 1) == 0] if band.sample > 1 else shingles
        for deal in range(MOST_DEALS):
            # A set with too many empty groups is dealt out anew; it has signed the earlier deals, as its partners have.
            value = mix(used + _U(name * 1009 + deal))
            part = ((value >> _U(32)) * _U(3 * band.groups) >> _U(32)).astype(np.int64)
            total = np.zeros(3 * band.groups, np.uint64)
            np.add.at(total, part, value)
            total, some = total.reshape(-1, 3), np.bincount(part, minlength=3 * band.groups).reshape(-1, 3) > 0
            group = mix(np.arange(band.groups, dtype=np.uint64) + _U((name * 64 + deal) << 32))
            for left_out, (i, j) in enumerate(((1, 2), (0, 2), (0, 1))):
                use = some[:, i] | some[:, j]
                found.append(mix(total[use, i] + total[use, j] * _U(3) + group[use] + _U(left_out)))
            if (some.sum(1) < 2).sum() <= band.spare:
                break
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _sketch(shingles: np.ndarray) -> bytes:
    """Bits of which no more differ between two sets than shingles do."""
    odd = np.bincount((mix(shingles) >> _U(53)).astype(np.int64), minlength=_SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _sketches(values: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint64).reshape(-1, _SKETCH_BITS // 64)


def _may_link(size: np.ndarray, sketch: np.ndarray, other_size: np.ndarray, other_sketch: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can be similar, by their sizes and sketches; similar ones always can."""
    apart = np.bitwise_count(sketch ^ other_sketch).sum(-1, dtype=np.int64)
    return (100 + percent) * np.maximum(apart, abs(size - other_size)) <= (100 - percent) * (size + other_size)


def _profiles(documents: DataFrame, words: int, percent: int) -> DataFrame:
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), words)
            signed = [signatures(s, percent).view(np.int64) for s in sets]
            at = np.cumsum([0, *map(len, signed)])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
                    pa.array([_sketch(s) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(signed))),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "signatures"],
            )

    return documents.mapInArrow(profiles, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, signatures array<long>")


def _chains(size: np.ndarray, sketch: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links, as places, that connect all sets between which a chain of possibly similar ones runs."""
    left, reached = np.arange(len(size)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        own = reached.pop()
        near = _may_link(size[own], sketch[own], size[left], sketch[left], percent)
        if near.any():
            yield own, left[near]
            reached.extend(left[near])
            left = left[~near]


def candidate_links(signed: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets which share a signature and may be similar.

    ``signed`` has a row per set: doc_id, n_shingles, sketch and signatures.
    """
    by_key = Window.partitionBy("key")
    total = F.sum(F.shiftright(F.xxhash64("node"), 32)).over(by_key)
    keys = signed.select(F.explode("signatures").alias("key"), F.col("doc_id").alias("node"))
    keys = keys.select("node", F.min("node").over(by_key).alias("low"), F.max("node").over(by_key).alias("high"), total.alias("total"))
    # Near copies share many signatures; those of the same sets are looked at once.
    shared = stored(keys.where("low < high").select(F.xxhash64("low", "high", "total").alias("members"), "node").distinct())

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain((b for b in batches if b.num_rows), (None,)):
            if batch is not None:
                held.append(batch)
                if batch["members"][-1] == held[0]["members"][0]:
                    continue
            if not held:
                return
            rows = pa.Table.from_batches(held)
            members = rows["members"].to_numpy()
            end = len(members) if batch is None else int(np.searchsorted(members, members[-1]))  # the last ones may go on
            held, rows, members = rows.slice(end).to_batches(), rows.slice(0, end), members[:end]
            node, size, sketch = rows["node"].to_numpy(), rows["n_shingles"].to_numpy(), _sketches(rows["sketch"].to_pylist())
            same = members[1:] == members[:-1]
            near = same & _may_link(size[1:], sketch[1:], size[:-1], sketch[:-1], percent)
            cuts = np.concatenate(([0], np.flatnonzero(~same) + 1, [end]))
            group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            apart = np.zeros(len(cuts) - 1, bool)
            apart[group[1:][same & ~near]] = True
            apart &= np.diff(cuts) <= MOST_SKETCHED
            use = same & ~apart[group[1:]]
            a, b = [node[:-1][use]], [node[1:][use]]
            for i in np.flatnonzero(apart & (np.diff(cuts) > 2)):
                own = slice(cuts[i], cuts[i + 1])
                for place, others in _chains(size[own], sketch[own], percent):
                    a.append(np.full(len(others), node[own][place]))
                    b.append(node[own][others])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    sets = signed.select(F.col("doc_id").alias("node"), "n_shingles", "sketch")
    return shared.join(sets, "node").repartition("members").sortWithinPartitions("members", "node").mapInArrow(linked, "a long, b long")


def linked_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document the smallest one that links of the given similarity lead to."""
    order = np.lexsort((ids, [len(s) for s in sets]))
    ids, sets = ids[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    label = ids.copy()
    # The sketches' distance never exceeds the sets' difference.
    sketch = _sketches([_sketch(s) for s in sets])
    for i in range(len(ids) - 1):
        last = np.searchsorted(size, 100 * size[i] // percent, "right")
        near = np.arange(i + 1, last)[label[i + 1 : last] != label[i]]
        apart = np.bitwise_count(sketch[near] ^ sketch[i]).sum(1, dtype=np.int64)
        for j in near[(100 + percent) * apart <= (100 - percent) * (size[near] + size[i])]:
            if label[i] != label[j]:
                place = np.searchsorted(sets[j], sets[i])
                place[place == size[j]] = 0
                both = int((sets[j][place] == sets[i]).sum())
                if 100 * both >= percent * (size[i] + size[j] - both):
                    low, high = sorted((label[i], label[j]))
                    label[label == high] = low
    back = np.empty_like(label)
    back[order] = label
    return back


def near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) by links between sets of distinct ``words``-word shingles, A-Z taken as a-z.

    Two documents link if 100 * intersection >= ``percent`` * union. Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to, itself included. Equal sets are compared once,
    whatever their number. A document without words or text has no shingles and links with nothing.
    Rows without doc_id are left out; repeated rows are returned as often as they come.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    profiles = stored(_profiles(documents, words, percent))
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(profiles.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id")))
    signed = rows_with_keys(profiles, classes.withColumnRenamed("first_id", "doc_id"), "doc_id")
    near = stored(components(candidate_links(signed, percent)))

    def compared(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group.column("doc_id").to_numpy()
        label = linked_within(ids, shingle_sets(group.column("text").combine_chunks(), words), percent)
        use = label != ids
        return pa.table({"a": label[use], "b": ids[use]})

    sizes = near.join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node")
    blocks = sizes.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    dealt = (
        near.join(blocks, "component")
        .select(F.col("node").alias("doc_id"), "component", "blocks", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .where((F.col("blocks") == 1) | (F.col("own") != other))
        .select("doc_id", "component", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"))
    )
    texts = rows_with_keys(documents, near.withColumnRenamed("node", "doc_id"), "doc_id").dropDuplicates(["doc_id"])
    links = texts.join(dealt, "doc_id").groupBy("component", "i", "j").applyInArrow(compared, "a long, b long")
    linked = components(links).withColumnRenamed("node", "first_id")
    joined = profiles.select("doc_id", *same).join(classes.join(linked, "first_id", "left"), same, "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, location: str) -> DataFrame:
    """The group of each document under links of nine tenths of its three-word shingles."""
    return near_copies(spark.read.parquet(f"{location}/documents.parquet"), words=3, percent=90)
