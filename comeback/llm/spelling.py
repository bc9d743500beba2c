"""Grouping of words that are spelled almost alike.

Two words are near if one inserted, deleted or replaced character makes them equal. Such an edit leaves one half
of a word as it is, so words meet in tasks by their halves. Each task builds a bidirectional FM-index over its
delimited words: suffix ranks of the words and of the reversed words. A search matches one half exactly from its delimiter, then goes on
across the other half to the other delimiter, with one edit on the way. It narrows an interval of ranks step by step and ends
as soon as only the searched word is left in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.scratch import stored
from comeback.llm.words import slices

LEAST_LETTERS, LEAST_TIMES = 5, 3
# Entries of one task's index, and words searched for at once.
TASK_WORDS, SEARCH_WORDS = 200_000, 10_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# The first byte of U+00C0 to U+00FF in UTF-8; their second byte is never an ASCII letter.
_LATIN = 0xC3


def letter_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the runs of letters of all texts begin and end, among their bytes.

    Returns the bytes with A-Z as a-z, where each text begins, where runs begin and end, and the number of letters before each byte.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.zeros(0, np.uint8)
    if at[0] < at[-1]:
        data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]]]
    at = at - at[0]
    first = data == _LATIN
    inside = first | ((data >= 97) & (data <= 122))
    inside[1:] |= first[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True  # a run never goes on into the next text
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    second = np.concatenate(([False], first))[:-1]
    return data, at, np.flatnonzero(begins), np.flatnonzero(ends) + 1, np.concatenate(([0], np.cumsum(inside & ~second)))


def letter_runs(texts: pa.Array, least: int = LEAST_LETTERS) -> pa.Array:
    """All runs of the letters A-Z, a-z and U+00C0 to U+00FF with at least ``least`` letters, A-Z as a-z."""
    data, _, begin, end, letters = letter_bounds(texts)
    keep = letters[end] - letters[begin] >= least
    begin, end = begin[keep], end[keep]
    change = np.zeros(len(data) + 1, np.int8)
    change[begin] += 1
    change[end] -= 1
    offsets = np.concatenate(([0], np.cumsum(end - begin))).astype(np.int32)
    return pa.StringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(data[np.cumsum(change[:-1], dtype=np.int8) > 0]))


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """The words of all whole texts with the times they occur, (word, n): those long and common enough. A null text has none."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = pc.value_counts(letter_runs(part.column("text"), least_letters))
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    found = documents.select("text").mapInArrow(counts, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


class SuffixRanks:
    """An FM-index over distinct words, each ended by a delimiter, that is searched from a word's end to its begin."""

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        """``letters`` holds the words one after the other, as numbers from 1 on."""
        self.count, self.sizes = len(sizes), sizes
        self.end = np.cumsum(sizes + 1) - 1
        n = self.n = len(letters) + self.count
        text = np.zeros(n, np.int64)
        inside = np.ones(n, bool)
        inside[self.end] = False
        text[inside] = letters
        self.text, self.alphabet = text, np.unique(letters)
        # Suffixes in order, by prefixes of doubled length; delimiters differ, so each round settles words of that length.
        rank = np.where(inside, text + self.count, 0)
        rank[self.end] = np.arange(self.count)
        width = 1
        while True:
            after = np.zeros(n, np.int64)
            after[: n - width] = rank[width:]
            key = rank * (max(n, int(rank.max()) + 1) + 1) + after
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
            if rank[order[-1]] == n - 1:
                break
            width *= 2
        self.word = np.searchsorted(self.end, order)
        # The letter before each suffix; sorted with the ranks, it leads from an interval to the one of longer suffixes.
        self.steps = np.sort(text[order - 1] * n + np.arange(n))

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.steps, letter * self.n + low), np.searchsorted(self.steps, letter * self.n + high)

    def exact(self, word: np.ndarray, left: np.ndarray, until: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Go on over the letters of ``word`` before place ``left``, back to place ``until``."""
        low, high = low.copy(), high.copy()
        active, back = np.flatnonzero((left > until) & (high > low)), 1
        while len(active):
            letter = self.text[self.end[word[active]] - self.sizes[word[active]] + left[active] - back]
            low[active], high[active] = self.step(letter, low[active], high[active])
            back += 1
            active = active[(left[active] - back >= until[active]) & (high[active] > low[active])]
        return low, high

    def near(self, word: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of searched words and words that differ from them by one edit among the first ``left`` letters."""
        low, high = np.zeros(len(word), np.int64), np.full(len(word), self.count, np.int64)
        low, high = self.exact(word, self.sizes[word], left, low, high)
        edited = []
        while True:
            others = high - low > 1
            word, left, low, high = word[others], left[others], low[others], high[others]
            if not len(word):
                break
            some = left > 0
            edited.append((word[some], left[some] - 1, low[some], high[some]))
            own = self.text[self.end[word] - self.sizes[word] + left - 1]
            for letter in self.alphabet:
                a, b = self.step(letter, low, high)
                found = b > a
                edited.append((word[found], left[found], a[found], b[found]))
                found &= some & (own != letter)
                edited.append((word[found], left[found] - 1, a[found], b[found]))
            word, left, low, high = word[some], left[some], low[some], high[some]
            low, high = self.exact(word, left, left - 1, low, high)
            left = left - 1
        if not edited:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word, left, low, high = map(np.concatenate, zip(*edited))
        low, high = self.exact(word, left, np.zeros(len(left), np.int64), low, high)
        low, high = self.step(np.int64(0), low, high)  # whole words begin after a delimiter
        whole = high > low
        pairs = np.unique(word[whole] * self.count + self.word[self.steps[low[whole]]])
        return pairs // self.count, pairs % self.count


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return np.unique(points, return_inverse=True)[1].astype(np.int64) + 1, np.fromiter(map(len, words), np.int64, len(words))


def _halves() -> Column:
    """Keys under which a word is searched for and found: its last and its first letters, about half of them.

    Words one letter shorter or longer may have halves of another length, so each word is found under two lengths a side.
    """
    size = F.length("word")
    even, keys = size % 2 == 0, []
    for side, half, more in (("end", size - F.floor(size / 2), F.when(even, 1).otherwise(-1)), ("begin", F.floor(size / 2), F.when(even, -1).otherwise(1))):
        for length, searched in ((half, True), (half + more, False)):
            begin = size - length + 1 if side == "end" else F.lit(1)
            part = F.col("word").substr(begin.cast("int"), length.cast("int"))
            keys.append(F.struct(F.lit(side).alias("side"), part.alias("half"), F.lit(searched).alias("searched")))
    return F.array(*keys)


def near_words(words: DataFrame, task_words: int = TASK_WORDS) -> DataFrame:
    """All pairs of distinct words (word string, n long) that one edit makes equal: (word, near, near_n), both ways round."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        for side in ("begin", "end") if batches else ():
            table = pa.Table.from_batches(batches)
            rows = table.filter(pc.equal(table["side"], side)).group_by("word").aggregate([("n", "max"), ("searched", "max")])
            words = rows["word"].to_pylist()
            if not words:
                continue
            letters, sizes = _letters(words if side == "end" else [w[::-1] for w in words])
            index = SuffixRanks(letters, sizes)
            searched = np.flatnonzero(rows["searched_max"].to_numpy())
            for begin in range(0, len(searched), SEARCH_WORDS):
                own = searched[begin : begin + SEARCH_WORDS]
                own, near = index.near(own, sizes[own] // 2 if side == "end" else (sizes[own] + 1) // 2)
                columns = [rows["word"].take(own), rows["word"].take(near), rows["n_max"].take(near), pa.repeat(side, len(own))]
                yield from pa.table(columns, names=["word", "near", "near_n", "side"]).combine_chunks().to_batches()

    halves = words.select("word", "n", F.explode(_halves()).alias("key")).select("word", "n", "key.*")
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, -(-4 * words.count() // task_words))
    found = halves.repartition(tasks, "side", "half").mapInArrow(search, "word string, near string, near_n long, side string")
    # A pair whose ends are alike as well is found from there.
    end = F.col("word").substr((F.floor(F.length("word") / 2) + 1).cast("int"), F.length("word"))
    return found.where((F.col("side") == "end") | ~F.col("near").endswith(end)).drop("side")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word (word string, n long) with the word it is most likely a variant of.

    ``form`` is the most common near word, the first in order of code points among equals, if it occurs at least ``times`` as often
    as the word; else null. ``root`` is where forms lead from word to word. ``n_near`` counts near words and ``form_n``
    is the form's n. Repeated rows of a word count as one with the sum of their ``n``; null words are left out.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as common as its variant")
    words = stored(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    likely = -F.col("best.n") >= times * F.col("n")
    found = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(likely, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(likely, -F.col("best.n")).alias("form_n"),
        )
    )
    # Each round doubles the forms that a word has followed; a form is twice as common, so chains are short.
    leads = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        leads = stored(leads)
        onward = leads.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if leads.join(onward, "root", "left_semi").isEmpty():
            break
        leads = leads.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"))
    return found.join(leads, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
