"""Words of whole texts as arrays of hashes, for work on runs of consecutive words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. All functions take a slice of an Arrow batch and work on the bytes of all its
texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_U = np.uint64
_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_P, _Q = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``most`` bytes; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(total, total[begin] + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(29))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(32))


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of ``base`` and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, SLICE_BYTES + 1)
        both = []
        for b in (base, pow(base, -1, 2**64)):
            a = np.full(size, b, np.uint64)
            a[0] = 1
            both.append(np.multiply.accumulate(a))
        _powers[base] = both[0], both[1]
    up, down = _powers[base]
    return up[:n], down[:n]


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of all texts in order, and where each text's words begin (one entry more than texts).

    A null text has no words. ``fold_case`` takes A-Z as a-z.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True  # a word never runs on into the next text
    follows = np.zeros(len(data), bool)
    follows[1:] = inside[:-1] & inside[1:] & ~edge[1:-1]
    begin = np.flatnonzero(inside & ~follows)
    goes_on = np.append(follows[1:], False)
    end = np.flatnonzero(inside & ~goes_on) + 1
    up, down = _power(_P, len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTE)[data] * up, out=total[1:])
    return mix((total[end] - total[begin]) * down[begin]), np.searchsorted(begin, at)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of ``length`` consecutive words from each word on; entry i ends before word i + length."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _power(_Q, len(words))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up, out=total[1:])
    return mix((total[length:] - total[:n]) * down[:n])


def run_starts(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions, over all texts, at which a run of ``length`` words of one text begins, and the texts' numbers."""
    counts = np.maximum(np.diff(at) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(text)) - first[text] + at[:-1][text], text
