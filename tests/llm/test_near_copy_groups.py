"""Groups of near copies whose members are only partly similar to each other, against all pairs."""

import numpy as np
import pytest

from comeback.llm import near_copies


def _groups(texts, words, percent):
    sets = [{tuple(t[i : i + words]) for i in range(len(t) - words + 1)} for t in map(str.split, texts)]
    label = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and 100 * len(own & sets[j]) >= percent * len(own | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if k == high else k for k in label]
    return label


@pytest.mark.parametrize("block", [2000, 1_000_000])
def test_partly_similar_copies_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    rng = np.random.default_rng(8)
    texts = []
    for _ in range(250):  # made-up copies of one text, some too far apart to link
        words = [f"w{i}" for i in range(80)]
        for place in rng.integers(0, 80, rng.integers(1, 3)):
            words[place] = f"x{rng.integers(40)}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(rows, 3, 90).collect()}
    expected = _groups(texts, 3, 90)
    assert 3 < len(set(expected)) < 240
    assert [found[i] for i in range(250)] == expected


def test_sets_of_every_size_share_a_signature():
    rng = np.random.default_rng(9)
    for size in (12, 100, 790, 3000, 20000):
        own = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        gone = len(own) // 10  # right at 90 percent
        other = own[np.sort(rng.permutation(len(own))[gone:])]
        assert np.intersect1d(near_copies.signatures(own, 90), near_copies.signatures(other, 90)).size


def test_unrelated_sets_under_one_signature_are_no_candidates(spark):
    rng = np.random.default_rng(10)
    rows, first = [], rng.integers(0, 2**63, 400, dtype=np.uint64)
    for i in range(60):  # three sets in a row differ in a few shingles, the next three are others
        first = rng.integers(0, 2**63, 400, dtype=np.uint64) if i % 3 == 0 else np.concatenate((first[5:], rng.integers(0, 2**63, 5, dtype=np.uint64)))
        rows.append((i, 400, bytearray(near_copies._sketch(first)), [7]))
    signed = spark.createDataFrame(rows, "doc_id long, n_shingles long, sketch binary, signatures array<long>")
    found = near_copies.components(near_copies.candidate_links(signed.unionByName(signed), 90)).collect()
    assert sorted((r.node, r.component) for r in found) == [(i, i - i % 3) for i in range(60)]
