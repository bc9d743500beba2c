"""The search for benchmark items by random walks, against the edit distance of every text and item."""

import numpy as np
import pytest

from comeback.llm import contamination


def _edited(rng, words, edits):
    """Made-up damage: words replaced, left out or put in."""
    words = list(words)
    for place in sorted(rng.choice(len(words), edits, replace=False))[::-1]:
        kind = rng.integers(3)
        if kind == 0:
            words[place] = f"changed{rng.integers(10**6)}"
        elif kind == 1:
            del words[place]
        else:
            words.insert(place, f"added{rng.integers(10**6)}")
    return words


@pytest.mark.parametrize("sizes", [(1, 7), (7, 14), (14, 40), (40, 126)])
def test_items_with_all_allowed_edits_are_found(spark, sizes):
    rng = np.random.default_rng(sizes)
    vocabulary = np.array([f"w{i}" for i in range(3000)])
    items = [rng.choice(vocabulary, rng.integers(*sizes)) for _ in range(150)]
    texts = [[*rng.choice(vocabulary, 40), *_edited(rng, item, int(0.15 * len(item))), *rng.choice(vocabulary, 40)] for item in items]
    index = contamination.index_items(np.arange(len(items)), [" ".join(i) for i in items], 0.15)
    expected = {}
    for i, text in enumerate(texts):
        words = contamination._words(contamination.pa.array([" ".join(text)]))[0]
        for k, item in enumerate(index.words):
            edits = contamination.edits_within(item, words, int(0.15 * len(item)))
            if edits is not None:
                expected[i, k] = edits
    schema = "{0}_id long, text string"
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], schema.format("doc"))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], schema.format("item"))
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.contaminated(documents, benchmark).collect()}
    assert found.keys() <= expected.keys()
    assert all(edits >= expected[pair] for pair, edits in found.items())
    assert len(found) >= 0.98 * len(expected) >= 0.98 * len(items)


def test_an_empty_benchmark_matches_nothing(spark):
    documents = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contaminated(documents, nothing).count() == 0
