"""Phrases, their counts and scores against a plain Python version."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from comeback.llm import phrases

LOWER = {65 + i: 97 + i for i in range(26)}


def plain(documents, least=30, most=2000):
    count, total = defaultdict(Counter), Counter()
    for lang, text in documents:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                count[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in count.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        rows = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most])]
    return sorted(out)


@pytest.mark.parametrize("range_paths", [500, 2_000_000])
def test_phrases_of_made_up_texts(spark, monkeypatch, range_paths):
    monkeypatch.setattr(phrases, "RANGE_PATHS", range_paths)
    pick = np.random.default_rng(4)
    words = ["the", "New", "york", "é", "of", "X", "a b", "-"]
    texts = [" ".join(pick.choice(words, 60, p=[0.4, 0.2, 0.1, 0.1, 0.05, 0.05, 0.05, 0.05])) for _ in range(80)]
    texts += [None, "", " ,. ", "new york\tCITY hall, " * 200, "same " * 3000, "a.b" * 40, "in new york\nof", texts[0]]
    rows = [(t, [None, "en", "und", "fr"][i % 4], i) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "text string, lang string, a long").repartition(5)
    got = sorted(tuple(r) for r in phrases.collocations(documents).collect())
    assert got == plain([(r[1], r[0]) for r in rows]) and got
    assert phrases.collocations(documents.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_phrases_of_documents(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert sorted(tuple(r) for r in phrases.corpus_phrases(spark, folder).collect()) == plain([(d.lang, d.text) for d in rows])


def test_paths_take_sixteen_bytes():
    paths, words, _ = phrases.word_paths(pa.array(["one two three", None, "two. one"]))
    packed = phrases.pack(*phrases.count_paths(paths, np.ones(len(paths), np.int64)), words)
    for found in (paths, phrases.unpack(*packed[:3])[0]):
        assert found.nbytes == 16 * len(found) == 80
