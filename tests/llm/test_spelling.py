"""Near words and the forms they lead to, against all pairs in plain Python."""

from __future__ import annotations

import random

import pytest

from comeback.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("task_words", [100, 100_000])
def test_all_near_words_are_found_once(spark, task_words):
    pick = random.Random(3)
    words = sorted({"".join(pick.choices("abé", k=pick.randint(1, 8))) for _ in range(600)} | {"x" * 300, "x" * 299 + "y", "x" * 299})
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = [(r.word, r.near, words[r.near_n]) for r in spelling.near_words(rows, task_words).collect()]
    assert sorted(got) == sorted((a, b, b) for a in words for b in words if a != b and one_edit_apart(a, b))


def test_forms_lead_to_the_most_common_spelling(spark):
    # Made-up counts: "recieve" leads to "receive" by way of "receve", "thing" and "think" are as common as each other.
    rows = [("receive", 90), ("receve", 30), ("recieve", 9), ("receeve", 10), ("receave", 45), ("recave", 20), ("thing", 8), ("think", 8), (None, 5), ("receive", 10)]
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got["receive"] == (None, "receive", 100, 3, None)
    assert got["receave"] == ("receive", "receive", 45, 4, 100)
    assert got["recave"] == ("receave", "receive", 20, 2, 45)
    assert got["recieve"] == ("receve", "receive", 9, 2, 30)
    assert got["thing"] == (None, "thing", 8, 1, None) and len(got) == 8


def test_words_of_odd_texts(spark):
    texts = [None, "", "Straße STRASSE straße, Übermut übermut Übermut", "a-b " * 9, "x" * 5000, "naïveté 5naïveté", "naïveté"]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = {r.word: r.n for r in spelling.word_counts(documents, least_times=1).collect()}
    assert got == {"straße": 2, "strasse": 1, "Übermut": 2, "übermut": 1, "x" * 5000: 1, "naïveté": 3}
    assert spelling.spelling_variants(spelling.word_counts(documents.limit(0))).count() == 0
