"""Rows that share ids or lack them, and many languages."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from comeback.llm import archives, language, passages


def test_every_language_is_learned(spark):
    # Made-up languages: each has its own twenty words.
    pick = np.random.default_rng(1)
    letters = list("abcdefghijklmnopqrstuvwxyzäöüßéèñ")
    words = {f"l{i}": ["".join(pick.choice(letters, pick.integers(2, 8))) for _ in range(20)] for i in range(150)}
    rows = [(i, " ".join(pick.choice(words[lang], 60)), lang) for i, lang in enumerate(list(words) * 8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(documents.where(~language.held_out()))
    assert len(model.languages) == 150
    got = language.predict(documents.where(language.held_out()), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.95


def test_passages_of_texts_that_share_an_id(spark):
    words = [f"w{i}" for i in range(120)]
    texts = [(7, " ".join(words[:80])), (7, " ".join(words[40:])), (None, " ".join(words[:36])), (None, None), (8, "short")]
    got = passages.remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    want = [(7, 80, 76, " ".join(words[36:40])), (7, 80, 40, " ".join(words[80:])), (None, 36, 36, ""), (None, 0, 0, ""), (8, 1, 0, "short")]
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got), key=repr) == sorted(want, key=repr)
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pages_without_id_are_archived(spark, tmp_path):
    pages = [(1, "u", "same"), (2, "u", "same"), (None, "v", "same"), (None, None, "other"), (3, "w", None), (4, "w", "é" * 5000)]
    rows = archives.with_originals(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = archives.read_archives(archives.write_archives(rows, str(tmp_path / "archives"))).collect()
    of = {"same": 2}
    want = []
    for page, _, html in pages:
        payload = (html or "").encode()
        refers = of.get(html) if page and of.get(html) != page else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((page, len(payload), digest, "revisit" if refers else "response", refers))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=repr) == sorted(want, key=repr)


def test_damaged_payload_is_noticed(spark, tmp_path):
    page = (1, "u", "text", hashlib.sha1(b"another text").hexdigest(), None)
    rows = spark.createDataFrame([page], "page_id long, url string, html string, payload_digest string, refers_to long")
    with pytest.raises(Exception, match="is damaged"):
        archives.read_archives(archives.write_archives(rows, str(tmp_path / "archives"))).collect()
