"""Byte-level ids equal those of the tiktoken library and decode to the text they came from."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from comeback.llm import byte_pairs

COLUMNS = "doc_id long, text string, count string"


@pytest.fixture(scope="module")
def library():
    ranks = byte_pairs.read_ranks(byte_pairs.ranks_path())
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str | None]:
    """Made-up texts: empty ones, white space, long words, other scripts and random mixtures of awkward characters."""
    pick = random.Random(5)
    alphabet = "abcde  \n\t'sS1２é🙂<|endoftext|>.,　́\x00"
    mixed = ["".join(pick.choices(alphabet, k=pick.randint(0, 80))) for _ in range(500)]
    letters = "".join(pick.choices("etaoinshrdlu", k=3000))
    return [None, "", " ", " \n  x", "it's", "a" * 5001, " " * 3000, letters, "日本語" * 500, "<|endoftext|>", *mixed, "it's"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    texts = odd_texts()
    ranks = byte_pairs.ranks_path()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], COLUMNS).repartition(3)
    got = byte_pairs.decode(byte_pairs.encode(rows, ranks), ranks).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row.ids == library.encode_ordinary(texts[row.doc_id] or "")
        assert row.decoded.decode() == (texts[row.doc_id] or "") and row["count"] == "x"


def test_every_token_arises_from_its_own_bytes():
    words = byte_pairs.vocabulary(byte_pairs.ranks_path())
    ids, counts = words.contract(list(words.ranks))
    assert (counts == 1).all() and ids.tolist() == list(words.ranks.values())


def test_empty_table_and_unknown_ids(spark):
    ranks = byte_pairs.ranks_path()
    empty = spark.createDataFrame([], COLUMNS)
    assert byte_pairs.decode(byte_pairs.encode(empty, ranks), ranks).collect() == []
    cut = spark.createDataFrame([(None,), ([],), ([64, 65],)], "ids array<int>")
    assert [bytes(r.decoded) for r in byte_pairs.decode(cut, ranks).collect()] == [b"", b"", b"ab"]
    with pytest.raises(Exception, match="vocabulary does not hold"):
        byte_pairs.decode(spark.createDataFrame([([999_999],)], "ids array<int>"), ranks).collect()


def test_digests_of_documents(spark, data_dir, library):
    folder = f"{data_dir}/sf0.001"
    got = {r.doc_id: tuple(r)[1:] for r in byte_pairs.byte_pair_round_trip(spark, folder).collect()}
    documents = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(got) == len(documents)
    for d in documents:
        ids, text = library.encode_ordinary(d.text or ""), (d.text or "").encode()
        digests = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), text)]
        assert got[d.doc_id] == (len(ids), *digests)
