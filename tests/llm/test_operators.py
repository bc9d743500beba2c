"""The text, page and vector operators against brute force, exact round trips and held-out rows, odd rows included."""

from __future__ import annotations

import gzip
import io
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from comeback.llm import archives, contamination, graph, language, main_text, near_copies, neighbours, passages, quality, site_lines, subword

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, vocabulary, words)]


def documents(spark, texts, **more):
    """Rows with an extra column that has a name the operators might use."""
    rows = [(i, t, "en", f"site{i % 12}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, count string")


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece

    texts = [None, "", " ", "a  b ", "\n\tx\r\n", "▁a ▁", "naïve 日本語 🙂", "no" * 3000, " ".join(made_up(1, 5000))] * 2
    model = sentencepiece.SentencePieceProcessor(model_file=subword.model_path())
    got = subword.decode(subword.encode(documents(spark, texts), subword.model_path()), subword.model_path()).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = model.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.decoded == (model.decode(ids) if ids else "")


def test_repeated_passages_are_removed_as_by_brute_force(spark):
    shared = made_up(2, 60)
    texts = [
        " ".join(made_up(3, 50) + shared + made_up(4, 10)), "\n".join(made_up(5, 33) + shared[3:40]), " ".join(shared[:34]), None, "", "word",
        " ".join(["same"] * 90), " ".join(made_up(6, 35)), " ".join(made_up(6, 35)), " ".join(made_up(7, 4000)),
    ]
    words = [WORD.findall(t or "") for t in texts]
    runs = [tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34)]
    again = {r for r in runs if runs.count(r) > 1} if len(runs) < 9000 else set()
    got = {r.doc_id: r for r in passages.remove_repeated_passages(documents(spark, texts)).collect()}
    for i, own in enumerate(words):
        gone = {j for k in range(len(own) - 34) if tuple(own[k : k + 35]) in again for j in range(k, k + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert got[i].kept == " ".join(w for j, w in enumerate(own) if j not in gone)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 90), (3, 80), (5, 80)])
def test_near_copies_equal_all_pairs(spark, words, percent):
    base, rng, texts = made_up(8, 300, 5000), np.random.default_rng(9), [None, "", "one", "ONE", "two words"]
    for edits in [0, 0, 1, 2, 3, 4, 5, 6, 8, 12, 20] * 3:
        copy = list(base)
        for at in rng.integers(0, 300, edits):
            copy[at] = f"new{rng.integers(10**6)}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = WORD.findall((text or "").lower())
        sets.append({tuple(own[i : i + words]) for i in range(len(own) - words + 1)} or ({tuple(own)} if own else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_copies.near_copies(documents(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_copies_with_a_similarity_of_80_percent_go_from_the_corpus(spark):
    base = made_up(11, 300, 5000)
    edited = [f"new{i}" if i in (50, 100, 150, 200, 250) else word for i, word in enumerate(base)]  # 271 of 321 shingles in common
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, [" ".join(base), " ".join(edited), " ".join(made_up(12, 300, 5000))]), "")
    assert {r.doc_id for r in kept.collect()} == {0, 2}


def test_a_common_passage_makes_no_candidates_at_80_percent():
    passage = made_up(13, 100, 5000)
    texts = pa.array([" ".join(made_up(i, 200, 5000) + passage) for i in range(100, 200)])
    signed = np.concatenate([near_copies.signatures(s, 80) for s in near_copies.shingle_sets(texts, 5)])
    assert len(signed) - len(np.unique(signed)) < 10


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("(id * 7) % 41 a", "((id + 1) * 7) % 41 b")
    got = graph.components(links).collect()
    assert sorted(r.node for r in got) == list(range(41)) and {r.component for r in got} == {0}


def test_benchmark_items_are_found_whole_and_edited(spark):
    items = [made_up(i, 30, 3000) for i in range(20, 30)]
    edited = items[1][:10] + ["other"] + items[1][11:20] + items[1][21:]
    texts = [" ".join(made_up(40, 77) + items[0]).upper(), " ".join(edited), " ".join(made_up(41, 500)), None, "", " ".join(items[2][:15])]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in contamination.contaminated(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 0, 0), (1, 1, 2)}


def test_every_item_with_the_most_edits_allowed_is_found(spark):
    rng, items, texts = np.random.default_rng(14), [], []
    for n in list(range(7, 127)) * 2:
        items.append(made_up(1000 + len(items), n, 3000))
        copy = list(items[-1])
        for edit in range(int(0.15 * n)):  # words put in, taken out and replaced
            at = int(rng.integers(len(copy)))
            copy[at : at + (edit % 3 != 0)] = ["other"] * (edit % 3 != 1)
        texts.append(" ".join(made_up(5000 + len(items), 40, 3000) + copy + made_up(9000 + len(items), 40, 3000)))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {r.doc_id: r.edits for r in contamination.contaminated(documents(spark, texts), benchmark).collect() if r.doc_id == r.item_id}
    assert set(got) == set(range(len(items))) and all(got[i] <= int(0.15 * len(t)) for i, t in enumerate(items))


def test_short_items_and_items_without_spaces_are_found(spark):
    texts = ["so Name three rivers now", "name three other rivers", "他说今天天气很好我们去公园散步吧然后回家", "今天我们回家"]
    benchmark = spark.createDataFrame([(1, "name three rivers"), (2, "今天天气很好我们去公园"), (3, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in contamination.contaminated(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 1, 0), (2, 2, 0)}


def test_lines_of_many_sites_go_and_copies_stay(spark):
    texts = [f"{' '.join(made_up(i, 30))}\nSubscribe now\nonly {i}" for i in range(60, 72)] + ["Subscribe now", None, ""]
    got = {r.doc_id: r for r in site_lines.remove_widespread_lines(documents(spark, texts)).collect()}
    assert all(got[i].text == texts[i].replace("\nSubscribe now", "") and got[i].n_lines_removed == 1 for i in range(12))
    assert [got[i].text for i in (12, 13, 14)] == ["Subscribe now", None, ""] and got[0]["count"] == "x"


def test_shared_lines_go_from_texts_that_are_mostly_shared_lines(spark):
    shared = "Subscribe now to our weekly letter\n\nAll rights reserved by the owners"
    texts = [f"{shared}\nonly {i}" for i in range(12)] + [f"{shared}\n \t"]
    got = {r.doc_id: r for r in site_lines.remove_widespread_lines(documents(spark, texts)).collect()}
    assert all((got[i].text, got[i].n_lines_removed) == (f"\nonly {i}", 2) for i in range(12))
    assert (got[12].text, got[12].n_lines_removed) == (texts[12], 0)


def test_length_column_follows_texts_that_lost_lines(spark):
    texts = [f"{' '.join(made_up(i, 30))}\nSubscribe now" for i in range(60, 72)] + ["no shared line", None]
    rows = documents(spark, texts).selectExpr("*", "length(text) n_chars").unionByName(documents(spark, ["without id", None]).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "count", "length(text) n_chars"))
    got = site_lines.remove_widespread_lines(rows).collect()
    assert len(got) == 16 and sum(r.n_lines_removed for r in got) == 12
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got)


def test_archives_round_trip_and_mark_repeats(spark, tmp_path):
    rows = [(1, "http://a", "<p>ü</p>"), (2, None, "<p>ü</p>"), (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "x\r\n\r\ny" * 999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    paths = archives.write_archives(archives.with_originals(pages), str(tmp_path))
    got = {r.page_id: r for r in archives.read_archives(paths).collect()}
    assert [got[i].refers_to for i in range(1, 6)] == [2, None, 4, None, None]
    for page_id, url, html in rows:
        row = got[page_id]
        assert row.url == url and row.payload_bytes == len((html or "").encode())
        assert bytes(row.payload) == (b"" if row.record_type == "revisit" else (html or "").encode())
    for path in paths.collect():  # other readers open the files too
        with zipfile.ZipFile(path.path) as archive:
            assert gzip.decompress(archive.read(archives.RECORDS)).startswith(b"WARC/1.1")


def test_wide_directory_fields_are_read():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, archive.open("a", "w", force_zip64=True) as member:
        member.write(b"hello")
    file = pa.BufferReader(buffer.getvalue())
    at, length = archives.members(file)["a"]
    assert file.read_at(length, at) == b"hello"


def test_neighbours_equal_brute_force_on_odd_vectors(spark):
    x = np.random.default_rng(3).standard_normal((300, 24)).astype(np.float32)
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    hits = 0
    for i in range(0, 300, 50):
        apart = np.sqrt(((x.astype(float) - x[i].astype(float)) ** 2).sum(1))
        apart[i] = np.inf
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == i)
        assert [r[0] for r in own] == list(range(1, 11)) and all(abs(apart[v] - s) < 1e-9 for _, v, s in own)
        hits += len({r[1] for r in own} & set(np.lexsort((np.arange(300), apart))[:10]))
    assert hits >= 54
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_queries_in_small_lists_get_all_their_neighbours(spark):
    x = np.random.default_rng(16).standard_normal((100, 8)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), k=60, recall=0.0).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(i, n) for i in range(0, 100, 10) for n in range(1, 61)]
    x[:90] = x[0]
    assert len(np.unique(neighbours.centres_of(x, 8), axis=0)) == 8


def test_languages_of_held_out_texts(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language.predicted_languages(spark, location).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.97
    odd = language.predict(documents(spark, [None, "", "12 !?", "the"]), language.fit(["the cat and", "der hund und"], ["en", "de"])).collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "en"]


def test_texts_in_no_labelled_language_go_and_clean_ones_stay(spark, data_dir):
    clean = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    noise = "".join(np.random.default_rng(15).choice(list("abcdefghijklmnopqrstuvwxyz    "), 600))  # made up for the test
    finnish = "Tämä teksti kertoo säästä ja metsistä, joita malli ei ole koskaan nähnyt, ja sen pitää lähteä pois."
    odd = spark.createDataFrame([(-1, noise, None), (-2, finnish, None), (-3, "12 !?", "en"), (-4, None, "en")], "doc_id long, text string, lang string")
    docs = clean.unionByName(odd, allowMissingColumns=True)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").select("doc_id").collect()}
    whole = {r.doc_id for r in clean.where("text rlike '[a-zA-Z]'").select("doc_id").collect()}
    assert not kept & {-1, -2, -3, -4} and len(whole - kept) <= len(whole) // 1000
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").select("doc_id").collect()} == whole | {-1, -2}


def test_main_text_of_a_page_with_all_kinds_of_regions():
    page = """<body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><div class="post-body"><h1>Title</h1>
      <p>The text goes on for some   time &amp; says <b>bold</b>ly what there is to say about the matter.<p>Then it ends.</div>
      <div class="comments"><p>A reader says a few words here.</p></div><aside class="sidebar"><li><a href="x">More</a></aside><footer>c</footer><script>var a="<p>";</script>"""
    model = main_text.fit(main_text.labelled_pages())
    want = "Title The text goes on for some time & says boldly what there is to say about the matter. Then it ends."
    assert main_text.main_text(page, model) == want
    assert main_text.main_text(None, model) == main_text.main_text("", model) == ""


def test_main_text_of_pages_without_regions():
    model = main_text.fit(main_text.labelled_pages())
    for page, want in [
        ("Made-up text &amp; more", "Made-up text & more"),
        ("<html><body><h1>Title</h1><p>One\n two</p><div>Three</div></body></html>", "Title One two Three"),
        ("<body><nav><a href=x>Home</a></nav><p>Text between</p><footer>2020</footer></body>", "Text between"),
        ("<script>var a</script><ul class=menu><li><a href=x>Home</a></ul>", ""),
    ]:
        assert main_text.main_text(page, model) == want


def test_quality_of_labelled_documents(spark, data_dir):
    got = quality.document_quality(spark, f"{data_dir}/sf0.01").join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").collect()
    good = [r.keep for r in got if r.quality == 1 and not r.toxic]
    bad = [r.keep for r in got if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.1
