"""Main text of pages in layouts that the model has not learned from, and of malformed pages."""

from __future__ import annotations

import time

import pytest

from comeback.llm import main_text

# Made-up pages in layouts of several kinds of sites, with their text as a reader would mark it.
LAYOUTS = [
    (
        "<body><nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav><div class=lesson><h2>Rivers</h2><p>Water flows down.</p></div>"
        "<footer>Imprint</footer></body>",
        "Rivers Water flows down.",
    ),
    (
        "<div class=menu><a href=a>Home</a></div><div class=lesson><h2>Rivers</h2><p>" + "Water flows. " * 40 + "</p><p>Short.</p><p>End</p></div>",
        "Rivers " + "Water flows. " * 40 + "Short. End",
    ),
    (
        "<header>My site</header><article><h1>Links of the week</h1><ul><li><a href=1>One good read</a><li><a href=2>Another one</a>"
        "<li><a href=3>A third</a></ul></article><aside>Ads here</aside>",
        "Links of the week One good read Another one A third",
    ),
    (
        "<article><h1>Title</h1><p>Some text of the article.</p><form><p>Your mail</p><label>Name</label><input><button>Send</button></form>"
        "<p>More text of it.</p></article>",
        "Title Some text of the article. More text of it.",
    ),
    (
        "<table><tr><td class=menu><a href=x>Start</a></td><td class=inhalt><h1>Brot</h1><p>Mehl und Wasser mischen.</p></td></tr></table>",
        "Brot Mehl und Wasser mischen.",
    ),
    (
        "<main><section class=recipe><h1>Soup</h1><div class=steps><p>Boil water.</p><p>Add salt.</p></div></section>"
        "<section class=comments><p>Yum!</p></section></main>",
        "Soup Boil water. Add salt.",
    ),
    (
        "<div id=wrap><div class=topbar-nav><a href=a>A</a> <a href=b>B</a></div><div id=story><h1>Night</h1>It was dark.<br>Very dark.<p>Then light.</p></div>"
        '<div class="cookie-banner"><p>We use cookies</p><button>OK</button></div></div>',
        "Night It was dark. Very dark. Then light.",
    ),
    (
        '<div class=blogpost><h1>Day 3</h1><p>Rain.</p><div class="share-buttons"><a href=t>Share</a></div><p>Sun later.</p><div class=advert><p>Buy now!</p></div>'
        "</div><div class=sidebar><p>About me</p></div>",
        "Day 3 Rain. Sun later.",
    ),
    (
        "<section class=kapitel><h2>Eins</h2><p>Es war einmal ein Haus.</p></section><section class=kapitel><h2>Zwei</h2><p>Es steht noch.</p></section>"
        "<footer><p>2020</p></footer>",
        "Eins Es war einmal ein Haus. Zwei Es steht noch.",
    ),
    (
        "<header><h1>Paper</h1><nav><a href=a>Politics</a></nav></header><div class=story__x1><h1>Vote</h1><blockquote>Yes</blockquote><p>They said yes.</p>"
        "<pre>a = 1</pre></div><section class=reader-comments><h3>2 replies</h3><p>No way, this is a long comment about the vote.</p></section>",
        "Vote Yes They said yes. a = 1",
    ),
    (
        "<div class=faq><h1>Questions</h1><dl><dt>Why?<dd>Because.<dt>When?<dd>Now.</dl></div><div class=newsletter-signup><p>Subscribe</p></div>",
        "Questions Why? Because. When? Now.",
    ),
]


@pytest.fixture(scope="module")
def model():
    return main_text.fit(main_text.labelled_pages())


@pytest.mark.parametrize("page, want", LAYOUTS)
def test_text_of_unfamiliar_layouts(model, page, want):
    assert main_text.main_text(page, model) == want.strip()


@pytest.mark.parametrize("piece", ["<a ", '<a "', "<!", "<p title='", "<script>", "</x>", "<p>", "<!--"])
@pytest.mark.parametrize("end", ["", ">", '">x'])
def test_malformed_pages_take_time_in_proportion(piece, end):
    began = time.process_time()
    main_text.parse(piece * (1_000_000 // len(piece)) + end)
    assert time.process_time() - began < 8


def test_unclosed_tag_is_text(model):
    assert main_text.main_text("<p>1 <b>is</b> < 2 and 3 <4", model) == "1 is < 2 and 3 <4"


def test_repeated_empty_and_null_pages(spark):
    pages = [(1, "u", "<p>Text</p>"), (1, "u", "<p>Text</p>"), (2, None, None), (3, "v", "")]
    got = main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, "Text"), (1, "Text"), (2, ""), (3, "")]
