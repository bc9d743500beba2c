"""Main text of web pages, by a graphical model over the tree of their elements.

Each element is content or not. What the tag, class and id, the text and the links of a region say is one potential; how often an
element is like its parent is another, apart for elements with and without marks of their own. Messages passed from the leaves up and from the root down
give each element's probability given the whole page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from comeback.llm.words import slices

#: A comment, a tag with its attributes, or a declaration; and the same where a quotation mark has no partner.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>", re.S)
_UNQUOTED = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_PARTS = re.compile(r"[A-Za-z][a-z]*")
#: Elements whose text is never shown, that have no end tag, and that stand within a line of text.
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "textarea", "select", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
    "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
RAW = {"script", "style", "textarea", "title"}
#: Elements that set parts of a page apart.
REGIONS = {"nav", "header", "footer", "aside", "form", "article", "main", "section", "dialog", "menu"}
#: An element that begins here ends an open one of these.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Element:
    """A block of the page; its texts keep their place among all texts of the page."""

    tag: str
    parent: int
    names: frozenset[str] = frozenset()
    texts: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0
    hidden: bool = False


def _tokens(html: str) -> Iterator[re.Match]:
    """Comments, tags and declarations in one scan forward; a ``<`` that no ``>`` follows is text."""
    last, at, pattern = html.rfind(">"), html.find("<"), _TOKEN
    while 0 <= at:
        if at > last and not html.startswith("<!--", at):
            return
        token = pattern.match(html, at)
        if token is None and pattern is _TOKEN and html[at + 1 : at + 2].isalpha():
            pattern = _UNQUOTED  # a quotation runs to the end of the page
            continue
        if token:
            yield token
        at = html.find("<", token.end() if token else at + 1)


def parse(html: str) -> list[Element]:
    """Blocks in page order, parents first. Inline elements belong to their block, and unclosed ones end with their parent."""
    blocks, path, inline, unclosed = [Element("html", -1)], [0], 0, Counter()
    at = place = 0
    until = None

    def text(piece: str) -> None:
        nonlocal place
        if piece and not blocks[path[-1]].hidden:
            place += 1
            piece = unescape(piece)
            blocks[path[-1]].texts.append((place, piece))
            blocks[path[-1]].linked += len(piece.strip()) * (inline > 0)

    for token in _tokens(html):
        close, tag = token[1], (token[2] or "").lower()
        if until and not (close and tag == until):
            continue
        text("" if until else html[at : token.start()])
        at, until = token.end(), None
        if not tag:
            continue
        if tag == "a":
            inline = 0 if close else 1
        if tag in VOID:
            text(" ")
        elif tag == "html":  # the first block stands for it, whether it is written out or not
            continue
        elif tag in INLINE:
            continue
        elif close:
            if unclosed[tag]:
                inline, ended = 0, ""
                while ended != tag:
                    ended = blocks[path.pop()].tag
                    unclosed[ended] -= 1
        else:
            closes = ENDS.get(tag, set()) | {"p"}
            while len(path) > 1 and blocks[path[-1]].tag in closes:
                unclosed[blocks[path.pop()].tag] -= 1
            names = frozenset(p.lower() for found in _NAMES.findall(token[3]) for p in _PARTS.findall(found))
            blocks.append(Element(tag, path[-1], names, hidden=blocks[path[-1]].hidden or tag in HIDDEN))
            if not token[3].endswith("/") or tag not in HIDDEN:
                path.append(len(blocks) - 1)
                unclosed[tag] += 1
            until = tag if tag in RAW else None
    text("" if until else html[at:])
    return blocks


def _marked(block: Element) -> bool:
    return bool(block.names) or block.tag in REGIONS


def _signs(blocks: list[Element]) -> Iterator[list[str]]:
    """What speaks for or against each marked block: its tag and names, and the text and links of all that stands unmarked in it.

    Blocks without marks say nothing by themselves; they go with the block around them.
    """
    length, linked = [sum(len(t.strip()) for _, t in b.texts) for b in blocks], [b.linked for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        if not _marked(blocks[i]):
            length[blocks[i].parent] += length[i]
            linked[blocks[i].parent] += linked[i]
    for block, own, links in zip(blocks, length, linked):
        if not _marked(block):
            yield []
            continue
        size = "none" if not own else "short" if own < 100 else "some" if own < 500 else "long"
        yield [f"tag {block.tag}", *(f"name {n}" for n in block.names), f"text {size}", f"links {3 * links // own}" if own else "links -"]


@dataclass
class PageModel:
    signs: dict[str, float]  # log odds for content
    like_parent: list[list[list[float]]]  # chance of each label given the parent's, for blocks without and with marks of their own
    root: float

    def odds(self, signs: list[str]) -> float:
        """What a block's signs say together; a name never met before counts as the rare ones did."""
        known = self.signs
        return sum(known[s] if s in known else known.get(RARE, 0.0) * s.startswith("name ") for s in signs)


RARE = "rare name"


def fit(pages: list[tuple[list[Element], list[bool]]], smooth: float = 0.5) -> PageModel:
    """Train on blocks with labels (content or not)."""
    seen: dict[str, list[float]] = defaultdict(lambda: [smooth, smooth])
    pair, total, roots = [[[1.0, 1.0], [1.0, 1.0]] for _ in range(2)], [0, 0], 0
    names = Counter(n for blocks, _ in pages for b in blocks for n in b.names)
    for blocks, labels in pages:
        roots += labels[0]
        for block, label, signs in zip(blocks, labels, _signs(blocks)):
            total[label] += bool(signs)
            for sign in signs:
                seen[RARE if sign.startswith("name ") and names[sign[5:]] < 3 else sign][label] += 1
            if block.parent >= 0:
                pair[_marked(block)][labels[block.parent]][label] += 1
    prior = log((total[1] + 1) / (total[0] + 1))
    signs = {s: log(n[1] / n[0]) - prior for s, n in seen.items()}
    return PageModel(signs, [[[n / sum(row) for n in row] for row in kind] for kind in pair], (roots + 1) / (len(pages) + 2))


def marginals(blocks: list[Element], model: PageModel) -> np.ndarray:
    """Each block's probability of being content given the whole page, by messages up and down the tree."""
    own = [exp(max(-30.0, min(30.0, model.odds(signs)))) for signs in _signs(blocks)]
    below = [[1.0, o] for o in own]
    up = [[1.0, 1.0] for _ in blocks]
    links = [model.like_parent[_marked(b)] for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        (no, yes), link = below[i], links[i]
        message = [link[p][0] * no + link[p][1] * yes for p in (0, 1)]
        scale = sum(message)
        up[i] = [m / scale for m in message]
        parent = below[blocks[i].parent]
        parent[0] *= up[i][0]
        parent[1] *= up[i][1]
        scale = sum(parent)
        parent[0], parent[1] = max(parent[0] / scale, 1e-300), max(parent[1] / scale, 1e-300)
    chance = np.zeros(len(blocks))
    belief = [[0.0, 0.0] for _ in blocks]
    for i, block in enumerate(blocks):
        if i:
            parent, link = belief[block.parent], links[i]
            above = [parent[p] / max(up[i][p], 1e-300) for p in (0, 1)]
            down = [sum(above[p] * link[p][o] for p in (0, 1)) for o in (0, 1)]
        else:
            down = [1 - model.root, model.root]
        no, yes = down[0] * below[i][0], down[1] * below[i][1]
        belief[i] = [no / (no + yes), yes / (no + yes)]
        chance[i] = belief[i][1]
    return chance


#: Layouts to learn from: regions of a page with the tags and names that sites give them.
CONTENT = [
    ("article", ""), ("main", ""), ("div", "content"), ("div", "article-body"), ("div", "post-content"), ("section", "entry-content"), ("div", "story-text"),
    ("article", "post"), ("main", "main-content"), ("div", "body-text"),
]
OTHER = [
    ("nav", ""), ("header", ""), ("footer", ""), ("aside", ""), ("form", ""), ("div", "ad"), ("div", "sidebar"), ("div", "cookie-notice"), ("div", "comments"),
    ("section", "comment-list"), ("div", "advert"), ("div", "banner"), ("ul", "menu"), ("div", "related-links"), ("div", "newsletter-signup"), ("div", "share-buttons"),
    ("div", "breadcrumbs"), ("div", "footer"), ("div", "header"), ("div", "nav"), ("aside", "sidebar"), ("div", "promo"), ("div", "popup-consent"), ("dialog", "cookie"),
    ("div", "ads-sponsored"), ("section", "reader-comments"), ("div", "reply"), ("div", "copyright"), ("div", "notice"), ("div", "subscribe"), ("div", "social"), ("div", "login"),
]


def labelled_pages(count: int = 400, seed: int = 7) -> list[tuple[list[Element], list[bool]]]:
    """Pages put together from the layouts above, with a label for each block."""
    rng = np.random.default_rng(seed)
    pages = []
    for _ in range(count):
        # What stands around regions counts as content, so that a region needs marks of its own to be left out.
        blocks, labels = [Element("html", -1), Element("body", 0)], [True, True]

        def word() -> str:
            return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6))

        def add(tag: str, parent: int, label: bool, names: str = "", length: int = 0, linked: float = 0.0) -> int:
            blocks.append(Element(tag, parent, frozenset(_PARTS.findall(names)), [(0, "x" * length)] if length else [], int(length * linked)))
            labels.append(label)
            return len(blocks) - 1

        regions = [(*OTHER[i], False) for i in rng.integers(0, len(OTHER), 5)]
        regions.insert(int(rng.integers(1, 5)), (*CONTENT[rng.integers(len(CONTENT))], True))
        loose = rng.random() < 0.15  # the text stands between the other regions, in none of its own
        outer = 1 if loose else add("div", 1, True, str(rng.choice(["wrapper", "page", "container", ""]))) if rng.random() < 0.4 else 1
        # Sites name most of their regions after what they are about, and an article can be short or a list of links.
        size, listed = float(rng.choice([20, 60, 250])), rng.random() < 0.2
        for tag, names, label in regions:
            if rng.random() < (0.7 if label else 0.03):
                names = word()
            if names and rng.random() < 0.5:
                tag = str(rng.choice(["div", "section", "td", "ul"]))
            region = outer if loose and label else add(tag, outer, label, names, int(rng.integers(5, 200)) if rng.random() < 0.3 else 0)
            if label:
                add(str(rng.choice(["h1", "h2"])), region, True, "", int(rng.integers(3, 90)))
            for _ in range(int(rng.integers(1, 12 if label else 6))):
                # What stands in a region says little about it; only menus have more links.
                inner = "li" if label and listed else str(rng.choice(["p", "p", "p", "li", "div", "h1", "h2", "h3", "blockquote", "pre", "td", "ul"]))
                links = float(listed and rng.random() < 0.8) if label else float(rng.random() < 0.4)
                add(inner, region, label, word() if label and rng.random() < 0.2 else "", int(rng.exponential(size if label else 60)) + 1, links)
            for _ in range(int(rng.integers(0, 3)) if label else 0):  # forms and adverts inside the article
                tag, names = OTHER[rng.integers(len(OTHER))] if rng.random() < 0.5 else ("form", "")
                inside = add(tag, region, False, names)
                for _ in range(int(rng.integers(1, 4))):
                    add(str(rng.choice(["p", "div", "li"])), inside, False, "", int(rng.exponential(40)) + 1)
        pages.append((blocks, labels))
    return pages


def main_text(html: str | None, model: PageModel) -> str:
    """The page's content: white space as one space, blocks in page order joined by one space."""
    blocks = parse(html or "")
    chance = marginals(blocks, model)
    # A text that another block interrupts goes on after it.
    texts = sorted((place, i, text) for i, b in enumerate(blocks) if chance[i] >= 0.5 for place, text in b.texts)
    joined, last = [], -1
    for _, i, text in texts:
        joined.append(text if i == last else " " + text)
        last = i
    return " ".join("".join(joined).split())


def extract(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Return page_id, url and ``text``, the main text of the whole html of each page; null and empty pages give an empty text."""
    model = model or fit(labelled_pages())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            text = pa.array([main_text(h, model) for h in part.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), text], names=["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(extracted, "page_id long, url string, text string")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract(spark.read.parquet(f"{location}/pages.parquet")).selectExpr("*", "cast(length(text) as long) n_chars")
