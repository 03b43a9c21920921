"""Extract the article from web pages by the ratios of their tag paths."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text and don't end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of an article.
NEVER = frozenset("head title script style noscript template nav footer aside button select textarea iframe svg object canvas dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements made for text; others, such as div, are judged by their tag paths.
TEXT = frozenset("p li dt dd td th caption figcaption blockquote pre address summary".split())
#: Words of a class, id or role that mark such parts, unless the article lies in them.
MARKED = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
#: A block that starts closes an open paragraph; these also close their like.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
#: Tag paths count as content from this share of the best path's ratio.
THRESHOLD = 0.1
#: The article lies outside of a suspect element if blocks there have at least
#: this share of the length of blocks in it.
CLEAR = 1 / 3


def _outer(place: list[tuple]) -> bool:
    """Whether an element is a main part of the page, or an article in no other.

    Such an element isn't suspect for its name; an article inside another, or
    beside text in the main part, may be a comment."""
    return place[-1][0] == "main" or (place[-1][0] == "article" and not any(x[0] in ("article", "main") for x in place[:-1]))


class _Page(HTMLParser):
    """Collects blocks of text with the elements that they lie in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple] = []  # (tag, number, dropped, in an article, suspect)
        self.blocks: list[dict] = []
        self.text: list[str] = []
        self.linked = self.count = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            place = [x for x in self.open if x[0] not in INLINE]
            self.blocks.append({
                "text": text,
                "nodes": [x[1] for x in place],
                "path": "/".join(x[0] for x in place),
                "article": next((x[1] for x in place if x[0] == "article"), next((x[1] for x in place if x[0] == "main"), None)),
                "named": any(x[0] in ("article", "main") and not x[4] for x in place),
                "suspects": [x[1] for k, x in enumerate(place) if x[4] and not _outer(place[: k + 1])],
                "linked": self.linked,
            })
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            self._close_like(tag)
        above = self.open[-1] if self.open else ("", 0, False, False, False)
        named = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
        inside = above[3] or tag in ("article", "main")
        drop = tag in NEVER or (tag == "header" and not above[3]) or any(k == "hidden" for k, _ in attrs)
        suspect = tag == "form" or (tag not in ("html", "body") and bool(named) and bool(MARKED.search(named)))
        self.count += 1
        self.open.append((tag, self.count, above[2] or drop, inside, suspect))

    def _close_like(self, tag: str) -> None:
        like = CLOSES.get(tag, set()) | {"p"}
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in like:
                del self.open[k:]
                return
            if self.open[k][0] not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                if any(x[0] not in INLINE for x in self.open[k:]):
                    self.end_block()
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        self.text.append(data)
        if any(x[0] == "a" for x in self.open):
            self.linked += len(data.strip())


def _path_scores(blocks: list[dict]) -> dict[str, float]:
    """How much each tag path looks like content: text and punctuation per
    block, both smoothed over neighbouring paths and multiplied."""
    sums: dict[str, np.ndarray] = {}
    for b in blocks:
        own = np.array([max(0, len(b["text"]) - b["linked"]), len(PUNCTUATION.findall(b["text"])), 1.0])
        sums[b["path"]] = sums.get(b["path"], 0) + own
    table = np.array(list(sums.values()))
    ratios = table[:, :2] / table[:, 2:]
    near = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = 0.25 * near[:-2] + 0.5 * near[1:-1] + 0.25 * near[2:]
    return dict(zip(sums, smooth[:, 0] * (1 + smooth[:, 1])))


def _content(blocks: list[dict]) -> list[dict]:
    """The blocks whose tag paths look like content and that aren't mostly links."""
    scores = _path_scores(blocks)
    least = THRESHOLD * max(scores.values())
    return [b for b in blocks if scores[b["path"]] >= least and 2 * b["linked"] <= len(b["text"])]


def _selected(blocks: list[dict]) -> list[dict]:
    """The blocks of an article without those on tag paths that don't look like
    content, and without lists of links.

    Short headings and paragraphs, and entries of lists and tables, belong to an
    article whatever their path scores.  A link list is an element with mostly
    linked text, so a linked paragraph among others stays."""
    scores = _path_scores(blocks)
    least = THRESHOLD * max(scores.values())
    unlinked: dict[tuple, int] = {}  # by enclosing element: other text less linked text
    for b in blocks:
        around = tuple(b["nodes"][-2:-1])
        unlinked[around] = unlinked.get(around, 0) + len(b["text"]) - 2 * b["linked"]

    def stays(b: dict) -> bool:
        tag = b["path"].rsplit("/", 1)[-1]
        if tag in HEADINGS:
            return True
        if 2 * b["linked"] > len(b["text"]) and unlinked[tuple(b["nodes"][-2:-1])] < 0:
            return False
        return tag in TEXT or scores[b["path"]] >= least

    return [b for b in blocks if stays(b)] or blocks


def _without_suspects(blocks: list[dict]) -> list[dict]:
    """``blocks`` without forms and elements named like a menu, advert or the like.

    Such an element may also wrap the article ("has-sidebar").  So the outermost
    one with most of the content is cleared while the blocks outside of suspects
    are missing or much shorter than its own, as a line of copyright is.  Lengths
    are compared by block, since comments may be longer than the article."""
    if not any(b["suspects"] for b in blocks):
        return blocks
    content = _content(blocks)
    content = [b for b in content if b["named"]] or content
    cleared: set[int] = set()
    while content:
        held: dict[int | None, list[int]] = {None: []}
        for b in content:
            held.setdefault(next((x for x in b["suspects"] if x not in cleared), None), []).append(len(b["text"]))
        outside = held.pop(None)
        most = max(held, key=lambda x: sum(held[x]), default=None)
        if most is None or (outside and np.mean(outside) >= CLEAR * np.mean(held[most])):
            break
        cleared.add(most)
    return [b for b in blocks if cleared.issuperset(b["suspects"])]


def article_text(html: str) -> str:
    """The main text of a page: its blocks in order, joined by line feeds."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = _without_suspects(page.blocks)
    if not blocks:
        return ""
    content = _content(blocks) or blocks
    # The article is the element around the content: a marked one, or else the
    # innermost that holds all of it.
    marked = [b for b in content if b["article"]]
    if marked:
        weight: dict[int, int] = {}
        for b in marked:
            weight[b["article"]] = weight.get(b["article"], 0) + len(b["text"])
        root = max(weight, key=weight.get)
        return "\n".join(b["text"] for b in _selected([b for b in blocks if b["article"] == root]))
    shared = set.intersection(*(set(b["nodes"][:-1]) for b in content))
    return "\n".join(b["text"] for b in _selected([b for b in blocks if shared <= set(b["nodes"])]) if 2 * b["linked"] <= len(b["text"]))


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, the article of every row of ``pages``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out; an element that is only named like one, or a
    form, stays if the article lies in it.  Of the rest, the tag paths with much text and
    punctuation for each block tell which element is the article, and which of
    its blocks are content; its headings and paragraphs are kept, short ones
    too, and lists of links are not.  White space in a block becomes one space,
    and so does a line break.  A null or empty page, or one without an article,
    gives an empty text."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([article_text(h) for h in html], dtype=object)

    return pages.select("page_id", "url", extracted(F.coalesce("html", F.lit(""))).alias("text"))
