"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host share templates, so they hold their articles at the same
places.  Every page names the container that holds most of its prose, written
as a path of tags and classes with numbers generalised.  The host's pages vote,
and each page is then read from the place that won, even where its own text
is too short, or its reader comments too long, to judge by.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.common import corpus_table
from stockwise.session import new_output_path, write_parquet

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = set("script style head title template noscript iframe object svg math canvas audio video "
                "button select option textarea datalist".split())
# Elements that begin and end blocks of text; all others run on within a block.
BLOCKS = set("html body main article section div aside nav header footer form fieldset dialog menu address center details summary "
             "figure figcaption blockquote pre p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th hr".split())
HEAD_ONLY = set("head title meta link base script style noscript template".split())
# What the start of an element ends, if still open, and the elements beyond which it doesn't look.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

# Scripts, styles and comments whole, then single tags; quoted attribute values may hold ">".
MARKUP = re.compile(r"""(<script\b.*?(?:</script[^>]*>|\Z)|<style\b.*?(?:</style[^>]*>|\Z)|<!--.*?(?:-->|\Z)|<[!?][^>]*>"""
                    r"""|</?[a-z](?:[^>"']++|"[^"]*+"|'[^']*+')*+>|</?[a-z][^>]*>)""", re.S | re.I)
TAG_NAME = re.compile(r"</?([a-z][^\s/>]*)", re.I)
ATTRIBUTE = re.compile(r"""\s(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?(?=[\s/>])""", re.I)

# Elements, roles and words of class names or ids that mark what surrounds an article.
SURROUNDING_TAGS = {"nav", "aside", "footer", "dialog", "menu"}
SURROUNDING_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu"}
SURROUNDING_WORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar footer sidebar aside widget "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "popup modal overlay newsletter subscribe subscription signup login search share sharing social related recommended recommendations "
    "comment comments commentlist disqus respond replies".split())
# Words of class names that tell of something elsewhere ("with-sidebar"), or of an article's own header.
ELSEWHERE, OWN = {"has", "with", "no", "without"}, {"article", "post", "entry", "story", "content"}
# Elements around whole articles, whose class names often tell of other parts of the page.
FRAMES = {"html", "body", "main", "article"}
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# A container is left for one within it that holds this share of its prose.
MOST = 0.7
# Paths with a smaller share of a host's votes are not tried on its other pages.
MIN_SHARE = 0.05


class Tag(NamedTuple):
    """A start or end tag: its name, the name with its classes, and whether its marks say that no article is within."""

    name: str
    ends: bool
    generalised: str
    surrounding: bool


class Element(NamedTuple):
    """An element of a page: where it stands, and whether its text is left out."""

    parent: int
    name: str
    path: str
    dropped: bool
    form: int


def is_surrounding(name: str, attributes: dict[str, str]) -> bool:
    """Whether an element is a menu, header, footer, sidebar, notice, advert or comment section, or hidden, by its marks."""
    if name in INVISIBLE or name in SURROUNDING_TAGS:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role") in SURROUNDING_ROLES:
        return True
    if "display:none" in attributes.get("style", "").replace(" ", "").lower():
        return True
    for label in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {word.lower() for word in WORDS.findall(label)}
        marks = words & SURROUNDING_WORDS
        if name in FRAMES:
            marks &= {"comment", "comments"}
        if marks and not words & ELSEWHERE and not (marks == {"header"} and words & OWN):
            return True
    return False


@lru_cache(maxsize=10_000)
def read_tag(markup: str) -> Tag | None:
    """The tag in a piece of markup; None for comments, declarations, scripts and styles."""
    found = TAG_NAME.match(markup)
    name = found[1].lower() if found else "script"
    if name in ("script", "style"):
        return None
    if markup[1] == "/":
        return Tag(name, True, name, False)
    attributes = {key.lower(): unescape(a or b or c) for key, a, b, c in ATTRIBUTE.findall(markup)}
    classes = sorted(set(re.sub(r"\d+", "#", attributes.get("class", "")).split()))
    return Tag(name, False, ".".join([name, *classes]), is_surrounding(name, attributes))


class Page:
    """A page's elements and the blocks of text that may belong to its article."""

    def __init__(self, html: str):
        self.elements = [Element(-1, "", "", False, 0)]
        self.open = [0]
        # Per block: its element, text, and how many characters of it are links.
        self.blocks: list[tuple[int, str, int]] = []
        # Forms around whole articles are part of the page's frame, not forms to fill in.
        self.framing: set[int] = set()
        self.text: list[str] = []
        self.linked = self.links = 0
        parts = MARKUP.split(html)
        self.add_text(parts[0])
        for markup, text in zip(parts[1::2], parts[2::2], strict=True):
            tag = read_tag(markup)
            if tag:
                (self.end if tag.ends else self.start)(tag)
            if text:
                self.add_text(text)
        self.end_block()
        self.blocks = [b for b in self.blocks if (form := self.elements[b[0]].form) == 0 or form in self.framing]

    def add_text(self, text: str) -> None:
        if not self.elements[self.open[-1]].dropped:
            self.text.append(unescape(text) if "&" in text else text)
            if self.links:
                self.linked += len(text)

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.open[-1], text, self.linked))
            self.text, self.linked = [], 0

    def close(self, names: set[str], bounds: set[str]) -> None:
        """Close the innermost open element of ``names``, unless one of ``bounds`` lies within it."""
        for position in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[position]].name
            if name in names:
                closed = [self.elements[i].name for i in self.open[position:]]
                if not BLOCKS.isdisjoint(closed):
                    self.end_block()
                self.links -= closed.count("a")
                del self.open[position:]
                return
            if name in bounds:
                return

    def start(self, tag: Tag) -> None:
        name = tag.name
        if self.elements[self.open[-1]].name == "head" and name not in HEAD_ONLY:
            self.close({"head"}, set())
        if name in BLOCKS:
            self.close({"p"}, BLOCKS)
            if name in ENDS:
                self.close(*ENDS[name])
            self.end_block()
        if name in VOID:
            if name == "br":
                self.text.append(" ")
            return
        parent = self.open[-1]
        above = self.elements[parent]
        dropped = above.dropped or tag.surrounding
        if name == "header" and not dropped:
            dropped = all(self.elements[i].name not in ("article", "main") for i in self.open)
        if above.form and not dropped and name in ("article", "main", "h1"):
            self.framing.add(above.form)
        index = len(self.elements)
        path = f"{above.path}>{tag.generalised}" if name in BLOCKS else above.path
        self.elements.append(Element(parent, name, path, dropped, index if name == "form" else above.form))
        self.open.append(index)
        self.links += name == "a"

    def end(self, tag: Tag) -> None:
        self.close({tag.name}, set() if tag.name in BLOCKS else BLOCKS)

    def best_path(self) -> str:
        """The path of the innermost container with most of the prose and all main headings of the one around it."""
        prose, headings = [0] * len(self.elements), [0] * len(self.elements)
        for element, text, linked in self.blocks:
            prose[element] += max(0, len(text) - 2 * linked)
            headings[element] += self.elements[element].name == "h1"
        for i in range(len(self.elements) - 1, 0, -1):
            prose[self.elements[i].parent] += prose[i]
            headings[self.elements[i].parent] += headings[i]
        best = 0
        for i, element in enumerate(self.elements):
            inside = element.parent == best and element.name in BLOCKS and element.name not in ("p", "h1")
            if inside and self.elements[best].name != "article" and prose[i] >= max(1, MOST * prose[best]) and headings[i] == headings[best]:
                best = i
        return self.elements[best].path

    def text_of(self, paths: list[str]) -> str:
        """The blocks within the first of the paths that holds any, one a line."""
        for path in paths:
            found = [text for element, text, _ in self.blocks if f"{self.elements[element].path}>".startswith(f"{path}>")]
            if found:
                return "\n".join(found)
        return ""


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))


def vote_paths(pages: DataFrame) -> DataFrame:
    """host and paths: where each host's pages hold their articles, most votes first.

    Votes are summed before they are moved, so a host with most of the pages weighs no more than another.
    """
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "path": [Page(html).best_path() for html in batch["html"]]})

    votes = (pages.select(host_of(F.col("url")).alias("host"), "html").where("host is not null and html is not null")
             .mapInPandas(vote, "host string, path string").groupBy("host", "path").agg(F.count("*").alias("votes")))
    share = F.filter("found", lambda f: f["votes"] >= MIN_SHARE * F.col("total"))
    return (votes.groupBy("host").agg(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path", "votes")).alias("found"),
                                      F.sum("votes").alias("total"))
            .select("host", F.transform(F.array_sort(share), lambda f: f["path"]).alias("paths")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: page_id, url, text (empty if there is none) and n_chars.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out.
    White space within a block becomes one space, and blocks are joined by line breaks.  A page whose url
    has no host, or that lacks its host's usual containers, is read from its own best one.  Repeated
    rows each get their result, a null page has no text, and other columns are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, paths in zip(batch["html"], batch["paths"], strict=True):
                page = Page(html or "")
                texts.append(page.text_of([] if paths is None else list(paths)) or page.text_of([page.best_path()]))
            yield pd.DataFrame({"page_id": batch["page_id"].array, "url": batch["url"], "text": texts})

    # As a written table its size is known, so it is broadcast only while it is small.
    paths = write_parquet(vote_paths(pages), new_output_path(pages.sparkSession, "article-paths"))
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(paths, "host", "left")
    return (rows.select("page_id", "url", "html", "paths").mapInPandas(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(corpus_table(spark, data_dir, "pages"))
