"""Main text of web pages by composite text density.

Every element of a page gets a density: characters per tag, lowered where much of the text is
link text. An element's density sum adds up the densities of its children; the main text lies
under the element with the largest sum. The smallest density on the path from the body to that
element is the threshold that sibling parts must reach to belong to the text. Headings are short by
nature and need not reach it, while lists of links must wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ferryman.sources.tables import read_table

_TAG = re.compile(r"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)", re.I)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
_TAG_STOP = re.compile("[>\"']")
_NAME_PARTS = re.compile("[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
# Elements whose content is no page text at all; it is passed over unread.
UNREAD = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I)
          for tag in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
# Elements and names (of classes, ids and roles) that hold no article text.
CONTROLS = frozenset("head button select dialog svg canvas object".split())
BOILERPLATE_TAGS = frozenset("nav footer aside menu".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement adsense banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice alert sidebar menu nav navigation navbar breadcrumb breadcrumbs footer masthead "
    "share sharing social related recommended newsletter subscribe signup login popup modal overlay pager "
    "pagination complementary contentinfo".split())
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
HEADER_NAMES = frozenset(["header", "topbar"])
# Names such as "with-sidebar" tell what stands beside the element.
BESIDE = frozenset("with has no without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Emphasis and the like inside of these does not make them the container of the main text.
RUNNING_TEXT = HEADINGS | INLINE | {"p", "li", "dt", "dd", "td", "th", "pre", "figcaption"}
ARTICLES = frozenset(["article", "main", "body"])
# A new list item or table cell ends the last one; every new block ends an open paragraph.
ENDS = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "p"),
        "td": ("td", "th", "p"), "th": ("td", "th", "p")}

# What an element holds, and what one that looks like boilerplate must hold to be taken for a wrapper of the text.
ANYTHING, PROSE, TITLE, MAIN = range(4)
HOLDS = dict.fromkeys(HEADINGS | {"p", "article"}, PROSE) | {"h1": TITLE, "main": MAIN}


class _Element:
    __slots__ = ("tag", "parent", "parts", "unseen", "doubt", "holds", "skipped", "chars", "link_chars", "tags", "links",
                 "density")

    def __init__(self, tag, parent, unseen=False, doubt=None):
        self.tag, self.parent, self.unseen, self.doubt, self.skipped = tag, parent, unseen, doubt, False
        self.holds = HOLDS.get(tag, ANYTHING)
        self.parts = []  # text and elements in page order
        self.chars = self.link_chars = self.tags = self.links = 0
        self.density = 0.0


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): (double or single or bare).lower() for name, double, single, bare in _ATTRIBUTE.findall(text)}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return ("hidden" in attributes or attributes.get("aria-hidden") == "true"
            or "display:none" in "".join(attributes.get("style", "").split()))


def _doubt(tag: str, attributes: dict[str, str], in_article: bool) -> int | None:
    """What the element must hold to be part of the text although its tag or a name speaks against it.

    None if nothing does. Ids of headings and sections are made from their titles and say nothing.
    """
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
        return MAIN
    names = set()
    for source in ("class", "id", "role"):
        for name in attributes.get(source, "").split():
            parts = set(_NAME_PARTS.findall(name))
            if source != "id" or tag not in HEADINGS | {"section"} or name in parts:
                names |= parts if not parts & BESIDE else set()
    if names & COMMENT_NAMES and tag not in ("html", "body"):
        return TITLE
    if tag == "form":
        return PROSE
    if tag not in ARTICLES | {"html"} and (names & BOILERPLATE_NAMES or names & HEADER_NAMES and not in_article):
        return ANYTHING
    return None


class _OpenElements:
    """The elements that are open at a place of the page. Every step takes the same time at any depth."""

    def __init__(self, root: _Element):
        self.stack, self.blocks = [root], [0]  # blocks: where the nearest element that is not inline lies
        self.open = Counter()
        self.inside = [Counter()]  # open elements since the last article began

    def push(self, element: _Element) -> None:
        self.blocks.append(self.blocks[-1] if element.tag in INLINE else len(self.stack))
        self.stack.append(element)
        self.open[element.tag] += 1
        self.inside[-1][element.tag] += 1
        if element.tag in ARTICLES:
            self.inside.append(Counter())

    def pop(self) -> _Element:
        element = self.stack.pop()
        self.blocks.pop()
        if element.tag in ARTICLES:
            self.inside.pop()
        self.open[element.tag] -= 1
        self.inside[-1][element.tag] -= 1
        return element

    def close(self, tag: str) -> None:
        """Closes the last element with this tag; stray ends of text elements do not close an article."""
        if (self.inside[-1] if tag in INLINE or tag in ("p", "li") else self.open)[tag]:
            while self.pop().tag != tag:
                pass

    def make_room(self, tag: str) -> None:
        """Closes what a new block ends."""
        block = self.blocks[-1]
        if self.stack[block].tag in ENDS.get(tag, ("p",)):
            while len(self.stack) > block:
                self.pop()


def _tag_end(html: str, position: int) -> int:
    """Where the tag ends, past all quoted values; -1 if a quote stays open."""
    while stop := _TAG_STOP.search(html, position):
        if stop[0] == ">":
            return stop.start()
        position = html.find(stop[0], stop.end()) + 1
        if not position:
            break
    return -1


def _tags(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """(text before, tag, whether it ends an element, attributes) of every tag, and what follows the last one.

    Comments, declarations and unread elements have an empty tag. After a quote that never closes, tags
    end at their first ">".
    """
    text = position = 0
    last, quotes = html.rfind(">"), True
    while (start := html.find("<", position)) >= 0 and (start < last or html.startswith("<!--", start)):
        tag, name, end, attributes = _TAG.match(html, start), "", False, ""
        if html.startswith("<!--", start):
            close = html.find("-->", start + 4)
            position = close + 3 if close >= 0 else len(html)
        elif tag:
            close = _tag_end(html, tag.end()) if quotes else -1
            if close < 0:
                quotes, close = False, html.find(">", tag.end())
            name, end, attributes, position = tag["tag"].lower(), bool(tag["end"]), html[tag.end():close], close + 1
            if name in UNREAD and not end:
                finish = UNREAD[name].search(html, position)
                name, position = "", finish.end() if finish else len(html)
        elif html[start + 1] in "!?/":
            position = html.find(">", start) + 1
        else:
            position = start + 1
            continue
        yield html[text:start], name, end, attributes
        text = position
    yield html[text:], "", False, ""


def _parse(html: str) -> list[_Element]:
    """The elements of a page in page order; the first stands for the page itself."""
    root = _Element("", None)
    elements, opened = [root], _OpenElements(root)
    for text, tag, end, attributes in _tags(html):
        if text:
            opened.stack[-1].parts.append(unescape(text))
        if end:
            opened.close(tag)
        elif tag:
            if tag not in INLINE and tag not in VOID:
                opened.make_room(tag)
            parent = opened.stack[-1]
            about = _attributes(attributes) if attributes else {}
            in_article = bool(opened.open["article"] or opened.open["main"])
            element = _Element(tag, parent, tag in CONTROLS or tag not in ARTICLES | {"html"} and _is_hidden(about),
                               _doubt(tag, about, in_article))
            parent.parts.append(element)
            elements.append(element)
            if tag not in VOID and not attributes.endswith("/"):
                opened.push(element)
    for e in reversed(elements[1:]):
        e.parent.holds = max(e.parent.holds, e.holds)
    return elements


def _measure(elements: list[_Element]) -> None:
    """Fills in the counts and the composite density of every element, children first."""
    for e in elements:
        e.chars = e.link_chars = e.tags = e.links = 0
        e.density = 0.0
    for e in reversed(elements):
        if e.skipped:
            continue
        own = sum(len("".join(part.split())) for part in e.parts if isinstance(part, str))
        e.chars += own
        if e.tag == "a":
            e.link_chars, e.links = e.chars, e.links + 1
        if e.parent is not None:
            e.parent.chars += e.chars
            e.parent.link_chars += e.link_chars
            e.parent.tags += e.tags + 1
            e.parent.links += e.links
    page = elements[0]
    link_share = page.link_chars / max(page.chars, 1)
    for e in elements:
        if e.chars and not e.skipped:
            tags, plain = max(e.tags, 1), max(e.chars - e.link_chars, 1)
            base = math.log(e.chars / plain * e.link_chars + link_share * e.chars + math.e)
            value = e.chars / max(e.link_chars, 1) * tags / max(e.links, 1)
            e.density = e.chars / tags * math.log(max(value, 1.0)) / max(math.log(base), 1.0)


def _path(element: _Element | None) -> set[int]:
    """The element and all that it lies in."""
    path = set()
    while element is not None:
        path.add(id(element))
        element = element.parent
    return path


def _densest(elements: list[_Element], trusted: set[int] | None) -> _Element:
    """The element with the largest density sum.

    Without ``trusted``, doubtful elements count if they hold what a wrapper of the text would; with it,
    only those that are in it.
    """
    for e in elements:
        doubtful = e.doubt is not None and (e.holds < e.doubt if trusted is None else id(e) not in trusted)
        e.skipped = e.unseen or doubtful or e.parent is not None and e.parent.skipped
    _measure(elements)
    sums = {}
    for e in elements[1:]:
        if not e.skipped and not (e.tag in INLINE and e.parent.tag in RUNNING_TEXT):
            sums[id(e.parent)] = sums.get(id(e.parent), 0.0) + e.density
    return max(elements, key=lambda e: (sums.get(id(e), 0.0), e.density))


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    if not html:
        return ""
    elements = _parse(html)
    best = _densest(elements, None)
    if any(e.doubt is not None for e in elements):
        # Neither a tag nor a name rules out an element that holds the densest part of the page.
        best = _densest(elements, _path(best))
    if best.skipped:
        return ""
    threshold, top, scope = best.density, best, None
    while top.parent is not None:
        if top.tag in ("article", "main"):
            scope = top
        top = top.parent
        if top.parent is not None and top.tag != "html":
            threshold = min(threshold, top.density)
    path = _path(best)

    def belongs(part):
        if id(part) in path or part.tag in HEADINGS or part.density >= threshold:
            return True
        if part.tag not in INLINE and part.links > 1 and 2 * part.link_chars > part.chars:
            return False
        return id(part.parent) not in path or part.parent is best

    blocks, line = [], []

    def end_block():
        text = " ".join("".join(line).split())
        if text:
            blocks.append(text)
        line.clear()

    todo = [scope or top]
    while todo:
        part = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.skipped:
            if not belongs(part):
                continue
            inline = part.tag in INLINE
            if not inline:
                end_block()
                todo.append(None)
            todo.extend(reversed(part.parts))
    end_block()
    return "\n".join(blocks)


@F.pandas_udf(StringType())
def extract_main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    ``pages`` has page_id, url and html; other columns are ignored. Null and empty pages, and pages
    that hold only menus, adverts and the like, have an empty text. Repeated rows stay repeated.
    """
    return (pages.select("page_id", "url", extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return page_texts(read_table(spark, tables_dir, "pages"))
