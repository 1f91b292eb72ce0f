"""Main text of web pages, with a style tree for each site.

Pages of one host share a layout.  Their element trees are merged: elements with the
same path (tags and classes from the body down) are one node of the site's style
tree.  A node matters if its texts differ from page to page, measured by how little
the entropy of its contents over the pages comes near its maximum, and if its layout,
the sequence of elements in it, varies.  Texts are the leaves of the tree.  A text goes
if both it and the node around it are of low importance, so neither a wrapper nor a
menu takes a text with it that few pages have.

Elements that name their own purpose need no statistics: ``article`` and ``main``
hold text; ``nav``, ``footer``, ``aside``, forms and elements whose class speaks of
adverts, notices, menus or comments do not.  As layout wrappers have such classes too
(``has-sidebar``), an ``article`` or ``main`` in an element that only its class marks
still holds text, unless the page has an article outside of it.  Statistics don't decide about texts in
an ``article`` or ``main``, nor does a class there that only begins with the name of a layout
place (``notice-board``).  Hosts with few different pages tell too little and keep their undecided branches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.tables import stored

#: Elements that never hold main text, by name and by words of their class, id or role.
NOISE_TAGS = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg", "button", "select", "textarea", "dialog", "head", "title"}
NOISE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|menu|nav\w*|breadcrumbs?|"
    r"header|footer|comments?|replies|share|social|related|widget)(?:$|[\s_-])"
)
#: Inside an article, places of a layout count only where they end a class; an article's header holds its title.
ARTICLE_NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|modal|newsletter|subscribe|breadcrumbs?|comments?|replies|share|social|related|widget)(?:$|[\s_-])"
    r"|(?:^|[\s_-])(?:banner|notice|sidebar|menu|nav\w*|footer)(?:$|\s)"
)
#: Of these, words for places where an article is a comment or a link to another page.
REPLY_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|related)(?:$|[\s_-])")
MAIN_TAGS = {"article", "main"}
CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "header", "details", "figure"}
BLOCKS = CONTAINERS | MAIN_TAGS | NOISE_TAGS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote", "br", "hr", "body", "html", "figcaption", "address", "summary", "caption", "tbody", "thead", "center"}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
#: Elements that a following one of the same kind closes.
IMPLIED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

MIN_PAGES = 8
MIN_IMPORTANCE = 0.35
#: Each further layout of a node leaves its texts this share of their weight against the layouts.
FADING = 0.9


class _Page(HTMLParser):
    """Collects text blocks, each with the path of the undecided container around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, str, bool, tuple[int, int]]] = []
        self.found: list[tuple[tuple[int, int] | None, str, str]] = []
        self.held: list[str] = []
        self.layouts: dict[str, list[str]] = {}

    def _state(self) -> tuple[bool, bool, str, bool, tuple[int, int]]:
        """Noise, main text, path, noise by an element's name, and how many elements around are noise by class: for replies, others."""
        return self.open[-1][1:] if self.open else (False, False, "", False, (0, 0))

    @property
    def blocks(self) -> list[tuple[str, str]]:
        """Path and text of each block; of the articles only those in the fewest elements marked as noise."""
        # Text outside of articles makes it unlikely that the page's only articles are its comments.
        least = min(((0, inf) if depth is None else depth for depth, _, _ in self.found), default=None)
        return [(path, text) for depth, path, text in self.found if depth is None or depth <= least]

    def _end_block(self) -> None:
        text = " ".join("".join(self.held).split())
        self.held = []
        noise, main, path, _, depth = self._state()
        if text and not noise:
            self.found.append((depth if main else None, path, text))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self._end_block()
        if tag in VOID:
            return
        if tag in IMPLIED:
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break
                if self.open[k][0] in CONTAINERS | MAIN_TAGS | NOISE_TAGS:
                    break
        noise, main, path, named_tag, depth = self._state()
        if path and not noise and tag in BLOCKS:
            self.layouts.setdefault(path, []).append(tag)
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        named_tag = named_tag or tag in NOISE_TAGS or tag == "header" and not main
        by_class = tag in BLOCKS and tag not in MAIN_TAGS | {"body", "html"} and bool((ARTICLE_NOISE if main else NOISE_WORDS).search(named))
        if by_class:
            replies = bool(REPLY_WORDS.search(named))
            depth = depth[0] + replies, depth[1] + (not replies)
        if tag == "main":
            depth = 0, 0
        noise = named_tag or by_class or noise and tag not in MAIN_TAGS
        main = main or tag in MAIN_TAGS
        if main:
            path = ""
        elif tag in CONTAINERS and not noise:
            path = f"{path}>{tag}.{'.'.join(sorted(named.split()))}"
        self.open.append((tag, noise, main, path, named_tag, depth))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data: str) -> None:
        self.held.append(data)


def _parsed(html: str) -> _Page:
    page = _Page()
    # A page cut off inside a tag ends before it.
    page.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html))
    page.close()
    page._end_block()
    return page


def page_blocks(html: str) -> list[tuple[str, str]]:
    """Text blocks of a page outside elements known as noise, with their container's path ("": main text)."""
    return _parsed(html).blocks


def _key(path: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


_CONTENTS = pa.schema([("host", pa.string()), ("page", pa.int64()), ("node", pa.int64()), ("is_layout", pa.bool_()), ("content", pa.int64())])


def unimportant_texts(pages: DataFrame) -> DataFrame:
    """Keys of the texts to leave out on each ``host``, as the array ``noise``, from ``host`` and ``html``.

    A text that stands on every page adds nothing, one that stands on a single page adds
    its full weight: with a text on k of m pages, its entropy is log(k) / log(m).  A node
    that has the same layout on all its pages is as important as its texts.  The more
    layouts it has, the more their own entropy counts.  Pages with the same texts, such as one
    page under several addresses, count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                page = _parsed(html or "")
                found = {(path, False, _key(path, text)) for path, text in page.blocks if path}
                found |= {(path, True, _key(path, " ".join(page.layouts.get(path, ())))) for path, _, _ in found}
                whole = _key("", "\n".join(text for _, text in page.blocks))
                rows += [{"host": host, "page": whole, "node": _key(path, ""), "is_layout": layout, "content": content} for path, layout, content in found]
            yield pa.RecordBatch.from_pylist(rows, schema=_CONTENTS)

    contents = pages.select("host", "html").mapInArrow(run, "host string, page long, node long, is_layout boolean, content long").distinct()
    contents = stored(contents, "page-contents")
    counted = contents.groupBy("host", "node", "is_layout", "content").agg(F.count("*").alias("k"))
    sizes = contents.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("m")).where(F.col("m") >= MIN_PAGES)
    weight, layout, text = 1 - F.ln("k") / F.ln("m"), F.when(F.col("is_layout"), F.col("k")), F.when(~F.col("is_layout"), F.col("k"))
    nodes = counted.join(sizes, "host").groupBy("host", "node").agg(
        F.sum(layout).alias("n"),
        F.count(layout).alias("layouts"),
        F.sum(layout * F.ln(layout)).alias("alike"),
        (F.sum(weight * text) / F.sum(text)).alias("texts"),
        F.collect_list(F.when(~F.col("is_layout") & (weight < MIN_IMPORTANCE), F.col("content"))).alias("low"),
    )
    varied = F.when(F.col("n") > 1, 1 - F.col("alike") / F.col("n") / F.ln("n")).otherwise(1.0)
    faded = F.pow(F.lit(FADING), F.col("layouts"))
    low = nodes.where((1 - faded) * varied + faded * F.col("texts") < MIN_IMPORTANCE)
    return low.groupBy("host").agg(F.flatten(F.collect_list("low")).alias("noise"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page of ``page_id``, ``url`` and ``html``, one row per row.

    Blocks are in page order, joined by one blank, with single blanks inside.  Null and
    empty pages have an empty text.  Pages without a url are one host.  Repeated rows have
    equal texts; long pages are read whole; an empty table gives no rows; other columns are left out.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), "html")
    low = stored(unimportant_texts(rows), "style-trees")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, noise in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                gone = set(noise or ())
                texts.append(" ".join(t for path, t in page_blocks(html or "") if not gone or not path or _key(path, t) not in gone))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = rows.join(low, "host", "left").select("page_id", "url", "html", "noise")
    return joined.mapInArrow(run, "page_id long, url string, text string")
