"""The main text of web pages, by what the pages of a site have in common.

The pages of one host are laid over each other as a style tree: elements
reached by the same path of tags and classes are one node. A node whose
content or layout differs from page to page carries information; one that
looks the same everywhere is part of the site's frame. The measure is the
entropy of the content and of the layout over the pages, from 0 to 1. Branches
of low importance are removed, as are those that HTML itself or their names
declare to be menus, adverts and the like. A site may carry one article many
times; its copies count as one page, so that they aren't taken for a frame.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpflow.llm.storage import stored
from perpflow.llm.workers import share_package

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img td th".split()
)
# Elements that are never running text, and those that aren't outside an article.
HIDDEN = frozenset("head script style noscript template svg math iframe object canvas audio video".split())
FRAME = frozenset("nav footer aside form button select textarea menu dialog".split())
CONTENT = frozenset(("article", "main"))
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
# Words in a class or id that declare a part of the page's frame.
FRAME_NAME = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe"
    r"|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|sidebar|side|widget|footer|masthead|topbar|toolbar|share|social"
    r"|comments?|disqus|replies|related|recommended|login|search)(?:$|[_-])",
    re.IGNORECASE,
)
# Names of a page's layout, which mention what it has, and names of its content.
LAYOUT_NAME = re.compile(r"(?:no|has|with|without|hide|is|layout)[_-]|.*[_-](?:layout|page|template)$", re.IGNORECASE)
CONTENT_NAMES = frozenset("content main article post entry story".split())
# Nodes under this importance are removed, once so many pages show them.
LEAST_IMPORTANCE, LEAST_PAGES = 0.3, 5


class Block(NamedTuple):
    path: str
    text: str
    framed: bool
    article: bool


class _Node(NamedTuple):
    tag: str
    path: str
    hidden: bool
    framed: bool
    article: bool
    in_form: bool  # framed by a form alone, which may hold the whole page


def _declares_frame(name: str) -> bool:
    return bool(FRAME_NAME.search(name)) and not LAYOUT_NAME.match(name)


class _Blocks(HTMLParser):
    """Collects a page's blocks of text with the style path of each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Node("", "", False, False, False, False)]
        self.blocks: list[Block] = []
        self.parts: list[str] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            # Inline elements left open don't name a block's place in the page.
            at = next(node for node in reversed(self.open) if node.tag not in INLINE)
            self.blocks.append(Block(at.path, text, at.framed, at.article))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag in ("td", "th"):
            if tag == "hr":
                self.end_block()
            self.parts.append(" ")
            if tag in VOID:
                return
        if tag not in INLINE:
            self.end_block()
            if any(node.tag == "p" for node in self.open):
                self._close("p")
        above, given = self.open[-1], dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".split()
        main = tag == "main" or given.get("role") == "main"
        article = above.article or main or tag in CONTENT or given.get("itemprop") == "articleBody"
        # A name that speaks for content leaves the matter to the style tree.
        content = tag in CONTENT or any(name.lower() in CONTENT_NAMES for name in names)
        frame = (
            (tag in FRAME and tag != "form")
            or (tag == "header" and not article)
            or given.get("role") in FRAME_ROLES
            or (tag not in ("html", "body") and not content and any(map(_declares_frame, names)))
        )
        # The main element is never part of a frame, whatever it stands in.
        inherited = above.framed and not main and not (above.in_form and content)
        framed = inherited or frame or tag == "form"
        in_form = framed and not frame and (above.in_form if inherited else True)
        hidden = above.hidden or tag in HIDDEN or "hidden" in given
        style = f"{tag}.{given['class']}" if given.get("class") else tag
        path = above.path if tag in INLINE else f"{above.path}/{style}"
        self.open.append(_Node(tag, path, hidden, framed, article, in_form))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        depth = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), None)
        if depth is not None:
            del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append(data)


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select("page_id", "url", "html", host.alias("host"))


def style_importance(pages: DataFrame) -> DataFrame:
    """``host``, ``path``, ``pages`` and ``importance`` of every style node.
    Within articles, pages whose longest branch is the same count as one.

    The importance is the larger of two entropies over the pages with the
    node: that of its text and that of its layout (how many blocks it has),
    both as a share of the most that so many pages can have.
    """

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"], strict=True):
                branches: dict[tuple[str, bool], list[str]] = {}
                for block in page_blocks(html or ""):
                    if not block.framed:
                        branches.setdefault((block.path, block.article), []).append(block.text)
                joined = {branch: "\n".join(texts).encode("utf-8", "surrogatepass") for branch, texts in branches.items()}
                body = crc32(max((text for (_, article), text in joined.items() if article), key=len, default=b""))
                rows += [
                    (host, path, crc32(joined[path, article]), len(texts), body if article else -1)
                    for (path, article), texts in branches.items()
                ]
            yield pd.DataFrame(rows, columns=["host", "path", "content", "layout", "body"])

    share_package(pages.sparkSession)
    found = _with_host(pages).mapInPandas(nodes, "host string, path string, content long, layout long, body long")
    bodies = found.groupBy("host", "path", "content", "layout", "body").agg(F.count("*").alias("copies"))
    distinct = F.when(F.col("body") < 0, F.col("copies")).otherwise(1)
    seen = bodies.groupBy("host", "path", "content", "layout").agg(F.sum(distinct).alias("count"))
    layouts = seen.groupBy("host", "path", "layout").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.log("count")).alias("content"))
    total = F.sum("n")
    entropy = lambda weighed: F.when(total > 1, (F.log(total) - weighed / total) / F.log(total)).otherwise(1.0)
    return layouts.groupBy("host", "path").agg(
        total.alias("pages"),
        F.greatest(entropy(F.sum("content")), entropy(F.sum(F.col("n") * F.log("n")))).alias("importance"),
    )


def extract_text(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line feed. A NULL or empty page gives an
    empty text; pages without a host share one style tree; other columns are
    ignored.
    """
    low = style_importance(pages).where((F.col("importance") < least_importance) & (F.col("pages") >= least_pages))
    # Written first, so that the join knows its size: a few rows are sent to
    # every task, many are joined by host.
    removed = stored(low.groupBy("host").agg(F.collect_set("path").alias("removed")), "site-frames")

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for html, paths in zip(batch["html"], batch["removed"], strict=True):
                frame = frozenset(() if paths is None else paths)
                blocks = (b for b in page_blocks(html or "") if not b.framed and b.path not in frame)
                found.append("\n".join(block.text for block in blocks))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": found})

    return _with_host(pages).join(removed, "host", "left").mapInPandas(texts, "page_id long, url string, text string")
