"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks. Each block has a cost for being called content and one for
being called boilerplate, from its tags, its links and its length. Neighbouring blocks and
blocks with the same parent cost something if they are labelled differently. The labelling
with the least total cost is a minimum cut, found by a maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head title script style noscript template svg math iframe object canvas audio video select textarea button".split())
#: Elements that can stand in a head; any other ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements, and words in the class, id or role of elements, that hint at boilerplate or content.
BOILERPLATE = frozenset("nav header footer aside form dialog menu".split())
CONTENT = frozenset("article main".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo recommended related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_NAMES = frozenset("article articlebody content entry main post prose story text".split())
#: Words after which a name tells what else is on the page, as in ``with-sidebar``.
BESIDES = frozenset("has no with without".split())

#: Cost of going against a hint, of calling a block content against a boilerplate name around it,
#: and of labelling neighbours and siblings differently.
HINT_COST, NAME_COST, NEIGHBOUR_COST, SIBLING_COST = 8.0, 1.0, 0.75, 0.75

_NAME = re.compile(r"[a-z]+")
_TAG = re.compile(r"<[A-Za-z/!?]")


@dataclass
class Block:
    """Text between two block-level tags."""

    parent: int
    hint: int
    named: int  # the outermost element with a boilerplate name, or 0
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    def lean(self, text: str) -> float:
        """Cost of boilerplate minus cost of content."""
        if self.hint:
            return self.hint * HINT_COST
        share = self.linked / max(len(text), 1)
        return min(len(text) / 80, 3.0) - 0.75 - 5.0 * share + (0.5 if self.heading else 0.0) - (NAME_COST if self.named else 0.0)


def _named(attrs: list[tuple[str, str | None]], in_article: bool) -> int:
    """What the class, id and role of an element call it: 1 for content, -1 for boilerplate, else 0.

    One name with more words for content than for boilerplate makes it content, so ``post
    comments-open`` is content, but ``comment-text`` and ``main-menu`` aren't.
    """
    called = 0
    for name in " ".join(value.lower() for key, value in attrs if key in ("class", "id", "role") and value).split():
        words = list(takewhile(lambda word: word not in BESIDES, _NAME.findall(name)))
        content = sum(word in CONTENT_NAMES for word in words)
        boilerplate = sum(word in BOILERPLATE_NAMES and not (in_article and word == "header") for word in words)
        if content > boilerplate:
            return 1
        if boilerplate:
            called = -1
    return called


class _Blocks(HTMLParser):
    """Splits a page into blocks, each with the nearest hint among the elements around it.

    Tags are firm hints. A boilerplate name only makes content dearer, and an article or main
    element stays content in spite of it, unless it lies in another article or in an element with
    such a name, as comments do.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, int, bool, bool]] = [("", 0, 0, 0, False)]  # tag, number, hint, named, hidden
        self.depths: dict[str, int] = {}
        self.count = self.links = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.open[-1][0] == "head" and tag not in IN_HEAD):
            self.handle_endtag("head")
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data("\n")
            return
        self.fresh = True
        if tag in ("p", "li", "option", "tr", "td", "th", "dt", "dd") and self.open[-1][0] == tag:
            self.handle_endtag(tag)
        if tag in VOID:
            return
        _, _, hint, named, hidden = self.open[-1]
        in_article = self.depths.get("article", 0) > 0
        called = _named(attrs, in_article) if tag not in ("html", "body") else 0  # these describe the whole page
        if tag in BOILERPLATE and not (tag == "header" and in_article):
            hint, named = -1, 0
        elif tag in CONTENT and not (called < 0 and (in_article or named or hint < 0)):
            hint, named = 1, 0
        elif called < 0 <= hint:
            hint, named = 0, named or self.count + 1
        elif called > 0 <= hint:
            hint, named = int(not named), 0  # within a boilerplate name, the text decides
        self.count += 1
        self.open.append((tag, self.count, hint, named, hidden or tag in HIDDEN))
        self.depths[tag] = self.depths.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(self.links - (tag == "a"), 0)
            return
        self.fresh = True
        if self.depths.get(tag):
            while True:
                closed = self.open.pop()[0]
                self.depths[closed] -= 1
                if closed == tag:
                    break
            self.links = 0

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        tag, number, hint, named, hidden = self.open[-1]
        if hidden:
            return
        if self.fresh:
            parent = self.open[-2][1] if len(self.open) > 1 else 0
            self.blocks.append(Block(parent, hint, named, len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if self.links:
            self.blocks[-1].linked += len(data.strip())


def minimum_cut(leans: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side.

    A node with a positive lean is tied to the source with that capacity, one with a negative
    lean to the sink. Flow is pushed along shortest paths, all of one length at a time.
    """
    source, sink = len(leans), len(leans) + 1
    ways: list[list[int]] = [[] for _ in range(len(leans) + 2)]
    to: list[int] = []
    room: list[float] = []

    def join(a: int, b: int, there: float, back: float) -> None:
        for start, end, capacity in ((a, b, there), (b, a, back)):
            ways[start].append(len(to))
            to.append(end)
            room.append(capacity)

    for node, lean in enumerate(leans):
        if lean > 0:
            join(source, node, lean, 0.0)
        elif lean < 0:
            join(node, sink, -lean, 0.0)
    for a, b, cost in edges:
        join(a, b, cost, cost)
    while True:
        depth = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for way in ways[node]:
                if room[way] > 1e-9 and to[way] not in depth:
                    depth[to[way]] = depth[node] + 1
                    queue.append(to[way])
        if sink not in depth:
            return [node in depth for node in range(len(leans))]
        tried = [0] * len(ways)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[way] for way in path)
                for way in path:
                    room[way] -= flow
                    room[way ^ 1] += flow
                first = next(i for i, way in enumerate(path) if room[way] <= 1e-9)
                node = to[path[first] ^ 1]
                del path[first:]
            elif tried[node] < len(ways[node]):
                way = ways[node][tried[node]]
                if room[way] > 1e-9 and depth.get(to[way]) == depth[node] + 1:
                    path.append(way)
                    node = to[way]
                else:
                    tried[node] += 1
            elif path:
                node = to[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The content blocks of a page, two line breaks apart."""
    page = _Blocks()
    # A tag that the end of the page cuts off isn't text, but other signs "<" are.
    html = html or ""
    cut = _TAG.search(html, html.rfind(">") + 1)
    page.feed(html[: cut.start()] if cut else html)
    page.close()
    blocks = [(block, text) for block in page.blocks if (text := block.text)]
    # What a boilerplate name sets apart isn't drawn to the text around it.
    alike = lambda a, b: blocks[a][0].named == blocks[b][0].named
    edges = [(i, i + 1, NEIGHBOUR_COST) for i in range(len(blocks) - 1) if alike(i, i + 1)]
    latest: dict[int, int] = {}
    for i, (block, _) in enumerate(blocks):
        if block.parent in latest and alike(latest[block.parent], i):
            edges.append((latest[block.parent], i, SIBLING_COST))
        latest[block.parent] = i
    kept = minimum_cut([block.lean(text) for block, text in blocks], edges)
    return "\n\n".join(text for (_, text), keep in zip(blocks, kept, strict=True) if keep)


@F.pandas_udf(StringType())
def _extract(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and its length ``n_chars``.

    A null or empty page has an empty text. Columns of these names are replaced.
    """
    return pages.withColumn("text", _extract(F.coalesce(F.col(html), F.lit("")))).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
