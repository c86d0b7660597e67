"""Main text of web pages by minimum cut.

A page is a row of text blocks. Each has a cost of being called content and one
of being called boilerplate; calling neighbours differently costs as well, more
so inside one part of the page. The labelling with the least total cost is a
minimum cut between two terminals (Boykov et al. 2001), found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.sources.tables import read_table

#: Elements whose text stays inside the block around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never page text. All of them need an end tag, unlike the head around some.
UNSEEN = frozenset("title script style template noscript iframe object svg canvas select datalist textarea button".split())
#: Elements that are lines of the part of the page around them, not parts of their own.
LINES = frozenset("h1 h2 h3 h4 h5 h6 li dt dd pre address figcaption".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Evidence for content (above 0) or boilerplate (below) that an element gives all text inside it.
ELEMENT_EVIDENCE = {"article": 6.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0,
                    "dialog": -12.0, "header": -3.0}
#: The same for words in an element's class, id or role.
NAMED_BOILERPLATE = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|cookies?|consent|footer|gdpr|menu|modal|nav\w*|newsletter|"
    r"notice|overlay|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|"
    r"complementary|contentinfo|search)($|[\s_-])", re.I)
NAMED_COMMENTS = re.compile(r"(^|[\s_-])(comments?|comment-?list|disqus|replies)($|[\s_-])", re.I)
#: Names that say what a page has beside the text, such as has-sidebar, and not what the element is.
NAMED_LAYOUT = re.compile(r"(^|[\s_-])(has|with|without|no)[_-]\S*", re.I)
NAMED_CONTENT = re.compile(r"(^|[\s_-])(article\w*|content|entry|main|post|post-?body|story|text)($|[\s_-])", re.I)
NAMED_EVIDENCE = (-12.0, 3.0)
#: What an element with a boilerplate name, or a form, must hold of the page's text to be its wrapper, and its greatest share of links.
WRAPPER_SHARE, WRAPPER_LINKS = 0.5, 0.3
#: The same for comments, which can be longer than the text they are about.
COMMENTS_SHARE = 0.95
#: Cost of a border between neighbouring blocks: anywhere, and more inside one container.
BORDER, BORDER_INSIDE = 0.5, 1.0


@dataclass
class Element:
    """An element of the page: its place in the tree, the evidence that it gives to text inside, and what it holds."""

    tag: str
    parent: int
    part: int
    evidence: float = 0.0
    #: Evidence against its text that a wrapper of the article doesn't give: from being a form, from its name.
    form: float = 0.0
    name: float = 0.0
    comments: bool = False
    chars: int = 0
    linked: int = 0
    articles: int = 0


@dataclass
class Block:
    """Text of one block and the element that it stands in."""

    element: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Blocks(HTMLParser):
    """Splits a page into blocks; unclosed and stray tags are taken as browsers take them, as far as blocks go."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("", 0, 0)]
        self.open = [0]
        self.links = 0
        self.unseen: str | None = None
        self.block: Block | None = None

    def _inside(self, tag: str) -> bool:
        return any(self.elements[i].tag == tag for i in self.open)

    def _clear(self, names: bool) -> None:
        """The open elements wrap the page's article, so neither forms nor, if asked for, names speak against them."""
        for element in (self.elements[i] for i in self.open):
            element.form = 0.0
            if names and not element.comments:
                element.name = 0.0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
            return
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            return
        self.block, self.links = None, 0
        if tag in VOID or tag in ("p", "html"):
            return
        # Comments and teasers can be articles too, but hold neither the main element nor an article with the page's heading.
        if tag in ("article", "main") or tag == "h1" and self._inside("article"):
            self._clear(names=tag != "article")
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        number, parent = len(self.elements), self.open[-1]
        element = Element(tag, parent, self.elements[parent].part if tag in LINES else number, articles=int(tag in ("article", "main")))
        if tag == "form":
            element.form = ELEMENT_EVIDENCE[tag]
        elif tag != "header" or not self._inside("article"):
            element.evidence = ELEMENT_EVIDENCE.get(tag, 0.0)
        if any(k == "hidden" for k, _ in attrs):
            element.evidence += NAMED_EVIDENCE[0]
        if named and tag not in ("body", "article", "main"):
            plain = NAMED_LAYOUT.sub(" ", named)
            element.comments = bool(NAMED_COMMENTS.search(plain))
            if element.comments or NAMED_BOILERPLATE.search(plain):
                element.name = NAMED_EVIDENCE[0]
            elif NAMED_CONTENT.search(named):
                element.evidence += NAMED_EVIDENCE[1]
        self.elements.append(element)
        self.open.append(number)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen:
                self.unseen = None
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.block = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[i]].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        if self.block is None:
            if data.isspace():
                return
            self.block = Block(self.open[-1])
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.links:
            self.block.linked += len(data)


def _evidence(elements: list[Element], blocks: list[tuple[Block, str]]) -> list[float]:
    """What speaks for or against text in each element, all elements around it included.

    A name or a form doesn't speak against an element that holds most of the page's text,
    unless that is mostly links or the page has an article elsewhere.
    """
    for block, text in blocks:
        elements[block.element].chars += len(text)
        elements[block.element].linked += min(block.linked, len(text))
    for e in reversed(elements[1:]):
        outer = elements[e.parent]
        outer.chars, outer.linked, outer.articles = outer.chars + e.chars, outer.linked + e.linked, outer.articles + e.articles
    page, out = elements[0], [0.0]
    for e in elements[1:]:
        share = COMMENTS_SHARE if e.comments else WRAPPER_SHARE
        wraps = e.chars >= share * page.chars and e.linked <= WRAPPER_LINKS * e.chars and e.articles == page.articles
        out.append(out[e.parent] + e.evidence + (0.0 if wraps else e.form + e.name))
    return out


def _leaning(evidence: float, block: Block, text: str, words: int) -> float:
    """Log odds that a block is content: its place, the words of its part of the page, punctuation and share of link text."""
    return (evidence + min(words, 40) / 20 + (0.5 if text[-1:] in ".!?:\"'»”" else -0.5)
            - 4 * block.linked / max(1, len(text)) - 0.5)


def minimum_cut(leaning: list[float], borders: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the labelling of least cost.

    ``leaning`` is a node's capacity to the content terminal (above 0) or to the
    other (below 0); ``borders`` are (node, node, cost of unlike labels). A node
    that leans more than all its borders can cost is settled at once, and its
    borders become leanings of its neighbours, which changes no answer. The
    rest is solved by augmenting shortest paths.
    """
    n = len(leaning)
    lean = list(leaning)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, cost in borders:
        near[a][b] = near[a].get(b, 0.0) + cost
        near[b][a] = near[b].get(a, 0.0) + cost
    label: list[bool | None] = [None] * n
    waiting = deque(range(n))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(lean[i]) >= sum(near[i].values()) and (lean[i] or not near[i]):
            label[i] = lean[i] > 0
            for j, cost in near[i].items():
                del near[j][i]
                lean[j] += cost if label[i] else -cost
                waiting.append(j)
            near[i] = {}
    rest = [i for i in range(n) if label[i] is None]
    flow = {i: dict(near[i]) for i in rest}
    supply = {i: max(lean[i], 0.0) for i in rest}
    demand = {i: max(-lean[i], 0.0) for i in rest}

    def reach() -> tuple[dict[int, int], int | None]:
        came = {i: -1 for i in rest if supply[i] > 1e-9}
        queue = deque(came)
        while queue:
            i = queue.popleft()
            if demand[i] > 1e-9:
                return came, i
            for j, room in flow[i].items():
                if room > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        return came, None

    while True:
        came, end = reach()
        if end is None:
            break
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        steps = [(b, a) for a, b in zip(path, path[1:])]
        sent = min(supply[path[-1]], demand[end], *(flow[a][b] for a, b in steps))
        supply[path[-1]] -= sent
        demand[end] -= sent
        for a, b in steps:
            flow[a][b] -= sent
            flow[b][a] += sent
    for i in rest:
        label[i] = i in came
    return [bool(x) for x in label]


def main_text(html: str | None) -> str:
    """The page's article as one line; empty for null, empty and textless pages.

    Character references are decoded, white space inside a block becomes one
    space, and content blocks are joined in page order. The whole page counts.
    """
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = [(b, t) for b in parser.blocks if (t := b.text())]
    evidence = _evidence(parser.elements, blocks)
    parts = [parser.elements[b.element].part for b, _ in blocks]
    words = Counter()
    for part, (_, text) in zip(parts, blocks):
        words[part] += text.count(" ") + 1
    borders, last = [], {}
    for i, part in enumerate(parts):
        if i:
            borders.append((i - 1, i, BORDER_INSIDE if parts[i - 1] == part else BORDER))
        before = last.get(part)
        if before is not None and before < i - 1:
            borders.append((before, i, BORDER_INSIDE))
        last[part] = i
    labels = minimum_cut([_leaning(evidence[b.element], b, t, words[part]) for part, (b, t) in zip(parts, blocks)], borders)
    return " ".join(t for (_, t), content in zip(blocks, labels) if content)


def extract(html: Column) -> Column:
    """The main text of a column of pages."""
    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None).astype(object)
    return of(html)


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extract(F.col("html")).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
