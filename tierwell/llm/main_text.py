"""Main text of web pages by a tree-structured graphical model.

Every element that shapes the page is a node that is content or not. Its features
speak for one of the two, and it tends to be what its parent is. Sum-product
message passing, once from the leaves up and once down again, gives each node's
exact probability of being content. Both kinds of potentials are counted on
labelled pages: those whose markup names its main part.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwell.llm.batches import append, extended, slices, without
from tierwell.sources.tables import read_table

SAMPLE = 400
# Every alternative that starts also ends, if need be with the page, and none is tried twice: time grows with the page.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"
                  r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.S)
_MARKED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_BLANK = re.compile(r"\s+")
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Elements that run along in a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose text is never read on the page, or belongs to a control.
SILENT = {"button", "canvas", "datalist", "head", "iframe", "math", "noscript", "object", "option", "script", "select",
          "style", "svg", "template", "textarea", "title"}
# Of these, what looks like markup inside is plain text up to the end tag.
RAW = {"iframe", "noscript", "script", "style", "textarea", "title"}
# Whatever else starts in an open head, text too, ends it: its end tag may be left out.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# An element that starts while one of these is open ends it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
# Names of elements, classes and ids that speak against and for the main text.
AGAINST = {"ad", "ads", "advert", "advertisement", "aside", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
           "consent", "cookie", "cookies", "disqus", "footer", "form", "header", "login", "menu", "modal", "nav",
           "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "replies", "reply",
           "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget"}
IN_FAVOUR = {"article", "content", "entry", "main", "post", "story"}
# Elements that hold the main text whatever their names say, unless these begin with one of the second set.
MAIN = {"article", "main"}
NOT_MAIN = {"ad", "ads", "advert", "comment", "comments", "promo", "related", "replies", "reply", "sponsored", "teaser"}
# Names with such a word tell the state, layout or topic of an element, not what it is: has-sidebar, comments-open.
STATES = {"category", "closed", "disabled", "enabled", "fixed", "format", "has", "is", "no", "open", "status", "tag", "type",
          "with", "without"}


@dataclass
class Node:
    parent: int
    tag: str
    hint: str
    chars: int = 0
    linked: int = 0
    features: tuple[str, ...] = ()


@dataclass
class Page:
    """The nodes of a page, parents first, and its text as (node, text) pieces by block."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "page", "none")])
    blocks: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])


def _hint(tag: str, attributes: str) -> str:
    """What the names of an element say; those of the whole page list what it may hold."""
    if tag in {"body", "html"}:
        return "none"
    names = [[word.lower() for word in _WORD.findall(name)] for value in _MARKED.findall(attributes) for name in value.strip("\"'").split()]
    names = [words for words in names if words and STATES.isdisjoint(words)]
    if tag in MAIN:
        return "against" if any(words[0] in NOT_MAIN for words in names) else "for"
    found = {tag}.union(*names)
    return "against" if found & AGAINST else "for" if found & IN_FAVOUR else "none"


def parse(text: str) -> Page:
    """The tree of a page. Missing and misplaced end tags are tolerated."""
    page, at, open_tags = Page(), 0, [("page", 0)]
    while True:
        tag = _TAG.search(text, at)
        words = text[at:tag.start() if tag else len(text)]
        if open_tags[-1][0] == "head" and words and not words.isspace():
            open_tags.pop()
        if words:
            node = open_tags[-1][1]
            if node >= 0:
                page.blocks[-1].append((node, words))
                size = len(words) if not words.isspace() else 0
                page.nodes[node].chars += size
                page.nodes[node].linked += size * any(name == "a" for name, _ in open_tags[-4:])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if open_tags[-1][0] == "head" and not tag[1] and name not in IN_HEAD:
            open_tags.pop()
        if name == "br":
            page.blocks[-1].append((open_tags[-1][1], " "))
            continue
        if name in VOID:
            if name == "hr":
                page.blocks.append([])
            continue
        if name not in INLINE:
            page.blocks.append([])
        if tag[1]:
            last = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name), 0)
            if last:
                del open_tags[last:]
            continue
        if name not in INLINE:
            ends = ENDS.get(name, {"p"})
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] in ends:
                    del open_tags[i:]
                    break
                if open_tags[i][0] not in INLINE:
                    break
        if tag[3].endswith("/") and name in {"path", "svg", "math"}:
            continue
        parent = open_tags[-1][1]
        if name in SILENT or parent < 0:
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(text, at)
                at = end.end() if end else len(text)
            else:
                open_tags.append((name, -1))
            continue
        hint = _hint(name, tag[3]) if tag[3] or name not in INLINE else "none"
        if name not in INLINE or hint == "against":
            page.nodes.append(Node(parent, name, hint))
            parent = len(page.nodes) - 1
        open_tags.append((name, parent))
    _describe(page)
    return page


def _describe(page: Page) -> None:
    """Give each node its features, once the whole page is known.

    What lies in a part named against the main text shares its name, unless the part
    wraps most of the page and the main text with it, such as a form around everything.
    """
    nodes = page.nodes
    total, linked = [n.chars for n in nodes], [n.linked for n in nodes]
    whole, holds = sum(total), [n.hint == "for" and n.tag in MAIN for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        above = nodes[i].parent
        holds[i] = holds[i] or (nodes[i].hint == "for" and 4 * total[i] >= whole)
        total[above] += total[i]
        linked[above] += linked[i]
        holds[above] = holds[above] or holds[i]
    for i, node in enumerate(nodes):
        if node.hint == "against" and holds[i] and 2 * total[i] > total[0]:
            node.hint = "none"
        if i and nodes[node.parent].hint == "against":
            node.hint = "against"
        links = "none" if not linked[i] else "some" if 3 * linked[i] < total[i] else "most"
        node.features = (f"hint {node.hint}", f"tag {node.tag}", f"links {links}",
                         f"size {min(4, int(math.log2(node.chars + 1)) // 2)}")


def labels_of(page: Page) -> list[bool] | None:
    """Content marks of a page whose markup names one main part, None for others.

    Content is what lies in the ``article`` or ``main`` element, but for parts whose
    names speak against it.
    """
    if not any(n.tag in MAIN for n in page.nodes):
        return None
    marks: list[bool] = []
    for node in page.nodes:
        inside = node.parent >= 0 and marks[node.parent]
        marks.append(node.hint != "against" and (inside or node.tag in MAIN))
    return marks


@dataclass
class Model:
    """Log potentials: of each feature, of an unseen one, and of (parent, child) states."""

    features: dict[str, tuple[float, float]]
    pairs: list[list[float]]

    @classmethod
    def train(cls, pages: Iterable[tuple[Page, list[bool]]]) -> Model:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        nodes, pairs = [1.0, 1.0], [[1.0, 1.0], [1.0, 1.0]]
        for page, marks in pages:
            for node, mark in zip(page.nodes, marks):
                nodes[mark] += 1
                seen[mark].update(node.features)
                if node.parent >= 0:
                    pairs[marks[node.parent]][mark] += 1
        values = {f: (seen[0][f], seen[1][f]) for f in {*seen[0], *seen[1]}}
        # What the names say holds also before any page was seen, and beyond those that were.
        for hint, prior in (("hint against", (5, 0.05)), ("hint for", (0.5, 5)), ("hint none", (5, 5))):
            values[hint] = tuple(a + b for a, b in zip(values.get(hint, (0, 0)), prior))
        # Pages that look alike must not make the other features too sure.
        least = {f: 0.0 if f.startswith("hint") else 0.02 for f in values}
        return cls({f: tuple(math.log((c + 0.5) / n + least[f]) for c, n in zip(count, nodes)) for f, count in values.items()},
                   [[math.log(c / sum(row)) for c in row] for row in pairs])

    def marginals(self, page: Page) -> list[float]:
        """Each node's probability of being content, by messages up and down the tree."""
        n = len(page.nodes)
        own = []
        for node in page.nodes:
            found = [self.features[f] for f in node.features if f in self.features]
            own.append([sum(f[0] for f in found), sum(f[1] for f in found)])
        up = [(0.0, 0.0)] * n
        for i in range(n - 1, 0, -1):
            a, b = own[i]
            up[i] = tuple(_add(row[0] + a, row[1] + b) for row in self.pairs)
            above = own[page.nodes[i].parent]
            above[0] += up[i][0]
            above[1] += up[i][1]
        whole = own  # with what comes from below; the rest arrives from above
        for i in range(1, n):
            rest = [w - u for w, u in zip(whole[page.nodes[i].parent], up[i])]
            for state in (0, 1):
                whole[i][state] += _add(rest[0] + self.pairs[0][state], rest[1] + self.pairs[1][state])
            top = max(whole[i])
            whole[i][0] -= top
            whole[i][1] -= top
        return [1 / (1 + math.exp(min(700.0, a - b))) for a, b in whole]

    def extract(self, text: str | None) -> str:
        """The main text: content blocks in page order with an empty line between."""
        if not text:
            return ""
        page = parse(text)
        chance = self.marginals(page)
        blocks = ("".join(words for node, words in block if node >= 0 and chance[node] >= 0.5) for block in page.blocks)
        return "\n\n".join(filter(None, (_BLANK.sub(" ", html.unescape(b)).strip() for b in blocks)))


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def train(pages: DataFrame, page_id: str = "page_id", markup: str = "html", sample: int = SAMPLE) -> Model:
    """Potentials from at most ``sample`` different pages that name their main part.

    Those with the smallest hashes are taken. The hashes are compared first, so only
    the chosen pages reach the driver.
    """
    named = (pages.where(F.lower(markup).rlike("<(article|main)[\\s>]"))
             .select(F.col(markup).alias("page"), F.xxhash64(page_id, markup).alias("hash")))
    last = named.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    rows = named.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).select("page").collect()
    parsed = [parse(row[0]) for row in rows]
    return Model.train((page, marks) for page in parsed if (marks := labels_of(page)))


def extract(pages: DataFrame, model: Model, markup: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page; it is empty for null and empty pages.

    Other columns pass through; one named ``text`` is replaced.
    """
    pages = without(pages, ["text"])
    schema = extended(pages, [T.StructField("text", T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, markup):
            yield append(batch, schema, [pa.array(map(model.extract, batch.column(markup).to_pylist()), pa.string())])

    return pages.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page of a folder."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    return extract(pages, train(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
