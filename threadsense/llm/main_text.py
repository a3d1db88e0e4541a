"""Extract the main text of HTML pages with gradient-boosted trees over the elements of the page.

Each block element is described by its text density, links, depth, siblings and
the words of its tag and attributes. The trees say how likely an element belongs
to the article. Decoding goes down the page: an element can only be kept if what
holds it is kept, and the choice with the best total wins, so that no part of a
dropped element comes back.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.llm.batches import map_batches

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "textarea", "button"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: An open element of the key's kind ends where one of the values starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "option": {"option"}}
ARTICLE = {"article", "main"}
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
ARTICLE_WORDS = {"article", "main", "content", "post", "entry", "story", "body", "text"}
#: Attributes of these elements tell of the page's or the article's layout.
WHOLE = ARTICLE | {"html", "body"}
#: An element with so many times the plain text of the rest of the page wraps the article.
WRAPPER = 4
AROUND_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
                "cookies", "disclaimer", "disqus", "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
                "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social",
                "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
SURROUNDINGS = 3.0
FEATURES = ("within_around", "article", "within_article", "links", "letters", "density", "stops", "depth", "place", "siblings", "alike", "children")


class Element:
    __slots__ = ("tag", "parent", "children", "around", "named", "article", "letters", "linked", "stops", "tags", "depth")

    def __init__(self, tag, parent, attributes=()):
        words = {w for k, v in attributes if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower())}
        self.tag, self.parent, self.children = tag, parent, []
        self.named = tag not in AROUND | WHOLE and bool(words & AROUND_WORDS)
        self.around = tag in AROUND or self.named
        self.article = tag in ARTICLE or bool(words & ARTICLE_WORDS) and not self.around
        self.letters = self.linked = self.stops = 0
        self.tags, self.depth = 1, parent.depth + 1 if parent else 0


class PageReader(HTMLParser):
    """Block elements in page order, and the page's text in blocks: (element, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements, self.blocks, self._text = [Element("page", None)], [], []
        self._open, self._unseen, self._links = [self.elements[0]], None, 0
        self.feed(html)
        self.close()
        self._end_block()
        plain = [max(0, e.letters - e.linked) for e in self.elements]
        for e in reversed(self.elements[1:]):
            for name in ("letters", "linked", "stops", "tags"):
                setattr(e.parent, name, getattr(e.parent, name) + getattr(e, name))
        self._clear_wrappers(plain)

    def _clear_wrappers(self, plain: list[int]) -> None:
        """Elements that hold nearly all of the page's plain text surround nothing, whatever their attributes say.

        Text in other elements of this kind does not count as the rest of the page.
        """
        nearest, own = {}, Counter()
        for e, letters in zip(self.elements, plain, strict=True):
            nearest[id(e)] = e if e.around or not e.parent else nearest[id(e.parent)]
            own[id(nearest[id(e)])] += letters
        rest = {id(self.elements[0]): 0}
        for e in self.elements[1:]:
            if e.around:
                holder = id(nearest[id(e.parent)])
                rest[id(e)] = rest[holder] + own[holder]
                if e.named and WRAPPER * rest[id(e)] < e.letters - e.linked:
                    e.around = False

    def parse_marked_section(self, i, report=1):
        """Take ``<![`` up to the next ``>`` as a comment, as browsers do, whatever stands in it."""
        return self.rawdata.find(">", i) + 1 or -1

    def _end_block(self):
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((self._open[-1], text))
            self._open[-1].letters += len(text)
            self._open[-1].stops += len(re.findall(r"[.!?,;:]", text))

    def handle_starttag(self, tag, attrs):
        if self._unseen:
            return
        if tag in UNSEEN:
            self._unseen = tag
        elif tag == "br":
            self._text.append(" ")
        elif tag in INLINE:
            self._links += tag == "a"
        elif tag not in VOID or tag == "hr":
            self._end_block()
            while len(self._open) > 1 and (self._open[-1].tag == "p" or tag in CLOSED_BY.get(self._open[-1].tag, ())):
                self._open.pop()
            if tag not in VOID:
                element = Element(tag, self._open[-1], attrs)
                self._open[-1].children.append(element)
                self.elements.append(element)
                self._open.append(element)
                self._links = 0

    def handle_endtag(self, tag):
        if self._unseen:
            if tag == self._unseen:
                self._unseen = None
        elif tag in INLINE:
            self._links -= tag == "a" and self._links > 0
        elif any(e.tag == tag for e in self._open[1:]):
            self._end_block()
            while self._open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if not self._unseen:
            self._text.append(data)
            if self._links:
                self._open[-1].linked += len(data.strip())

    def unknown_decl(self, data):
        """Marked sections that browsers treat as comments."""


def describe(elements: list[Element]) -> np.ndarray:
    """The features of each element, by ``FEATURES``."""
    total, rows, within, around, places = max(1, elements[0].letters), [], {}, {}, {id(elements[0]): (0, 1, 1)}
    for e in elements:  # parents come before their children
        kinds = Counter(c.tag for c in e.children)
        for k, child in enumerate(e.children):
            places[id(child)] = k, len(e.children), kinds[child.tag]
        within[id(e)] = e.article or bool(e.parent and within[id(e.parent)])
        around[id(e)] = e.around or bool(e.parent and around[id(e.parent)]) and not e.article
        place, siblings, alike = places[id(e)]
        rows.append((around[id(e)], e.article, within[id(e)], e.linked / max(1, e.letters), e.letters / total, min(e.letters / e.tags, 2000),
                     e.stops / max(1, e.letters), min(e.depth, 20), place / siblings, min(siblings, 50), alike / siblings,
                     min(len(e.children), 50)))
    return np.array(rows, dtype=float)


def markup_labels(elements: list[Element]) -> np.ndarray | None:
    """1 for an article that the markup names, its parts and what holds it; None for pages that name none."""
    if not any(e.tag in ARTICLE for e in elements):
        return None
    inside, dropped = {}, {}
    for e in elements:
        dropped[id(e)] = e.around or bool(e.parent and dropped[id(e.parent)])
        inside[id(e)] = not dropped[id(e)] and (e.tag in ARTICLE or bool(e.parent and inside[id(e.parent)]))
    for e in reversed(elements[1:]):
        if inside[id(e)] and not dropped[id(e.parent)]:
            inside[id(e.parent)] = True
    return np.array([inside[id(e)] for e in elements], dtype=float)


def fit_trees(pages: DataFrame, max_pages: int = 1000, html_column: str = "html") -> list[tuple[float, list]]:
    """Boosted trees, as (weight, nodes), learnt from at most ``max_pages`` pages whose markup names the article.

    Each element is learnt three times, once without what the markup says of articles and once
    without any such hint, so that the trees can judge pages with less markup. Pages with the smallest hashes are taken.
    """
    def run(batch):
        rows, labels = [], []
        for html in batch.column("html").to_pylist():
            elements = PageReader(html).elements
            marks = markup_labels(elements)
            if marks is not None:
                known = describe(elements)
                for hidden in (0, slice(1, 3), slice(0, 3)):
                    seen = known.copy()
                    if hidden:
                        seen[:, hidden] = 0
                    rows += seen.tolist()
                    labels += marks.tolist()
        return {"features": pa.array(rows, pa.list_(pa.float64())), "label": pa.array(labels, pa.float64())}

    sample = pages.select(F.col(html_column).alias("html")).where("html is not null").orderBy(F.xxhash64("html")).limit(max_pages)
    rows = map_batches(sample, "html", run, "features array<double>, label double").withColumn("features", array_to_vector("features")).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return []
        model = GBTClassifier(maxIter=10, maxDepth=4, maxBins=32, stepSize=0.3, seed=7).fit(rows)
    finally:
        rows.unpersist()
    return [(weight, _nodes(tree._java_obj.rootNode(), [])) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]


def _nodes(node, out: list) -> list:
    """A tree as a list of (feature, threshold, left, right) and (None, value)."""
    place = len(out)
    out.append(None)
    if node.subtreeDepth() == 0:
        out[place] = (None, node.prediction())
    else:
        split, left = node.split(), len(out)
        _nodes(node.leftChild(), out)
        right = len(out)
        _nodes(node.rightChild(), out)
        out[place] = (split.featureIndex(), split.threshold(), left, right)
    return out


def margins(trees: list[tuple[float, list]], rows: np.ndarray) -> np.ndarray:
    """Positive where an element more likely belongs to the article."""
    total = np.zeros(len(rows))
    for weight, nodes in trees:
        todo = [(0, np.arange(len(rows)))]
        while todo:
            place, own = todo.pop()
            node = nodes[place]
            if node[0] is None:
                total[own] += weight * node[1]
            elif len(own):
                left = rows[own, node[0]] <= node[1]
                todo += [(node[2], own[left]), (node[3], own[~left])]
    return total


def main_text(html: str, trees: list[tuple[float, list]]) -> str:
    page = PageReader(html)
    elements = page.elements
    # Markup that names what surrounds an article outweighs the trees; without any trees, it decides alone.
    rows = describe(elements)
    values = (margins(trees, rows) if trees else np.ones(len(rows))) - SURROUNDINGS * rows[:, 0]
    gain = {id(e): v for e, v in zip(elements, values, strict=True)}
    for e in reversed(elements[1:]):  # children come after their parents
        gain[id(e.parent)] += max(0.0, gain[id(e)])
    kept = {id(elements[0]): True}
    for e in elements[1:]:
        kept[id(e)] = kept[id(e.parent)] and gain[id(e)] > 0
    return "\n".join(text for e, text in page.blocks if kept[id(e)])


def extract_main_text(df: DataFrame, trees: list[tuple[float, list]], id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row per input row: the id and ``text``, blocks of the article in page order, joined by line breaks.

    White space inside a block becomes one space and character references are decoded. A
    null, empty or article-free page has an empty text. Repeated rows are each read.
    Other columns are ignored. Nothing is shuffled.
    """
    sent = df.sparkSession.sparkContext.broadcast(trees)

    def run(batch):
        return {"id": batch.column("id"), "text": pa.array([main_text(h, sent.value) for h in batch.column("html").to_pylist()], pa.string())}

    rows = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, "html", run, f"id {kind}, text string").withColumnRenamed("id", id_column)
