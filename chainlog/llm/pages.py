"""Extracting the main text of web pages with a model of their element tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages learnt from, chosen by a hash of their html.
SAMPLE = 2000

#: What an element is: part of the article, boilerplate, or a plain container of both.
CONTENT, BOILERPLATE, PLAIN = range(3)

#: Elements whose text is never shown as page text.
HIDDEN = {"script", "style", "noscript", "template", "textarea", "iframe", "title", "xmp", "noembed", "noframes", "svg", "math", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand inside a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that end an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
ARTICLE = ("article", "main")
NEVER = ("nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "fieldset", "head")
#: What the names of an element speak of.
UNNAMED, NAMED_BAD, NAMED_GOOD = range(3)
TAGS = (
    "other", *ARTICLE, *NEVER, "html", "body", "div", "section", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd",
    "table", "tbody", "tr", "td", "th", "blockquote", "pre", "figure", "figcaption", "details", "summary", "center", "address",
)
TAG_IDS = {tag: i for i, tag in enumerate(TAGS)}

#: Words in class, id and role names that speak of boilerplate or of an article.
BAD_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|alert|banner|breadcrumbs?|byline|comments?|consent|cookies?|copyright|disqus|footer|gdpr|header|masthead|menu|"
    r"modal|nav\w*|newsletter|notices?|outbrain|pager|pagination|popup|promos?|promoted|recommend\w*|related|repl(?:y|ies)|respond|search|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|taboola|toolbar|widgets?)(?![a-z])",
    re.I,
)
GOOD_NAMES = re.compile(r"(?<![a-z])(?:article\w*|body|content|entry|main|post|story|text)(?![a-z])", re.I)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Tree:
    """The block elements of a page, parents first, and its text in page order."""

    def __init__(self, html: str):
        self.tags, self.parents = [TAG_IDS["html"]], [-1]
        self.names, self.sizes, self.linked = [UNNAMED], [0], [0]
        self.pieces: list[tuple[int, str]] = []
        open_, names, links, at, end = [0], ["html"], 0, 0, len(html)
        while at < end:
            token = _TOKEN.search(html, at)
            text = html[at : token.start() if token else end]
            if text:
                self._text(open_[-1], text, links > 0)
            if not token:
                break
            at = token.end()
            closing, tag, attributes = token.group(1, 2, 3) if token.group(2) else token.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if tag in HIDDEN and not closing:
                over = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at) if not attributes.endswith("/") else None
                at = over.end() if over else (at if attributes.endswith("/") else end)
                self.pieces.append((-1, " "))
            elif tag in INLINE:
                links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
            else:
                self.pieces.append((-1, " "))
                if closing:
                    if tag in names[1:]:
                        while names.pop() != tag:
                            open_.pop()
                        open_.pop()
                        links = 0
                elif tag not in VOID and tag != "html":
                    while names[-1] in CLOSES.get(tag, ()):
                        names.pop()
                        open_.pop()
                    open_.append(self._element(open_[-1], tag, attributes))
                    names.append(tag)
        if NAMED_BAD in self.names:
            self._spare()

    def _element(self, parent: int, tag: str, attributes: str) -> int:
        names = " ".join("".join(m) for m in _NAMES.findall(attributes)).replace("_", " ") if attributes else ""
        named = UNNAMED
        if names and tag != "body":
            named = NAMED_BAD if BAD_NAMES.search(names) else NAMED_GOOD if tag not in ARTICLE + NEVER and GOOD_NAMES.search(names) else UNNAMED
        self.names.append(named)
        self.tags.append(TAG_IDS.get(tag, 0))
        self.parents.append(parent)
        self.sizes.append(0)
        self.linked.append(0)
        return len(self.tags) - 1

    def _spare(self) -> None:
        """Forget names that speak of boilerplate where an element is or holds the article, as in ``has-sidebar``.

        Articles are the marked ones at least half as long as the longest, so
        that teasers do not count.  A page that marks none has its article
        where more than half of its text stands right under one such name.
        """
        articles, never = {TAG_IDS[t] for t in ARTICLE}, {TAG_IDS[t] for t in NEVER}
        marks = [tag in articles for tag in self.tags]
        some = any(marks)
        if not some:
            marks = [name == NAMED_BAD for name in self.names]
        owners: list[int | None] = []
        held: Counter = Counter()
        for at, (tag, parent) in enumerate(zip(self.tags, self.parents)):
            above = owners[parent] if parent >= 0 else -1
            owners.append(None if above is None or tag in never else at if marks[at] else above)
            if owners[at] is not None:
                held[owners[at]] += self.sizes[at] - self.linked[at]
        whole = sum(held.values())
        del held[-1]
        least = max(held.values(), default=0) if some else whole + 1
        seen = {-1}
        for at in (at for at, size in held.items() if 2 * size >= least):
            while at not in seen:
                seen.add(at)
                if self.names[at] == NAMED_BAD:
                    self.names[at] = UNNAMED
                at = self.parents[at]

    def _text(self, element: int, text: str, link: bool) -> None:
        text = unescape(text) if "&" in text else text
        self.pieces.append((element, text))
        if not text.isspace():
            self.sizes[element] += len(text)
            self.linked[element] += len(text) * link

    def text(self, kept: np.ndarray) -> str:
        """The text of the kept elements: blanks become one space, within blocks and between them."""
        kept = kept.tolist()
        return " ".join("".join(t if e < 0 or kept[e] else " " for e, t in self.pieces).split())


def evidence(trees: list[Tree]) -> np.ndarray:
    """For each element of the trees: the size of its own text and how much of that is links."""
    join = lambda name: np.concatenate([np.array(getattr(t, name), np.int64) for t in trees])
    sizes, linked = join("sizes"), join("linked")
    length = np.digitize(sizes, [1, 20, 80, 250, 1000])
    links = np.where(sizes == 0, 0, 1 + np.digitize(linked / np.maximum(sizes, 1), [0.05, 0.5]))
    return np.stack((length, links), 1)


KINDS = (6, 4)  # values of each kind of evidence
#: How much each kind counts, as sizes and links say much the same thing.
TRUST = (0.25, 0.25)
#: How much more or less likely a name makes each state of its element.
NAMES = np.array([(1, 1, 1), (2e-4, 1, 0.01), (12, 0.5, 1)])
#: Siblings resemble each other: however many there are, together they count as so many.
SIBLINGS = 4


def marked(tree: Tree) -> np.ndarray | None:
    """What each element is by the page's own markup, or None for a page that marks no article."""
    if not {TAG_IDS[t] for t in ARTICLE} & {*tree.tags}:
        return None
    states: list[int] = []
    for tag, name, parent in zip(tree.tags, tree.names, tree.parents):
        above = states[parent] if parent >= 0 else PLAIN
        bad = above == BOILERPLATE or name == NAMED_BAD or TAGS[tag] in NEVER
        states.append(BOILERPLATE if bad else CONTENT if above == CONTENT or TAGS[tag] in ARTICLE else PLAIN)
    return np.array(states)


def _prior() -> tuple[np.ndarray, np.ndarray]:
    """What is assumed before any page is read: links[tag, parent's state, own state] and signs[kind, value, state]."""
    links = np.empty((len(TAGS), 3, 3))
    links[:, CONTENT], links[:, BOILERPLATE], links[:, PLAIN] = (19.5, 0.4, 0.1), (0.02, 19.9, 0.08), (2, 2, 16)
    for tag in ("p", "h1", "h2", "h3", "blockquote", "pre"):
        links[TAG_IDS[tag], PLAIN] = 8, 2, 10
    for tag in ARTICLE:
        links[TAG_IDS[tag], PLAIN] = 18, 1, 1
    for tag in NEVER:
        links[TAG_IDS[tag]] = 0.5, 4999, 0.5
    signs = np.ones((len(KINDS), max(KINDS), 3))
    # A plain container has no text of its own.
    signs[0] = [(60, 60, 300), (30, 60, 1e-3), (60, 60, 1e-3), (80, 30, 1e-3), (60, 8, 1e-3), (30, 2, 1e-3)]
    signs[1, :4] = [(60, 60, 300), (200, 60, 1e-3), (20, 20, 1e-3), (5, 100, 1e-3)]
    return links, signs


class Model:
    """Potentials of a tree: an element's state given its parent's, and what is seen given the state."""

    def __init__(self, links: np.ndarray, signs: np.ndarray):
        self.links = links / links.sum(2, keepdims=True)
        self.signs = np.log(signs / signs.sum(1, keepdims=True))

    def given(self, tags: np.ndarray, names: np.ndarray) -> np.ndarray:
        """Each element's state given its parent's, by tag and name: a name says nothing about the parent."""
        links = self.links[tags] * NAMES[names][:, None]
        return links / links.sum(2, keepdims=True)

    def content(self, trees: list[Tree]) -> list[np.ndarray]:
        """Which elements are more likely content than not, by messages up and down all trees at once."""
        sizes = [len(t.tags) for t in trees]
        first = np.cumsum([0, *sizes])
        parents = np.concatenate([np.array(t.parents) + at for t, at in zip(trees, first)])
        links = self.given(*(np.concatenate([np.array(getattr(t, name)) for t in trees]) for name in ("tags", "names")))
        roots = first[:-1]
        parents[roots] = -1
        levels = self._levels(parents, roots)
        siblings = np.bincount(parents[parents >= 0], minlength=len(parents))[parents]
        weight = np.where(parents >= 0, SIBLINGS / np.maximum(siblings, SIBLINGS), 1.0)[:, None]
        belief = weight * sum(TRUST[i] * self.signs[i, seen] for i, seen in enumerate(evidence(trees).T))
        up = np.zeros_like(belief)
        for level in reversed(levels[1:]):
            top = belief[level].max(1, keepdims=True)
            up[level] = np.log(np.einsum("nps,ns->np", links[level], np.exp(belief[level] - top))) + top
            np.add.at(belief, parents[level], up[level])
        belief[roots] += np.log([0.01, 0.01, 0.98])
        for level in levels[1:]:
            above = belief[parents[level]] - up[level]
            top = above.max(1, keepdims=True)
            belief[level] += np.log(np.einsum("nps,np->ns", links[level], np.exp(above - top))) + top
        odds = np.exp(belief - belief.max(1, keepdims=True))
        likely = odds[:, CONTENT] > 0.5 * odds.sum(1)
        return np.split(likely, first[1:-1])

    @staticmethod
    def _levels(parents: np.ndarray, roots: np.ndarray) -> list[np.ndarray]:
        depth = np.zeros(len(parents), np.int64)
        for at, parent in enumerate(parents.tolist()):
            if parent >= 0:
                depth[at] = depth[parent] + 1
        order = np.argsort(depth, kind="stable")
        return np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1)))


def learn(pages: DataFrame, html: str = "html") -> Model:
    """Potentials from at most ``SAMPLE`` pages, labelled by the article and boilerplate elements that they mark.

    Only counts by tag, state and evidence reach the driver.  Without a page
    that marks an article, the assumed counts decide.
    """
    rows = pages.select(F.col(html).alias("html"), F.xxhash64(html).alias("hash")).where(F.col("html").isNotNull())
    # The sample is chosen by hashes alone; pages move only once chosen, and copies count once.
    last = rows.select("hash").distinct().orderBy("hash").limit(SAMPLE).agg(F.max("hash")).first()[0]
    sample = rows.where(F.col("hash") <= F.lit(last).cast("long")).groupBy("hash").agg(F.first("html").alias("html")).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                tree = Tree(page)
                if (states := marked(tree)) is None:
                    continue
                for tag, name, parent, state, seen in zip(tree.tags[1:], tree.names[1:], tree.parents[1:], states[1:].tolist(), evidence([tree])[1:].tolist()):
                    # What a name decides says nothing about the tag.
                    counts[0, tag, int(states[parent]), state] += name == UNNAMED
                    for kind, value in enumerate(seen):
                        counts[1, kind, value, state] += 1
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], names=list("tabcn"))

    links, signs = _prior()
    counted = np.zeros_like(links), np.zeros_like(signs)
    for r in sample.mapInArrow(count, "t long, a long, b long, c long, n long").groupBy("t", "a", "b", "c").agg(F.sum("n").alias("n")).collect():
        counted[r.t][r.a, r.b, r.c] = r.n
    # What was counted weighs as much as what is assumed: pages of one site know few layouts.
    return Model(links + _scaled(counted[0], links, 2), signs + _scaled(counted[1], signs, 1))


def _scaled(counted: np.ndarray, assumed: np.ndarray, axis: int) -> np.ndarray:
    return counted * assumed.sum(axis, keepdims=True) / np.maximum(counted.sum(axis, keepdims=True), 1)


def extract(pages: DataFrame, model: Model, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of every page; a column of that name is replaced.

    Character references are decoded, blanks become one space, and blocks
    follow in page order with a space between them.  A NULL or empty page, or
    one without an article, has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def main_text(column):
        import pandas as pd

        trees = [Tree(page or "") for page in column]
        kept = shared.value.content(trees) if trees else []
        return pd.Series([tree.text(k) for tree, k in zip(trees, kept)], dtype="object")

    return pages.withColumn("text", main_text(F.col(html)))


def extracted_pages(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, learn(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
