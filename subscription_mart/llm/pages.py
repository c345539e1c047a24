"""Main text of web pages: gradient-boosted trees over DOM nodes, decoded along the tree.

Many pages say where their article is, with elements such as ``article`` or
``nav`` and with telling class names.  A bounded sample of such pages teaches
the trees what the nodes of an article look like, also by their text, links,
depth and neighbours.  The trees then judge the nodes of every page.  The
final choice keeps a node only if its ancestors are kept, so it never
contradicts itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
                    re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Open elements that end where an element of the given kind starts.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
         "tr": {"tr", "td", "th", "p"}, "option": {"option"}, "body": {"head"}}

# Names by which pages mark their article and everything around it.
_ARTICLE = {"article", "main", "articlebody", "story", "entry"}
_AROUND = {"nav", "menu", "breadcrumb", "breadcrumbs", "header", "footer", "aside", "sidebar", "ad", "ads", "advert",
           "advertisement", "banner", "sponsored", "promo", "form", "search", "login", "newsletter", "comment", "comments",
           "reply", "cookie", "consent", "notice", "popup", "dialog", "share", "social", "related", "head", "button", "select"}

_NAME_BUCKETS, _MEASURES, _BINS = 64, 12, 32
TREES, DEPTH, STEP = 24, 3, 0.4


def _hidden_end(page: str, tag: str, at: int) -> int:
    """Where a hidden element that opened before ``at`` ends; an svg may hold others.

    If some of those never close, the last end tag counts; without any, the rest of the page is hidden.
    """
    depth, end = 1, len(page)
    for found in re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])([^>]*)>", re.IGNORECASE).finditer(page, at):
        if found.group(1):
            depth, end = depth - 1, found.end()
            if not depth:
                break
        elif tag == "svg" and not found.group(2).endswith("/"):
            depth += 1
    return end


@dataclass
class Nodes:
    """Block elements of many pages side by side; parents come before their children."""

    parent: list[int] = field(default_factory=list)  # a root is its own parent
    depth: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[frozenset[str]] = field(default_factory=list)
    counts: list[list[int]] = field(default_factory=list)  # own characters, linked characters, stops, inner tags
    pieces: list[list[tuple[int, str | None]]] = field(default_factory=list)  # per page; None ends a block
    first: list[int] = field(default_factory=list)  # root of each page

    def _open(self, tag: str, attributes: str, parent: int) -> int:
        node = len(self.parent)
        words = " ".join(_NAMES.findall(attributes)) if attributes else ""
        self.parent.append(node if parent < 0 else parent)
        self.depth.append(0 if parent < 0 else self.depth[parent] + 1)
        self.tag.append(tag)
        self.names.append(frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower())))
        self.counts.append([0, 0, 0, 1])
        return node

    def add(self, page: str | None) -> None:
        """Parse a page.  Unclosed, misplaced and unknown tags are tolerated."""
        root = self._open("#page", "", -1)
        pieces: list[tuple[int, str | None]] = []
        self.first.append(root)
        self.pieces.append(pieces)
        page = page or ""
        stack = [("#page", root)]
        links, at = 0, 0

        def text(raw: str) -> None:
            if not raw:
                return
            node, content = stack[-1][1], html.unescape(raw)
            pieces.append((node, content))
            size, own = len(content.strip()), self.counts[node]
            own[0] += size
            own[1] += size if links else 0
            own[2] += content.count(".") + content.count(",")

        while found := _TOKEN.search(page, at):
            text(page[at:found.start()])
            at = found.end()
            closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            inline = tag in _INLINE
            if closing:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        links -= sum(t == "a" for t, _ in stack[k:])
                        del stack[k:]
                        break
                    if inline and stack[k][0] not in _INLINE:
                        break
                if not inline:
                    pieces.append((stack[-1][1], None))
            elif tag == "svg" and attributes.endswith("/"):
                continue
            elif tag in _HIDDEN:
                at = _hidden_end(page, tag, at)
            elif tag in _EMPTY:
                self.counts[stack[-1][1]][3] += 1
                pieces.append((stack[-1][1], None if tag == "hr" else " "))
            else:
                if not inline:
                    ends = _ENDS.get(tag, {"p"})
                    for k in range(len(stack) - 1, 0, -1):
                        if stack[k][0] in ends:
                            links -= sum(t == "a" for t, _ in stack[k:])
                            del stack[k:]
                        elif stack[k][0] not in _INLINE:
                            break
                    pieces.append((stack[-1][1], None))
                links += tag == "a"
                marked = not inline or "class" in attributes or "id" in attributes
                stack.append((tag, self._open(tag, attributes, stack[-1][1]) if marked else stack[-1][1]))
        text(page[at:])

    def said(self, node: int) -> frozenset[str]:
        """Tag and names of a node; names of ``html`` and ``body`` tell of the whole page, not of a part of it."""
        tag = self.tag[node]
        return frozenset({tag}) if tag in ("html", "body") else self.names[node] | {tag}

    def measured(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Feature bins of every node, and the nodes of each level from the deepest up (roots excluded)."""
        parent, depth = np.array(self.parent), np.array(self.depth)
        own = np.array(self.counts, dtype=float)
        levels = [np.flatnonzero(depth == d) for d in range(depth.max(), 0, -1)]
        total = own.copy()
        for level in levels:
            np.add.at(total, parent[level], total[level])
        n = len(parent)
        page = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, n)))
        whole = total[np.array(self.first)][page]
        siblings = np.bincount(parent, minlength=n)[parent]
        sibling_text = np.bincount(parent, total[:, 0], n)[parent]
        text, tags = total[:, 0], total[:, 3]
        before = np.cumsum(own[:, 0]) - own[:, 0]
        measures = np.stack([
            np.log1p(text) / 10, text / np.maximum(whole[:, 0], 1), total[:, 1] / np.maximum(text, 1),
            np.minimum(text / tags / 400, 1), np.minimum(total[:, 2] / np.maximum(text, 1) * 20, 1), np.log1p(own[:, 0]) / 10,
            depth / 16, np.log1p(siblings) / 5, (np.arange(n) - parent) / (siblings + np.arange(n) - parent + 1),
            text / np.maximum(sibling_text, 1), (before - before[np.array(self.first)][page]) / np.maximum(whole[:, 0], 1),
            np.log1p(tags) / 8], axis=1)
        bins = np.zeros((n, _MEASURES + 3 * _NAME_BUCKETS), dtype=np.uint8)
        bins[:, :_MEASURES] = np.clip(measures * _BINS, 0, _BINS - 1)
        for i, (tag, names) in enumerate(zip(self.tag, self.names)):
            bins[i, _MEASURES + crc32(tag.encode()) % _NAME_BUCKETS] = 1
            for name in names:
                bins[i, _MEASURES + _NAME_BUCKETS + crc32(name.encode()) % _NAME_BUCKETS] = 1
            own_names, above = bins[i, _MEASURES:-_NAME_BUCKETS], bins[i, -_NAME_BUCKETS:]
            above |= bins[self.parent[i], -_NAME_BUCKETS:]  # names and tags from the root down to this node
            above |= own_names[:_NAME_BUCKETS] | own_names[_NAME_BUCKETS:]
        return bins, levels

    def marked(self) -> tuple[np.ndarray, np.ndarray]:
        """What the pages say themselves: 1 for nodes in or above an article; and which nodes are on pages that say so."""
        n = len(self.parent)
        inside, around, holds = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
        for i, p in enumerate(self.parent):
            said = self.said(i)
            around[i] = around[p] or bool(said & _AROUND)
            inside[i] = (inside[p] or bool(said & _ARTICLE)) and not around[i]
        for i in range(n - 1, -1, -1):
            holds[i] |= inside[i]
            holds[self.parent[i]] |= holds[i]
        page = np.repeat(np.array(self.first), np.diff(np.append(self.first, n)))
        return holds.astype(float), holds[page]


@dataclass(frozen=True)
class Trees:
    """Boosted regression trees on binned features, each stored as a complete binary tree."""

    feature: np.ndarray  # (trees, inner nodes)
    cut: np.ndarray
    value: np.ndarray  # (trees, leaves)
    base: float

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(bins), self.base), np.arange(len(bins))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            at = np.zeros(len(bins), dtype=np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (bins[rows, feature[at]] > cut[at])
            total += value[at - len(feature)]
        return total

    @classmethod
    def fit(cls, bins: np.ndarray, labels: np.ndarray) -> Trees:
        """Boost on logistic loss; every split takes the best gain over all features and cuts."""
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        inner, width = 2 ** DEPTH - 1, bins.shape[1]
        trees = cls(np.zeros((TREES, inner), dtype=np.int64), np.full((TREES, inner), 255), np.zeros((TREES, inner + 1)),
                    float(np.log(share / (1 - share))))
        score = np.full(len(bins), trees.base)
        slots = bins + np.arange(width) * _BINS  # place of each value in a node's histogram
        for t in range(TREES):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = labels - p, p * (1 - p)
            at = np.zeros(len(bins), dtype=np.int64)
            for node in range(inner):
                own = np.flatnonzero(at == node)
                if len(own):
                    places = slots[own].ravel()
                    g, h = (np.bincount(places, np.repeat(v[own], width), width * _BINS).reshape(width, _BINS).cumsum(axis=1)
                            for v in (gradient, weight))
                    gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                    trees.feature[t, node], trees.cut[t, node] = np.unravel_index(gain.argmax(), gain.shape)
                    at[own] = 2 * node + 1 + (bins[own, trees.feature[t, node]] > trees.cut[t, node])
            leaf = at - inner
            trees.value[t] = STEP * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
            score += trees.value[t][leaf]
        return trees


def consistent_choice(log_odds: np.ndarray, parent: np.ndarray, levels: Sequence[np.ndarray]) -> np.ndarray:
    """The most likely set of kept nodes in which every kept node has a kept parent; roots are kept."""
    keep, drop = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
    for level in levels:
        np.add.at(keep, parent[level], np.maximum(keep[level], drop[level]))
        np.add.at(drop, parent[level], drop[level])
    kept = np.ones(len(parent), dtype=bool)
    for level in reversed(levels):
        kept[level] = kept[parent[level]] & (keep[level] > drop[level])
    return kept


@dataclass(frozen=True)
class PageModel:
    """Trees for pages that mark their article, and trees that know the shape of nodes only, for all others."""

    trees: Trees | None
    shapes: Trees | None = None

    def texts(self, pages: Sequence[str | None]) -> list[str]:
        nodes = Nodes()
        for page in pages:
            nodes.add(page)
        if not len(pages):
            return []
        bins, levels = nodes.measured()
        if self.trees is None:
            around = [bool(nodes.said(i) & _AROUND) for i in range(len(nodes.tag))]
            odds = np.where(around, -20.0, 20.0)
        else:
            odds = np.where(nodes.marked()[1], self.trees.log_odds(bins), self.shapes.log_odds(bins[:, :_MEASURES]))
        kept = consistent_choice(odds, np.array(nodes.parent), levels)
        return [_joined(pieces, kept) for pieces in nodes.pieces]

    def extract(self, page: Column) -> Column:
        """Main text of an HTML column.

        Each block is one line, with its white space reduced to single
        spaces.  Null and empty pages, and pages without an article, give
        empty text.
        """
        model = self

        @F.pandas_udf("string")
        def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                found: list[str] = []
                for at in range(0, len(batch), 500):
                    found += model.texts(batch.iloc[at:at + 500].tolist())
                yield pd.Series(found, dtype=object)

        return texts(page)


def _joined(pieces: list[tuple[int, str | None]], kept: np.ndarray) -> str:
    blocks, block = [], []
    for node, text in [*pieces, (0, None)]:
        if text is None:
            if line := " ".join("".join(block).split()):
                blocks.append(line)
            block = []
        elif kept[node]:
            block.append(text)
    return "\n".join(blocks)


def _marks_article(page: Column) -> Column:
    """Whether a page says where its article is."""

    def marks(text: str | None) -> bool:
        nodes = Nodes()
        nodes.add(text)
        return bool(nodes.marked()[1].any())

    @F.pandas_udf("boolean")
    def marked(pages: pd.Series) -> pd.Series:
        return pd.Series([marks(text) for text in pages], dtype=bool)

    return marked(page)


def _marked_pages(pages: DataFrame, max_pages: int) -> list[str]:
    """Of all pages (id, page) that mark their article, the ``max_pages`` with the smallest hashes of the id.

    Pages are read in the order of these hashes, and only as far as needed:
    where few are marked, up to the whole table.
    """
    placed = pages.withColumn("place", F.xxhash64("id"))
    share = 2 * max_pages / max(pages.count(), 1)
    while True:
        near = placed if share >= 1 else placed.where(F.col("place") < int((share - 0.5) * 2 ** 64))
        found = (near.where(_marks_article(F.col("page"))).groupBy("place", "id").agg(F.min("page").alias("page"))
                 .orderBy("place", "id").limit(max_pages).orderBy("id").collect())
        if share >= 1 or len(found) == max_pages:
            return [row["page"] for row in found]
        share *= 8


def fit_page_model(pages: DataFrame, page_id: str = "page_id", page: str = "html", max_pages: int = 500,
                   max_page_bytes: int = 256 << 10) -> PageModel:
    """Learn from at most ``max_pages`` of the pages that mark their article, drawn by a hash of the id.

    Pages of more than ``max_page_bytes`` are not learned from, so that what
    reaches Spark's driver is bounded; their texts are extracted like all others.

    If no page marks an article, the model keeps all text that is not marked
    as something else.
    """
    nodes = Nodes()
    short = pages.select(F.col(page_id).alias("id"), F.col(page).alias("page")).where(F.octet_length("page") <= max_page_bytes)
    for marked in _marked_pages(short, max_pages):
        nodes.add(marked)
    if not nodes.first:
        return PageModel(None)
    (bins, _), (labels, _) = nodes.measured(), nodes.marked()
    return PageModel(Trees.fit(bins, labels), Trees.fit(bins[:, :_MEASURES], labels))
