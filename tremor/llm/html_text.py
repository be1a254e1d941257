"""The main text of web pages, by boosted trees over the nodes of a page and one consistent cut.

A page becomes a tree of its block elements with the runs of text between them as leaves.
Boosted trees give every node the probability that it holds main text, from its own markup
(tag, class and id words), its place (depth, siblings) and its subtree (amount of text, share
of links, punctuation). Decoding then picks the most likely set of nodes in which nothing kept
lies below something dropped, and nothing is kept for nothing.

Pages carry no labels, so training lays out the text of sampled pages anew: their paragraphs
become articles or reader comments, their short texts menus, notices, forms and footers, in
many spellings of the markup that sites use for these parts.
"""

from __future__ import annotations

import dataclasses
import random
import re
from collections.abc import Iterator, Sequence
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 250  # pages that training takes at most, in expectation

# Elements without text for readers. The head isn't one: only these stand in it, and text that
# follows them belongs to the body, whether or not the head was closed.
SILENT = {"script", "style", "title", "noscript", "template", "svg", "iframe", "object", "math"}
SILENT |= {"textarea", "select", "button", "canvas", "audio", "video"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ITEMS = {"ul", "ol", "li", "dl", "dt", "dd"}
TABLES = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}
PLAIN = {"p", "blockquote", "pre", "figure", "figcaption", "address", "hr", "center", "details", "summary"}
ASIDE = {"nav", "footer", "aside", "form", "fieldset", "header", "dialog", "menu"}
CONTENT = {"article", "main"}
BLOCKS = HEADINGS | ITEMS | TABLES | PLAIN | ASIDE | CONTENT | {"html", "body", "div", "section", "hgroup"}
VOID = {"hr"}
# An element that a following one of the same kind ends.
ENDED = {"li": "li", "dt": "dt", "dd": "dd", "tr": "tr", "td": "td", "th": "th", "p": "p"}

# Words in class, id and role that sites use around main text, and around everything else.
_CONTENT_WORDS = re.compile(r"article|content|entry|main|post|story|body|text|prose")
_OTHER_WORDS = re.compile(
    r"\b(ads?|adv\w*)\b|advert|sponsor|promo|banner|nav|menu|foot|side|comment|repl(y|ies)|discuss|cookie|consent|notice"
    r"|alert|popup|modal|subscri|newsletter|signup|login|search|form|share|social|related|recommend|widget|breadcrumb"
    r"|copyright|legal|masthead|header|toolbar|pagination|skip|tags?\b"
)


class PageTree(HTMLParser):
    """The block elements and text runs of a page in page order, as parallel lists.

    A silent element leaves nothing behind once its end tag is met. One that is never closed, or
    only by the end of an element around it, hides no more than its text before the next block.
    Only with ``marked``, for training pages, is ``data-part`` read as the part a block is of."""

    def __init__(self, page: str | None, marked: bool = False):
        super().__init__(convert_charrefs=True)
        self._marked = marked
        self.parent, self.depth, self.tag, self.words, self.part = [-1], [0], [""], [""], [-1]
        self.text, self.links = [""], [0]
        self._open = [0]
        self._run: list[str] = []
        self._linked = 0
        self._in_link = self._muted = False
        # Open silent elements: tag, open blocks and nodes before it, and the state to go back to.
        self._silent: list[tuple[str, int, int, tuple]] = []
        self.feed(page or "")
        self.close()
        self._end_run()

    def _add(self, tag: str, words: str, part: int, text: str = "", links: int = 0) -> int:
        over = self._open[-1]
        self.parent.append(over)
        self.depth.append(self.depth[over] + 1)
        self.tag.append(tag)
        self.words.append(words)
        self.part.append(part if part >= 0 else self.part[over])
        self.text.append(text)
        self.links.append(links)
        return len(self.tag) - 1

    def _end_run(self) -> None:
        if self._run:
            text = " ".join("".join(self._run).split())
            if text:
                self._add("#text", "", -1, text, min(self._linked, len(text)))
        self._run, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            before = (self._run, self._linked, self._in_link, self._muted)
            self._silent.append((tag, len(self._open), len(self.tag), before))
            self._muted = True
        elif tag == "br":
            self._run.append(" ")
        elif tag == "a":
            self._in_link = True
        elif tag in BLOCKS:
            self._end_run()
            self._in_link = self._muted = False
            inside = self._silent and self._silent[-1][1] == len(self._open)
            if not inside and (self.tag[self._open[-1]] == "p" or ENDED.get(tag) == self.tag[self._open[-1]]):
                self._open.pop()
            if tag not in VOID:
                known = dict(attrs)
                words = " ".join(known.get(k) or "" for k in ("class", "id", "role")).lower()
                part = int(known.get("data-part") or -1) if self._marked else -1
                self._open.append(self._add(tag, words, part))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT:
            for i in range(len(self._silent) - 1, -1, -1):
                if self._silent[i][0] == tag:
                    _, blocks, nodes, before = self._silent[i]
                    del self._silent[i:], self._open[blocks:]
                    for column in (self.parent, self.depth, self.tag, self.words, self.part, self.text, self.links):
                        del column[nodes:]
                    self._run, self._linked, self._in_link, self._muted = before
                    break
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCKS:
            self._end_run()
            self._muted = False
            for i in range(len(self._open) - 1, 0, -1):
                if self.tag[self._open[i]] == tag:
                    del self._open[i:]
                    while self._silent and self._silent[-1][1] > i:
                        self._silent.pop()
                    break

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._run.append(data)
            if self._in_link:
                self._linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![`` and what follows up to the next ``>``, as browsers do."""
        return self.parse_bogus_comment(i, report)


class Nodes:
    """The nodes of several pages as arrays, with their features."""

    def __init__(self, trees: Sequence[PageTree]):
        sizes = [len(t.tag) for t in trees]
        self.first = np.cumsum([0, *sizes])
        page = np.repeat(np.arange(len(trees)), sizes)
        flat = lambda name: [x for t in trees for x in getattr(t, name)]
        self.parent = np.array(flat("parent"), np.int64) + self.first[page]
        self.parent[self.first[:-1]] = self.first[:-1]
        self.depth, self.part = np.array(flat("depth"), np.int64), np.array(flat("part"))
        tag, words, text = flat("tag"), flat("words"), flat("text")
        n = len(tag)
        kinds = {t: k for k, group in enumerate((HEADINGS, ITEMS, TABLES, PLAIN, ASIDE, CONTENT), 1) for t in group}
        kind = np.fromiter((kinds.get(t, 0) for t in tag), np.int64, n)
        self.is_text = np.fromiter((t == "#text" for t in tag), bool, n)
        says_main = np.fromiter((bool(w and _CONTENT_WORDS.search(w)) for w in words), bool, n)
        says_other = np.fromiter((bool(w and _OTHER_WORDS.search(w)) for w in words), bool, n)

        chars = np.fromiter(map(len, text), np.float64, n)
        stops = np.fromiter((t.count(".") + t.count(",") for t in text), np.float64, n)
        below = np.stack([chars, np.array(flat("links"), np.float64), stops, self.is_text.astype(float)], axis=1)
        self.levels = [np.flatnonzero(self.depth == d) for d in range(1, int(self.depth.max(initial=0)) + 1)]
        for level in reversed(self.levels):
            np.add.at(below, self.parent[level], below[level])
        # What the nearest enclosing elements say about a node, itself included.
        around = np.stack([kind == 5, says_other, (kind == 6) | says_main], axis=1).astype(np.float64)
        nearest = np.where(around[:, :2].any(axis=1), -1.0, around[:, 2])
        for level in self.levels:
            up = self.parent[level]
            around[level] = np.maximum(around[level], around[up])
            nearest[level] = np.where(nearest[level] == 0, nearest[up], nearest[level])
        children = np.bincount(self.parent, minlength=n)
        order = np.argsort(self.parent, kind="stable")
        place = np.empty(n)
        place[order] = np.arange(n) - np.repeat(np.cumsum(children) - children, children)
        total, over = below[self.first[page]], below[self.parent]
        self.features = np.stack(
            [
                *(kind == k for k in range(1, 7)),
                *(kind[self.parent] == k for k in range(1, 7)),
                self.is_text,
                says_main,
                says_other,
                *around.T,
                nearest,
                self.depth,
                np.log1p(below[:, 0]),
                below[:, 1] / np.maximum(below[:, 0], 1),
                below[:, 2] / np.maximum(below[:, 0], 1),
                below[:, 0] / np.maximum(below[:, 3], 1),
                below[:, 0] / np.maximum(total[:, 0], 1),
                below[:, 0] / np.maximum(over[:, 0], 1),
                over[:, 1] / np.maximum(over[:, 0], 1),
                children,
                children[self.parent],
                place / np.maximum(children[self.parent], 1),
                (np.arange(n) - self.first[page]) / np.maximum(np.diff(self.first)[page], 1),
            ],
            axis=1,
        ).astype(np.float32)

    def holds_main(self) -> np.ndarray:
        """Training labels: whether a node has main text in its subtree."""
        main = self.is_text & (self.part == 1)
        for level in reversed(self.levels):
            np.logical_or.at(main, self.parent[level], main[level])
        return main

    def cut(self, chance: np.ndarray) -> np.ndarray:
        """The most likely consistent choice of nodes to keep: a kept node lies in a kept one, and
        unless it is text itself, holds a kept one."""
        chance = np.clip(chance, 1e-4, 1 - 1e-4)
        drop, keep = np.log(1 - chance), np.log(chance)
        roots = self.first[:-1]
        gain, best = np.zeros(len(chance)), np.full(len(chance), -np.inf)

        def settle(level: np.ndarray) -> None:
            # If no child gains by being kept, the one that costs least is kept all the same.
            inner = level[~self.is_text[level]]
            keep[inner] += gain[inner] + np.minimum(best[inner], 0)

        for level in reversed(self.levels):
            settle(level)
            up = self.parent[level]
            np.maximum.at(best, up, keep[level] - drop[level])
            np.add.at(gain, up, np.maximum(keep[level], drop[level]))
            np.add.at(drop, up, drop[level])
        settle(roots)
        kept = keep > drop
        for level in self.levels:
            up = self.parent[level]
            least = level[(best[up] <= 0) & (keep[level] - drop[level] == best[up])]
            _, one = np.unique(self.parent[least], return_index=True)
            kept[least[one]] = True
            kept[level] &= kept[up]
        return kept


@dataclasses.dataclass(frozen=True)
class Trees:
    """Boosted trees that ask one question per level: column, threshold, and leaf values."""

    columns: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def chance(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for columns, thresholds, values in zip(self.columns, self.thresholds, self.values):
            leaf = np.zeros(len(features), np.int64)
            for column, threshold in zip(columns, thresholds):
                leaf = leaf * 2 + (features[:, column] > threshold)
            total += values[leaf]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, features: np.ndarray, label: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> "Trees":
        edges = [np.unique(np.quantile(x, np.linspace(0, 1, 33)[:-1])) for x in features.T]
        bins = np.stack([np.searchsorted(e, x, "left") for e, x in zip(edges, features.T)])
        total, found = np.zeros(len(label)), []
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, weight = label - p, p * (1 - p)
            leaf, asked = np.zeros(len(label), np.int64), []
            for level in range(depth):
                best = (-1.0, 0, 0)
                for column, of in enumerate(bins):
                    shape = (1 << level, 34)
                    sums = [np.bincount(leaf * 34 + of, x, shape[0] * 34).reshape(shape).cumsum(axis=1) for x in (slope, weight)]
                    (g, h), (all_g, all_h) = sums, (s[:, -1:] for s in sums)
                    gain = (g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1)).sum(axis=0)[: len(edges[column])]
                    at = int(gain.argmax())
                    best = max(best, (float(gain[at]), column, at))
                _, column, at = best
                leaf = leaf * 2 + (bins[column] > at)
                asked.append((column, edges[column][at]))
            g, h = (np.bincount(leaf, x, 1 << depth) for x in (slope, weight))
            value = rate * g / (h + 1)
            total += value[leaf]
            found.append((*zip(*asked), value))
        columns, thresholds, values = zip(*found)
        return cls(np.array(columns), np.array(thresholds, np.float32), np.array(values))


# Openings of the parts of a page in the spellings that sites use.
_MAIN = ("article", "main", 'div class="content"', 'div class="post-body"', 'section class="entry"', "div", 'div id="story"')
_OTHERS = {
    "menu": ("nav", 'div class="menu"', 'ul class="navbar"', 'div role="navigation"', "header", 'div class="breadcrumbs"'),
    "advert": ('div class="ad"', "aside", 'div class="advert"', 'section class="sponsored"', 'div id="promo"'),
    "notice": ('div class="cookie-notice"', 'div class="alert"', 'div id="newsletter"', 'section class="consent"'),
    "sidebar": ("aside", 'div class="sidebar"', 'div class="related"', 'section class="widget"'),
    "form": ("form", 'form class="search"', 'div class="signup"'),
    "comments": ('section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="replies"'),
    "footer": ("footer", 'div class="footer"', 'div id="copyright"'),
}


def training_pages(pages: Sequence[str], layouts: int = 3, seed: int = 11) -> list[str]:
    """Pages made of the texts of ``pages``, with main text and other parts marked."""
    rng = random.Random(seed)
    long: list[list[str]] = []
    short: list[str] = []
    for tree in map(PageTree, pages):
        texts = [t for t in tree.text if t]
        if some := [t for t in texts if len(t) >= 60]:
            long.append(some)
        short += [t for t in texts if len(t) < 60]
    short = short or ["Home", "About"]
    if not long:
        return []

    def part(opening: str, inside: str, main: int) -> str:
        return f'<{opening} data-part="{main}">{inside}</{opening.split()[0]}>'

    def other(name: str) -> str:
        some = [escape(rng.choice(short)) for _ in range(rng.randint(1, 7))]
        if name in ("menu", "sidebar") and rng.random() < 0.8:
            inside = "<ul>" + "".join(f'<li><a href="/">{t}</a></li>' for t in some) + "</ul>"
        elif name == "comments":
            texts = [escape(t) for t in rng.choice(long)[: rng.randint(1, 5)]]
            inside = "".join(f"<div><p>{t}</p></div>" if rng.random() < 0.5 else f"<p>{t}</p>" for t in texts)
        elif name in ("advert", "notice") and rng.random() < 0.3:
            inside = f"<p>{escape(rng.choice(rng.choice(long)))}</p>"
        else:
            inside = " ".join(some[:3])
        return part(rng.choice(_OTHERS[name]), inside, 0)

    made = []
    for _ in range(layouts):
        for texts in long:
            body = [f"<p>{escape(t)}</p>" for t in texts[: rng.randint(1, len(texts))]]
            body += [f"<p>{escape(rng.choice(short))}</p>" for _ in range(rng.randint(0, 2))]
            rng.shuffle(body)
            if rng.random() < 0.8:
                body.insert(0, f"<h1>{escape(rng.choice(short + texts))}</h1>")
            if rng.random() < 0.3:
                body.append("<ul>" + "".join(f"<li>{escape(t)}</li>" for t in rng.sample(short, min(3, len(short)))) + "</ul>")
            if rng.random() < 0.3:
                body.insert(rng.randint(1, len(body)), other(rng.choice(("advert", "notice", "form", "comments"))))
            above = [other(n) for n in ("menu", "advert", "notice") if rng.random() < 0.6]
            under = [other(n) for n in ("comments", "sidebar", "form", "footer") if rng.random() < 0.6]
            page = "".join([*above, part(rng.choice(_MAIN), "".join(body), 1), *under])
            made.append(f"<html><body>{part('div', page, 0) if rng.random() < 0.4 else page}</body></html>")
    return made


def train(pages: Sequence[str]) -> Trees:
    """Fit the trees to pages laid out anew from the texts of ``pages``."""
    trees = [PageTree(p, marked=True) for p in training_pages(pages) or ['<p data-part="1">text</p><nav data-part="0">menu</nav>']]
    nodes = Nodes(trees)
    return Trees.fit(nodes.features, nodes.holds_main().astype(np.float64))


def main_texts(pages: Sequence[str | None], model: Trees) -> list[str]:
    """The main text of each page: its blocks in page order, one line each."""
    trees = [PageTree(p) for p in pages]
    if not trees:
        return []
    nodes = Nodes(trees)
    kept = nodes.cut(model.chance(nodes.features)) & nodes.is_text
    bounds = zip(nodes.first, nodes.first[1:])
    return ["\n".join(t.text[i] for i in np.flatnonzero(kept[a:b])) for t, (a, b) in zip(trees, bounds)]


def sample_pages(pages: DataFrame, size: int = SAMPLE) -> list[str]:
    """About ``size`` pages at most, chosen by the hash of their address and id."""
    share = min(1.0, size / max(1, pages.count()))
    chosen = F.pmod(F.xxhash64("url", "page_id"), F.lit(1_000_003)) < share * 1_000_003
    rows = pages.where(chosen & F.col("html").isNotNull()).select("html").orderBy(F.xxhash64("html"))
    return rows.toPandas()["html"].tolist()


def extract(pages: DataFrame, model: Trees) -> DataFrame:
    """``pages`` with a column ``text``, the main text of ``html`` (empty if there is none, or
    if the page is null). All other columns stay; an existing ``text`` is replaced."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[str] = []
            for start in range(0, len(batch), 200):
                found += main_texts(batch.iloc[start : start + 200].tolist(), model)
            yield pd.Series(found, dtype=object)

    return pages.withColumn("text", text("html"))
