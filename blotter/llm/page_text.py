"""The main text of a web page by its best-scoring run of words and tags.

A page is read as a sequence in which words score by where they stand and
tags score below zero.  The contiguous run with the largest sum, found in one
linear scan, lies in the article.  If the page marks its article, the text is
that of the marked element, otherwise that of the run's container without blocks
of links; both without menus, adverts and the like.  The scores are learned from pages that
mark their article themselves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))", re.S)
_RIGHTS = re.compile(r"(?:©|\(c\)|copyright\b|all rights reserved)", re.I)
_NAMES = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript xmp iframe".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text never belongs to an article.
DROPPED = frozenset(
    "head nav header footer aside form script style textarea title noscript xmp iframe template "
    "svg object button select menu dialog canvas audio video".split())
#: Words in class, id and role names of blocks that are not part of an article.
DROPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsored sponsor promo promotion banner "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies "
    "consent gdpr notice popup modal newsletter subscribe signup share sharing social related "
    "comment comments disqus respond login search searchbox pagination pager widget "
    "contentinfo complementary".split())
#: Those of them whose blocks can hold more text than the article itself.
TALK_NAMES = frozenset("comment comments disqus respond related".split())
#: What follows these in a name tells about the layout, not about the block.
LAYOUT_WORDS = frozenset("no has with without".split())
#: Fewer words than these are no text of a page, but a title or a notice.
TEXT_WORDS = 10
#: Elements that hold whole articles rather than one paragraph of them.
CONTAINERS = frozenset("article main section div td body html".split())
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr main menu nav ol p pre section table ul".split())
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _drop_rule(tag: str, attributes: str) -> str:
    """Whether an element is dropped: "always", "part" (unless it wraps the
    page), "talk" (unless it holds <main>) or not at all (empty)."""
    if tag in DROPPED:
        return "part" if tag == "form" else "always"
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return ""
    rule = ""
    for m in _NAMES.finditer(attributes):
        names = (m[2] or m[3] or m[4] or "").lower().split()
        if "header" in names or "site-header" in names:
            rule = "part"
        for name in names:
            for part in re.split(r"[-_]+", name):
                if part in LAYOUT_WORDS:
                    break
                if part in TALK_NAMES:
                    return "talk"
                if part in DROPPED_NAMES:
                    rule = "part"
    return rule


def _settle_dropped(elements: list, sequence: list) -> list:
    """The elements with their rules decided.  Length alone keeps no element:
    one with a dropped name stays if it holds <main> or all of the page's
    <article>s, or if what surrounds it has no text of its own."""
    n = len(elements)
    articles = [tag == "article" for tag, _, _ in elements]
    mains = [tag == "main" for tag, _, _ in elements]
    for i in range(n - 1, 0, -1):                  # parents come before their children
        articles[elements[i][1]] += articles[i]
        mains[elements[i][1]] += mains[i]
    rules, scope = [""] * n, [0] * n               # the nearest element with a rule
    for i, (tag, parent, rule) in enumerate(elements):
        if rule in ("part", "talk") and (mains[i] or tag == "form" and articles[i]):
            rule = ""
        rules[i] = rule
        scope[i] = i if rule else scope[max(parent, 0)]
    own, linked = [0] * n, [False] * n             # words in it, but in no inner one and no link
    for i, (tag, parent, _) in enumerate(elements):
        linked[i] = tag == "a" or parent >= 0 and linked[parent]
    for element, text, _ in sequence:
        if text is not None and not linked[element]:
            own[scope[element]] += len(text.split())
    words, inner = own[:], {}
    for i in range(n - 1, 0, -1):
        if rules[i] == "part":
            outer = scope[elements[i][1]]
            words[outer] += words[i]
            inner.setdefault(outer, []).append(i)

    kept, at = {0}, 0
    while at in inner:
        whole = max(inner[at], key=lambda i: words[i])
        has_articles = articles[0] and articles[whole] == articles[0]
        if own[at] >= (words[whole] if has_articles else TEXT_WORDS):
            break
        kept.add(whole)
        at = whole
    settled: list = []
    for i, (tag, parent, _) in enumerate(elements):
        dropped = bool(rules[i]) and i not in kept
        settled.append((tag, parent, dropped or parent >= 0 and settled[parent][2]))
    return settled


def read_page(html: str) -> tuple[list, list]:
    """The page's elements as (tag, parent, dropped) and its sequence of
    (element, text, block): a text with its block's number, or a tag as None.
    """
    elements = [("html", -1, "")]
    sequence: list = []
    stack, block, at = [0], 0, 0

    def add_text(start: int, end: int) -> None:
        if start < end:
            sequence.append((stack[-1], unescape(html[start:end]), block))

    m = _TOKEN.search(html)
    while m:
        add_text(at, m.start())
        at = m.end()
        tag = (m[2] or "").lower()
        if tag and tag not in INLINE and tag != "br":
            block += 1
        if tag == "br":
            sequence.append((stack[-1], " ", block))
        elif m[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]][0] == tag:
                    sequence.append((stack[depth], None, block))
                    del stack[depth:]
                    break
        elif tag:
            if tag in CLOSES_P or tag in SIBLINGS:
                _close_implied(elements, stack, tag)
            parent = stack[-1]
            elements.append((tag, parent, _drop_rule(tag, m[3])))
            sequence.append((len(elements) - 1, None, block))
            if tag in RAW:
                end = re.compile(rf"</{tag}\b", re.I).search(html, at)
                at = end.start() if end else len(html)
                stack.append(len(elements) - 1)
            elif tag not in VOID and not m[3].endswith("/>"):
                stack.append(len(elements) - 1)
        m = _TOKEN.search(html, at)
    add_text(at, len(html))
    return _settle_dropped(elements, sequence), sequence


def _close_implied(elements: list, stack: list, tag: str) -> None:
    """Close the paragraph or list item that a new block ends."""
    ends = SIBLINGS.get(tag, {"p"})
    for depth in range(len(stack) - 1, 0, -1):
        open_tag = elements[stack[depth]][0]
        if open_tag in ends:
            del stack[depth:]
            return
        if open_tag not in INLINE and open_tag != "p":
            return


def _place(elements: list, element: int) -> str:
    """Where a word stands: its block's tag, whether in a link or a dropped part."""
    dropped, link = elements[element][2], False
    while elements[element][0] in INLINE:
        link |= elements[element][0] == "a"
        element = elements[element][1]
    return f"{'-' if dropped else ''}{elements[element][0]}{' a' if link else ''}"


def _count_places(html: str) -> Iterator[tuple[str, bool, int]]:
    """(place or tag, inside the marked article, count) of a page that marks one."""
    elements, sequence = read_page(html)
    inside: list[bool] = []
    for tag, parent, _ in elements:
        inside.append(tag in ("article", "main") or parent >= 0 and inside[parent])
    if any(inside):
        for element, text, _ in sequence:
            if text is None:
                yield f"<{elements[element][0]}>", inside[element], 1
            elif n := len(text.split()):
                yield _place(elements, element), inside[element], n


def learn_weights(pages: DataFrame, max_pages: int = 5000) -> dict[str, float]:
    """Log-odds of places and tags to lie in an article, from about
    ``max_pages`` pages with an ``<article>`` or ``<main>`` element; a hash of
    the page picks them.  Tags never score above -0.05.  Without such pages
    the result is empty and default scores apply."""
    marked = pages.select("html").where(F.lower("html").rlike("<(article|main)"))
    share = min(1.0, max_pages / max(1, marked.count()))
    picked = marked.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r for html in batch["html"] for r in _count_places(html)]
            frame = pd.DataFrame(rows, columns=["place", "inside", "n"])
            yield frame.groupby(["place", "inside"], as_index=False).sum()

    counts = (picked.mapInPandas(count, "place string, inside boolean, n long")
              .groupBy("place").agg(F.sum(F.when(F.col("inside"), F.col("n"))).alias("n_in"),
                                    F.sum(F.when(~F.col("inside"), F.col("n"))).alias("n_out"))
              .where(F.coalesce("n_in", F.lit(0)) + F.coalesce("n_out", F.lit(0)) >= 5))
    weights = {}
    for place, n_in, n_out in counts.toLocalIterator():
        odds = max(-3.0, min(3.0, math.log(((n_in or 0) + 1) / ((n_out or 0) + 1))))
        weights[place] = min(-0.05, odds / 10) if place.startswith("<") else odds
    return weights


def _best_run(scores: list[float]) -> tuple[int, int]:
    """First and last position of the contiguous run with the largest sum."""
    best, first, last, total, start = 0.0, 0, -1, 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, first, last = total, start, i
    return first, last


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    elements, sequence = read_page(html or "")
    scores = []
    for element, text, _ in sequence:
        if text is None:
            scores.append(weights.get(f"<{elements[element][0]}>", -0.1))
        else:
            place = _place(elements, element)
            scores.append(len(text.split()) * weights.get(place, -1.0 if place[0] == "-"
                                                           or place.endswith(" a") else 1.0))
    first, last = _best_run(scores)
    if last < first:
        return ""

    def path(element: int) -> list[int]:
        up = []
        while element >= 0:
            up.append(element)
            element = elements[element][1]
        return up[::-1]

    common = [a for a, b in zip(path(sequence[first][0]), path(sequence[last][0])) if a == b]
    while len(common) > 1 and elements[common[-1]][0] not in CONTAINERS:
        common.pop()
    marked = [e for e in common if elements[e][0] in ("article", "main")]
    root = marked[-1] if marked else common[-1]

    within = [False] * len(elements)
    for i, (_, parent, _) in enumerate(elements):
        within[i] = i == root or parent >= 0 and within[parent]
    blocks: dict[int, list[str]] = {}
    for element, text, block in sequence:
        if text is not None and within[element] and not elements[element][2]:
            blocks.setdefault(block, []).append(text)
    if not marked:                                 # the container may hold menus beside the run
        said = {block for element, text, block in sequence
                if text and text.strip() and not _place(elements, element).endswith(" a")}
        blocks = {block: parts for block, parts in blocks.items()
                  if block in said or sequence[first][2] <= block <= sequence[last][2]}
    lines = [line for parts in blocks.values() if (line := " ".join("".join(parts).split()))]
    if not marked and len(lines) > 1 and _RIGHTS.match(lines[-1]):
        lines.pop()
    return "\n".join(lines)


def article_text(weights: dict[str, float], html):
    """Column: the main text of an html column; null and empty pages have an
    empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, weights)).astype(object)

    return extract(html)
