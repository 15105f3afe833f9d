"""Main text of web pages: the region of a page that scores highest.

A page is read as a sequence of words and tags. Words score positive and tags, links and words outside an article
that the page marks negative, with weights learnt from the pages that mark their article themselves. One linear scan
finds the contiguous region with the highest sum, and its blocks are the text. Parts that are never article text
(menus, adverts, forms, reader comments and the like) neither score nor appear, so they don't cut an article in two.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a raw-text element with its content, a tag, or text. A tag without an end takes in all that follows, as in
#: browsers, so no part of a page is read twice.
_INSIDE = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b{_INSIDE}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_INSIDE})(?:>|\Z|[\"'][^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)|([^<]+|<)", re.S | re.I)
_ATTRIBUTE = re.compile(r"(?<![^\s\"'])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME = re.compile("[a-z]{2,}")

#: Elements without content, and elements that flow within a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
#: HTML's own elements, old ones included; all others count as "tag".
TAGS = frozenset("a abbr acronym address applet area article aside audio b base basefont bdi bdo bgsound big blink blockquote "
                 "body br button canvas caption center cite code col colgroup data datalist dd del details dfn dialog dir div "
                 "dl dt em embed fieldset figcaption figure font footer form frame frameset h1 h2 h3 h4 h5 h6 head header "
                 "hgroup hr html i iframe img input ins kbd label legend li link main map mark marquee menu meta meter nav "
                 "nobr noframes object ol optgroup option output p param picture pre progress q rp rt ruby s samp search "
                 "section select slot small source span strike strong sub summary sup table tbody td tfoot th thead time tr "
                 "track tt u ul var video wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(["article", "main"])
#: Elements that don't hold article text, and words of which a class, id or role is made that says the same.
ASIDE = frozenset("nav footer aside form select button dialog menu header".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie "
                        "cookies consent notice notices notification alert popup modal overlay comment comments reply "
                        "replies disqus respond sidebar aside complementary nav navbar navigation menu breadcrumb "
                        "breadcrumbs pagination footer contentinfo header masthead share sharing social related "
                        "recommended newsletter subscribe subscription signup login search form".split())
#: Words that such a name may hold besides: "site-footer" and "related-posts" are asides, "has-sidebar" and "related-work" not.
FILLERS = frozenset("area article articles bar block blog body bottom box button buttons col column container content desktop "
                    "entry global group icons inner items left links list main message mobile outer page panel post posts "
                    "primary right secondary section site slot stories story text thread title top unit widget widgets "
                    "wrap wrapper".split())
#: Parts of a page whose header holds their title.
TITLED = frozenset("article blog content entry page post section story".split())
#: Marks that pages also put on the element around everything, and names of what readers write.
WRAPPERS = frozenset("banner form header menu modal nav navbar overlay popup search sidebar".split())
READERS = frozenset("comment comments reply replies disqus respond".split())
#: Weights for corpora in which no page marks its article.
DEFAULT_WEIGHTS = {"word": 1.0, "linked word": -1.0, "tag": -0.2}
#: Added to the share of a kind inside and outside articles: kinds rarer than this on both sides say little.
LEAST_SHARE = 0.01


class Element(NamedTuple):
    """An article or a possible aside; ``mark`` is why it may be one: names, or its tag."""

    name: str
    outer: int
    mark: frozenset[str]


class Page:
    """The words and tags of a page, with what is known about the place of each."""

    def __init__(self, html: str):
        self.kinds: list[str] = []  # "word", "linked word", a tag's name or "tag"
        self.counts: list[int] = []
        self.texts: list[str | None] = []  # None for tags
        places: list[int] = []  # the innermost such element of each item
        self.elements = [Element("", -1, frozenset())]
        self.in_article = [False]
        stack: list[tuple[str, int, bool]] = []  # name, outer element, inside a link
        unclosed: Counter = Counter()  # names in the stack
        inner, linked = 0, False
        for match in _TOKEN.finditer(html):
            raw, closing, name, attributes, text = match.groups()
            if text is not None:
                self._add("linked word" if linked else "word", len(text.split()), text)
                places.append(inner)
                continue
            if name is None:
                continue
            name = name.lower()
            if closing:
                last = "" if unclosed[name] else name
                while last != name:
                    last, inner, linked = stack.pop()
                    unclosed[last] -= 1
            elif name not in VOID and not attributes.endswith("/"):
                stack.append((name, inner, linked))
                unclosed[name] += 1
                linked = linked or name == "a"
                mark = self._mark(name, attributes, self.in_article[inner])
                if mark or name in ARTICLES:
                    self.elements.append(Element(name, inner, mark))
                    self.in_article.append(self.in_article[inner] or name in ARTICLES)
                    inner = len(self.elements) - 1
            self._add(name if name in TAGS else "tag", 1, None)
            places.append(inner)
        asides = self._asides(places)
        self.aside = [asides[place] for place in places]
        marked = any(inside and not aside for inside, aside in zip(self.in_article, asides, strict=True))
        self.outside = [marked and not self.in_article[place] for place in places]

    def _add(self, kind: str, count: int, text: str | None) -> None:
        self.kinds.append(kind)
        self.counts.append(count)
        self.texts.append(text)

    @staticmethod
    def _mark(name: str, attributes: str, in_article: bool) -> frozenset[str]:
        """The words that call an element an aside; empty if nothing does.

        Only whole names count. A heading's id repeats its text, so it says nothing; a header inside an article
        holds the article's title.
        """
        if name in ASIDE and not (name == "header" and in_article):
            return frozenset([name])
        if not attributes or name in ARTICLES or name in ("html", "body"):
            return frozenset()
        for attribute, *values in _ATTRIBUTE.findall(attributes):
            if attribute.lower() == "id" and name in HEADINGS:
                continue
            for value in "".join(values).lower().split():
                words = frozenset(_NAME.findall(value))
                said = words & ASIDE_NAMES
                if said and words <= ASIDE_NAMES | FILLERS and not ("header" in said and (in_article or words & TITLED)):
                    return said
        return frozenset()

    def _asides(self, places: list[int]) -> list[bool]:
        """Whether each element lies in an aside.

        Marks don't hold for the page's own article: the main element, or else the articles under the fewest
        marks, unless readers wrote them or more text stands free of marks. In pages without one, and inside
        it, a mark that wrappers bear too doesn't hold for an element with nearly all the text.
        """
        elements, size = self.elements, len(self.elements)
        words, free = [0] * size, [0] * size  # words outside links: all, and those under no further mark
        for place, kind, count in zip(places, self.kinds, self.counts, strict=True):
            if kind == "word":
                words[place] += count
        free[:] = words
        for place in range(size - 1, 0, -1):
            outer = elements[place].outer
            words[outer] += words[place]
            if not elements[place].mark:
                free[outer] += free[place]
        if not any(element.mark for element in elements):
            return [False] * size

        depths, readers, articles = [0] * size, [False] * size, {}
        for place, (name, outer, mark) in enumerate(elements[1:], 1):
            depths[place] = depths[outer] + bool(mark)
            readers[place] = readers[outer] or bool(mark & READERS)
            if name in ARTICLES and not self.in_article[outer] and words[place] and (name == "main" or not readers[place]):
                articles[place] = -1 if name == "main" else depths[place]
        least = min(articles.values(), default=0)
        own = {place for place, depth in articles.items() if depth == least}
        if least > 0 and sum(words[place] for place in own) <= free[0]:
            own = set()

        asides, unmarked = [False] * size, free[0]
        for place, (name, outer, mark) in enumerate(elements[1:], 1):
            asides[place] = asides[outer] and place not in own
            if mark and not asides[place]:
                wraps = (mark <= WRAPPERS and name not in ("nav", "menu") and (not own or self.in_article[place])
                         and 2 * words[place] > words[0] and words[place] > 3 * unmarked)
                asides[place] = not wraps
                unmarked += free[place] if wraps else 0
        return asides

    def label_counts(self) -> Counter:
        """How often each kind of item stands inside and outside the marked article; empty without one."""
        counts: Counter = Counter()
        if any(self.in_article):
            for kind, count, outside, aside in zip(self.kinds, self.counts, self.outside, self.aside, strict=True):
                counts[kind, not outside and not aside] += count
        return counts

    def scores(self, weights: dict[str, float]) -> list[float]:
        """What each item adds to a region; words outside the marked article count as linked ones."""
        other = weights["tag"]
        return [0.0 if aside else count * (weights["linked word"] if outside and kind == "word" else weights.get(kind, other))
                for kind, count, outside, aside in zip(self.kinds, self.counts, self.outside, self.aside, strict=True)]

    def main_text(self, weights: dict[str, float]) -> str:
        """The text of all blocks that the best region touches."""
        start, end = best_region(self.scores(weights))
        if start == end:
            return ""
        while start > 0 and self._within_block(start - 1):
            start -= 1
        while end < len(self.kinds) and self._within_block(end):
            end += 1
        parts = []
        for text, kind, aside in zip(self.texts[start:end], self.kinds[start:end], self.aside[start:end], strict=True):
            if text is None:
                if kind not in INLINE:
                    parts.append(" ")
            elif not aside:
                parts.append(unescape(text))
        return " ".join("".join(parts).split())

    def _within_block(self, item: int) -> bool:
        return not self.outside[item] and (self.texts[item] is not None or self.kinds[item] in INLINE)


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous items with the highest sum, in one pass; the first of equals, (0, 0) if none is above 0."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for place, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, place
        total += score
        if total > best:
            best, region = total, (start, place + 1)
    return region


def learn_weights(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """Weights from all pages that mark their article: log-odds of a kind inside against outside it.

    The odds compare shares, each raised by the same small share, so that they don't grow with the corpus.
    Words keep a positive weight and tags a negative one, whatever the counts say, but a tag costs at most a fifth of a word:
    lists belong to few articles and many menus, yet their words count. Only sums by kind leave
    the tasks; tags other than the hundred or so of HTML are summed as one.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: Counter = Counter()
        for batch in batches:
            for page in batch["html"].dropna():
                totals.update(Page(page).label_counts())
        yield pd.DataFrame([(kind, inside, times) for (kind, inside), times in totals.items()],
                           columns=["kind", "inside", "times"])

    counted = (pages.select(F.col(html).alias("html")).mapInPandas(count, "kind string, inside boolean, times long")
               .groupBy("kind").agg(F.sum(F.when(F.col("inside"), F.col("times")).otherwise(0)).alias("inside"),
                                    F.sum("times").alias("times")).collect())
    inside = sum(row["inside"] for row in counted)
    outside = sum(row["times"] for row in counted) - inside
    weights = dict(DEFAULT_WEIGHTS)
    if not inside or not outside:
        return weights
    for row in counted:
        odds = math.log2((row["inside"] / inside + LEAST_SHARE) / ((row["times"] - row["inside"]) / outside + LEAST_SHARE))
        weights[row["kind"]] = max(odds, 0.1) if row["kind"] == "word" else min(odds, -0.1)
    return {kind: weight if "word" in kind else max(weight, -weights["word"] / 5) for kind, weight in weights.items()}


def extract_main_text(pages: DataFrame, weights: dict[str, float], html: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of each page; empty for null or empty pages and those without words.

    White space inside a block becomes one space, and blocks are joined by one space in page order. An
    existing column named ``output`` is replaced; repeated rows are treated alike.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([Page(page).main_text(weights) if page else "" for page in batch], dtype="object")

    return pages.withColumn(output, extract(F.col(html)))
