"""Main text of web pages by a maximum-scoring run of words and tags.

Words raise the score and tags lower it; how much follows from pages that mark their article.
One scan finds the run of highest score. The innermost element that holds all of it, or the
marked article around that, is the content; its blocks make the text, without elements that
are never part of an article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About how many different pages the weights are fitted on.
TRAIN_PAGES = 300
TRAIN_CHARS = 200_000
#: Weights before any labelled page was seen: a word, a word in a link, a tag.
DEFAULT_WEIGHTS = {"word": 1.0, "link": -1.0, "tag": -2.0}

# A comment, an element whose content is no markup, or a tag. Quotes count only after "=", where they may hold ">".
# One that is cut off reaches to the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template|iframe|svg|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr input label picture source area map object".split())
VOID = frozenset("br hr img input meta link source wbr area base col embed track".split())
#: Elements that hold no part of an article.
OUTSIDE = frozenset("nav header footer aside form menu dialog head button select".split())
OUTSIDE_ROLES = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|dialog|menu|alert)", re.I)
NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Words in class names and ids that mark such elements too.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|"
    r"aside|rail|widgets?|comments?|disqus|replies|cookies?|consent|notices?|gdpr|newsletter|subscribe|signup|share|sharing|social|related|popup|modal)"
    r"(?=$|[\s_-])", re.I)
#: Elements that can hold a whole article, or something beside one.
HOLDERS = frozenset("html body main article section div td".split())
#: Elements that a new one of the same kind, or another block after a paragraph, ends.
SELF_CLOSING = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
                "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


def _outside(name: str, attributes: str) -> bool:
    if name in OUTSIDE:
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    return bool(OUTSIDE_ROLES.search(attributes)) or any(OUTSIDE_NAMES.search("".join(found)) for found in NAMES.findall(attributes))


class Page:
    """A page's blocks of text, each with the elements around it."""

    def __init__(self, html: str):
        #: For each element: parent, name, and whether it is outside any article.
        self.elements: list[tuple[int, str, bool]] = [(-1, "", False)]
        #: For each block: element, text, words, words in links, tags since the block before.
        self.blocks: list[tuple[int, str, int, int, int]] = []
        element, links, tags, linked, parts = 0, 0, 0, 0, []
        #: How many elements of each name are open, so that a closing tag without one costs nothing.
        open_names: Counter = Counter()

        def close_block() -> None:
            nonlocal tags, linked
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                words = text.count(" ") + 1
                self.blocks.append((element, text, words, min(linked, words), tags))
                tags = 0
            linked = 0

        at = 0
        for markup in MARKUP.finditer(html):
            if markup.start() > at:
                text = html[at:markup.start()]
                text = unescape(text) if "&" in text else text
                parts.append(text)
                linked += len(text.split()) if links else 0
            at = markup.end()
            name = markup[3]
            if name is None:
                continue
            name, closing = name.lower(), bool(markup[2])
            tags += 1
            if name == "br":
                parts.append("\n")
                continue
            if name == "a":
                links = 0 if closing else 1
            if name in INLINE and not (markup[4] and name == "span" and _outside(name, markup[4])):
                continue
            close_block()
            if closing:
                while open_names[name]:
                    element, ended = self.elements[element][:2]
                    open_names[ended] -= 1
                    if ended == name:
                        break
            elif name not in VOID:
                ended = SELF_CLOSING.get(name, {"p"})
                while self.elements[element][1] in ended:
                    open_names[self.elements[element][1]] -= 1
                    element = self.elements[element][0]
                self.elements.append((element, name, self.elements[element][2] or _outside(name, markup[4])))
                open_names[name] += 1
                element = len(self.elements) - 1
        parts.append(unescape(html[at:]))
        close_block()
        #: The last element inside each one: elements are numbered in page order, so those inside one follow it.
        self.last = list(range(len(self.elements)))
        for i in range(len(self.elements) - 1, 0, -1):
            parent = self.elements[i][0]
            self.last[parent] = max(self.last[parent], self.last[i])

    def within(self, element: int, holder: int) -> bool:
        return holder <= element <= self.last[holder]

    def link_lists(self, content: int, blocks: list, run: list) -> set[int]:
        """Of ``blocks``, the elements that lie in a part of ``content`` which holds nothing of the run and mostly links."""
        part = {content: content}  # the outermost holder below the content that an element lies in
        for i in range(content + 1, self.last[content] + 1):
            above = part[self.elements[i][0]]
            part[i] = i if above == content and self.elements[i][1] in HOLDERS else above
        words: Counter = Counter()
        for element, _, count, linked, _ in blocks:
            words[part[element]] += 2 * linked - count
        kept = {part[block[0]] for block in run} | {content}
        return {block[0] for block in blocks if words[part[block[0]]] > 0 and part[block[0]] not in kept}

    def text(self, weights: dict[str, float]) -> str:
        """Blocks of the content element, joined by empty lines."""
        inside = [b for b in self.blocks if not self.elements[b[0]][2]]
        gains = [(words - linked) * weights["word"] + linked * weights["link"] for _, _, words, linked, _ in inside]
        best, begin, end, run, start = 0.0, 0, 0, 0.0, 0
        for i, (block, gain) in enumerate(zip(inside, gains, strict=True)):
            run += block[4] * weights["tag"]
            if run <= 0:
                run, start = 0.0, i
            run += gain
            if run > best:
                best, begin, end = run, start, i + 1
        if end == 0:
            return ""
        # Paragraphs, headings and the like are blocks of a content, never the whole of it.
        content, furthest = min(b[0] for b in inside[begin:end]), max(b[0] for b in inside[begin:end])
        while content > 0 and (self.last[content] < furthest or self.elements[content][1] not in HOLDERS):
            content = self.elements[content][0]
        around = content
        while around > 0 and self.elements[around][1] != "article":
            around = self.elements[around][0]
        blocks = [b for b in inside if self.within(b[0], around if around > 0 else content)]
        beside = set() if around > 0 else self.link_lists(content, blocks, inside[begin:end])
        return "\n\n".join(b[1] for b in blocks if b[0] not in beside)


def fit_weights(pages: list[str]) -> dict[str, float]:
    """Weights from pages that mark their article: how much likelier words and tags are inside than outside it."""
    seen = {True: Counter({"word": 1, "link": 1, "tag": 1}), False: Counter({"word": 1, "link": 1, "tag": 1})}
    labelled = 0
    for html in pages:
        page = Page(html)
        articles = [i for i, (_, name, _) in enumerate(page.elements) if name == "article"]
        if len(articles) != 1:
            continue
        labelled += 1
        for element, _, words, linked, tags in page.blocks:
            seen[page.within(element, articles[0])].update({"word": words - linked, "link": linked, "tag": tags})
    if not labelled:
        return DEFAULT_WEIGHTS
    total = {inside: sum(counts.values()) for inside, counts in seen.items()}
    odds = {kind: math.log(seen[True][kind] / total[True] / (seen[False][kind] / total[False])) for kind in DEFAULT_WEIGHTS}
    return {"word": max(odds["word"], 0.1), "link": min(odds["link"], -0.1), "tag": min(odds["tag"], -0.1)}


def fit(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """Weights from about TRAIN_PAGES different pages of at most TRAIN_CHARS characters, those of the lowest hashes."""
    known = pages.select(F.col(html).alias("html")).where(F.length("html").between(1, TRAIN_CHARS)) \
        .select(F.xxhash64("html").alias("order"), "html")
    different = known.agg(F.approx_count_distinct("order", 0.02)).first()[0]
    highest = -2**63 + 2**64 * TRAIN_PAGES // max(different, TRAIN_PAGES)
    # Copies of a page meet before they are sent, so the Spark driver gets one of each.
    chosen = known.where(F.col("order") <= min(highest, 2**63 - 1)).groupBy("order").agg(F.min("html").alias("html"))
    return fit_weights([row["html"] for row in chosen.orderBy("order").collect()])


def main_text(html: Column, weights: dict[str, float]) -> Column:
    """The main text of each whole page; null, empty and textless pages give an empty one."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([Page(page).text(weights) if page else "" for page in batch], dtype=object)

    return extract(html)
