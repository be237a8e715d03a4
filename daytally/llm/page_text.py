"""Main text of web pages, by two passes of rules over their blocks.

A block is the text between two tags that break the line. The first pass
decides what it can: furniture is what stands in menus, footers, adverts and
the like, or consists of links; text is what is long and has the function words
of prose. The second pass gives each block left over, such as a heading or a
short paragraph, the label of the nearest decided block of its part of the
page. The article and the rest of the page are separate parts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a all an and are as at be but by can for from has have he her his i if in is it not of on or she that the their
    they this to was we were which who will with you
    aber als am auch auf aus bei bin das dass dem den der des die durch ein eine einen einer er es für hat ich ihr im
    ist mit nach nicht noch oder sein sich sie sind so über um und von war wie wir zu zum zur
    au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous ou où par pas plus
    pour qui que sa se ses son sur un une vous
    al con del donde el ella esta este fue las lo los más muy no para pero por se sin su sus también una y
    """.split()
)

# A block of this many characters with this share of function words reads as prose.
PROSE_CHARS = 70
STOP_SHARE = 0.25
# A block with more than this share of its characters in links is a menu, if it has several links or is an item of a list.
LINK_SHARE = 0.5

# Elements whose content is no text of the page.
UNSEEN = "script|style|noscript|template|svg|iframe|textarea|title"
# Elements that break the line.
BREAKING = frozenset(
    """
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section select summary
    table tbody td tfoot th thead tr ul
    """.split()
)
ITEMS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}}
ARTICLE = frozenset({"article", "main"})
FURNITURE = frozenset({"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "search", "select"})
FURNITURE_ROLES = frozenset({"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "navigation", "search"})
# Names of classes and ids, split into words, that mark furniture. An article inside lifts the mark ...
FURNITURE_NAMES = frozenset(
    """
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor
    sponsored subscribe toolbar widget
    """.split()
)
# ... but not this one: comments are often marked up as small articles.
COMMENT_NAMES = frozenset({"comment", "comments", "disqus", "replies", "respond"})
# Classes such as has-sidebar or no-comments speak of the whole page.
DESCRIBING = frozenset({"has", "no", "with", "without"})

MARKUP = re.compile(
    rf"""
    <!--(?:.*?-->|.*)                                                    # a comment; one left open runs to the end
    | <(?P<unseen>{UNSEEN})(?=[\s/>])[^>]*+(?:(?<=/)>|>.*?(?:</(?P=unseen)\s*>|\Z)|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | <[/!?a-z][^>]*+(?:>|\Z)                                            # declarations and broken tags
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden|style)(?![\w-])(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """A piece of text without line breaks, and where it stands."""

    in_article: bool
    furniture: bool
    item: bool
    pieces: list[str] = field(default_factory=list)
    links: int = 0
    link_chars: int = 0
    text: str = ""

    def label(self) -> bool | None:
        """True for text, False for furniture, None if the block alone doesn't tell."""
        if self.furniture:
            return False
        if self.link_chars > LINK_SHARE * len(self.text) and (self.links > 1 or self.item):
            return False
        if len(self.text) >= PROSE_CHARS:
            words = WORD.findall(self.text.lower())
            if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) > 0:
                return True
        return None


@dataclass
class Element:
    """An open element that breaks the line."""

    tag: str
    article: bool
    # Marked as furniture by its kind, by being a list of comments, or by another name.
    furniture: bool
    named: bool


def names_of(attributes: str) -> tuple[set[str], bool]:
    """Words in the class and id of an element, and whether it is furniture by role or not shown."""
    words: set[str] = set()
    hidden = False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id"):
            for part in map(WORD.findall, value.split()):
                if part and part[0] not in DESCRIBING:
                    words.update(part)
        else:
            hidden |= name == "hidden" or (value in FURNITURE_ROLES if name == "role" else bool(INVISIBLE.search(value)))
    return words, hidden


def opened(tag: str, attributes: str, in_article: bool) -> Element:
    article = tag in ARTICLE
    furniture = tag in FURNITURE or (tag == "header" and not in_article)
    if not attributes or tag in ("html", "body"):
        return Element(tag, article, furniture, False)
    words, hidden = names_of(attributes)
    # An article may say that it has comments; one that is a comment says so in the singular.
    comments = "comment" in words if article else not words.isdisjoint(COMMENT_NAMES)
    return Element(tag, article, furniture or hidden or comments, tag != "main" and not words.isdisjoint(FURNITURE_NAMES))


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page that hold any text, in order."""
    blocks: list[Block] = []
    path: list[Element] = []
    # Open elements by tag, and how many of them are an article, furniture or named like it.
    counts: Counter[str] = Counter()
    block = Block(False, False, False)
    in_link = False

    def close(depth: int) -> None:
        while len(path) > depth:
            count(path.pop(), -1)

    def count(element: Element, step: int) -> None:
        counts[element.tag] += step
        counts["*article"] += step * element.article
        counts["*furniture"] += step * element.furniture
        counts["*named"] += step * element.named

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            block.pieces.append(text)
            if in_link:
                block.link_chars += len(text.strip())

    def closes(tag: str) -> int | None:
        """Depth of the open element that a new ``tag`` ends: a paragraph, the head, or the item before it."""
        if path and path[-1].tag in ("p", "head"):
            return len(path) - 1
        if tag in ITEMS and counts[tag]:
            for depth in range(len(path) - 1, -1, -1):
                if path[depth].tag in ITEMS[tag]:
                    return None
                if path[depth].tag == tag:
                    return depth
        return None

    at = 0
    for mark in MARKUP.finditer(html):
        add(html[at : mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            in_link = not mark["end"]
            block.links += in_link
        elif tag == "br":
            block.pieces.append(" ")
        if tag not in BREAKING:
            continue
        if mark["end"]:
            if counts[tag]:
                while path[-1].tag != tag:
                    close(len(path) - 1)
                close(len(path) - 1)
        else:
            while (depth := closes(tag)) is not None:
                close(depth)
            element = opened(tag, mark["attributes"], counts["*article"] > 0)
            if element.article and not element.furniture and counts["*named"]:
                for outer in path:
                    outer.named = False
                counts["*named"] = 0
            if tag != "hr":
                path.append(element)
                count(element, 1)
        blocks.append(block)
        block = Block(
            counts["*article"] > 0,
            counts["*furniture"] + counts["*named"] > 0,
            any(counts[item] > 0 for item in ITEMS),
        )
    add(html[at:])
    blocks.append(block)
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [block for block in blocks if block.text]


def inherited(labels: list[bool | None], default: bool) -> list[bool]:
    """Every open label taken from the nearest decided one, text before furniture at equal distance."""
    decided = [i for i, label in enumerate(labels) if label is not None]
    if not decided:
        return [default] * len(labels)
    out = []
    for i, label in enumerate(labels):
        if label is None:
            k = bisect_left(decided, i)
            near = decided[max(k - 1, 0) : k + 1]
            least = min(abs(i - j) for j in near)
            label = any(labels[j] for j in near if abs(i - j) == least)
        out.append(label)
    return out


def main_text(html: str | None) -> str:
    """The text blocks of a page in order, one per line.

    Blocks of an article that stand in its menus, adverts or comments don't count
    as neighbours of the others. Where nothing else decides, the article is text.
    The rest of a page is text only if the page has no article with any.
    """
    blocks = blocks_of(html or "")
    for in_article in (True, False):
        part = [b for b in blocks if b.in_article == in_article and not (in_article and b.furniture)]
        kept = inherited([b.label() for b in part], default=True)
        text = [b.text for b, keep in zip(part, kept) if keep]
        if text:
            return "\n".join(text)
    return ""


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; an earlier column of that name is replaced.

    NULL, empty and textless pages get an empty text. Equal pages get equal
    texts, an empty table stays empty, and no page is cut, however long it is.
    """

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    return pages.withColumn("text", texts(F.col(html).cast("string")))
