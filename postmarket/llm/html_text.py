"""The main text of a web page by the distribution of text over its lines.

Markup is stripped into one line per block. Lines inside menus, footers, adverts and other
page furniture weigh nothing, other lines weigh the text they hold outside links. Sums over
a sliding window of lines surge where the article begins and dive where it ends; all text
between those points but furniture is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column, functions as F

#: Elements whose content is never shown as text. That of the raw ones has no markup and ends only at their end tag.
RAW = frozenset("script style title textarea iframe".split())
HIDDEN = RAW | frozenset("noscript template svg math object canvas audio video select".split())
#: Elements that frame a page rather than tell its story.
FURNITURE = frozenset("nav header footer aside form menu dialog button fieldset".split())
#: Words in class, id or role that mark furniture built from plain elements.
FURNITURE_WORDS = frozenset(
    "nav navbar navigation menu header masthead footer sidebar aside widget ad ads advert adverts advertisement banner "
    "sponsor sponsored promo promotion cookie cookies consent gdpr notice alert popup modal overlay comment comments "
    "commentlist disqus reply replies share sharing social related recommended breadcrumb breadcrumbs pagination pager newsletter "
    "subscribe subscription signup login search form toolbar contentinfo complementary".split())
#: A class, id or role of this form names remarks or teasers, which may be article elements of their own.
OTHER_STORIES = re.compile(r"""(?!(?:no|has|with|without|hide|show)[-_]) (?:[a-z0-9]+[-_]+)*
                               (?:comments?|disqus|reply|replies|related|recommended)
                               (?:[-_]*(?:area|articles?|body|box|container|content|feed|items?|list|news|posts?|section|stories|thread|wrap|wrapper))*
                               (?:[-_]*[0-9]+)?""", re.X)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
STORY = frozenset(("article", "main"))

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HEAD_CONTENT = frozenset("base link meta title style script noscript template".split())
CELLS = frozenset("table caption td th".split())
LISTS = CELLS | frozenset("ul ol menu dl".split())
#: Start tags before which HTML ends an open paragraph, and what ends other elements: (elements, where the search stops).
ENDS_PARAGRAPH = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form header "
    "hgroup hr li main menu nav ol p pre search section summary table ul".split())
ENDS = {
    "li": (("li",), LISTS), "dt": (("dt", "dd"), LISTS), "dd": (("dt", "dd"), LISTS), "button": (("button",), CELLS),
    "td": (("td", "th", "caption"), ("table",)), "th": (("td", "th", "caption"), ("table",)), "tr": (("tr", "caption"), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "tr", "caption"), ("table",))),
    "rt": (("rt", "rp"), ("ruby",)), "rp": (("rt", "rp"), ("ruby",)),
}

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^<>])*+)>""", re.S)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")

#: Lines in a window, and the text a window needs for a surge where the page names no article.
WINDOW_LINES = 3
SURGE_CHARS = 80


def _is_marked(tag: str, attributes: str) -> bool:
    """Whether a word in class, id or role marks the element as furniture."""
    if not attributes or tag in ("html", "head", "body", "a"):
        return False
    return any(not FURNITURE_WORDS.isdisjoint(WORDS.findall("".join(found).lower())) for found in LABELS.findall(attributes))


def _names_other_stories(attributes: str) -> bool:
    return any(OTHER_STORIES.fullmatch(label) for found in LABELS.findall(attributes) for label in "".join(found).lower().split())


@dataclass
class _Mark:
    """An element that a word marks as furniture."""

    around: int | None     # the marked element around it
    other: bool            # named as remarks or teasers
    story: bool = False    # is or holds an article or main element
    own: int = 0           # characters outside links and furniture elements


@dataclass
class _Line:
    text: str
    own: int            # characters outside links
    story: bool         # inside an article or main element
    heading: bool
    framed: bool        # inside a furniture element
    mark: int | None    # the innermost marked element around it


class _Open:
    """The open elements of a page, which end where HTML ends them, with or without an end tag."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int | None]] = []  # with the marked element around each
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.frames: list[int] = []
        self.hidden = 0
        self.mark: int | None = None

    def last(self, tags: Iterable[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def push(self, tag: str, mark: int | None) -> None:
        at = len(self.stack)
        self.stack.append((tag, self.mark))
        self.places[tag].append(at)
        if tag not in INLINE:
            self.blocks.append(at)
        if tag in FURNITURE:
            self.frames.append(at)
        self.hidden += tag in HIDDEN
        self.mark = self.mark if mark is None else mark

    def end(self, at: int) -> None:
        """End the element at this place and all in it."""
        while len(self.stack) > at:
            tag, self.mark = self.stack.pop()
            self.places[tag].pop()
            self.hidden -= tag in HIDDEN
            for places in (self.blocks, self.frames):
                if places and places[-1] == len(self.stack):
                    places.pop()

    def end_before(self, tag: str) -> None:
        """End what the start tag of a block ends."""
        if tag not in HEAD_CONTENT:
            self.end(min((self.places[t][0] for t in ("head", "title") if self.places.get(t)), default=len(self.stack)))
        if tag in ENDS_PARAGRAPH:
            drawing = self.last(("svg", "math"))
            if drawing > self.last(("foreignobject", "desc", "annotation-xml")):
                self.end(drawing)
            paragraph = self.last(("p",))
            if paragraph > self.last(CELLS | {"button"}):
                self.end(paragraph)
        if tag in HEADINGS and self.stack and self.stack[-1][0] in HEADINGS:
            self.end(len(self.stack) - 1)
        ended, stops = ENDS.get(tag, ((), ()))
        stop = self.last(stops)
        places = [self.places[t][-1] for t in ended if self.places[t] and self.places[t][-1] > stop]
        if places:
            self.end(min(places))

    def end_tag(self, tag: str) -> None:
        at = self.last(HEADINGS if tag in HEADINGS else (tag,))
        if tag in INLINE:
            stop = self.blocks[-1] if self.blocks else -1
        elif tag in ("table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"):
            stop = self.last(("table",))
        else:
            stop = self.last(LISTS if tag in ("li", "dt", "dd") else CELLS)
        if at >= max(stop, 0):
            self.end(at)


def _lines(html: str) -> tuple[list[_Line], list[_Mark]]:
    """The text of each block in page order, and the marked elements."""
    lines, marks, pieces, at, linked = [], [], [], 0, 0
    inside = 0         # open article and main elements
    link = False
    opened = _Open()

    def close_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            lines.append(_Line(text, max(0, len(text) - linked), inside > 0, opened.last(HEADINGS) >= 0, bool(opened.frames), opened.mark))
        pieces.clear()
        linked = 0

    size = len(html)
    while at < size:
        found = MARKUP.search(html, at)
        piece = html[at:found.start() if found else size]
        if piece and not opened.hidden:
            pieces.append(piece)
            linked += len(piece) if link else 0
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        closing = bool(found[1])
        if tag == "a":
            link = not closing
            continue
        marked = not closing and _is_marked(tag, found[3])
        if tag in INLINE:
            if marked:
                close_line()
                marks.append(_Mark(opened.mark, _names_other_stories(found[3])))
                opened.push(tag, len(marks) - 1)
            elif opened.mark is not None and tag not in VOID:
                if not closing:
                    opened.push(tag, None)
                elif opened.places[tag]:
                    if opened.stack[opened.places[tag][-1]][1] != opened.mark:
                        close_line()
                    opened.end_tag(tag)
            continue
        close_line()
        if closing:
            opened.end_tag(tag)
            inside = max(0, inside - (tag in STORY))
            continue
        opened.end_before(tag)
        if tag in VOID or tag in ("html", "body") or tag in ("svg", "math") and found[3].endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            if end or tag != "title":
                at = end.end() if end else size
                continue
        if tag in STORY and not opened.hidden:
            inside += 1
            if not opened.places["aside"] and not (marked and _names_other_stories(found[3])):
                opened.frames.clear()  # the frame was never closed
        if marked:
            marks.append(_Mark(opened.mark, _names_other_stories(found[3])))
        opened.push(tag, len(marks) - 1 if marked else None)
        if tag in STORY and opened.mark is not None:
            marks[opened.mark].story = True
    close_line()
    return lines, marks


def _shown(lines: list[_Line], marks: list[_Mark]) -> list[bool]:
    """Which lines are outside furniture.

    A word alone doesn't make furniture of an element that is or holds an article or main element, or
    holds most of the page's text: it may describe a layout or a topic. Remarks and teasers are
    furniture all the same where the page has a story, or enough text for one, besides them.
    """
    others = []
    for mark in marks:  # outer ones come first
        others.append(mark.other or mark.around is not None and others[mark.around])
    for line in lines:
        if line.mark is not None and not line.framed:
            marks[line.mark].own += line.own
    for mark in reversed(marks):
        if mark.around is not None:
            marks[mark.around].own += mark.own
            marks[mark.around].story |= mark.story
    page = sum(line.own for line in lines if not line.framed)
    rest = [line for line in lines if not line.framed and (line.mark is None or not others[line.mark])]
    besides = any(line.own and line.story for line in rest) or sum(line.own for line in rest) >= SURGE_CHARS
    kept = []
    for mark in marks:
        kept.append((mark.story or 2 * mark.own > page) and not (mark.other and besides) and (mark.around is None or kept[mark.around]))
    return [not line.framed and (line.mark is None or kept[line.mark]) for line in lines]


def _span(lines: list[_Line], own: list[int]) -> tuple[int, int]:
    """From the first surge to the last dive, as (first line, line after the last)."""
    windows = [sum(own[i:i + WINDOW_LINES]) for i in range(len(own))]
    surge = max(1, min(SURGE_CHARS, max(windows, default=0)))
    surges = [i for i, chars in enumerate(windows) if chars >= surge]
    if not surges:
        return 0, 0
    start, end = surges[0], min(len(own), surges[-1] + WINDOW_LINES)
    while not own[start]:
        start += 1
    while start and lines[start - 1].heading:
        start -= 1
    while not own[end - 1]:
        end -= 1
    while end < len(own) and own[end]:
        end += 1
    return start, end


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by one blank; empty if there is none.

    It goes from the first window with ``SURGE_CHARS`` characters outside links, and the headings
    before it, to the line without such text after the last one; a page with less text than that
    keeps what it has. Where the page has an article or main element with text, only lines inside
    it weigh anything, and all of it around the surges is kept. Everything in between but
    furniture is kept, links too.
    """
    lines, marks = _lines(html or "")
    shown = _shown(lines, marks)
    own = [line.own if kept else 0 for line, kept in zip(lines, shown)]
    if any(line.story and kept for line, kept in zip(lines, shown)) and (not any(own) or any(chars for chars, line in zip(own, lines) if line.story)):
        shown = [line.story and kept for line, kept in zip(lines, shown)]
        # Links count where the article holds nothing else.
        weights = own if any(own) else [len(line.text) for line in lines]
        own = [chars if kept else 0 for chars, kept in zip(weights, shown)]
    start, end = _span(lines, own)
    while start and lines[start - 1].story:
        start -= 1
    while end < len(lines) and lines[end].story:
        end += 1
    return " ".join(line.text for line, kept in zip(lines[start:end], shown[start:end]) if kept)


def extracted_text(html: Column) -> Column:
    """``main_text`` of a string column; null gives the empty text."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extracted(F.coalesce(html, F.lit("")))
