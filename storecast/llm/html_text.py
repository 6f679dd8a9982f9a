"""Main text of web pages, chosen by how much text lines have for each tag.

The standard library's parser sends a page as events.  They are cut into lines at
block elements; each line has its text, its number of tags and the region it
stands in.  The ratio of characters to tags is smoothed over neighbouring lines
with a Gaussian kernel.  Lines whose own and smoothed ratio reach one standard
deviation of the page's smoothed ratios are content, and a region with such a
line is taken whole, so that short paragraphs between long ones stay.  So are the regions
between the first and the last content of the same parent.  ``article`` and ``main`` are
regions of their own; if one has content, regions outside of them don't count.

Left out whatever their ratio: scripts, styles, the page head, menus, headers,
footers, sidebars, forms, hidden parts, and elements whose class, id or role
names an advert, a notice, comments and the like.  Layouts wrap whole pages in
forms or in elements named after their sidebar, so ``main`` and ``article`` count
inside of those too.  An ``article`` in a named element may also be a teaser or a
comment: it is left out if its own name says so, and else is a region like others.
A page whose whole text stands in forms or named elements is judged by that text.
The head ends where content of the body starts, with or without its end tag.

Defined results: a null or empty page has the empty text; a page that breaks off
gives the text up to there; long pages are read whole.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from storecast.llm.text_columns import over_texts

SMOOTHING_LINES = 1.0
# Elements that don't end a line.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED = frozenset("head title script style noscript template svg math canvas iframe object nav header footer aside "
                    "menu button select textarea dialog".split())
# Elements and void elements that don't end the page head.
IN_HEAD = frozenset("html head title base link meta script style noscript template".split())
REGIONS = frozenset("article main div td body".split())
# Elements that are never left out for their class or id.
WHOLE_PAGE = frozenset("html body main article".split())
# Words in a class, id or role that mark what isn't part of an article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs header masthead footer contentinfo sidebar aside complementary widget related "
    "recommended share sharing social cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe "
    "subscription signup login search toolbar pagination pager comment comments disqus respond copyright".split())
# Words before a mark that make it a remark on the layout, as in "with-sidebar".
ABOUT_LAYOUT = frozenset("with has no without".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Whether and why text is left out; an article or main can stand in a form or a named element.
KEPT, IN_FORM, IN_NAMED, GONE = range(4)


def has_mark(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names what isn't part of an article."""
    names = (name for key, value in attrs if key in ("class", "id", "role") and value for name in value.split())
    for words in ([w.lower() for w in WORDS.findall(name)] for name in names):
        if any(w in MARKS and before not in ABOUT_LAYOUT for before, w in zip(["", *words], words)):
            return True
    return False


class LineParser(HTMLParser):
    """Collects the lines of one page: text, tags and region."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.set_aside: list[tuple[str, int, int]] = []  # lines in forms and named elements
        self.parents = {0: 0}
        self.undivided: set[int] = set()  # regions within article or main
        self.marked: set[int] = set()  # those of them that go before other regions
        self.open: list[tuple[str, int, int]] = [("", KEPT, 0)]  # tag, left out, region
        self.regions = 0
        self.pieces: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            lines = self.lines if self.open[-1][1] == KEPT else self.set_aside
            lines.append((text, self.tags, self.open[-1][2]))
            self.tags = 0
        self.pieces.clear()

    def left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in DROPPED:
            return GONE
        if tag in WHOLE_PAGE:
            return KEPT
        if any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs):
            return GONE
        return IN_NAMED if has_mark(attrs) else IN_FORM if tag == "form" else KEPT

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in VOID:
            return
        if tag not in INLINE and self.open[-1][0] == "p":
            self.open.pop()
        _, left_out, region = self.open[-1]
        starts = tag in ("article", "main") and region not in self.undivided and left_out < GONE
        goes_first = starts and (tag == "main" or left_out < IN_NAMED)
        if goes_first or starts and not has_mark(attrs):
            left_out = KEPT
        left_out = max(left_out, self.left_out(tag, attrs))
        if tag in REGIONS and region not in self.undivided:
            self.regions += 1
            self.parents[self.regions] = region
            region = self.regions
            if starts:
                self.undivided.add(region)
            if goes_first:
                self.marked.add(region)
        if tag == "p" or tag in REGIONS or left_out:
            self.open.append((tag, left_out, region))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.open.pop()
        if self.open[-1][1] < GONE:
            self.pieces.append(data)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian mean of each value's neighbourhood, as far as the sequence reaches."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    inside = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[inside] / np.convolve(np.ones(len(values)), kernel)[inside]


def with_gaps(content: set[int], lines: list[tuple[str, int, int]], parents: dict[int, int]) -> set[int]:
    """Content regions and the regions between the first and the last of them under the same parent."""
    reach: dict[int, list[int]] = {}
    for i, (_, _, region) in enumerate(lines):
        if region in content:
            reach.setdefault(parents[region], []).append(i)
    between = set(content)
    for parent, found in reach.items():
        between |= {region for _, _, region in lines[found[0]:found[-1]] if parents[region] == parent}
    return between


def main_text(html: str | None) -> str:
    """The main text of one page; its blocks in page order, joined by one space."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines or parser.set_aside
    if not lines:
        return ""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    smoothed = smooth(ratios, SMOOTHING_LINES)
    high = np.minimum(ratios, smoothed) >= min(smoothed.std(), np.minimum(ratios, smoothed).max())
    content = {line[2] for line, is_high in zip(lines, high, strict=True) if is_high}
    marked = {line[2] for line in lines} & parser.marked
    taken = marked & content or marked or with_gaps(content, lines, parser.parents)
    return " ".join(text for text, _, region in lines if region in taken)


def extract_text(html: Column | str) -> Column:
    """Main text (string, empty if there is none) of a column of pages."""
    return over_texts(lambda: lambda pages: [main_text(p) for p in pages], "string", pa.string())(html)
