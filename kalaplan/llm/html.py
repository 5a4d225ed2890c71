"""The main text of web pages.

Python's standard streaming parser turns a page into blocks of text, one line
per paragraph, heading or list item, and counts the tags in each. A line of the
article has much text per tag, a line of links little. The ratios are smoothed
with a Gaussian along the page, so that a short paragraph between long ones
counts as article, and lines above the threshold between the two clusters of
ratios are content. They point out the regions of the page that hold the
article, such as an introduction, the body and a last section side by side; all
lines of those regions are kept, apart from parts that are marked as something
else (menus, adverts, comments and the like).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kalaplan.llm.storage import map_texts

BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
REGIONS = frozenset("article aside body div footer form header main nav section table td".split())
DROPPED = frozenset("aside audio button canvas dialog footer form head header iframe math menu nav noscript object script "
                    "select style svg template textarea title video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that mark a part as something other than the article.
MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
                    r"disqus|footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|"
                    r"related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SPREAD = 2.0  # standard deviation of the smoothing, in lines


class Lines(HTMLParser):
    """Collects a page's lines as (text, tags, region) while the parser reads it.

    Parts with a telling name are kept apart at first: a name such as ``has-sidebar`` may belong to
    the wrapper of the whole page. ``drop_marked`` drops those that hold less than half of the text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.line_marks: list[int] = []
        self.marks = [-1]  # the part around each named part; 0 is the page
        self.parts: list[str] = []
        self.tags = 0
        self.open: list[tuple[str, int, int, bool]] = []  # tag, region, named part, dropped
        self.parents = [-1]
        self.kinds = ["page"]

    def finish_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            region, mark = self.open[-1][1:3] if self.open else (0, 0)
            self.lines.append((text, self.tags, region))
            self.line_marks.append(mark)
        self.parts, self.tags = [], 0

    def drop_marked(self) -> None:
        size = np.zeros(len(self.marks))
        for (text, _, _), mark in zip(self.lines, self.line_marks):
            size[mark] += len(text)
        for m in range(len(size) - 1, 0, -1):
            size[self.marks[m]] += size[m]
        dropped = [False] * len(size)
        for m in range(1, len(size)):
            dropped[m] = dropped[self.marks[m]] or size[m] < size[0] / 2
        self.lines = [line for line, mark in zip(self.lines, self.line_marks) if not dropped[mark]]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.finish_line()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in BLOCKS:  # a paragraph or item ends where the next one starts
            for closed in ({"p"}, {"li"} if tag == "li" else {"td", "th"} if tag in ("td", "th") else
                           {"dd", "dt"} if tag in ("dd", "dt") else set()):
                if self.open and self.open[-1][0] in closed:
                    self.open.pop()
        region, mark, dropped = self.open[-1][1:] if self.open else (0, 0, False)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" or k == "style" and v and re.search(r"display\s*:\s*none", v) for k, v in attrs)
        around = [o[0] for o in self.open]
        if tag in HEADINGS and "header" in around and self.titles(around):
            dropped = False  # the title of an article stands in the article's own header
        dropped = dropped or tag in DROPPED or hidden
        if names and not dropped and tag not in ("html", "body", "article", "main", *HEADINGS) and MARKED.search(names):
            self.marks.append(mark)
            mark = len(self.marks) - 1
        if tag in REGIONS and not dropped:
            self.parents.append(region)
            self.kinds.append(tag)
            region = len(self.kinds) - 1
        if tag in BLOCKS or tag in DROPPED or dropped or mark != (self.open[-1][2] if self.open else 0):
            self.open.append((tag, region, mark, dropped))

    @staticmethod
    def titles(around: list[str]) -> bool:
        """Whether the innermost dropped part is a header, and lies in an article."""
        last = max(i for i, tag in enumerate(around) if tag in DROPPED)
        return around[last] == "header" and any(tag in ("article", "main") for tag in around[:last]) and not any(
            tag in DROPPED for tag in around[:last])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.finish_line()
        self.tags += 1
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data):
        if not (self.open and self.open[-1][3]):
            self.parts.append(data)


def content(lines: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Which lines are content by their smoothed text-to-tag ratio, and which of them also by their own."""
    ratio = np.array([len(text) / max(tags, 1) for text, tags, _ in lines])
    reach = int(3 * SPREAD)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    smooth = np.convolve(ratio, kernel)[reach:-reach] / np.convolve(np.ones(len(ratio)), kernel)[reach:-reach]
    low, high = smooth.min(), smooth.max()
    for _ in range(20):  # two clusters of ratios; the threshold lies between their centres
        above = smooth >= (low + high) / 2
        if above.all():
            break
        low, high = smooth[~above].mean(), smooth[above].mean()
    return above, above & (ratio >= (low + high) / 2)


def main_text(html: str | None) -> str:
    """The article's lines, joined by newlines; empty if the page has none."""
    page = Lines()
    page.feed(html or "")
    page.close()
    page.finish_line()
    page.drop_marked()
    if not page.lines:
        return ""
    weight = np.zeros(len(page.kinds))
    good, certain = content(page.lines)
    for (text, _, region), counts in zip(page.lines, good):
        weight[region] += len(text) * counts
    for r in range(len(weight) - 1, 0, -1):  # a region's text includes that of the regions inside it
        weight[page.parents[r]] += weight[r]
    best = 0
    for r in range(1, len(weight)):  # go down while one region holds nearly all of the content
        if page.parents[r] == best and weight[r] >= 0.8 * weight[best]:
            best = r
    whole = {best} | {r for r, kind in enumerate(page.kinds) if kind in ("article", "main") and weight[r]}
    around = set()
    for r in whole:
        while r > 0 and page.parents[r] not in around:
            r = page.parents[r]
            around.add(r)
    # Content elsewhere brings its region along; a region around the others brings only the lines it holds itself.
    # Lines that count for their neighbours alone, such as the first link below the article, bring nothing along.
    holders = {line[2] for line, sure in zip(page.lines, certain) if sure}
    whole |= holders - around
    inside = [r in whole for r in range(len(weight))]
    for r in range(1, len(weight)):
        inside[r] = inside[r] or inside[page.parents[r]]
    return "\n".join(text for (text, _, region), counts in zip(page.lines, good)
                     if counts or inside[region] or region in holders)


def page_texts(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every page with its main ``text`` (empty if it has none).

    The kept columns (all by default) come back in ``row``. White space inside a
    line becomes one space; nothing is cut from long pages. Null and empty pages
    give the empty text; an empty table gives an empty result."""
    return map_texts(pages, lambda: lambda texts: [[main_text(t) for t in texts]],
                     [T.StructField("text", T.StringType())], keep, column="html")
