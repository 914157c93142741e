"""Visible text of web pages, laid out as a reader would see it.

A tree builder closes the tags that HTML leaves out, visibility rules drop
what a browser would not show, and rendering keeps paragraphs apart, marks list
items and lines up table cells.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDEST_CELL = 60
"""Longer cells do not widen their column."""

_MARKUP = re.compile(r"<(?:!--|[!?/a-zA-Z])")
_COMMENT = re.compile(r"<!--.*?(?:-->|\Z)", re.S)
# A quote opens a value only right behind an equals sign.
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
_OTHER_TAG = re.compile(r"<()()[^>]*+()>")
_ATTRIBUTE = re.compile(r"([^\s/=>]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?")
_HIDING = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_SPAN = re.compile(r"\scolspan\s*=\s*[\"']?(\d{1,3})", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
UNSEEN = frozenset("head title script style template noscript iframe noembed noframes datalist object audio video canvas".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
"""Any other element, and any text, ends a head that is still open."""

SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCKS = SPACED | frozenset(("address article aside body center dd details dialog div dt fieldset figcaption footer "
                             "form header hr html legend li main menu nav option section summary tr caption").split())

# A start tag closes the nearest of these elements, looking no further than the second set.
_LISTS, _TABLES = frozenset(("ul", "ol", "menu")), frozenset(("table",))
IMPLIED_ENDS = {
    "li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "caption", "colgroup"}, _TABLES), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption", "colgroup"}, _TABLES)),
    "body": ({"head"}, {"html"}),
}
_PARAGRAPH_SCOPE = frozenset("td th table caption button object body".split())


@dataclass
class Element:
    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)


class Markup:
    """The tags and comments of a page, in time proportional to its length.

    A tag whose quotes do not close ends at the next ``>``, as do all tags after
    it; a ``<`` without any ``>`` behind it is text."""

    def __init__(self, page: str):
        self.page, self.end, self.quotes_close = page, page.rfind(">") + 1, True

    def next(self, at: int) -> re.Match | None:
        """The next tag or comment; group 2 is the tag's name, if it has one."""
        start = _MARKUP.search(self.page, at)
        if start and start[0] == "<!--":
            return _COMMENT.match(self.page, start.start())
        if not start or start.start() >= self.end:
            return None
        found = _TAG.match(self.page, start.start()) if self.quotes_close else None
        if not found and (plain := _PLAIN_TAG.match(self.page, start.start())):
            self.quotes_close, found = False, plain
        return found or _OTHER_TAG.match(self.page, start.start())

    def end_of(self, tag: str, at: int) -> tuple[int, int]:
        """Where the text of an element without markup ends, and its end tag."""
        found = re.compile(rf"</{re.escape(tag)}[^>]*+>", re.I).search(self.page, at, max(self.end, at))
        return found.span() if found else (len(self.page),) * 2


def build_tree(page: str) -> Element:
    """Parse a page, adding the end tags it leaves out."""
    markup = Markup(page)
    root = Element("html")
    open_elements, at = [root], 0
    count = Counter()  # open elements by tag, so that deep pages are not searched in vain

    def close(tags, scope) -> None:
        if not any(count[tag] for tag in tags):
            return
        for depth in range(len(open_elements) - 1, 0, -1):
            tag = open_elements[depth].tag
            if tag in tags:
                count.subtract(element.tag for element in open_elements[depth:])
                del open_elements[depth:]
                return
            if tag in scope:
                return

    def add_text(text: str) -> None:
        if open_elements[-1].tag == "head" and text.strip():
            close({"head"}, ())
        open_elements[-1].children.append(text)

    while at < len(page):
        found = markup.next(at)
        if not found:
            break
        if found.start() > at:
            add_text(html.unescape(page[at:found.start()]))
        at = found.end()
        tag = found[2].lower() if found.re.groups else ""
        if not tag or tag == "html":
            continue
        if found[1]:
            close({tag}, () if tag in BLOCKS else _PARAGRAPH_SCOPE)
            continue
        if open_elements[-1].tag == "head" and tag not in IN_HEAD:
            close({"head"}, ())
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            close({"p"}, _PARAGRAPH_SCOPE)
        element = Element(tag, found[3])
        open_elements[-1].children.append(element)
        if tag in RAW:
            end, behind = markup.end_of(tag, at)
            text = page[at:end]
            element.children.append(html.unescape(text) if tag in ("title", "textarea") else text)
            at = behind
        elif tag not in VOID:
            open_elements.append(element)
            count[tag] += 1
    if at < len(page):
        add_text(html.unescape(page[at:]))
    return root


def is_hidden(attributes: str) -> bool:
    """Whether an element's attributes hide it."""
    lower = attributes.lower()
    if "hidden" not in lower and "style" not in lower:
        return False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(lower):
        values.setdefault(name, "".join(value))
    return "hidden" in values or bool(_HIDING.search(html.unescape(values.get("style", ""))))


class Page:
    """Text under construction: collapses white space and keeps blocks apart."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.prefix = 0, False, ""

    def line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def _begin(self) -> None:
        if self.breaks and self.parts:
            self.parts.append("\n" * self.breaks)
        if self.breaks or not self.parts:
            self.parts.append(self.prefix)
            self.prefix = " " * len(self.prefix)
        elif self.space:
            self.parts.append(" ")
        self.breaks, self.space = 0, False

    def write(self, text: str) -> None:
        words = text.split()
        if not words:
            self.space = self.space or bool(text)
            return
        self.space = self.space or text[0].isspace()
        self._begin()
        self.parts.append(" ".join(words))
        self.space = text[-1].isspace()

    def lines(self, lines: list[str]) -> None:
        """Write lines as they are."""
        for number, text in enumerate(lines):
            if number:
                self.breaks = 1
            self._begin()
            self.parts.append(text.rstrip())
            self.breaks = 1

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


def aligned_rows(rows: list[list[str]]) -> list[str]:
    """Table rows with their cells lined up in columns."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for column, cell in enumerate(row):
            longest = max(map(len, cell.split("\n")))
            widths[column] = max(widths[column], longest if longest <= WIDEST_CELL else 0)
    lines = []
    for row in rows:
        cells = [cell.split("\n") for cell in row]
        for k in range(max(map(len, cells), default=0)):
            lines.append("  ".join((cell[k] if k < len(cell) else "").ljust(width)
                                   for cell, width in zip(cells, widths, strict=False)).rstrip())
    return lines


def visible_text(page: str | None) -> str:
    """All visible text of a page; empty for null."""
    pages, tables, lists = [Page()], [], []
    steps: list = [build_tree(page or "")]
    preformatted = 0
    while steps:
        item = steps.pop()
        if callable(item):
            item()
        elif isinstance(item, str):
            if preformatted:
                pages[-1].lines(item.strip("\n").split("\n"))
            else:
                pages[-1].write(item)
        elif item.tag not in UNSEEN and not is_hidden(item.attributes):
            tag, out = item.tag, pages[-1]
            gap = 2 if tag in SPACED and not (lists and tag in _LISTS) else 1 if tag in BLOCKS or tag == "br" else 0
            out.line(gap) if gap else None
            leave = (lambda out=out, gap=gap: out.line(gap)) if gap and tag != "br" else None
            if tag == "pre":
                preformatted += 1

                def leave(out=out):
                    nonlocal preformatted
                    preformatted -= 1
                    out.line(2)
            elif tag in _LISTS:
                lists.append([0 if tag == "ol" else None, out.prefix])

                def leave(out=out, gap=gap):
                    out.prefix = lists.pop()[1]
                    out.line(gap)
            elif tag == "li":
                kind = lists[-1] if lists else [None, ""]
                kind[0] = kind[0] + 1 if kind[0] is not None else None
                outer = " " * len(out.prefix)
                out.prefix = outer + (f"{kind[0]}. " if kind[0] else "- ")

                def leave(out=out, outer=outer):
                    out.prefix = outer
                    out.line(1)
            elif tag == "table":
                tables.append([])

                def leave(out=out):
                    out.lines(aligned_rows(tables.pop()))
                    out.line(2)
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                pages.append(Page())
                outside, lists = lists, []
                span = _SPAN.search(item.attributes)

                def leave(outside=outside, extra=int(span[1]) - 1 if span else 0):
                    nonlocal lists
                    lists = outside
                    if not tables[-1]:
                        tables[-1].append([])
                    tables[-1][-1] += [pages.pop().text(), *[""] * min(extra, 99)]
            if leave:
                steps.append(leave)
            steps.extend(reversed(item.children))
    return pages[0].text()


def page_texts(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's visible text; other columns stay.

    Null and empty pages have an empty text.  An existing column named text is
    replaced."""
    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(visible_text)

    return pages.withColumn("text", rendered("html")).drop("html")


def web_page_texts(spark, sf_dir: str) -> DataFrame:
    """Visible text of the ``pages`` table."""
    return page_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
