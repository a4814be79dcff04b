"""The visible text of web pages, laid out as a reader sees it.

Tags are read in order onto a stack of open elements, which closes what HTML lets authors leave open
(paragraphs, list items, table rows and cells). Text inside hidden elements, scripts, styles and the
head is left out; all other text is kept, menus and footers too. Paragraphs and headings stand apart
by an empty line, list items get a dash or their number and an indent, and the cells of a table are
padded into columns.

A null page has null text, a page without visible text an empty one. Broken markup never fails:
what cannot be a tag is text, and an open comment runs to the end. Other columns are dropped.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.llm.tables import read

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote opens a value only after an equals sign; a stray one does not reach beyond its tag.
TAG = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"""
                 r"""((?:[^>=]++|=\s*(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)|=)*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object datalist svg".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
RAW = frozenset("script style title textarea iframe".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCK = APART | frozenset("address article aside body details dd div dt fieldset figcaption footer form header "
                          "legend li main nav option section summary caption html".split())
# An opening tag ends the elements named first, up to one of those named second.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "tr": ({"tr"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
        "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "body": ({"head"}, {"html"})}
ENDS |= {tag: ({"p"}, {"table", "td", "th", "li", "button"}) for tag in BLOCK if tag not in ENDS}
WIDEST = 40  # wider cells do not widen their column for other rows


class Flow:
    """Lines of text growing downwards: a page, or one cell of a table."""

    def __init__(self):
        self.lines: list[str] = []
        self.words: list[str] = []
        self.spaced = False
        self.indent = self.mark = ""

    def add(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        if not text:
            return
        if self.words and (self.spaced or text[0] == " ") and text != " ":
            self.words.append(" ")
            self.spaced = False
        if text.strip(" "):
            self.words.append(text.strip(" "))
            self.spaced = text[-1] == " "
        else:
            self.spaced = self.spaced or bool(self.words)

    def end_line(self) -> None:
        if self.words:
            self.lines.append((self.mark or self.indent) + "".join(self.words))
            self.mark = ""
        self.words, self.spaced = [], False

    def gap(self) -> None:
        self.end_line()
        if self.lines and self.lines[-1]:
            self.lines.append("")

    def done(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def columns(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells, each a list of lines, as lines with the cells of a column below each other."""
    wide: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row):
            wide[i] = max(wide.get(i, 0), *(min(len(x), WIDEST) for x in cell or [""]))
    out = []
    for row in rows:
        for k in range(max((len(c) for c in row), default=0)):
            out.append("  ".join((c[k] if k < len(c) else "").ljust(wide[i]) for i, c in enumerate(row)).rstrip())
    return out


class Page:
    def __init__(self):
        self.flow = Flow()
        self.open: list[tuple[str, bool]] = []
        self.count: Counter = Counter()
        self.unseen = 0
        self.lists: list[int | None] = []
        self.tables: list[tuple[Flow, list]] = []

    def end_head(self) -> None:
        """What cannot stand in the head ends it, as its closing tag may be left out."""
        if self.open and self.open[-1][0] == "head":
            self.close_to(len(self.open) - 1)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in ENDS:
            ended, until = ENDS[tag]
            if any(self.count[x] for x in ended):
                for i in range(len(self.open) - 1, -1, -1):
                    if self.open[i][0] in ended:
                        self.close_to(i)
                        break
                    if self.open[i][0] in until:
                        break
        if tag == "br" and not self.unseen:
            if self.flow.words:
                self.flow.end_line()
        if tag in BLOCK and not self.unseen:
            self.flow.gap() if tag in APART and not (tag in ("ul", "ol") and self.lists) else self.flow.end_line()
        if tag in VOID:
            return
        hidden = tag in UNSEEN or hides(attributes)
        self.open.append((tag, hidden))
        self.count[tag] += 1
        self.unseen += hidden
        if self.unseen:
            return
        if tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
            self.flow.indent = "  " * len(self.lists)
        elif tag == "li":
            number = None
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] = number = self.lists[-1] + 1
            self.flow.mark = "  " * max(0, len(self.lists) - 1) + (f"{number}. " if number else "- ")
        elif tag == "table":
            self.tables.append((self.flow, []))
            self.flow = Flow()
        elif tag == "tr" and self.tables:
            self.tables[-1][1].append([])
        elif tag in ("td", "th") and self.tables:
            self.keep_cell()

    def keep_cell(self) -> None:
        """Put what stands in the current cell, or loose between cells, into the row."""
        rows = self.tables[-1][1]
        if text := self.flow.done():
            rows.append([text]) if not rows else rows[-1].append(text)
        self.flow = Flow()

    def end(self, tag: str) -> None:
        if self.count[tag]:
            self.close_to(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def close_to(self, i: int) -> None:
        while len(self.open) > i:
            tag, hidden = self.open.pop()
            self.count[tag] -= 1
            seen = not self.unseen
            self.unseen -= hidden
            if not seen:
                continue
            if tag in ("td", "th") and self.tables:
                rows, text = self.tables[-1][1], self.flow.done()
                (rows[-1] if rows else rows.append([]) or rows[-1]).append(text)
                self.flow = Flow()
            elif tag == "table":
                self.keep_cell()
                flow, rows = self.tables.pop()
                self.flow = flow
                flow.lines += [flow.indent + x for x in columns(rows)]
                flow.gap()
            elif tag in ("ul", "ol"):
                self.flow.end_line()
                self.lists.pop()
                self.flow.indent = "  " * len(self.lists)
                if not self.lists:
                    self.flow.gap()
            elif tag in BLOCK:
                self.flow.gap() if tag in APART else self.flow.end_line()

    def text(self, data: str) -> None:
        if self.unseen and data.strip(" \t\n\r\f"):
            self.end_head()
        if not data or self.unseen:
            return
        data = unescape(data)
        if self.count["pre"] or self.count["textarea"]:
            *whole, last = data.split("\n")
            for line in whole:
                self.flow.words.append(line)
                self.flow.end_line()
            if last:
                self.flow.words.append(last)
        else:
            self.flow.add(data)


def hides(attributes: str) -> bool:
    low = attributes.lower()
    if "hidden" not in low and "none" not in low:
        return False
    for name, *values in ATTRIBUTE.findall(low):
        style = "".join(values).replace(" ", "")
        if name == "hidden" or name == "style" and ("display:none" in style or "visibility:hidden" in style):
            return True
    return False


def visible_text(html: str) -> str:
    page, at = Page(), 0
    last = html.rfind(">") + 1  # what opens after it is no tag; looking for its end would take ever longer
    while found := TAG.search(html, at, last):
        page.text(html[at:found.start()])
        at = found.end()
        if found[0].startswith("<!--") and not found[0][4:].endswith("-->"):
            at = len(html)
        if found[2]:
            tag = found[2].lower()
            if found[1]:
                page.end(tag)
            else:
                page.start(tag, found[3])
                if tag in RAW:
                    stop = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
                    page.text(html[at:stop.start() if stop else len(html)])
                    at = stop.start() if stop else len(html)
    page.text(html[at:].partition("<!--")[0])
    page.close_to(0)
    return "\n".join(page.flow.done())


def extract(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col`` and ``text``, the visible text of the whole page."""
    def run(batches):
        for batch in batches:
            texts = [None if h is None else visible_text(h) for h in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, F.col(html_col)).mapInArrow(run, f"`{id_col}` {kind}, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract(read(spark, tables_dir, "pages"))
