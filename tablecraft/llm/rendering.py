"""The visible text of HTML pages, laid out: blocks, lists and aligned tables."""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm.batches import derive
from tablecraft.session import read_table

VOID = set("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
#: What may stand in the head of a page. Anything else ends it.
HEAD_CONTENT = set("base basefont bgsound head link meta noframes noscript script style template title".split())
INVISIBLE = set("head title script style template noscript iframe noembed noframes datalist object audio video canvas".split())
#: Elements that show some of their content only.
PARTLY_VISIBLE = {"svg", "select"}
#: Elements whose end tags reach over tables.
CLOSED = INVISIBLE | PARTLY_VISIBLE
BLOCK = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table ul".split())
#: Blocks with an empty line before and after them.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
#: What a start tag closes, if it is open, and the elements that this doesn't reach out of.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
SECTIONS = {"thead", "tbody", "tfoot"}
#: What the parts of a table stand in. Their start tags end all that is open within it, such as a form around cells.
TABLE_PARTS = {
    "td": {"tr", "table", *SECTIONS}, "th": {"tr", "table", *SECTIONS}, "tr": {"table", *SECTIONS},
    "thead": {"table"}, "tbody": {"table"}, "tfoot": {"table"}, "caption": {"table"}, "colgroup": {"table"},
}
#: Elements deeper than this become siblings, so that no page exhausts the stack.
DEEPEST = 150

MARKUP = re.compile(r"<(?:!--.*?(?:--!?>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|(/?)([a-zA-Z][^\s/>]*)([^>]*)>|[!?/][^>]*>)", re.S)
#: A name, and the value in double, single or no quotes. A quote that is never closed reaches to the end.
ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)(?:\"|\Z)|'([^']*)(?:'|\Z)|([^\s>\"'][^\s>]*)))?")
NOT_DISPLAYED = re.compile(r"(?<![\w-])display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)", re.I)
NUMBER = re.compile(r"\s*([0-9]{1,9})")
SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse_attributes(text: str) -> dict[str, str]:
    """Values by lower-case name; the first of a name counts, and one without a value has an empty one."""
    found = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def build_tree(html: str) -> Element:
    """The element tree, with the end tags that HTML lets authors leave out."""
    root = Element("html")
    open_, at = [root], 0

    def end_head() -> None:
        while open_[-1].tag == "head":
            open_.pop()

    def text(end: int) -> None:
        if end > at:
            content = unescape(html[at:end])
            if open_[-1].tag == "head" and SPACE.sub("", content):
                end_head()
            open_[-1].children.append(content)

    def close(tags: set[str], limits: set[str]) -> None:
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in tags:
                del open_[i:]
                return
            if open_[i].tag in limits:
                return

    def add(element: Element) -> None:
        (open_[-1] if len(open_) < DEEPEST else open_[DEEPEST - 1]).children.append(element)

    def begin_part(tag: str) -> bool:
        """Make room for a part of a table; outside of tables there is none."""
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in TABLE_PARTS[tag]:
                del open_[i + 1 :]
                if tag in ("td", "th") and open_[i].tag != "tr":
                    add(row := Element("tr"))
                    open_.append(row)
                return True
            if open_[i].tag in CLOSED and open_[i].tag != "select":
                return False
        return False

    last = html.rfind(">") + 1  # beyond it no tag ends, and looking for one from each < would take long
    open_comment = html.find("<!--", last)
    while m := MARKUP.search(html, at, last):
        text(m.start())
        at = m.end()
        if m[0].startswith("<!--") and not m[0].endswith(("-->", "--!>")):
            return root  # a comment that nothing ends
        name = m[2] or m[5]
        if not name:
            continue
        tag, attributes = name.lower(), m[3] or m[6] or ""
        if m[1] or m[4]:
            close({tag}, set() if tag == "table" or tag in CLOSED else {"table"})
            continue
        if tag == "html":
            continue
        if tag not in HEAD_CONTENT:
            end_head()
        if tag in IMPLIED_END:
            close(*IMPLIED_END[tag])
        if tag in TABLE_PARTS and not begin_part(tag):
            continue
        if tag in BLOCK or tag == "table":
            close({"p"}, {"table", "td", "th", "button", "object"})
        element = Element(tag, parse_attributes(attributes))
        add(element)
        if tag in RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
            stop = end.start() if end else len(html)
            element.children.append(unescape(html[at:stop]) if tag in ("title", "textarea") else html[at:stop])
            at = html.find(">", stop) + 1 or len(html)
        elif tag not in VOID and not attributes.endswith("/"):
            open_.append(element)
    text(len(html) if open_comment < 0 else max(open_comment, at))
    return root


class Layout:
    """Lines of text, with the spacing that the last block asked for."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.gap = False

    def inline(self, text: str, keep_spaces: bool = False) -> None:
        if keep_spaces:
            first, *rest = text.split("\n")
            self._add(first)
            for line in rest:
                self.newline()
                self._add(line)
        else:
            text = SPACE.sub(" ", text)
            self._add(text.lstrip(" ") if not self.line or self.line.endswith(" ") else text)

    def _add(self, text: str) -> None:
        if text and self.gap and not self.line:
            if self.lines:
                self.lines.append("")
            self.gap = False
        self.line += text

    def newline(self) -> None:
        self.lines.append(self.line.rstrip())
        self.line = ""

    def block(self, spaced: bool) -> None:
        """End the line, if it has begun, and ask for an empty one before what follows."""
        if self.line.strip():
            self.newline()
        self.line = ""
        self.gap |= spaced

    def add_lines(self, lines: list[str], first: str = "", rest: str = "") -> None:
        for i, line in enumerate(lines):
            self._add((rest if i else first) + line or " ")
            self.newline()

    def done(self) -> list[str]:
        self.block(False)
        return self.lines


def _visible(element: Element) -> bool:
    """Whether an element is shown where its surroundings are."""
    return element.tag not in INVISIBLE and "hidden" not in element.attributes and not NOT_DISPLAYED.search(element.attributes.get("style", ""))


def _shown(element: Element, visible: bool = True) -> Element:
    """The element without what ``visibility`` hides, which parts of its content may lift again."""
    if style := VISIBILITY.search(element.attributes.get("style", "")):
        visible = style[1].lower() == "visible"
    children = [_shown(c, visible) if isinstance(c, Element) else c for c in element.children if visible or isinstance(c, Element)]
    return Element(element.tag, element.attributes, children)


def _all(element: Element, tags: set[str]) -> list[Element]:
    """The outermost visible elements with one of ``tags`` within ``element``, in order."""
    found = []
    for child in element.children:
        if isinstance(child, Element) and _visible(child):
            found += [child] if child.tag in tags else _all(child, tags)
    return found


def _part_shown(element: Element) -> list[Element]:
    """What a drawing or a choice shows: labels, and the chosen options, or the first if none is."""
    if element.tag == "svg":
        return _all(element, {"text", "foreignobject"})
    options = _all(element, {"option"})
    chosen = [o for o in options if "selected" in o.attributes]
    return options if "multiple" in element.attributes else chosen[-1:] or options[:1]


def _number(element: Element, attribute: str) -> int:
    return int(m[1]) if (m := NUMBER.match(element.attributes.get(attribute, ""))) else 1


@dataclass
class Cell:
    lines: list[str]
    columns: int
    rows: int
    at: int = 0


def _rows(part: Element, out: Layout) -> list[list[Cell]]:
    """The cells of each row. What stands outside of cells goes to ``out``, as browsers show it before the table."""
    rows = [[]] if part.tag == "tr" else []
    for child in part.children:
        if isinstance(child, str):
            out.inline(child)
        elif part.tag == "tr" and child.tag in ("td", "th"):
            if _visible(child):
                rows[0].append(Cell(_lines(child), max(1, min(_number(child, "colspan"), 1000)), _number(child, "rowspan") or 65_534))
        elif part.tag != "tr" and child.tag in ("tr", "colgroup", *SECTIONS):
            if _visible(child):
                out.block(False)
                rows += _rows(child, out)
        else:
            own_line = child.tag in TABLE_PARTS  # a caption, or a cell of a table that is nested too deep
            if own_line:
                out.block(False)
            _render(Element("div", children=[child]), out, False)
            if own_line:
                out.block(False)
    if part.tag == "tr":
        out.block(False)
    return rows


def _place(rows: list[list[Cell]]) -> None:
    """Give each cell its first column, past cells of earlier rows that reach down."""
    above: list[tuple[int, int, int]] = []  # first column, column after the last, row after the last
    for number, row in enumerate(rows):
        above = sorted(a for a in above if a[2] > number)
        at = k = 0
        for cell in row:
            while k < len(above) and above[k][0] <= at:
                at, k = max(at, above[k][1]), k + 1
            cell.at = at
            at += cell.columns
        above += [(c.at, c.at + c.columns, number + c.rows) for c in row if c.rows > 1]


def _table(table: Element, out: Layout) -> None:
    """Rows with aligned columns; a column without a cell of its own takes no room."""
    rows, widths = _rows(table, out), {}
    out.block(False)
    _place(rows)
    for row in rows:
        for cell in row:
            if cell.columns == 1:
                widths[cell.at] = max(widths.get(cell.at, 0), max(map(len, cell.lines), default=0))
    columns = sorted(widths)
    starts = [0, *accumulate(widths[c] + 2 for c in columns)]
    for row in rows:
        for i in range(max((len(c.lines) for c in row), default=0)):
            line = ""
            for cell in row:
                start = starts[bisect_left(columns, cell.at)]
                line = line.ljust(max(start, len(line) + 2 if line else 0)) + (cell.lines[i] if i < len(cell.lines) else "")
            out.add_lines([line.rstrip()])


def _render(element: Element, out: Layout, pre: bool) -> None:
    number = _number(element, "start")
    for child in element.children:
        if isinstance(child, str):
            out.inline(child, pre)
        elif child.tag == "br":
            out.newline()
        elif _visible(child):
            spaced = child.tag in SPACED and not (child.tag in ("ul", "ol") and element.tag == "li")
            if child.tag in BLOCK:
                out.block(spaced)
            if child.tag == "table":
                _table(child, out)
            elif child.tag in PARTLY_VISIBLE:
                for part in _part_shown(child):
                    out.inline(" ")
                    _render(part, out, False)
                out.inline(" ")
            elif child.tag == "li":
                mark = f"{number}. " if element.tag == "ol" else "- "
                number += 1
                out.add_lines(_lines(child) or [""], mark, " " * len(mark))
            elif child.tag in ("blockquote", "dd"):
                out.add_lines(_lines(child), "  ", "  ")
            elif child.tag == "hr":
                out.add_lines(["---"])
            else:
                _render(child, out, pre or child.tag in ("pre", "textarea", "xmp"))
            if child.tag in BLOCK:
                out.block(spaced)


def _lines(element: Element) -> list[str]:
    out = Layout()
    _render(element, out, element.tag == "pre")
    return out.done()


def render_text(html: str | None) -> str:
    """All visible text of a page, laid out; null or empty pages have none."""
    return "\n".join(_lines(_shown(build_tree(html)))).strip("\n") if html else ""


def render_pages(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the visible text of the column ``html``. A column ``text`` is replaced."""
    return derive(pages, [html], "text string", lambda: lambda pages: ([render_text(p) for p in pages],), keep)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of every page."""
    return render_pages(read_table(spark, base_dir, "pages"), keep=["page_id", "url"])
