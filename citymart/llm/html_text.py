"""Extract the visible text of web pages, laid out as in a text-mode browser.

No boilerplate removal is applied: navigation and footers are visible, so they are kept. Blocks are separated
by line breaks or blank lines, list items get markers and hanging indents, and table cells are aligned.
Layout is determined by an element's CSS ``display`` value; its tag only provides the default.
"""

import re
from collections.abc import Collection, Generator, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from citymart.llm.corpus import Columns, derive_columns, read_corpus_table
from citymart.llm.html_layout import Box, Cell, Flow, layout_table
from citymart.llm.html_style import apply_styles
from citymart.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_html,
)

# Elements whose content a browser does not render as text.
NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script style template
    title video""".split()
)
# Default display value per tag. Unlisted tags are inline.
DEFAULT_DISPLAYS = dict.fromkeys(BLOCK_TAGS | {"legend", "option"}, "block") | {
    "li": "list-item",
    "table": "table",
    "caption": "table-caption",
    "thead": "table-header-group",
    "tbody": "table-row-group",
    "tfoot": "table-footer-group",
    "tr": "table-row",
    "td": "table-cell",
    "th": "table-cell",
}
# Supported CSS display values, mapped to the layout mode used to render them.
DISPLAY_TO_LAYOUT = {
    **{value: value for value in ("none", *DEFAULT_DISPLAYS.values())},
    **dict.fromkeys(
        "contents initial inline inline-block inline-flex inline-grid unset".split(),
        "inline",
    ),
    **dict.fromkeys("flex flow-root grid -webkit-box".split(), "block"),
    "inline-table": "table",
}
# Sort order of row groups within a table.
ROW_GROUP_ORDER = {
    "table-header-group": -1,
    "table-row-group": 0,
    "table-footer-group": 1,
}
TABLE_INTERNAL_DISPLAYS = frozenset({*ROW_GROUP_ORDER, "table-row", "table-cell"})
# Block elements rendered with a blank line above and below.
SPACED = HEADING_TAGS | frozenset("blockquote dl figure hr ol p pre table ul".split())
PREFORMATTED_TAGS = frozenset({"pre", "textarea", "xmp"})
LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
INDENTED_TAGS = frozenset({"blockquote", "dd"})
# CSS list styles, mapped to the equivalent value of the HTML type attribute.
LIST_STYLE_TYPES = {
    "decimal": "1",
    "lower-alpha": "a",
    "lower-latin": "a",
    "upper-alpha": "A",
    "upper-latin": "A",
    "lower-roman": "i",
    "upper-roman": "I",
}
ROMAN_DIGITS = {
    1000: "m",
    900: "cm",
    500: "d",
    400: "cd",
    100: "c",
    90: "xc",
    50: "l",
    40: "xl",
    10: "x",
    9: "ix",
    5: "v",
    4: "iv",
    1: "i",
}
# Fraction of a cell's unused width that becomes left padding.
ALIGNMENTS = {"center": 0.5, "right": 1, "end": 1}

# Placeholder for a CSS anonymous box, such as the implied row around cells placed directly in a table.
_ANONYMOUS_ELEMENT = Element("")

type Node = Element | str
# Layout generators yield their subtasks instead of recursing (trampolining), which avoids the recursion limit.
type Work = Iterator[Work]


def extract_text(
    pages: DataFrame, html: str = "html", keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus each page's ``title`` (null if missing) and visible ``text``.

    Each row is rendered in full and independently, even if its markup is malformed, so duplicate rows are kept
    and other columns may be null. Null HTML yields null text, and a page with no visible content yields an empty
    string. Page length and nesting depth are unlimited. Input columns named ``title`` or ``text`` are overwritten,
    and empty input returns no rows. Embedded style sheets are applied; linked style sheets and scripts are ignored.
    """
    return derive_columns(
        pages, html, _extract_batch, "title string, text string", keep
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the title and visible text of every page."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return extract_text(pages, keep=["page_id", "url"]).withColumn(
        "n_chars", length("text").cast("long")
    )


def render(root: Element) -> str:
    apply_styles(root)
    flow = Flow()
    stack = [
        _add_nodes(
            flow,
            [root],
            _Context(visible=True, preformatted=False, in_item=False, numbering=None),
        )
    ]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()
    return flow.finish().text()


def _extract_batch(pages: pa.Array) -> Columns:
    titles, texts = [], []
    for page in pages.to_pylist():
        root = None if page is None else parse_html(page)
        titles.append(root and _find_title(root))
        texts.append(root and render(root))
    return {"title": titles, "text": texts}


def _find_title(root: Element) -> str | None:
    for element in root.elements():
        for candidate in element.elements() if element.name == "head" else [element]:
            if candidate.name == "title":
                return " ".join(candidate.own_text().split())
    return None


@dataclass
class _Numbering:
    """Item counter for the list element ``owner``. ``number`` is the ordinal of the next item."""

    owner: Element
    number: int
    step: int

    @classmethod
    def of(cls, owner: Element) -> "_Numbering":
        if "reversed" not in owner.attributes:
            return cls(owner, _number(owner, "start", 1), 1)
        return cls(
            owner,
            _number(
                owner,
                "start",
                sum(_resolve_display(node) == "list-item" for node in owner.children),
            ),
            -1,
        )

    def marker(self, item: Element) -> str:
        number = _number(item, "value", self.number)
        self.number = number + self.step
        return _list_marker(item, self.owner, number)


class _Context(NamedTuple):
    """Rendering state that an element inherits from its ancestors."""

    visible: bool
    preformatted: bool
    in_item: bool
    numbering: _Numbering | None

    def within(self, element: Element) -> "_Context":
        if not (
            element.style
            or element.name in PREFORMATTED_TAGS
            or element.name in LIST_TAGS
        ):
            return self
        white_space = element.style.get(
            "white-space",
            "pre" if self.preformatted or element.name in PREFORMATTED_TAGS else "",
        )
        return _Context(
            {"visible": True, "hidden": False, "collapse": False}.get(
                element.style.get("visibility"), self.visible
            ),
            white_space.startswith("pre"),
            self.in_item,
            _Numbering.of(element) if element.name in LIST_TAGS else self.numbering,
        )


def _resolve_display(node: Node) -> str:
    """Return the node's layout mode. Page styles override the ``hidden`` attribute and the tag's default."""
    if isinstance(node, str):
        return "text"
    if node.name in NON_RENDERED_TAGS:
        return "none"
    is_hidden = (
        "hidden" in node.attributes
        or node.name == "dialog"
        and "open" not in node.attributes
    )
    return DISPLAY_TO_LAYOUT.get(
        node.style.get("display"),
        "none" if is_hidden else DEFAULT_DISPLAYS.get(node.name, "inline"),
    )


def _is_blank_or_hidden(node: Node) -> bool:
    return (
        not node.strip(" \t\n\f")
        if isinstance(node, str)
        else _resolve_display(node) == "none"
    )


def _content_nodes(element: Element) -> list[Node]:
    children = element.children
    if element.name == "details" and "open" not in element.attributes:
        return [child for child in element.elements() if child.name == "summary"][:1]
    if element.name in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _add_nodes(flow: Flow, nodes: list[Node], context: _Context) -> Work:
    """Append ``nodes`` to ``flow``, wrapping consecutive rows or cells outside a table in an anonymous table."""
    table_parts = []
    for node in nodes:
        if (
            (display := _resolve_display(node)) in TABLE_INTERNAL_DISPLAYS
            or table_parts
            and _is_blank_or_hidden(node)
        ):
            table_parts.append(node)
            continue
        if table_parts:
            yield _add_table(flow, _ANONYMOUS_ELEMENT, table_parts, context)
            table_parts = []
        if display == "text" and context.visible:
            flow.add_text(node, context.preformatted)
        elif display not in ("text", "none"):
            yield _add_element(flow, node, display, context.within(node))
    if table_parts:
        yield _add_table(flow, _ANONYMOUS_ELEMENT, table_parts, context)


def _add_element(flow: Flow, element: Element, display: str, context: _Context) -> Work:
    if element.name == "br":
        flow.end_line(even_if_empty=True)
    elif display == "inline":
        yield _add_nodes(flow, _content_nodes(element), context)
    else:
        needs_blank_line = element.name in SPACED and not (
            element.name in LIST_TAGS and context.in_item
        )
        flow.add_margin(needs_blank_line)
        if display == "table":
            yield _add_table(flow, element, _content_nodes(element), context)
        elif display == "list-item" and element.name != "summary":
            marker = context.numbering.marker(element) if context.numbering else "* "
            yield _add_indented(flow, element, marker, context._replace(in_item=True))
        elif element.name in INDENTED_TAGS:
            yield _add_indented(flow, element, "  ", context)
        else:
            yield _add_nodes(flow, _content_nodes(element), context)
        flow.add_margin(needs_blank_line)


def _add_indented(flow: Flow, element: Element, marker: str, context: _Context) -> Work:
    inner_flow = Flow()
    yield _add_nodes(inner_flow, _content_nodes(element), context)
    flow.add_box(Box.hanging(marker, inner_flow.finish()))


def _add_table(
    flow: Flow, table: Element, nodes: list[Node], context: _Context
) -> Work:
    groups = []
    for group, group_context, group_nodes in (
        yield from _collect_table_parts(flow, table, nodes, context, ROW_GROUP_ORDER)
    ):
        groups.append((ROW_GROUP_ORDER.get(_resolve_display(group), 0), rows := []))
        for row, row_context, row_nodes in (
            yield from _collect_table_parts(
                flow, group, group_nodes, group_context, {"table-row"}
            )
        ):
            rows.append([])
            for cell, cell_context, cell_nodes in (
                yield from _collect_table_parts(
                    flow, row, row_nodes, row_context, {"table-cell"}
                )
            ):
                cell_flow = Flow()
                yield _add_nodes(cell_flow, cell_nodes, cell_context)
                colspan, rowspan = (
                    _number(cell, attribute, 1) for attribute in ("colspan", "rowspan")
                )
                rows[-1].append(
                    Cell(
                        cell_flow.finish(),
                        max(colspan, 1),
                        rowspan if rowspan >= 0 else 1,
                        _cell_alignment(cell),
                    )
                )
    flow.add_box(
        layout_table([rows for _, rows in sorted(groups, key=lambda group: group[0])])
    )


def _collect_table_parts(
    flow: Flow,
    parent: Element,
    nodes: list[Node],
    context: _Context,
    displays: Collection[str],
) -> Generator[Work, None, list[tuple[Element, _Context, list[Node]]]]:
    """Return the row groups, rows or cells in ``nodes`` as ``(element, context, content)`` tuples.

    Each run of other nodes is wrapped in an anonymous element. Captions, and any content of an HTML table
    outside its cells, are written directly to ``flow`` and therefore appear above the table.
    """
    table_nodes, parts = [], []
    for node in nodes:
        is_table_part = not isinstance(node, str) and node.name in TABLE_PART_TAGS - {
            "col",
            "colgroup",
        }
        if (
            _resolve_display(node) == "table-caption"
            or not is_table_part
            and (parent.name == "table" or parent.name in TABLE_PART_TAGS)
        ):
            yield _add_nodes(flow, [node], context)
        else:
            table_nodes.append(node)
    for matches_display, run in groupby(
        table_nodes, lambda node: _resolve_display(node) in displays
    ):
        if matches_display:
            parts += [
                (element, context.within(element), _content_nodes(element))
                for element in run
            ]
        elif not all(map(_is_blank_or_hidden, run := list(run))):
            parts.append((_ANONYMOUS_ELEMENT, context, run))
    return parts


def _number(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*([-+]?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _list_marker(item: Element, parent: Element, number: int) -> str:
    style = item.style.get("list-style", parent.style.get("list-style"))
    if style == "none":
        return ""
    if parent.name != "ol" and style not in LIST_STYLE_TYPES:
        return "* "
    list_type = (
        LIST_STYLE_TYPES.get(style)
        or item.attributes.get("type")
        or parent.attributes.get("type", "1")
    )
    numeral = _format_numeral(number, list_type.lower())
    return f"{numeral.upper() if list_type.isupper() else numeral}. "


def _format_numeral(number: int, list_type: str) -> str:
    """Format ``number`` as letters (``a``) or Roman numerals (``i``) if representable, otherwise as decimal."""
    numeral = ""
    if list_type == "a":
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            numeral = chr(ord("a") + letter_index) + numeral
    elif list_type == "i" and 0 < number < 4000:
        for value, digits in ROMAN_DIGITS.items():
            count, number = divmod(number, value)
            numeral += digits * count
    return numeral or str(number)


def _cell_alignment(cell: Element) -> float:
    return ALIGNMENTS.get(
        cell.style.get("text-align") or cell.attributes.get("align", "").lower(), 0
    )
