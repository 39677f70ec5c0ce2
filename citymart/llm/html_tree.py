"""A lenient HTML tree builder that infers omitted optional tags.

Nesting depth is unlimited, and the cost of processing a tag is independent of the number of open elements.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from operator import attrgetter

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noembed noframes noscript script style xmp".split())
ESCAPABLE_RAW_TEXT_TAGS = frozenset({"textarea", "title"})
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
METADATA_TAGS = frozenset("base link meta noscript script style template title".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
# Elements whose start tag implicitly closes an open paragraph.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer
    form header hgroup hr li main menu nav ol p pre section summary table ul xmp""".split()
)
# Scope boundaries: the search for an open element stops at these.
SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "col", "colgroup", "tr"}
# Start tag -> (tags it closes, scope boundaries). The innermost match is closed unless a boundary is open inside it.
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPE_TAGS | {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, SCOPE_TAGS | {"dl"}),
    "dd": ({"dt", "dd"}, SCOPE_TAGS | {"dl"}),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "rp": ({"rp", "rt"}, SCOPE_TAGS | {"ruby"}),
    "rt": ({"rp", "rt"}, SCOPE_TAGS | {"ruby"}),
}
# Formatting elements, whose end tag takes effect even when misnested inside a descendant block.
FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
# The standard's limit on the number of nested blocks that a misnested formatting end tag can cross.
MAX_ADOPTION_AGENCY_STEPS = 8
# Foreign content: its root elements, the elements in which HTML parsing resumes, and the HTML tags that exit it.
FOREIGN_TAGS = frozenset({"math", "svg"})
HTML_INTEGRATION_POINTS = frozenset(
    "annotation-xml desc foreignobject mi mn mo ms mtext title".split()
)
FOREIGN_BREAKOUT_TAGS = (
    BLOCK_TAGS
    | FORMATTING_TAGS
    | {"body", "br", "img", "meta", "ruby", "span", "sub", "sup", "var"}
) - {"a"}
# Input types whose value is displayed verbatim.
VISIBLE_VALUE_INPUT_TYPES = frozenset(
    "button email number reset search submit tel text url".split()
)

_MARKUP = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_CDATA = re.compile(r"<!\[CDATA\[(.*?)(?:\]\]>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS | ESCAPABLE_RAW_TEXT_TAGS
}
_DEPTH_KEY = attrgetter("depth")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element. ``parent`` and ``depth`` are tree builder state, valid only while the element is open."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)
    parent: "Element | None" = None
    depth: int = 0

    def elements(self) -> Iterator["Element"]:
        return (child for child in self.children if not isinstance(child, str))

    def own_text(self) -> str:
        return "".join(child for child in self.children if isinstance(child, str))

    def walk(self) -> Iterator["Element | None"]:
        """Traverse descendants depth-first, yielding each on entry and None on exit. Template contents are skipped."""
        stack = [self.elements()]
        while stack:
            if (element := next(stack[-1], None)) is None:
                stack.pop()
            else:
                stack.append(
                    iter(()) if element.name == "template" else element.elements()
                )
            if stack:
                yield element


def parse_html(html: str) -> Element:
    """Parse any string, including malformed markup, into a tree rooted at an ``html`` element."""
    builder, pos = _TreeBuilder(), 0
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.text(_decode_entities(html[pos : markup.start()]))
        pos, (closing_slash, name, attributes) = markup.end(), markup.groups()
        if name is None:
            if markup[0].startswith("<![CDATA[") and builder.is_in_foreign_content():
                cdata = _CDATA.match(html, markup.start())
                builder.text(cdata[1])
                pos = cdata.end()
        elif closing_slash:
            builder.end(name.lower())
        elif builder.start(
            name := name.lower(),
            _parse_attributes(attributes),
            attributes.endswith("/"),
        ):
            end_tag = _RAW_TEXT_END_PATTERNS[name].search(html, pos)
            content = html[pos : end_tag.start()]
            pos = end_tag.end()
            builder.text(
                content if name in RAW_TEXT_TAGS else _decode_entities(content)
            )
            builder.end(name)
    builder.text(_decode_entities(html[pos:]))
    return builder.finish()


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference exceeded Python's digit limit for int conversion.
        return unescape(re.sub(r"&#\d{16,};?", "\ufffd", text))


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate."""
    return (
        {
            name.lower(): "".join(values)
            for name, *values in reversed(_ATTRIBUTE.findall(source))
        }
        if source
        else {}
    )


class _TreeBuilder:
    """Build an element tree from start tag, end tag and text tokens.

    Invariant: the open elements form the path from the root to the current element, and each is the last child
    of its parent.
    """

    def __init__(self):
        self._root = self._current = Element("html")
        # Open elements by tag name, outermost first.
        self._open: dict[str, list[Element]] = {}

    def finish(self) -> Element:
        self._return_to(self._root)
        return self._root

    def is_in_foreign_content(self) -> bool:
        return self._nearest(FOREIGN_TAGS, HTML_INTEGRATION_POINTS) is not None

    def text(self, text: str) -> None:
        if self._current.name == "head" and text.strip():
            self._return_to(self._current.parent)
        if text:
            self._current.children.append(text)

    def start(self, name: str, attributes: dict[str, str], self_closing: bool) -> bool:
        """Handle a start tag. Return True if the content up to its end tag must be read as raw text."""
        if self._current.name == "head" and name not in METADATA_TAGS:
            self._return_to(self._current.parent)
        while name in FOREIGN_BREAKOUT_TAGS and self.is_in_foreign_content():
            self._close(FOREIGN_TAGS)
        if name in FOREIGN_TAGS or self.is_in_foreign_content():
            self._append(Element(name, attributes), stays_open=not self_closing)
            return False
        if name in ("html", "body"):
            self._root.attributes = attributes | self._root.attributes
            return False
        if name in TABLE_PART_TAGS and not self._enter_table(name):
            return False
        self._end_what_is_implied(name)
        element = Element(name, attributes)
        if (
            name == "input"
            and attributes.get("type", "text").lower() in VISIBLE_VALUE_INPUT_TYPES
        ):
            element.children.append(
                f" {_decode_entities(attributes.get('value', ''))} "
            )
        self._append(element, stays_open=name not in VOID_TAGS)
        return name in _RAW_TEXT_END_PATTERNS

    def end(self, name: str) -> None:
        if name == self._current.name and self._current is not self._root:
            self._return_to(self._current.parent)
        elif name == "br" or name == "p" and not self._close({"p"}, SCOPE_TAGS):
            self._append(Element(name), stays_open=False)
        elif name == "table" or name in TABLE_PART_TAGS:
            self._close({name}, {"table", "template"})
        elif name in FORMATTING_TAGS:
            self._end_formatting(name)
        elif name in BLOCK_TAGS and name != "p":
            self._close(
                HEADING_TAGS if name in HEADING_TAGS else {name},
                IMPLIED_END_TAGS.get(name, (None, SCOPE_TAGS))[1],
            )
        elif name in ("button", "object", "select", "template"):
            self._close({name})
        elif name != "p":
            self._close({name}, SCOPE_TAGS | BLOCK_TAGS)

    def _end_what_is_implied(self, name: str) -> None:
        if name == "a":
            self._end_formatting(name)
        if name in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[name])
        if name in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        if name in HEADING_TAGS and self._current.name in HEADING_TAGS:
            self._return_to(self._current.parent)

    def _end_formatting(self, name: str) -> None:
        """Close a formatting element using the HTML standard's adoption agency algorithm.

        A block that is still open inside the element is reparented out of it, and the block's children are
        wrapped in a clone of the element.
        """
        for _ in range(MAX_ADOPTION_AGENCY_STEPS):
            if not (
                formatting_element := self._nearest({name}, SCOPE_TAGS)
            ) or self._close({name}, BLOCK_TAGS):
                return
            new_parent = formatting_element.parent
            block = formatting_element.children[-1]
            while block.name not in BLOCK_TAGS:
                open_elements = self._open[block.name]
                index = open_elements.index(
                    block, bisect_left(open_elements, block.depth, key=_DEPTH_KEY)
                )
                if block.name in FORMATTING_TAGS:
                    new_parent.children.append(
                        Element(
                            block.name,
                            block.attributes,
                            parent=new_parent,
                            depth=block.depth,
                        )
                    )
                    open_elements[index] = new_parent = new_parent.children[-1]
                else:
                    del open_elements[index]
                block = block.children[-1]
            new_parent.children.append(block.parent.children.pop())
            clone = Element(
                name,
                formatting_element.attributes,
                block.children,
                parent=block,
                depth=block.depth,
            )
            block.parent, block.children, self._open[name][-1] = (
                new_parent,
                [clone],
                clone,
            )
            if self._current is block:
                self._current = clone
            else:
                clone.children[-1].parent = clone

    def _enter_table(self, name: str) -> bool:
        """Close open elements up to the table part's parent, and open an implied row if a cell needs one.

        Return False outside a table, where the tag is ignored.
        """
        parent_tags = {"table"} | (
            ROW_GROUP_TAGS
            if name == "tr"
            else ROW_GROUP_TAGS | {"tr"} if name in CELL_TAGS else set()
        )
        if parent := self._nearest(parent_tags, {"template"}):
            self._return_to(parent)
            if name in CELL_TAGS and parent.name != "tr":
                self._append(Element("tr"), stays_open=True)
        return parent is not None

    def _append(self, element: Element, stays_open: bool) -> None:
        self._current.children.append(element)
        if stays_open:
            element.parent, element.depth, self._current = (
                self._current,
                self._current.depth + 1,
                element,
            )
            self._open.setdefault(element.name, []).append(element)

    def _nearest(self, names, boundaries=()) -> Element | None:
        """Return the innermost open element in ``names``, or None if there is none or a boundary is open inside it."""
        candidates = [
            open_elements[-1]
            for name in names
            if (open_elements := self._open.get(name))
        ]
        if not candidates:
            return None
        nearest = max(candidates, key=_DEPTH_KEY)
        boundary = self._nearest(boundaries)
        return None if boundary and boundary.depth > nearest.depth else nearest

    def _close(self, names, boundaries=()) -> bool:
        if element := self._nearest(names, boundaries):
            self._return_to(element.parent)
        return element is not None

    def _return_to(self, ancestor: Element) -> None:
        while (closed := self._current) is not ancestor:
            self._open[closed.name].pop()
            self._current, closed.parent = closed.parent, None
