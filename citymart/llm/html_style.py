"""Resolve the CSS cascade for visibility and layout properties from a page's embedded style sheets and inline styles.

Type, class, id and plain attribute selectors are supported, with descendant and child combinators. Rules that
depend on anything else, such as hover state or viewport width, are ignored.

Selectors are stored in a trie, so common prefixes share nodes. A single depth-first traversal tracks the nodes matched
by an element's ancestors, so the element is tested only against their successors indexed under its simple selectors.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from citymart.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align|list-style)(?:-type)?\s*:"
    r"\s*([\w-]++)[^;!]*+(!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR = r"[.#][\w-]++|\[[\w-]++(?:=[\w-]*+)?+\]"
_COMPOUND_SELECTOR = re.compile(rf"(\*|[a-zA-Z][\w-]*+)?((?:{_SIMPLE_SELECTOR})*+)")
_SCREEN_MEDIA = re.compile(r"(?:@media\s+)?(?:only\s+)?(?:all|screen)", re.IGNORECASE)
# Sorts above any selector's (ids, classes, tags) specificity.
_INLINE_SPECIFICITY = (float("inf"),)

# Maps each property to its (cascade priority, value).
type _Declarations = dict[str, tuple[tuple, str]]


@dataclass(eq=False)
class _SelectorNode:
    """A trie node: a compound's simple selectors (``needed``) and the declarations of the rules that end there."""

    needed: frozenset[str]
    declarations: _Declarations = field(default_factory=dict)


class _SelectorMatcher:
    def __init__(self):
        self._start = _SelectorNode(frozenset())
        self._steps = {}
        # The successors of each trie node, indexed by combinator and by one simple selector that they require.
        self._following = defaultdict(lambda: defaultdict(list))
        self._path, self._above = [set()], Counter([self._start])

    def __bool__(self) -> bool:
        return bool(self._steps)

    def add_rule(
        self, compounds: list[tuple[frozenset[str], bool]], source_order: int, body: str
    ) -> None:
        node = self._start
        for required, is_child in compounds:
            if (key := (node, required, is_child)) not in self._steps:
                self._steps[key] = _SelectorNode(required)
                self._following[is_child, min(required, default="*")][node].append(
                    self._steps[key]
                )
            node = self._steps[key]
        prefix_counts = Counter(
            selector[0] for required, _ in compounds for selector in required
        )
        priority = (
            prefix_counts["#"],
            prefix_counts["."] + prefix_counts["["],
            prefix_counts.total(),
            source_order,
        )
        node.declarations = _resolve_declarations(
            [node.declarations, *_parse_declarations(body, priority)]
        )

    def enter(self, simple_selectors: set[str]) -> list[_Declarations]:
        """Descend into a child element that matches ``simple_selectors`` and return the declarations that apply."""
        matched = set()
        for selector in ("*", *simple_selectors):
            for is_child, active_nodes in (
                (True, self._path[-1]),
                (False, self._above.keys()),
            ):
                if successors := self._following.get((is_child, selector)):
                    candidates = (
                        node
                        for parent in successors.keys() & active_nodes
                        for node in successors[parent]
                    )
                    matched.update(
                        node for node in candidates if node.needed <= simple_selectors
                    )
        self._path.append(matched)
        self._above.update(matched)
        return [node.declarations for node in matched]

    def leave(self) -> None:
        for node in self._path.pop():
            self._above[node] -= 1
            if not self._above[node]:
                del self._above[node]


def apply_styles(root: Element) -> None:
    """Set the ``style`` of every element.

    Style sheets cannot hide the whole page, since pages do that only until their scripts have run.
    """
    traversal = list(root.walk())
    matcher = _SelectorMatcher()
    rules = (
        rule
        for element in traversal
        if element and _is_screen_stylesheet(element)
        for rule in _parse_rules(element.own_text())
    )
    for source_order, (selectors, body) in enumerate(rules):
        if _DECLARATION.search(body.lower()):
            for compounds in filter(None, map(_parse_selector, selectors.split(","))):
                matcher.add_rule(compounds, source_order, body)
    _apply_cascade(root, [])
    # The root represents both the html and the body element.
    for tag in ("html", "body"):
        matcher.enter(_simple_selectors(root) - {"html"} | {tag})
    for element in traversal:
        if element:
            _apply_cascade(
                element, matcher.enter(_simple_selectors(element)) if matcher else []
            )
        elif matcher:
            matcher.leave()


def _apply_cascade(element: Element, sheet_declarations: list[_Declarations]) -> None:
    if sheet_declarations or "style" in element.attributes:
        resolved = _resolve_declarations(
            [
                *sheet_declarations,
                *_parse_declarations(
                    element.attributes.get("style", ""), _INLINE_SPECIFICITY
                ),
            ]
        )
        element.style = {name: value for name, (_, value) in resolved.items()}


def _parse_declarations(body: str, priority: tuple) -> Iterator[_Declarations]:
    """Yield each declaration with its cascade priority: ``!important`` first, then specificity, then source order."""
    for position, (name, value, important) in enumerate(
        _DECLARATION.findall(body.lower())
    ):
        yield {name: ((bool(important), priority, position), value)}


def _resolve_declarations(sources: Iterable[_Declarations]) -> _Declarations:
    return dict(
        sorted(declaration for source in sources for declaration in source.items())
    )


def _simple_selectors(element: Element) -> set[str]:
    """Return the simple selectors that match an element."""
    classes, element_id = (element.attributes.get(name, "") for name in ("class", "id"))
    attribute_selectors = (
        selector
        for name, value in element.attributes.items()
        for selector in (f"[{name}]", f"[{name}={value}]")
    )
    return {
        element.name,
        f"#{element_id}",
        *(f".{name}" for name in classes.split()),
        *attribute_selectors,
    }


def _is_screen_stylesheet(element: Element) -> bool:
    return element.name == "style" and bool(
        _SCREEN_MEDIA.fullmatch(element.attributes.get("media", "").strip() or "all")
    )


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and declaration block of each rule that applies to all screens."""
    tokens = re.split(r"([{}])", _COMMENT.sub(" ", stylesheet))
    open_blocks = []
    for text, brace in zip(tokens[0::2], tokens[1::2]):
        if brace == "{":
            applies = (
                not open_blocks
                or open_blocks[-1][1]
                and open_blocks[-1][0][:1] == "@"
                and _SCREEN_MEDIA.fullmatch(open_blocks[-1][0])
            )
            open_blocks.append((text.rpartition(";")[2].strip(), applies))
        elif open_blocks:
            selectors, applies = open_blocks.pop()
            if applies:
                # A comma inside brackets does not separate selectors.
                yield re.sub(
                    r"[(\[][^(),\[\]]*+,[^()\[\]]*+[)\]]", "()", selectors
                ), text


def _parse_selector(selector: str) -> list[tuple[frozenset[str], bool]] | None:
    """Return each compound's simple selectors and whether it follows a child combinator, or None if unsupported."""
    compounds, is_child = [], False
    for token in re.sub(r"""["']""", "", selector).replace(">", " > ").split():
        if token == ">":
            is_child = True
        elif compound := _COMPOUND_SELECTOR.fullmatch(token):
            simple_selectors = {
                (compound[1] or "*").lower(),
                *re.findall(_SIMPLE_SELECTOR, compound[2]),
            }
            compounds.append((frozenset(simple_selectors - {"*"}), is_child))
            is_child = False
        else:
            return None
    return compounds
