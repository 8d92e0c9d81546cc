"""Per-page HTML parser that provides the elements and text used by HTML selectors.

Spark has no lenient HTML parser, so this is the only ingestion step that runs in Python.
It applies browser-style error recovery: unclosed elements are closed, formatting is reopened in
later blocks and split around misnested ones, invalid table content is moved out of the table, and
template content is excluded. It is not a full HTML5 parser: frames, `select` and foreign content
get no special handling.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Container
from dataclasses import dataclass
from html import unescape
from html.entities import html5

# Element categories from the HTML standard's tree construction rules.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = {"script", "style", "iframe"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li main menu nav ol p pre section summary table ul
    """.split()
)
_SCOPE_TAGS = set("applet button caption marquee object table td template th".split())
_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_TABLE_PARENTS = {
    **dict.fromkeys(_TABLE_SECTION_TAGS | {"caption", "colgroup"}, {"table"}),
    "tr": _TABLE_SECTION_TAGS | {"table"},
    **dict.fromkeys(("td", "th"), _TABLE_SECTION_TAGS | {"table", "tr"}),
}
_SPECIAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS | set(_TABLE_PARENTS)
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_FORMATTING_SCOPE_TAGS = _SCOPE_TAGS - {"button", "table"}
_TABLE_STRUCTURE_TAGS = _TABLE_SECTION_TAGS | {"table", "tr"}
_ALLOWED_TABLE_CHILD_TAGS = {
    *_TABLE_PARENTS,
    "col",
    "form",
    "script",
    "style",
    "template",
}
# Only the last N unclosed formatting elements with the same name and attributes are reopened.
_MAX_IDENTICAL_FORMATTING_ELEMENTS = 3

# Tag -> (open elements it closes, scope boundaries that stop the search for them).
_CLOSED_BY_START_TAG = {
    "table": ({"table"}, _FORMATTING_SCOPE_TAGS),
    "body": ({"head"}, ()),
    "option": ({"option"}, _SPECIAL_TAGS),
    "li": ({"li"}, _SPECIAL_TAGS - {"address", "div", "p"}),
    **dict.fromkeys(
        ("dd", "dt"), ({"dd", "dt"}, _SPECIAL_TAGS - {"address", "div", "p"})
    ),
}
_CLOSED_BY_END_TAG = {
    **{name: ({name}, _SCOPE_TAGS) for name in _SPECIAL_TAGS},
    **{name: ({name}, {"table"}) for name in (*_TABLE_PARENTS, "table")},
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SCOPE_TAGS)),
    **dict.fromkeys(("body", "html"), ((), ())),
    "li": ({"li"}, _SCOPE_TAGS | {"ol", "ul"}),
    "template": ({"template"}, ()),
}

_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))*+"""
_TEXT_THEN_MARKUP = re.compile(
    rf"""((?:[^<]++|<(?![a-z!?]|/.))*+)
    (?: <(script|style|title|textarea|iframe)(?=[\s/>])({_TAG_BODY})>
            (.*?)(?:</\2(?=[\s/>])[^>]*+>?|\Z)      # an element that holds no markup
      | <(/?)([a-z][^\s/>]*+)({_TAG_BODY})>         # a start or end tag
      | <!--(?:-?>|.*?(?:--!?>|\Z))                 # a comment
      | </?[a-z].* | <[^>]*+>? | \Z                 # a cut-off tag, a doctype or the end
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CHARACTER_ENTITY = re.compile(r"&(#?[a-zA-Z0-9]+[;=]?)")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose text is the slice `[start:end]` of the page's text fragments."""

    name: str
    tag_body: str
    parent: Element | None
    start: int = 0
    end: int = 0
    look: (
        tuple
    ) = ()  # Name and attributes, used to detect identical formatting elements.

    def attribute(self, attribute_name: str) -> str | None:
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            self.tag_body
        ):
            if name.lower() == attribute_name:
                value = double_quoted or single_quoted or unquoted
                return (
                    _CHARACTER_ENTITY.sub(_decode_entity, value)
                    if "&" in value
                    else value
                )
        return None


class AncestorFinder:
    """Finds the nearest ancestor among `candidates`, memoized so no element is traversed twice."""

    def __init__(self, candidates: Container[Element]) -> None:
        self._candidates = candidates
        self._known: dict[Element | None, Element | None] = {None: None}

    def nearest(self, element: Element) -> Element | None:
        visited, ancestor = [], element.parent
        while ancestor not in self._candidates and ancestor not in self._known:
            visited.append(ancestor)
            ancestor = ancestor.parent
        result = self._known.get(ancestor, ancestor)
        self._known.update(dict.fromkeys(visited, result))
        return result


def _decode_entity(entity: re.Match) -> str:
    """In an attribute, a query parameter such as &copy=1 or &currentpage=0 is no entity."""
    return (
        unescape(entity[0]) if entity[1][0] == "#" or entity[1] in html5 else entity[0]
    )


class Page:
    """A parsed page, with its elements and text fragments in document order."""

    def __init__(self, html: str) -> None:
        self.pieces: list[str] = []
        self.elements: list[Element] = []
        self.by_name: dict[str, list[Element]] = defaultdict(list)
        tree = _Tree(html)
        stack = [(tree.root, iter(tree.children[tree.root]))]
        while stack:
            parent, children = stack[-1]
            for child in children:
                if type(child) is str:
                    self.pieces.append(child)
                    continue
                child.parent, child.start = parent, len(self.pieces)
                self.elements.append(child)
                self.by_name[child.name].append(child)
                stack.append(
                    (
                        child,
                        iter(() if child.name == "template" else tree.children[child]),
                    )
                )
                break
            else:
                stack.pop()[0].end = len(self.pieces)

    def text(self, element: Element, exclude: list[Element] | None = None) -> str:
        """Return the text of `element`, omitting the non-overlapping descendants in `exclude`."""
        if not exclude:
            return "".join(self.pieces[element.start : element.end])
        start, fragments = element.start, []
        for descendant in exclude:
            fragments += self.pieces[start : descendant.start]
            start = descendant.end
        return "".join(fragments + self.pieces[start : element.end])


class _Tree:
    """A parse tree under `root`; `children` maps each element to its element and text nodes."""

    def __init__(self, html: str) -> None:
        self.root = Element("", "", None)
        self.children: dict[Element, list[Element | str]] = {self.root: []}
        self._stack = [self.root]
        # Stack positions of open elements, indexed by tag name to avoid scanning the stack.
        self._depths: dict[str, list[int]] = defaultdict(list)
        # Per table cell: formatting elements awaiting an end tag, mapped to whether they are open.
        self._formatting: list[dict[Element, bool]] = [{}]
        tokens = _TEXT_THEN_MARKUP.findall(
            html.replace("\r\n", "\n").replace("\r", "\n")
        )
        follows_pre = False
        for text, raw_tag, raw_tag_body, content, slash, name, tag_body in tokens:
            if follows_pre:
                text = text.removeprefix("\n")
            if text:
                self._text(unescape(text) if "&" in text else text)
            name = name.lower()
            follows_pre = name == "pre" and not slash
            if slash:
                self._end_tag(name)
            elif name:
                self._start_tag(name, tag_body)
            elif raw_tag:
                is_verbatim = raw_tag.lower() in _RAW_TEXT_TAGS
                element = self._open(raw_tag.lower(), raw_tag_body)
                self.children[element].append(
                    content if is_verbatim else unescape(content)
                )
                self._close_from(len(self._stack) - 1)

    def _text(self, text: str) -> None:
        if self._stack[-1].name in _TABLE_STRUCTURE_TAGS and not text.strip(" \t\n\f"):
            self._insert(text, fits_table=True)
            return
        if self._formatting[-1]:
            self._reopen_formatting()
        self._insert(text, fits_table=False)

    def _start_tag(self, name: str, tag_body: str) -> None:
        if name in _TABLE_PARENTS:
            depth = self._find_open(_TABLE_PARENTS[name], ("template",))
            if not depth:
                return
            self._close_from(depth + 1)
            if name in ("tr", "td", "th") and self._stack[-1].name == "table":
                self._open("tbody", "")
            if name in ("td", "th") and self._stack[-1].name != "tr":
                self._open("tr", "")
        elif name in _CLOSED_BY_START_TAG:
            self._close(*_CLOSED_BY_START_TAG[name])
        if name in _BLOCK_TAGS:
            if self._depths["p"]:
                self._close(("p",), _SCOPE_TAGS)
            if name in _HEADING_TAGS and self._stack[-1].name in _HEADING_TAGS:
                self._close_from(len(self._stack) - 1)
        elif self._formatting[-1] and name not in _SPECIAL_TAGS:
            if name == "a":
                self._end_formatting("a")
            self._reopen_formatting()
        is_empty = name in _VOID_TAGS or (
            name == "form" and self._stack[-1].name in _TABLE_STRUCTURE_TAGS
        )
        element = self._open(name, tag_body)
        if is_empty or (name in ("svg", "math") and tag_body.endswith("/")):
            self._close_from(len(self._stack) - 1)
        elif name in _FORMATTING_TAGS:
            self._formatting[-1][element] = True
            for oldest in [e for e in self._formatting[-1] if e.look == element.look][
                :-_MAX_IDENTICAL_FORMATTING_ELEMENTS
            ]:
                del self._formatting[-1][oldest]

    def _end_tag(self, name: str) -> None:
        if name in _FORMATTING_TAGS and self._end_formatting(name):
            return
        if self._stack[-1].name == name and name != "body":
            self._close_from(len(self._stack) - 1)
        elif (
            not self._close(*(_CLOSED_BY_END_TAG.get(name) or ((name,), _SPECIAL_TAGS)))
            and name == "p"
        ):
            self._open("p", "")
            self._close_from(len(self._stack) - 1)

    def _reopen_formatting(self) -> None:
        if not all(self._formatting[-1].values()):
            self._formatting[-1] = {
                element if is_open else self._open(element.name, element.tag_body): True
                for element, is_open in self._formatting[-1].items()
            }

    def _end_formatting(self, name: str) -> bool:
        """Close the latest active formatting element named `name`; return whether one was found.

        Blocks still open inside it are moved out, and their content is wrapped in a copy of it.
        """
        matches = [element for element in self._formatting[-1] if element.name == name][
            -1:
        ]
        for element in matches:
            if self._formatting[-1].pop(element) and (
                depth := self._find_open((name,), _SCOPE_TAGS)
            ):
                blocks = [
                    inner
                    for inner in self._stack[depth:]
                    if inner.name in _SPECIAL_TAGS
                ]
                for block in blocks:
                    self.children[block.parent].pop()
                self._close_from(depth)
                for block in blocks:
                    clone = Element(
                        name, element.tag_body, self._open(block.name, block.tag_body)
                    )
                    self.children[clone], self.children[clone.parent] = self.children[
                        block
                    ], [clone]
        return bool(matches)

    def _insert(self, node: Element | str, fits_table: bool) -> None:
        if fits_table or self._stack[-1].name not in _TABLE_STRUCTURE_TAGS:
            self.children[self._stack[-1]].append(node)
        else:
            self.children[self._stack[self._depths["table"][-1]].parent].insert(
                -1, node
            )

    def _open(self, name: str, tag_body: str) -> Element:
        element = Element(name, tag_body, self._stack[-1])
        self._insert(element, name in _ALLOWED_TABLE_CHILD_TAGS)
        self.children[element] = []
        self._depths[name].append(len(self._stack))
        self._stack.append(element)
        if name in _FORMATTING_SCOPE_TAGS:
            self._formatting.append({})
        elif name in _FORMATTING_TAGS:
            element.look = name, {
                (k.lower(), "".join(v)) for k, *v in _ATTRIBUTE.findall(tag_body)
            }
        return element

    def _find_open(self, names: Collection[str], boundaries: Collection[str]) -> int:
        """Return the depth of the innermost open element in `names`, or 0 if none is in scope."""
        depth = self._innermost(names)
        in_scope = depth in (0, len(self._stack) - 1) or depth >= self._innermost(
            boundaries
        )
        return depth if in_scope else 0

    def _innermost(self, names: Collection[str]) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, names) if depths], default=0
        )

    def _close(self, names: Collection[str], boundaries: Collection[str]) -> bool:
        if depth := self._find_open(names, boundaries):
            self._close_from(depth)
        return depth > 0

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._depths[element.name].pop()
            if element.name in _FORMATTING_SCOPE_TAGS:
                self._formatting.pop()
            elif element in self._formatting[-1]:
                self._formatting[-1][element] = False
