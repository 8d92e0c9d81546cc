"""Tokenizes an HTML page into block tags and text segments for template detection.

Each token's hash includes the path of its ancestor blocks, so the same tag or text under two
different paths produces two different tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

from newsloom.operators.crawl.markup import Element, Page

# Elements that contain body text, and elements that may contain other blocks.
TEXT_BLOCKS = set(
    "address blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split()
)
_HEADINGS = set("caption dt h1 h2 h3 h4 h5 h6 th".split())
_CONTAINERS = set(
    """article aside center details dialog div fieldset figure footer form header hgroup main menu
    nav section summary table tbody td tfoot th thead tr""".split()
)
# Elements whose content is excluded from the page text.
_IGNORED_TAGS = set(
    """audio button canvas datalist iframe label noscript object script select style svg template
    textarea title video""".split()
)
# Tags, and words in class names, ids and roles, that indicate boilerplate around an article.
_MARGIN_TAGS = set("aside dialog footer header menu nav".split())
_BOILERPLATE_TAGS = _MARGIN_TAGS | {"form"}
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments complementary
    contentinfo footer masthead modal nav navbar newsletter pagination popup replies sidebar
    sponsored subscribe widget""".split()
)
# These can also be article topics, so they count only if all remaining words are layout words.
_AMBIGUOUS_WORDS = set(
    """advertising banner consent cookie cookies menu navigation notice promo related share social
    sponsor""".split()
)
_LAYOUT_WORDS = set(
    """area article articles bar block bottom box btn button buttons container content entry icon
    icons inner item items js left link links list main media mobile news page panel post posts
    primary right section site slot stories sub text tools top wrap wrapper""".split()
)
# A name with one of these prefixes describes an element's topic or contents, not its role.
_DESCRIPTIVE_WORDS = set("category has no tag topic with without".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_DIGITS = re.compile(r"\d+")
# Some frameworks wrap the whole page in a form. One with over this share of the text is a wrapper.
_WRAPPER_SHARE = 0.8
_MAX_CACHED_TAGS = 100_000


def _hash_token(parent_token: int, label: str) -> int:
    return xxhash.xxh3_64_intdigest(label, parent_token) >> 1


def _is_boilerplate_name(name: str) -> bool:
    words = re.findall("[a-z]+", _CAMEL_CASE_BOUNDARY.sub(" ", name).lower())
    if _DESCRIPTIVE_WORDS.intersection(words[:1]):
        return False
    keywords = set(words) - _LAYOUT_WORDS
    return bool(
        keywords & _BOILERPLATE_WORDS or keywords and keywords <= _AMBIGUOUS_WORDS
    )


@dataclass(slots=True, eq=False)
class Block:
    """A block element spanning token indices `first` to `last`, inclusive."""

    name: str
    token: int
    parent: Block | None
    # Whether its own tag or attributes indicate boilerplate. `is_furniture` is the final decision.
    is_named: bool
    first: int
    last: int = 0
    is_furniture: bool = False
    # Number of text characters in this subtree, excluding links and boilerplate.
    prose: int = 0
    children: list[Block] = field(default_factory=list)


@dataclass(slots=True)
class Text:
    """The text between two block tags, with whitespace collapsed."""

    content: str
    token: int
    block: Block
    place: int
    n_linked: int


class TokenizedPage:
    """A page's `tokens` in document order, with their blocks and texts. End tags are negative."""

    def __init__(self, html: str, tag_cache: dict) -> None:
        self.tokens: list[int] = []
        self.texts: list[Text] = []
        self.root = self._block = Block("", 0, None, False, 0)
        self.blocks: list[Block] = []
        self._page = Page(html)
        self._tag_cache = tag_cache
        self._read = 0
        self._pending = []
        self._n_linked = 0
        if len(tag_cache) > _MAX_CACHED_TAGS:
            tag_cache.clear()
        self._walk()
        self._mark_furniture()
        # If the name heuristics leave no body text, retry with the headline as main content.
        if not any(
            prose_of(text) for text in self.texts if text.block.name in TEXT_BLOCKS
        ):
            self._mark_furniture(self._headline())

    def signature(self) -> int:
        """Hash the first heading and longest prose segment to identify captures of one page."""
        heading = next((text.content for text in self.texts if is_heading(text)), "")
        longest_text = max(self.texts, key=prose_of).content if self.texts else ""
        return _hash_token(0, f"{heading}\n{longest_text}")

    def _walk(self) -> None:
        # Maps each element to its innermost enclosing block, or None if it is hidden or ignored.
        enclosing_blocks: dict[Element | None, Block | None] = {}
        end_stack: list[int] = []
        for element in self._page.elements:
            parent = enclosing_blocks[element] = enclosing_blocks.get(
                element.parent, self.root
            )
            kind, label, is_boilerplate = self._describe(element)
            if parent is None or kind is None:
                continue
            while self._block is not parent:
                self._close(end_stack.pop())
            if kind == "link":
                self._n_linked += sum(
                    map(len, self._page.pieces[element.start : element.end])
                )
            elif kind == "unseen":
                self._pending += self._page.pieces[self._read : element.start]
                self._read, enclosing_blocks[element] = element.end, None
            else:
                self._end_text(element.start)
                token = _hash_token(parent.token, label)
                block = Block(
                    element.name, token, parent, is_boilerplate, len(self.tokens)
                )
                self._block = enclosing_blocks[element] = block
                parent.children.append(block)
                self.blocks.append(block)
                self.tokens.append(token)
                end_stack.append(element.end)
        while end_stack:
            self._close(end_stack.pop())
        self._end_text(len(self._page.pieces))
        self.root.last = len(self.tokens)

    def _describe(self, element: Element) -> tuple[str | None, str, bool]:
        """Return an element's kind, its path label and whether its markup indicates boilerplate."""
        key = element.name, element.tag_body
        if key[0] == "a":
            return "link", "", False
        if key not in self._tag_cache:
            name = element.name
            attr_values = " ".join(
                element.attribute(attr) or "" for attr in ("class", "id", "role")
            )
            is_boilerplate = name in _BOILERPLATE_TAGS or any(
                map(_is_boilerplate_name, attr_values.split())
            )
            is_hidden = element.attribute("hidden") is not None or _HIDDEN_STYLE.search(
                element.attribute("style") or ""
            )
            if name in ("html", "body"):
                kind = None
            elif name in _IGNORED_TAGS or is_hidden:
                kind = "unseen"
            elif name in TEXT_BLOCKS or name in _CONTAINERS:
                kind = "block"
            else:
                kind = "unseen" if is_boilerplate else None
            # Drop digits and all but the first class name, as they tend to vary between pages. Text
            # segments contain no newlines, so the newline prefix prevents collisions with them.
            label = ".".join([name, *_DIGITS.sub("", attr_values).split()[:1]])
            self._tag_cache[key] = kind, f"\n{label}", is_boilerplate
        return self._tag_cache[key]

    def _close(self, end: int) -> None:
        self._end_text(end)
        self._block.last = len(self.tokens)
        self.tokens.append(-self._block.token)
        self._block = self._block.parent

    def _end_text(self, end: int) -> None:
        if end > self._read:
            self._pending += self._page.pieces[self._read : end]
            self._read = end
        if self._pending:
            content, self._pending = " ".join("".join(self._pending).split()), []
            if content:
                token = _hash_token(self._block.token, content)
                n_link_chars = self._n_linked
                self._n_linked = 0
                self.texts.append(
                    Text(content, token, self._block, len(self.tokens), n_link_chars)
                )
                self.tokens.append(token)

    def _headline(self) -> Block | None:
        """Return the heading with the most sibling text, if that far exceeds the page's prose."""
        n_chars = Counter()
        for text in self.texts:
            if text.block.name not in _HEADINGS and (parent := text.block.parent):
                for block in parent, parent.parent:
                    n_chars[block] += len(text.content) - text.n_linked
        threshold = self.root.prose / (1 - _WRAPPER_SHARE)
        headings = [text.block for text in self.texts if text.block.name in _HEADINGS]
        candidates = [block for block in headings if n_chars[block.parent] > threshold]
        return max(candidates, key=lambda block: n_chars[block.parent], default=None)

    def _mark_furniture(self, headline: Block | None = None) -> None:
        """Flag boilerplate subtrees, exempting main-content wrappers and article headers."""
        content_blocks = set()
        article_headers = set()
        margin_blocks = set()
        wrappers = set()
        for block in self.blocks:
            if block.name in ("article", "main") or block.parent in content_blocks:
                content_blocks.add(block)
            if block.name == "header" and block in content_blocks:
                article_headers.add(block)
            elif block.name in _MARGIN_TAGS:
                margin_blocks.add(block)
            if block.parent in margin_blocks:
                margin_blocks.add(block)
        n_chars = Counter()
        for text in self.texts:
            n_chars[text.block] += (
                0 if text.block in margin_blocks else len(text.content)
            )
        n_page_chars = n_chars.total()
        for block in reversed(self.blocks):
            n_chars[block.parent] += n_chars[block]
            is_main = (
                block.name in ("main", "h1") or block is headline
            ) and block not in margin_blocks
            wraps_page = (
                block.name == "form" and n_chars[block] > _WRAPPER_SHARE * n_page_chars
            )
            if block in wrappers or is_main or wraps_page:
                wrappers.update((block, block.parent))
        for block in self.blocks:
            is_boilerplate = (
                block.is_named
                and block not in wrappers
                and block not in article_headers
            )
            block.is_furniture, block.prose = (
                is_boilerplate or block.parent.is_furniture,
                0,
            )
        self.root.prose = 0
        for text in self.texts:
            text.block.prose += prose_of(text)
        for block in reversed(self.blocks):
            block.parent.prose += block.prose


def is_heading(text: Text) -> bool:
    return text.block.name in _HEADINGS and not text.block.is_furniture


def prose_of(text: Text) -> int:
    return 0 if text.block.is_furniture else max(len(text.content) - text.n_linked, 0)
