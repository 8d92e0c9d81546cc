"""Minimal DOM built on the standard library's HTML parser. Shares no code with newsloom."""

import re
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
PARAGRAPH_CLOSING_TAGS = set(
    "p div h1 h2 h3 ul li table pre nav aside footer article".split()
)


class Node:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def text(self, skipping=()):
        return "".join(
            child if isinstance(child, str) else child.text(skipping)
            for child in self.children
            if isinstance(child, str) or child.tag not in skipping
        )

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def all(self, tag, has_class=None, exact_class=None, id=None):
        return [
            node
            for node in self.descendants()
            if node.tag in tag.split()
            and (
                has_class is None
                or has_class in node.attributes.get("class", "").split()
            )
            and exact_class in (None, node.attributes.get("class"))
            and id in (None, node.attributes.get("id"))
        ]

    def below(self, ancestors, tag, **filters):
        """Return the matching descendants of `ancestors`, deduplicated and in document order."""
        descendants = {
            node for ancestor in ancestors for node in ancestor.descendants()
        }
        return [node for node in self.all(tag, **filters) if node in descendants]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Node("document")]

    def close_element(self, tag, boundary_tags=()):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return True
            if self.stack[depth].tag in boundary_tags:
                break
        return False

    def handle_starttag(self, tag, attrs):
        if tag in ("li", "td", "tr"):
            self.close_element(tag, ("ul", "table"))
        if tag in PARAGRAPH_CLOSING_TAGS:
            self.close_element("p", ("td",))
        if tag == "tr" and self.stack[-1].tag == "table":
            self.handle_starttag("tbody", [])
        node = Node(tag, attrs)
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_endtag(self, tag):
        if not self.close_element(tag) and tag == "p":
            self.stack[-1].children.append(Node("p"))

    def handle_data(self, data):
        parent = self.stack[-1]
        is_pre_start = parent.tag == "pre" and not parent.children
        parent.children.append(data.removeprefix("\n") if is_pre_start else data)


def parse(html: str) -> Node:
    builder = _Builder()
    builder.feed(html)
    # Browsers drop a truncated trailing tag or comment, whereas close() would emit it as text.
    if not re.match(r"</?[a-zA-Z]|<!", builder.rawdata):
        builder.close()
    return builder.stack[0]
