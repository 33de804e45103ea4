"""Parse a web page into a tree of block elements for alignment during wrapper induction.

Inline markup is flattened into text blocks, and consecutive matching leaves, such as paragraphs, are merged
into one node. Pages from the same site therefore have small, similar trees regardless of article length.

Tree depth is unbounded. Unclosed tags can nest thousands of levels deep, so traversals must not use recursion.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML elements grouped by their role in a page.
_RAW_TEXT_TAGS = "script style title textarea template noscript svg iframe".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote ul ol dl figcaption caption address".split()
)
_CONTAINER_TAGS = frozenset(
    "div article main section table tr td th figure center details summary fieldset".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Words in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus foot footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing side sidebar social sponsor sponsored subscribe
    toolbar topbar widget header""".split()
)
_LANDMARK_TAGS = frozenset("main article h1 h2 p".split())

_ATTRIBUTES_PATTERN = r"""(?:[^<>=]+|=\s*+(?:"[^"]*"|'[^']*')?)*+"""
_TOKEN_PATTERN = re.compile(
    rf"(?P<text>[^<]+|<(?![a-z/!?]))"
    rf"|<(?P<raw>{'|'.join(_RAW_TEXT_TAGS)})(?![\w:-]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?"
    r"|<!--.*?(?:-->|\Z)|<[^<>]*>?",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])""",
    re.IGNORECASE,
)
# Out-of-range numeric character references. `html.unescape` fails on those with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A run of text between block elements. `linked` is the number of characters inside links."""

    order: int
    text: str
    linked: int


@dataclass(eq=False)
class Node:
    """A block element. `furniture` is true if the element's own markup identifies it as boilerplate.

    Two fields summarize the node and its descendants: `landmarks` holds the tags that suggest article content
    (main, article, h1, h2 and p), and `text_nodes` counts the nodes that have text blocks.
    """

    tag: str
    names: frozenset[str] = frozenset()
    furniture: bool = False
    blocks: list[Block] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)
    landmarks: frozenset[str] = frozenset()
    text_nodes: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants, parents before their children."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children


def parse(html: str) -> Node:
    """Parse any string into a tree. Unmatched end tags are ignored, and unclosed elements end with their parents."""
    builder = _TreeBuilder()
    for text, _, closing, tag, attributes in _TOKEN_PATTERN.findall(html):
        if text:
            builder.text(text)
        elif closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open, self._parts = [Node("body")], []
        self._open_tags = Counter()
        self._blocks = self._linked = 0
        self._in_link = False

    def text(self, text: str) -> None:
        self._parts.append(
            unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
            if "&" in text
            else text
        )
        self._linked += len(self._parts[-1].strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        attribute_values = (
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)) if attributes else ""
        )
        names = frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(attribute_values)))
        is_boilerplate = tag in _BOILERPLATE_TAGS or bool(
            attributes and _HIDDEN_PATTERN.search(attributes)
        )
        if tag in ("br", "hr"):
            self._end_block()
        elif (
            tag in PROSE_TAGS
            or tag in _CONTAINER_TAGS
            or (is_boilerplate and tag not in _VOID_TAGS)
        ):
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._open[-1].children.append(
                Node(
                    tag,
                    names,
                    is_boilerplate or not names.isdisjoint(_BOILERPLATE_NAMES),
                )
            )
            self._open.append(self._open[-1].children[-1])
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            self._end_block()
            self._in_link = False
            while self._open[-1].tag != tag:
                self._close()
            self._close()

    def finish(self) -> Node:
        self._end_block()
        for node in reversed(list(self._open[0].walk())):
            node.children = _merge_sibling_runs(node.children)
            node.landmarks = (_LANDMARK_TAGS & {node.tag}).union(
                *(child.landmarks for child in node.children)
            )
            node.text_nodes = bool(node.blocks) + sum(
                child.text_nodes for child in node.children
            )
        return self._open[0]

    def _close(self) -> None:
        self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._open[-1].blocks.append(Block(self._blocks, text, self._linked))
            self._blocks += 1
        self._parts, self._linked = [], 0


def _merge_sibling_runs(siblings: list[Node]) -> list[Node]:
    merged = siblings[:1]
    for node in siblings[1:]:
        previous = merged[-1]
        same_markup = (node.tag, node.names, node.furniture) == (
            previous.tag,
            previous.names,
            previous.furniture,
        )
        if same_markup and not (node.children or previous.children):
            previous.blocks += node.blocks
            previous.text_nodes = max(previous.text_nodes, node.text_nodes)
        else:
            merged.append(node)
    return merged
