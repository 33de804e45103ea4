"""Wrapper induction: learn a site's template from sample pages and use it to extract their articles.

Each page is aligned with the template by simple tree matching (Yang, 1991), and its unmatched nodes are
merged in. Text that appears in the same slot on nearly all pages is constant. The rest is variable, and the
article is the deepest slot containing most of the variable prose. Menus, adverts and comments can also vary,
so text with high link density, in repeated records or in boilerplate markup is excluded or down-weighted.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, field

from candlewake.llm.page_trees import PROSE_TAGS, Block, Node
from candlewake.llm.tree_matching import match_trees

# Text is constant if it appears in the same slot on this fraction of the pages with a unique article.
_CONSTANT_SHARE = 0.8
# Minimum number of such pages. The threshold is higher for plain prose, since two articles may share a line.
_WITNESSES, _PROSE_WITNESSES = 2, 4
# A slot contains the article if it has this fraction of its parent's variable prose.
_ARTICLE_SHARE = 0.7
# Weight of prose in repeated records. Comments often contain more text than the article.
_RECORD_WEIGHT = 0.1
_HEADINGS = ("h1", "h2")
_ARTICLE_TAGS = ("article", "main")


@dataclass(eq=False)
class Slot:
    """A template node, with its constant texts and the amount of variable prose in its subtree."""

    tag: str
    names: frozenset[str]
    children: list["Slot"] = field(default_factory=list)
    template: set[str] = field(default_factory=set)
    prose: float = 0


Alignment = dict[Node, Slot]


def extract_articles(pages: list[Node]) -> list[str]:
    """Extract each page's article as newline-separated blocks. The pages must come from the same site."""
    template = Slot("body", frozenset())
    alignments = [
        _merge_into_template(page, dict(match_trees(template, page)[1]))
        for page in pages
    ]
    content_nodes = [_readable_nodes(page) for page in pages]
    _learn_template(alignments, content_nodes)

    varying = [
        {
            node: [
                block for block in node.blocks if block.text not in slots[node].template
            ]
            for node in nodes
        }
        for slots, nodes in zip(alignments, content_nodes)
    ]
    prose_lengths = [_subtree_prose_lengths(blocks) for blocks in varying]
    for page, slots, prose in zip(pages, alignments, prose_lengths):
        for node, length in prose.items():
            slots[node].prose += length / max(prose[page], 1)
    return list(map(_extract_article, pages, alignments, varying, prose_lengths))


def _merge_into_template(page: Node, slots: Alignment) -> Alignment:
    """Insert a slot for each unmatched node of `page`, directly after its previous sibling's slot."""
    for node in page.walk():
        slot, insert_index = slots[node], 0
        for child in node.children:
            if child not in slots:
                slots[child] = Slot(child.tag, child.names)
                slot.children.insert(insert_index, slots[child])
            insert_index = slot.children.index(slots[child], insert_index) + 1
    return slots


def _is_prose(block: Block) -> bool:
    return 2 * block.linked <= len(block.text)


def _readable_nodes(page: Node) -> list[Node]:
    """Return non-boilerplate nodes, parents first, plus headings inside headers, which may be the title."""
    nodes, stack = [], [page]
    while stack:
        nodes.append(node := stack.pop())
        for child in node.children:
            if not child.furniture or _wraps_article(child):
                stack.append(child)
            elif "header" in (child.tag, *child.names):
                nodes += [
                    heading for heading in child.children if heading.tag in _HEADINGS
                ]
    return nodes


def _wraps_article(node: Node) -> bool:
    """Return whether apparent boilerplate, such as a page-wide form or unclosed menu, contains the article."""
    tags = node.landmarks
    if (
        "main" in tags
        or {"article", "h1"} <= tags
        or (node.tag == "article" and "h2" in tags)
    ):
        return True
    return (
        {"h1", "p"} <= tags
        and node.tag in ("div", "section", "form", "table")
        and "header" not in node.names
    )


def _learn_template(
    alignments: list[Alignment], content_nodes: list[list[Node]]
) -> None:
    """Count each slot's texts across pages with a unique article, and mark the frequent ones as constant."""
    counts, num_unique_pages = defaultdict(Counter), 0
    for slots, nodes in zip(alignments, content_nodes):
        slot_texts = {
            (slots[node], block.text)
            for node in nodes
            for block in node.blocks
            if _is_prose(block)
        }
        if _has_unique_article(slot_texts, counts):
            num_unique_pages += 1
            for slot, text in slot_texts:
                counts[slot][text] += 1
    for slot, text_counts in counts.items():
        threshold = _constant_text_threshold(slot, text_counts, num_unique_pages)
        slot.template = {
            text for text, count in text_counts.items() if count >= threshold
        }


def _has_unique_article(
    slot_texts: set[tuple[Slot, str]], counts: dict[Slot, Counter[str]]
) -> bool:
    """Return whether a page's article is new, so that duplicate pages do not turn an article into template text.

    The non-heading slot with the most new text must be mostly new. In addition, the page must have a new
    heading, or at least a fifth of its paragraph text must be new.
    """
    new_chars, seen_chars = Counter(), Counter()
    for slot, text in slot_texts:
        (seen_chars if text in counts[slot] else new_chars)[slot] += len(text)
    body_stats = [
        (length, length > seen_chars[slot])
        for slot, length in new_chars.items()
        if slot.tag not in _HEADINGS
    ]
    paragraphs = [
        slot for slot in new_chars + seen_chars if slot.tag == "p"
    ] or new_chars + seen_chars
    has_new_content = (
        len(body_stats) < len(new_chars)
        or sum(4 * new_chars[slot] - seen_chars[slot] for slot in paragraphs) >= 0
    )
    return has_new_content and max(body_stats, default=(0, False))[1]


def _constant_text_threshold(
    slot: Slot, text_counts: Counter[str], num_unique_pages: int
) -> float:
    """Return the page count at which text is constant. It is lower for slots that rotate a fixed set of notices."""
    if slot.tag in PROSE_TAGS and not slot.names:
        return max(_PROSE_WITNESSES, _CONSTANT_SHARE * num_unique_pages)
    is_rotating = (
        sum(count for count in text_counts.values() if count > 1)
        >= _CONSTANT_SHARE * text_counts.total()
    )
    return (
        _WITNESSES
        if is_rotating
        else max(_WITNESSES, _CONSTANT_SHARE * num_unique_pages)
    )


def _subtree_prose_lengths(varying: dict[Node, list[Block]]) -> Counter[Node]:
    """Count the characters of variable prose in each node's subtree, down-weighting repeated records."""
    prose = Counter()
    for node, blocks in reversed(varying.items()):
        for record in _find_repeated_records(node.children):
            prose[record] *= _RECORD_WEIGHT
        for child in node.children:
            prose[node] += prose[child]
        prose[node] += sum(len(block.text) for block in blocks if _is_prose(block))
    return prose


def _find_repeated_records(siblings: list[Node]) -> list[Node]:
    """Return siblings that share a record signature. Only equal-sized ones are compared, for speed on deep pages."""
    if len(siblings) < 2:
        return []
    size_counts = Counter(node.text_nodes for node in siblings)
    signatures = {
        node: _record_signature(node)
        for node in siblings
        if node.text_nodes > 1 and size_counts[node.text_nodes] > 1
    }
    signature_counts = Counter(signatures.values())
    return [
        node
        for node, signature in signatures.items()
        if signature and signature_counts[signature] > 1
    ]


def _record_signature(node: Node) -> tuple | None:
    """Return the markup signature of a multi-field node with no title (e.g. a comment and its author), else None."""
    if node.tag in PROSE_TAGS or not node.children:
        return None
    fields = [
        (descendant.tag, descendant.names)
        for descendant in node.walk()
        if descendant.blocks
    ]
    return (
        (node.tag, *fields)
        if len(fields) > 1 and not any(tag in _HEADINGS for tag, _ in fields)
        else None
    )


def _extract_article(
    page: Node, slots: Alignment, varying: dict[Node, list[Block]], prose: Counter[Node]
) -> str:
    """Descend to the article node and return its text. If it has no h1, add the nearest title along the path."""
    root, titles = page, []
    while article_child := _find_article_child(root, slots, prose):
        preceding = [
            sibling
            for sibling in root.children[: root.children.index(article_child)]
            if sibling in varying
        ]
        titles = [
            node
            for sibling in preceding
            for node in sibling.walk()
            if node.tag == "h1" and prose[node]
        ] or titles
        root = article_child
        headers = [child for child in root.children if child not in varying]
        titles = [
            heading
            for header in headers
            for heading in header.children
            if prose[heading]
        ] or titles

    nodes = [root]
    for node in nodes:
        nodes += [child for child in node.children if child in varying]
    if not any(node.tag == "h1" for node in nodes):
        nodes += titles
    blocks = [
        block
        for node in nodes
        for block in varying[node]
        if _is_article_content(node, block)
    ]
    return "\n".join(block.text for block in sorted(blocks))


def _is_article_content(node: Node, block: Block) -> bool:
    """Return whether a block is prose, a heading or a paragraph under 80% links. Anything else is navigation."""
    return (
        _is_prose(block)
        or node.tag in _HEADINGS
        or (node.tag == "p" and block.linked < 0.8 * len(block.text))
    )


def _find_article_child(
    node: Node, slots: Alignment, prose: Counter[Node]
) -> Node | None:
    """Return the child in the site's article slot, if any. A child identified by markup qualifies even if empty."""
    candidates = [
        child
        for child in node.children
        if child in prose and child.tag not in PROSE_TAGS
    ]
    candidates = [
        candidate
        for candidate in candidates
        if prose[candidate] or candidate.names or candidate.tag in _ARTICLE_TAGS
    ]
    if node.tag == "article" or not candidates:
        return None
    candidates.sort(key=lambda candidate: -slots[candidate].prose)
    max_prose = slots[candidates[0]].prose
    for candidate in (
        candidate for candidate in candidates if candidate.tag in _ARTICLE_TAGS
    ):
        if 4 * slots[candidate].prose >= max_prose or candidate.landmarks & {
            "main",
            "h1",
        }:
            return candidate
    has_title = any(child.tag in _HEADINGS and prose[child] for child in node.children)
    if has_title or any(
        prose[candidate] and _is_continuation(candidates[0], candidate)
        for candidate in candidates[1:]
    ):
        return None
    # Slots missing from this page belong to another layout of the site, so exclude them from the total.
    missing_slots = set(slots[node].children).difference(
        slots[child] for child in node.children
    )
    total_prose = slots[node].prose - sum(slot.prose for slot in missing_slots)
    return candidates[0] if max_prose >= _ARTICLE_SHARE * total_prose else None


def _is_continuation(node: Node, sibling: Node) -> bool:
    """Return whether the markup of two siblings indicates that they are sections of the same text."""
    return (node.tag, node.names) == (sibling.tag, sibling.names) and (
        bool(node.names) or node.tag == "section"
    )
