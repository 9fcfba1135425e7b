"""Parse an HTML page into a compact tree of block elements, and align two such trees.

Inline markup is dropped, and repeated siblings such as paragraphs or list items are merged into one node. The
tree therefore reflects a page's layout rather than its length, and pages sharing a template have similar trees.
"""

import html
import re
from collections import Counter
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import xxhash

ROOT = 0
# As in a browser, every page has exactly one body, even if the markup omits the tag.
_BODY = 1

# Tree matching is quadratic, so cap the node count and depth. Remaining nodes get slot IDs derived from their paths.
MAX_MATCHED_NODES = 1000
_MAX_MATCHED_DEPTH = 48

_MAX_CHILDREN = 48
_MAX_CLASS_LENGTH = 32

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that make up body text. Siblings with the same label are always merged.
FLOW_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption address tr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select video audio canvas object".split()
)
_LAYOUT_TAGS = frozenset(
    "div main article section hgroup center details summary fieldset table caption thead tbody tfoot td th".split()
)
_BLOCK_TAGS = FLOW_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_NON_NODE_TAGS = frozenset(
    "html head body br hr img input meta link base area col embed source track wbr".split()
)

# Open elements that a start tag implicitly closes. All other block tags close only a paragraph or heading.
_CLOSED_BY_BLOCK = HEADINGS | {"p"}
_CLOSED_BY = {
    **dict.fromkeys(["li"], _CLOSED_BY_BLOCK | {"li"}),
    **dict.fromkeys(["dt", "dd"], _CLOSED_BY_BLOCK | {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], _CLOSED_BY_BLOCK | {"td", "th"}),
    **dict.fromkeys(["tr", "tbody", "tfoot"], _CLOSED_BY_BLOCK | {"td", "th", "tr"}),
}

# Keywords in a class, id or role that identify an element as boilerplate rather than article content.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo".split()
)
_HEADER_WORDS = frozenset("header masthead".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search footer contentinfo sidebar
    complementary widget related share social banner cookie cookies consent gdpr notice newsletter subscribe popup
    modal dialog comment comments replies disqus""".split()
)
_ARTICLE_WORDS = frozenset("article post entry story".split())
_STATE_WORDS = frozenset("has with no tag category".split())
_BOILERPLATE_MARKER = "!"


class Block(NamedTuple):
    """A text block and its node. ``prose`` is the number of characters outside links."""

    node: int
    text: str
    prose: int


class _OpenElements:
    """The parser's stack of open elements. As in a browser, missing end tags are implied and unmatched ones ignored."""

    def __init__(self) -> None:
        self._tags = ["body"]
        self.nodes = [_BODY]
        self.counts = Counter()

    def push(self, tag: str, node: int) -> None:
        self._tags.append(tag)
        self.nodes.append(node)
        self.counts[tag] += 1

    def close(self, tag: str) -> None:
        while self.counts[tag] and self._pop() != tag:
            continue

    def close_implied_by(self, tag: str) -> None:
        while tag in _BLOCK_TAGS and self._tags[-1] in _CLOSED_BY.get(
            tag, _CLOSED_BY_BLOCK
        ):
            self._pop()

    def _pop(self) -> str:
        self.nodes.pop()
        self.counts[self._tags[-1]] -= 1
        return self._tags.pop()


class Page:
    """A parsed page: its nodes (parents before children) and its text ``blocks`` in document order."""

    def __init__(self, markup: str) -> None:
        self.labels = ["page", "body"]
        self.parents = [ROOT, ROOT]
        self.instances = [1, 1]
        self.blocks: list[Block] = []
        self._children: list[list[int]] = [[_BODY], []]
        self._by_label: dict[tuple[int, str], int] = {}
        self._open = _OpenElements()
        self._read(markup)

    @property
    def skeleton(self) -> str:
        """The serialised tree, with one line per node giving its parent and label."""
        return "\n".join(
            f"{parent} {label}" for parent, label in zip(self.parents, self.labels)
        )

    def tag(self, node: int) -> str:
        return self.labels[node].partition(" ")[0]

    def nearest(self, predicate: Callable[[int], bool]) -> list[int]:
        """Return each node's nearest ancestor-or-self that satisfies ``predicate``, defaulting to the root."""
        ancestors = []
        for node, parent in enumerate(self.parents):
            ancestors.append(
                node if node == ROOT or predicate(node) else ancestors[parent]
            )
        return ancestors

    @cached_property
    def paths(self) -> list[int]:
        """An ID for each node's label path from the root, shared by unmerged paragraphs or parts of an article."""
        paths, path_ids = [ROOT], {}
        for parent, label in zip(self.parents[1:], self.labels[1:]):
            paths.append(path_ids.setdefault((paths[parent], label), len(paths)))
        return paths

    @cached_property
    def _containers(self) -> list[int]:
        return self.nearest(lambda node: self.tag(node) not in FLOW_TAGS)

    def elements(self, node: int) -> int:
        """Count the containers holding the node's text: one in an article, many in a list of comments or teasers."""
        container = self._containers[self.parents[node]]
        return (
            1
            if self.tag(container) in ("section", "td", "th")
            else self.instances[container]
        )

    def candidate_blocks(self) -> list[Block]:
        """Return the blocks outside boilerplate elements.

        An element marked as boilerplate is kept as a page wrapper if it holds the headline and most of the text.
        """
        sizes = [0] * len(self.labels)
        has_headline = [self.tag(n) in ("h1", "main") for n in range(len(self.labels))]
        for node, text, _ in self.blocks:
            sizes[node] += len(text)
        for node in range(len(sizes) - 1, ROOT, -1):
            sizes[self.parents[node]] += sizes[node]
            has_headline[self.parents[node]] |= has_headline[node]
        is_boilerplate = [False] * len(sizes)
        for node, (label, parent) in enumerate(zip(self.labels, self.parents)):
            is_page_wrapper = (
                has_headline[node]
                and 2 * sizes[node] > sizes[ROOT]
                and self.tag(node) != "header"
            )
            is_boilerplate[node] = (
                is_boilerplate[parent]
                or label.endswith(_BOILERPLATE_MARKER)
                and not is_page_wrapper
            )
        return [block for block in self.blocks if not is_boilerplate[block.node]]

    def _read(self, markup: str) -> None:
        # Append a sentinel <hr> to flush the last text block.
        parts = _MARKUP_PATTERN.split(markup) + [None, "hr", ""]
        buffer = []
        link_chars = 0
        in_link = False
        open_counts = self._open.counts
        for text, name, attributes in zip(parts[::4], parts[2::4], parts[3::4]):
            if text:
                buffer.append(
                    html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                    if "&" in text
                    else text
                )
                link_chars += len(buffer[-1].strip()) if in_link else 0
            if not name:
                continue
            tag = name.lower().lstrip("/")
            is_end = name[0] == "/"
            label = (
                tag
                if is_end
                else _build_node_label(
                    tag,
                    attributes,
                    in_article=bool(open_counts["article"] or open_counts["main"]),
                )
            )
            if tag == "a":
                in_link = not is_end and "href" in attributes.lower()
            elif tag == "br":
                buffer.append(" ")
            if not (
                tag in _BLOCK_TAGS
                or tag == "hr"
                or open_counts[tag]
                or label.endswith(_BOILERPLATE_MARKER)
            ):
                continue

            if block := " ".join("".join(buffer).split()):
                self.blocks.append(
                    Block(self._open.nodes[-1], block, max(0, len(block) - link_chars))
                )
            buffer, link_chars = [], 0
            if is_end:
                self._open.close(tag)
                in_link = False
            elif tag != "hr":
                self._open.close_implied_by(tag)
                self._open.push(tag, self._node_for(tag, label))

    def _node_for(self, tag: str, label: str) -> int:
        """Return the existing sibling this element merges into, or add a child to the innermost open node."""
        parent = self._open.nodes[-1]
        siblings = self._children[parent]
        node = self._by_label.get((parent, label))
        is_list = (
            tag in FLOW_TAGS
            or self.instances[parent] > 1
            or len(siblings) >= _MAX_CHILDREN
        )
        if node and (is_list or node == siblings[-1] and label not in ("div", "td")):
            self.instances[node] += 1
            return node
        node = self._by_label[parent, label] = len(self.labels)
        siblings.append(node)
        self.labels.append(label)
        self.parents.append(parent)
        self.instances.append(1)
        self._children.append([])
        return node


def _build_node_label(tag: str, attributes: str, in_article: bool) -> str:
    """Build a label from the tag, its first class or id with digits removed, and a marker if it is boilerplate."""
    is_boilerplate = tag in _BOILERPLATE_TAGS and not (in_article and tag == "header")
    names = []
    if attributes and tag not in _NON_NODE_TAGS:
        values = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        names = " ".join(
            values.get(name, "") for name in ("class", "id", "role")
        ).split()
        is_boilerplate |= tag not in HEADINGS and any(
            _is_boilerplate_name(name, tag, in_article) for name in names
        )
        is_boilerplate |= "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
    qualifier = [
        re.sub(r"[^a-z_-]", "", name)[:_MAX_CLASS_LENGTH] for name in names[:1]
    ]
    return " ".join([tag, *qualifier, *[_BOILERPLATE_MARKER] * is_boilerplate])


def _is_boilerplate_name(name: str, tag: str, in_article: bool) -> bool:
    """Check only a name's first and last words: "ad-slot" and "site-footer" match, but "has-sidebar" does not."""
    words = re.findall("[a-z]+", name)
    if not words or words[0] in _STATE_WORDS:
        return False
    if tag not in _BLOCK_TAGS:
        return words[0] in _ADVERT_WORDS or words[-1] in _ADVERT_WORDS
    is_page_header = (
        words[-1] in _HEADER_WORDS and not in_article and words[0] not in _ARTICLE_WORDS
    )
    return (
        is_page_header
        or words[0] in _BOILERPLATE_WORDS
        or words[-1] in _BOILERPLATE_WORDS
    )


def match_trees(skeleton: str, reference: str) -> dict[int, int]:
    """Map nodes of ``skeleton`` to nodes of ``reference`` using simple tree matching (Yang 1991).

    This finds the maximum matching in which matched nodes have equal labels, matched parents and the same order.
    Only nodes within the node count and depth limits are considered.
    """
    (labels, children), (ref_labels, ref_children) = tree, ref_tree = (
        _build_matching_tree(skeleton),
        _build_matching_tree(reference),
    )

    def match_subtrees(node: int, ref_node: int) -> list[tuple[int, int]]:
        if labels[node] != ref_labels[ref_node]:
            return []
        # For each prefix of the reference node's children, the best matching with the children processed so far.
        best = [[]] * (len(ref_children[ref_node]) + 1)
        for child in children[node]:
            prev_best, best = best, [[]]
            for i, ref_child in enumerate(ref_children[ref_node]):
                candidates = [best[-1], prev_best[i + 1]]
                if pairs := match_subtrees(child, ref_child):
                    candidates.append(prev_best[i] + pairs)
                best.append(max(candidates, key=len))
        return [(node, ref_node), *best[-1]]

    return (
        {node: node for node in labels}
        if tree == ref_tree
        else dict(match_subtrees(ROOT, ROOT))
    )


def slots(skeleton: str, reference: str) -> list[int]:
    """Return a slot ID for each node that is stable across all pages aligned with ``reference``.

    A matched node uses the ID of its reference node. An unmatched node uses a hash of its label, its parent's slot
    and its position among unmatched siblings with that label, so slot IDs are unique within a page.
    """
    matches = match_trees(skeleton, reference)
    slot_ids = []
    occurrences = Counter()
    for node, line in enumerate(skeleton.split("\n")):
        if node in matches:
            slot_ids.append(matches[node])
            continue
        parent, _, label = line.partition(" ")
        occurrences[line] += 1
        slot_ids.append(
            xxhash.xxh3_64_intdigest(
                f"{occurrences[line]} {label}".encode(), slot_ids[int(parent)]
            )
            >> 1
        )
    return slot_ids


def _build_matching_tree(skeleton: str) -> tuple[dict[int, str], dict[int, list[int]]]:
    """Return the labels and children of the nodes within the matching limits. Depth is counted from the body."""
    lines = skeleton.split("\n", MAX_MATCHED_NODES)[:MAX_MATCHED_NODES]
    labels, children, depths = {}, {}, []
    for node, line in enumerate(lines):
        parent, _, label = line.partition(" ")
        depths.append(-1 if node == ROOT else depths[int(parent)] + 1)
        if depths[node] <= _MAX_MATCHED_DEPTH:
            labels[node], children[node] = label, []
            if node != ROOT:
                children[int(parent)].append(node)
    return labels, children
