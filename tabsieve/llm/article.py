"""Article extraction for a single page, using the slot statistics from its host's wrapper."""

from collections import Counter
from typing import NamedTuple

import xxhash

from tabsieve.llm.page_tree import FLOW_TAGS, HEADINGS, ROOT, Block, Page

# A slot is boilerplate if its fraction of recurring text reaches this ratio and exceeds the body's by the margin.
_ROTATING_SLOT_RATIO = 0.9
_ROTATING_SLOT_MARGIN = 0.25

# With fewer pages, a line that all articles share may be a coincidence rather than boilerplate.
_MIN_PAGES_TO_CUT_ARTICLES = 4

# Above this fraction of constant text, most of the host's pages are near-duplicates of the article, so keep the text.
_DUPLICATE_RATIO = 0.75

# A slot is a link list if its fraction of non-link text is below this ratio.
_MIN_PROSE_RATIO = 0.3

# A slot is a record list, such as comments, if it averages at least this multiple of the body's elements per page.
_MIN_RECORDS = 1.25

# A slot between the headline and the top-scoring slot is the body if it exceeds this fraction of that slot's prose.
# The top-scoring slot is then assumed to be content that follows the article.
_RUNNER_UP_RATIO = 0.5


class SlotStats(NamedTuple):
    """A slot's page-unique ``prose`` and containing ``elements``, both per page, and its recurring text statistics."""

    prose: float
    elements: float
    recurring: float = 0.0
    pages: int = 1
    constants: frozenset[int] = frozenset()


def hash_text(text: str) -> int:
    """Return the 63-bit hash used to compare block texts."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def extract_article_text(page: Page, host_stats: dict[int, SlotStats]) -> str:
    """Return the non-boilerplate text from the headline to the end of the article.

    Nodes missing from ``host_stats`` fall back to statistics from this page.
    """
    blocks, prose = page.candidate_blocks(), Counter()
    for block in blocks:
        prose[block.node] += block.prose
    slots = {
        node: host_stats.get(node) or SlotStats(prose[node], page.elements(node))
        for node in prose
    }
    if not slots:
        return ""
    body = _find_body_node(page, slots)
    content = _remove_template_blocks(page, blocks, slots, body)
    article_nodes = _find_article_nodes(page, slots, body)
    indices = [i for i, block in enumerate(content) if block.node in article_nodes]
    start = _find_headline_index(
        [page.tag(block.node) for block in content[: indices[0] + 1]]
    )
    return " ".join(block.text for block in content[start : indices[-1] + 1])


def _find_body_node(page: Page, slots: dict[int, SlotStats]) -> int:
    """Return the node that contains the article's body text. ``slots`` must be in document order."""
    headlines = {node for node in slots if page.tag(node) == "h1"}
    articles = _find_article_ancestors(page)
    # Treat nested <article> elements as part of the outermost one.
    outermost = page.nearest(
        lambda node: articles[node] == node and articles[page.parents[node]] == ROOT
    )
    titled_articles = {outermost[node] for node in headlines} - {ROOT}
    paths, prose = page.paths, Counter()
    for node, slot in slots.items():
        prose[paths[node]] += slot.prose

    def score_node(node: int) -> tuple[bool, bool, float]:
        return (
            outermost[node] in titled_articles,
            node not in headlines,
            prose[paths[node]] / slots[node].elements,
        )

    best = max(slots, key=score_node)
    preceding_nodes = list(slots)[: list(slots).index(best)]
    headline_indices = [
        i
        for i, node in enumerate(preceding_nodes)
        if node in headlines and slots[node].prose
    ]
    candidates = preceding_nodes[headline_indices[-1] + 1 :] if headline_indices else []
    selected = next(
        (
            node
            for node in candidates
            if prose[paths[node]] > _RUNNER_UP_RATIO * prose[paths[best]]
        ),
        best,
    )
    return max(
        (node for node in slots if paths[node] == paths[selected]),
        key=lambda node: slots[node].prose,
    )


def _find_article_nodes(page: Page, slots: dict[int, SlotStats], body: int) -> set[int]:
    """Return the nodes in the body's container and in any container that continues it, excluding record lists."""
    containers = page.nearest(
        lambda node: page.tag(node) not in FLOW_TAGS and page.instances[node] == 1
    )
    body_nodes = {node for node in slots if page.paths[node] == page.paths[body]}
    article_containers = {containers[node] for node in body_nodes} | {
        _find_article_ancestors(page)[body]
    }
    enclosing_containers = page.nearest(lambda node: node in article_containers)
    record_nodes = {
        node
        for node in slots
        if slots[node].elements >= _MIN_RECORDS * slots[body].elements
    } - body_nodes
    return {node for node in slots if enclosing_containers[node] != ROOT} - record_nodes


def _find_article_ancestors(page: Page) -> list[int]:
    return page.nearest(lambda node: page.tag(node) == "article")


def _remove_template_blocks(
    page: Page, blocks: list[Block], slots: dict[int, SlotStats], body: int
) -> list[Block]:
    """Drop constant text, rotating content and link lists. At least part of the body is always retained."""
    chars, prose, constants = Counter(), Counter(), set()
    for block in blocks:
        chars[block.node] += len(block.text)
        prose[block.node] += block.prose
        if hash_text(block.text) in slots[block.node].constants:
            constants.add(block)

    exempt = {body} | {node for node in slots if page.tag(node) == "h1"}
    undersampled_nodes = {
        node for node in exempt if slots[node].pages < _MIN_PAGES_TO_CUT_ARTICLES
    }
    constant_body_chars = sum(
        len(block.text) for block in blocks if block.node == body and block in constants
    )
    is_near_duplicate = constant_body_chars > _DUPLICATE_RATIO * chars[body]
    constants = (
        set()
        if is_near_duplicate
        else {block for block in constants if block.node not in undersampled_nodes}
    )

    threshold = max(_ROTATING_SLOT_RATIO, slots[body].recurring + _ROTATING_SLOT_MARGIN)
    template = {
        n
        for n in slots
        if slots[n].recurring >= threshold or prose[n] < _MIN_PROSE_RATIO * chars[n]
    } - exempt
    return [
        block
        for block in blocks
        if block.node not in template and block not in constants
    ]


def _find_headline_index(tags: list[str]) -> int:
    """Return the article's start index, given the tags of all blocks through the first one in its container."""
    follows_heading = (
        len(tags) > 1 and tags[-2] in HEADINGS and tags[-1] not in HEADINGS
    )
    return max(
        (i for i, tag in enumerate(tags) if tag == "h1"),
        default=len(tags) - 1 - follows_heading,
    )
