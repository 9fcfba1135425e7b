"""Extract the main text of web pages using per-host wrapper induction.

1. Reduce each page to its layout tree and the hashes of its text blocks.
2. Use each host's most common tree as its reference. Align every page to it with simple tree matching, which
   assigns each block to a *slot* shared across the host's pages.
3. Count the texts in each slot across all pages. A text is constant if it appears on nearly every page with that
   slot, and a slot containing only recurring texts is entirely boilerplate. Other slots vary and may hold content.
4. Extract the element enclosing the most text-rich variable slot, starting at the headline and removing boilerplate.

Ads and comments also vary, so elements that the markup identifies as such are never treated as content. Only
hashes are shuffled; pages are not, as long as their wrappers can be broadcast.
"""

import json
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline_outer,
    isnotnull,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    to_json,
    trim,
    when,
    xxhash64,
)

from tabsieve.llm.article import SlotStats, extract_article_text, hash_text
from tabsieve.llm.page_tree import MAX_MATCHED_NODES, Page, slots
from tabsieve.llm.tables import broadcast_if_small, look_up, materialise
from tabsieve.llm.tasks import map_chunks_to_column, sanitise_text

# A text is constant if it appears on at least this fraction of the distinct pages that have its slot.
_CONSTANT_SLOT_RATIO = 0.75

# Minimum support for a slot or constant, in distinct pages. On small hosts, a fraction of the pages is sufficient.
_MIN_SUPPORT_PAGES = 4
_MIN_SLOT_SUPPORT_RATIO = 0.05

# Wrappers with more slots and constants than this are split by layout, so each page is joined to only its own slots.
_MAX_UNSPLIT_ENTRIES = 256

_BLOCK_ARROW_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "digest": pa.int64(),
        "chars": pa.int64(),
        "prose": pa.int64(),
        "elements": pa.int64(),
    }
)
_OUTLINE_ARROW_TYPE = pa.struct(
    {"skeleton": pa.string(), "blocks": pa.list_(_BLOCK_ARROW_TYPE)}
)
_OUTLINE_DDL = """skeleton string,
    blocks array<struct<node: int, digest: long, chars: long, prose: long, elements: long>>"""


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce a wrapper for each host from all ``url`` and ``html`` rows and return them as a materialised table.

    Each ``host`` has one row with its ``page_count`` and ``reference``, plus one row per ``slot``, so row size does
    not grow with the host. Duplicate pages count once. Pages without a host are not compared and get no slots.
    """
    outline = map_chunks_to_column(
        _outline_pages, _OUTLINE_DDL, sanitise_text("html")
    ).alias("outline")
    outlines = (
        pages.select(_extract_host().alias("host"), outline)
        .groupBy("host", "outline")
        .count()
    )
    outlines = materialise(outlines.select("host", "outline.*", "count"), "outlines")

    layouts = outlines.groupBy("host", "skeleton").agg(
        count("*").alias("pages"), F.sum("count").alias("page_count")
    )
    most_common_skeleton = F.max(struct("pages", length("skeleton"), "skeleton"))[
        "skeleton"
    ]
    hosts = layouts.groupBy("host").agg(
        substring_index(most_common_skeleton, "\n", MAX_MATCHED_NODES).alias(
            "reference"
        ),
        F.sum("pages").alias("host_pages"),
        F.sum("page_count").alias("page_count"),
    )
    hosts = materialise(hosts, "hosts")
    comparable_outlines = look_up(outlines, hosts, "host", "page_count").filter(
        "host <> '' AND host_pages > 1"
    )
    slot_stats = _compute_slot_statistics(comparable_outlines)
    return materialise(
        hosts.drop("host_pages").unionByName(slot_stats, allowMissingColumns=True),
        "wrappers",
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace ``text`` with the article from each page's full ``html``, joining blocks with single spaces.

    Character references are decoded and whitespace is collapsed. Null or empty markup, or markup with no article,
    yields an empty string. If ``url`` is null or the host has no wrapper, only the page's own layout is used. Ties
    between equally text-rich slots go to the first. Duplicate rows get the same text, other columns are unchanged,
    and empty input produces empty output. If ``wrappers`` is omitted, they are induced from ``pages``.

    Page trees can have any size and depth. The first 1,000 nodes up to depth 48 are aligned by tree matching,
    and the rest by path.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    keyed_pages = pages.drop("text").select(
        _extract_host().alias("host"), struct("*").alias("page")
    )
    text = map_chunks_to_column(
        _extract_pages, "string", sanitise_text("page.html"), col("wrapper")
    )
    return _join_wrappers(keyed_pages, wrappers).select("page.*", text.alias("text"))


def _join_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each ``page`` to its host's ``wrapper``, restricting large wrappers to the slots in the page's layout."""
    hosts = wrappers.groupBy("host").agg(
        F.max("page_count").alias("page_count"),
        F.max("reference").alias("reference"),
        F.sum(1 + array_size("slot.constants")).alias("entries"),
    )
    hosts = materialise(hosts, "hosts")
    slot_stats = wrappers.filter(isnotnull("slot")).select("host", "slot")
    is_large = col("entries") > _MAX_UNSPLIT_ENTRIES
    host_wrappers = _assemble_wrappers(hosts.filter(~is_large), slot_stats, "host")
    large_hosts = hosts.filter(is_large)
    if large_hosts.isEmpty():
        return look_up(pages, host_wrappers, "host", "page_count", "left")

    large_host_keys = broadcast_if_small(large_hosts.select("host"))
    skeleton = map_chunks_to_column(_skeletons, "string", sanitise_text("page.html"))
    layout_pages = pages.join(large_host_keys, "host", "semi").withColumn(
        "skeleton", skeleton
    )
    layout_pages = layout_pages.withColumn("layout", xxhash64("host", "skeleton"))
    joined_by_host = look_up(
        pages.join(large_host_keys, "host", "anti"),
        host_wrappers,
        "host",
        "page_count",
        "left",
    )
    joined_by_layout = look_up(
        layout_pages,
        _build_layout_wrappers(layout_pages, large_hosts, slot_stats),
        "layout",
        "page_count",
        "left",
    )
    return joined_by_host.select("page", "wrapper").union(
        joined_by_layout.select("page", "wrapper")
    )


def _build_layout_wrappers(
    pages: DataFrame, hosts: DataFrame, slot_stats: DataFrame
) -> DataFrame:
    """Build a wrapper for each page ``layout``, including layouts not seen during wrapper induction."""
    layouts = materialise(
        pages.groupBy("host", "layout", "skeleton").count(), "layouts"
    )
    layouts = look_up(layouts, hosts, "host", "page_count").withColumn(
        "page_count", col("count")
    )
    layout_slots = layouts.select(
        "host", "layout", explode(_slot_numbers()).alias("number")
    )
    keyed_stats = slot_stats.select(_slot_key("slot.number"), "slot", "slot.pages")
    return _assemble_wrappers(
        layouts,
        look_up(
            layout_slots.select("layout", _slot_key("number")),
            keyed_stats,
            "key",
            "pages",
        ),
        "layout",
    )


def _assemble_wrappers(
    groups: DataFrame, slot_stats: DataFrame, join_key: str
) -> DataFrame:
    """Return each page group's ``page_count`` and a JSON ``wrapper`` holding its reference and slot statistics."""
    matched_slots = slot_stats.join(
        broadcast_if_small(groups.select(join_key)), join_key, "semi"
    )
    slot_lists = matched_slots.groupBy(join_key).agg(
        sort_array(collect_list("slot")).alias("slots")
    )
    wrapper = to_json(struct("reference", "slots")).alias("wrapper")
    return materialise(
        groups.join(slot_lists, join_key).select(join_key, "page_count", wrapper),
        "wrappers",
    )


def _extract_host() -> Column:
    url = lower(trim(sanitise_text("url")))
    return regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)


def _outline_pages(markups: pa.StringArray) -> pa.StructArray:
    """Return each page's skeleton and block statistics. ``elements`` is set only on the first block of each node."""
    outlines = []
    for page in map(Page, markups.to_pylist()):
        blocks, seen = [], set()
        for node, text, prose in dict.fromkeys(page.candidate_blocks()):
            blocks.append(
                (
                    node,
                    hash_text(text),
                    len(text),
                    prose,
                    None if node in seen else page.elements(node),
                )
            )
            seen.add(node)
        outlines.append((page.skeleton, blocks))
    return pa.array(outlines, _OUTLINE_ARROW_TYPE)


def _skeletons(markups: pa.StringArray) -> pa.StringArray:
    return pa.array(
        [Page(markup).skeleton for markup in markups.to_pylist()], pa.string()
    )


def _align(skeletons: pa.StringArray, references: pa.StringArray) -> pa.ListArray:
    return pa.array(
        map(cache(slots), skeletons.to_pylist(), references.to_pylist()),
        pa.list_(pa.int64()),
    )


def _slot_numbers() -> Column:
    return map_chunks_to_column(
        _align, "array<long>", col("skeleton"), col("reference")
    )


def _slot_key(slot_number_col: str) -> Column:
    return xxhash64("host", slot_number_col).alias("key")


def _compute_slot_statistics(outlines: DataFrame) -> DataFrame:
    """Return a (``host``, ``slot``) row per slot with minimum support. A few pages suffice, whatever the host size."""
    aligned = outlines.withColumn("slots", _slot_numbers())
    blocks = aligned.select(
        "host", "host_pages", "slots", inline_outer("blocks")
    ).filter(isnotnull("node"))
    text_stats = blocks.groupBy(
        "host", "host_pages", col("slots")[col("node")].alias("number"), "digest"
    ).agg(
        count("*").alias("pages"),
        F.sum("chars").alias("chars"),
        F.sum("prose").alias("prose"),
        F.sum("elements").alias("elements"),
        count("elements").alias("openings"),
    )
    text_stats = materialise(text_stats, "texts")
    pages = col("pages")
    host_pages = col("host_pages")
    slot = struct(
        "number",
        (F.sum(when(pages == 1, col("prose")).otherwise(0)) / F.sum("openings")).alias(
            "prose"
        ),
        (F.sum("elements") / F.sum("openings")).alias("elements"),
        (F.sum(when(pages > 1, col("chars")).otherwise(0)) / F.sum("chars")).alias(
            "recurring"
        ),
        F.sum("openings").alias("pages"),
    )
    slot_stats = text_stats.groupBy("host", "host_pages", "number").agg(
        slot.alias("slot")
    )
    has_min_support = col("slot.pages") >= least(
        lit(_MIN_SUPPORT_PAGES), _MIN_SLOT_SUPPORT_RATIO * host_pages
    )
    frequent_slots = materialise(
        slot_stats.filter(has_min_support).select(_slot_key("number"), "host", "slot"),
        "slots",
    )

    frequent_texts = text_stats.filter(
        pages >= least(lit(_MIN_SUPPORT_PAGES), _CONSTANT_SLOT_RATIO * host_pages)
    )
    slot_page_counts = frequent_slots.selectExpr("key", "slot.pages AS slot_pages")
    candidates = look_up(
        frequent_texts.select(_slot_key("number"), "digest", "pages"),
        slot_page_counts,
        "key",
        "slot_pages",
    )
    constant_texts = candidates.filter(
        pages >= _CONSTANT_SLOT_RATIO * col("slot_pages")
    )
    digests = constant_texts.groupBy("key").agg(
        sort_array(collect_list("digest")).alias("constants")
    )
    slot_with_constants = col("slot").withField(
        "constants", coalesce("constants", array())
    )
    return frequent_slots.join(digests, "key", "left").select(
        "host", slot_with_constants.alias("slot")
    )


def _extract_pages(markups: pa.StringArray, wrappers: pa.StringArray) -> pa.StringArray:
    get_node_slots = cache(_map_nodes_to_slots)
    articles = []
    for page, wrapper in zip(map(Page, markups.to_pylist()), wrappers.to_pylist()):
        articles.append(
            extract_article_text(
                page, get_node_slots(page.skeleton, wrapper) if wrapper else {}
            )
        )
    return pa.array(articles, pa.string())


def _map_nodes_to_slots(skeleton: str, wrapper: str) -> dict[int, SlotStats]:
    """Map each node to its slot's statistics, skipping nodes whose slot is not in the wrapper."""
    parsed = json.loads(wrapper)
    slot_stats = {
        slot.pop("number"): SlotStats(
            **slot | {"constants": frozenset(slot["constants"])}
        )
        for slot in parsed["slots"]
    }
    return {
        node: slot_stats[slot]
        for node, slot in enumerate(slots(skeleton, parsed["reference"]))
        if slot in slot_stats
    }
