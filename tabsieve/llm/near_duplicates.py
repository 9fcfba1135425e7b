"""Near-duplicate detection using circulant MinHash, LSH banding, exact Jaccard verification and connected components.

Documents that match on a band share an LSH bucket. Buckets are merged into *candidate groups* around a leader, the
member with the most bucket collisions, which among edited copies is the original. Every edge that LSH can find lies
within a candidate group, but a group may hold a third of the corpus, so its pairs are never enumerated. Texts are
instead compared in *tiles* of bounded size, where a task compares the full shingle sets and emits only a spanning
forest of the edges. This runs in two passes:

1. Each document is compared with its best leader and one block of that leader's other followers. This takes
   linear time and connects most duplicates.
2. In groups that still have several components, members outside the largest are compared with all other members,
   block by block. No edge between components is missed, and edges within the largest are not searched for again.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tabsieve.llm.components import connected_components
from tabsieve.llm.ragged import to_list_array, to_struct_array, lengths_to_offsets
from tabsieve.llm.shingles import CirculantMinHash, Shingles
from tabsieve.llm.tables import (
    broadcast_if_small,
    get_top_rows_by_weight,
    look_up,
    materialise,
)
from tabsieve.llm.tasks import map_chunks_to_column, sanitise_text

# Hot buckets are detected by sampling. The sample only affects whether a bucket's entries are shuffled.
_SAMPLE_SHARE = 0.01
_MIN_HOT_ENTRIES = 300
_MAX_HOT_BUCKETS = 100_000

# When sizing blocks, a document has one unit of weight per this many shingles, rounded up.
_SHINGLES_PER_DOCUMENT = 1000

# Small blocks balance tasks and large blocks replicate fewer texts, so blocks grow once a group has this many.
_PREFERRED_BLOCKS = 24
_MIN_BLOCK_FRACTION = 0.25

# With more than this many blocks outside a group's largest component, pruning by shingle counts is worth the cost.
_CROWDED_BLOCKS = 16


@dataclass(frozen=True)
class Likeness:
    """Near-duplicate settings. Documents match if the Jaccard similarity of their word shingles is >= ``threshold``.

    The number of bands, each of ``band_rows`` MinHash values, is chosen so that a pair exactly at the threshold is
    missed with probability at most ``miss_chance``. ``block_documents`` bounds the work per task.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    band_rows: int = 6
    miss_chance: float = 1e-6
    seed: int = 20
    block_documents: int = 512

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows, self.block_documents) < 1:
            raise ValueError("Shingles, bands and blocks cannot be empty.")
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "The threshold and the chance of a miss lie between 0 and 1."
            )

    @property
    def bands(self) -> int:
        band_miss_prob = max(
            1 - float(self.threshold) ** self.band_rows, self.miss_chance
        )
        return math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))

    def is_reached[Counts: (np.ndarray, Column)](
        self, intersection: Counts, union: Counts
    ) -> Counts:
        """Check the Jaccard threshold using integer arithmetic, so that a pair exactly at the threshold matches."""
        threshold = Fraction(self.threshold).limit_denominator()
        return intersection * threshold.denominator >= union * threshold.numerator


DEFAULT_SIMILARITY_CONFIG = Likeness()


def group_near_duplicates(
    docs: DataFrame, likeness: Likeness = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Text is split into words on ASCII whitespace, and only A to Z are lower-cased. A text shorter than one shingle
    yields a single shingle; a null or blank text yields none and never matches. Rows with the same ``doc_id`` are
    treated as versions of one document and share its component. A row with a null id never matches, has a null
    component and is kept. Only ``doc_id`` and the full ``text`` are read, and empty input returns an empty
    DataFrame.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitise_text("text").alias("text"))
    texts = texts.withColumn("member", xxhash64("doc_id", "text"))
    signatures = materialise(_compute_lsh_buckets(texts, likeness), "signatures")
    groups = materialise(
        _build_candidate_groups(signatures.filter(isnotnull("doc_id"))), "circles"
    )
    texts = materialise(_get_candidate_texts(texts, groups), "candidates")
    groups = groups.drop("is_repeated")

    leader_tiles = _build_leader_tiles(groups, likeness)
    components = connected_components(_confirmed_links(leader_tiles, texts, likeness))
    cross_component_tiles = _build_cross_component_tiles(
        _with_components(groups, components), texts, likeness
    )
    edges = materialise(
        _confirmed_links(cross_component_tiles, texts, likeness), "links"
    )
    if not edges.isEmpty():
        components = connected_components(edges.union(components))
    return _with_components(signatures, components).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: Likeness = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows of that document with identical text are deduplicated to one. Rows with a null id or no words are always
    kept.
    """
    id_counts = (
        group_near_duplicates(docs, likeness)
        .filter(isnotnull("doc_id"))
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialise(id_counts.filter("NOT kept OR count > 1"), "duplicates")
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    versions = docs.join(
        broadcast_if_small(repeated_ids),
        docs["doc_id"] == repeated_ids["doc_id"],
        "semi",
    )
    rows = versions.select("doc_id", "text", struct("*").alias("row"))
    deduplicated = rows.groupBy("doc_id", "text").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_lsh_buckets(texts: DataFrame, likeness: Likeness) -> DataFrame:
    """Compute ``n_shingles`` and the LSH ``buckets`` (one per band) for each text."""
    minhash = CirculantMinHash(likeness.bands, likeness.band_rows, likeness.seed)

    def compute_signatures(chunk: pa.StringArray) -> pa.StructArray:
        shingles = Shingles(chunk, likeness.shingle_words)
        sizes = shingles.set_sizes()
        buckets = minhash.buckets(shingles)[sizes > 0].ravel()
        return to_struct_array(
            n_shingles=sizes,
            buckets=to_list_array(
                buckets, lengths_to_offsets(sizes > 0) * likeness.bands
            ),
        )

    signature = map_chunks_to_column(
        compute_signatures, "n_shingles long, buckets array<long>", col("text")
    )
    return texts.select("doc_id", "member", signature.alias("signature")).select(
        "doc_id", "member", "signature.*"
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return each ``member`` of a shared bucket with the bucket's size (``entries``) and representative (``founder``).

    A bounded number of hot buckets is broadcast to avoid shuffling their entries.
    """

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select(explode("buckets").alias("bucket"), "member")

    estimates = [
        F.min("member").alias("founder"),
        (count("*") / _SAMPLE_SHARE).cast("long").alias("entries"),
    ]
    sampled_stats = (
        explode_buckets(signatures.sample(_SAMPLE_SHARE, seed=0))
        .groupBy("bucket")
        .agg(*estimates)
    )
    large_buckets = materialise(
        sampled_stats.filter(col("entries") >= _MIN_HOT_ENTRIES), "large-buckets"
    )
    hot_buckets = broadcast(
        get_top_rows_by_weight(large_buckets, col("entries"), _MAX_HOT_BUCKETS)
    )
    window = Window.partitionBy("bucket")
    exact_stats = {
        "founder": F.min("member").over(window),
        "entries": count("*").over(window),
    }
    cold_entries = (
        explode_buckets(signatures)
        .join(hot_buckets, "bucket", "anti")
        .withColumns(exact_stats)
        .filter("entries > 1")
    )
    return (
        explode_buckets(signatures)
        .join(hot_buckets, "bucket")
        .unionByName(cold_entries)
    )


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return one row per ``leader`` and group member, with the leader's bucket collision count as ``standing``.

    Buckets with the same ``founder`` are merged, and their member with the most collisions becomes the leader.
    """
    collision_aggs = [
        F.sum("entries").alias("mates"),
        collect_set("founder").alias("founders"),
    ]
    members = signatures.groupBy("member", "doc_id", "n_shingles").agg(
        (count("*") > 1).alias("is_repeated")
    )
    memberships = (
        _find_shared_buckets(signatures)
        .groupBy("member")
        .agg(*collision_aggs)
        .join(members, "member")
    )
    memberships = materialise(
        memberships.select(
            *members.columns, "mates", explode("founders").alias("founder")
        ),
        "ties",
    )
    best_leader = F.max(
        struct(col("mates").alias("standing"), col("member").alias("leader"))
    ).alias("best")
    leaders = materialise(
        memberships.groupBy("founder").agg(best_leader, count("*").alias("members")),
        "leaders",
    )
    return (
        look_up(memberships, leaders, "founder", "members")
        .select("best.*", *members.columns)
        .distinct()
    )


def _get_candidate_texts(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the texts of candidate group members, dropping exact duplicate rows as they would skew the tiles."""
    candidates = texts.join(
        broadcast_if_small(groups.select("member")), "member", "semi"
    ).select("member", "text")
    return (
        candidates if groups.filter("is_repeated").isEmpty() else candidates.distinct()
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(components.toDF("doc_id", "component")), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _member_weight(likeness: Likeness) -> Column:
    """Return a member's weight for block sizing, capped at one full block."""
    return least(
        ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT), lit(likeness.block_documents)
    )


def _blocks(weight: Column, group_weight: Column, likeness: Likeness) -> Column:
    """Return the number of blocks for a subset of a candidate group with the given total ``weight``."""
    max_size = lit(likeness.block_documents)
    return ceil(
        weight
        / greatest(
            _MIN_BLOCK_FRACTION * max_size,
            least(group_weight / _PREFERRED_BLOCKS, max_size),
        )
    )


def _member_block_id(blocks: Column | str) -> Column:
    return pmod(xxhash64("member"), blocks)


def _build_leader_tiles(groups: DataFrame, likeness: Likeness) -> DataFrame:
    """Assign each member to one tile of its best leader, and replicate each leader to all of its own tiles."""
    followers = groups.filter("member <> leader").groupBy(
        "member", "doc_id", "n_shingles"
    )
    followers = materialise(
        followers.agg(max_by("leader", struct("standing", "leader")).alias("leader")),
        "followers",
    )
    total_weight = F.sum(_member_weight(likeness))
    block_counts = followers.groupBy("leader").agg(
        _blocks(total_weight, total_weight, likeness).alias("blocks")
    )
    members = followers.unionByName(groups.filter("member = leader").drop("standing"))
    leader_tiles = when(
        col("member") == col("leader"), sequence(lit(0), col("blocks") - 1)
    )
    tiles = leader_tiles.otherwise(array(_member_block_id("blocks")))
    return look_up(
        members, materialise(block_counts, "sizes"), "leader", "blocks"
    ).select("leader", "member", col("doc_id").alias("component"), tiles.alias("tiles"))


def _build_cross_component_tiles(
    groups: DataFrame, texts: DataFrame, likeness: Likeness
) -> DataFrame:
    """Build a tile for each pair of blocks in a candidate group, unless both belong to its largest component."""
    component_weights = groups.groupBy("leader", "component").agg(
        F.sum(_member_weight(likeness)).alias("load")
    )
    total_weight = F.sum("load")
    largest_weight = F.max("load")
    outer_blocks = _blocks(total_weight - largest_weight, total_weight, likeness)
    block_counts = component_weights.groupBy("leader").agg(
        max_by("component", struct("load", "component")).alias("largest"),
        outer_blocks.alias("outer_blocks"),
        (outer_blocks + _blocks(largest_weight, total_weight, likeness)).alias(
            "blocks"
        ),
    )
    block_counts = materialise(block_counts.filter("outer_blocks > 0"), "sizes")
    members = look_up(groups, block_counts, "leader", "blocks")
    is_oversized = col("outer_blocks") > _CROWDED_BLOCKS
    if not block_counts.filter(is_oversized).isEmpty():
        oversized_groups = materialise(members.filter(is_oversized), "crowds")
        members = members.filter(~is_oversized).unionByName(
            _prune_unmatchable_members(oversized_groups, texts, likeness)
        )

    # Outer blocks (those outside the largest component) are numbered first, then the largest component's blocks.
    num_outer = col("outer_blocks")
    num_blocks = col("blocks")
    is_outer = col("component") != col("largest")
    block_id = when(is_outer, _member_block_id(num_outer)).otherwise(
        num_outer + _member_block_id(num_blocks - num_outer)
    )
    other_ids = array_remove(
        sequence(lit(0), when(is_outer, num_blocks).otherwise(num_outer) - 1), block_id
    )
    tiles = transform(
        other_ids,
        lambda other_id: least(block_id, other_id) * num_blocks
        + greatest(block_id, other_id),
    )
    return members.select("leader", "member", "component", tiles.alias("tiles"))


def _prune_unmatchable_members(
    groups: DataFrame, texts: DataFrame, likeness: Likeness
) -> DataFrame:
    """Drop members that have too many unshared shingles to reach the similarity threshold with any other member.

    This runs in linear time and shrinks the large groups that form when many documents quote the same passage. A
    hash collision can only make a shingle appear shared, so a member with a true match is never dropped.
    """

    def hash_shingles(chunk: pa.StringArray) -> pa.ListArray:
        shingles = Shingles(chunk, likeness.shingle_words)
        return to_list_array(shingles.hashes().view(np.int64), shingles.offsets)

    hashes = array_distinct(
        map_chunks_to_column(hash_shingles, "array<long>", col("text"))
    )
    member_texts = texts.join(
        broadcast_if_small(groups.select("member")), "member", "semi"
    )
    by_shingle = member_texts.select(
        "member", explode(hashes).alias("shingle")
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        count("*").alias("holders"), F.min("member").alias("member")
    ).filter("holders = 1")
    with_counts = groups.join(unshared.groupBy("member").count(), "member", "left")
    max_intersection = col("n_shingles") - zeroifnull("count")
    return with_counts.filter(
        likeness.is_reached(max_intersection, col("n_shingles"))
    ).drop("count")


def _confirmed_links(
    seats: DataFrame, texts: DataFrame, likeness: Likeness
) -> DataFrame:
    """Shuffle each member's text to its ``tiles`` and return edges between components that match by exact Jaccard."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        initial_labels = labels = tile["component"].to_numpy()
        if initial_labels.min() < initial_labels.max():
            overlaps = Shingles(
                tile["text"].combine_chunks(), likeness.shingle_words
            ).overlaps()
            sizes = overlaps.diagonal()
            adjacency = likeness.is_reached(
                overlaps, sizes[:, None] + sizes - overlaps
            ) | (initial_labels[:, None] == initial_labels)
            while (
                (
                    new_labels := np.where(adjacency, labels, initial_labels.max()).min(
                        axis=1
                    )
                )
                < labels
            ).any():
                labels = new_labels
        components, first_idx = np.unique(initial_labels, return_index=True)
        is_merged = labels[first_idx] < components
        return pa.table(
            {"node": components[is_merged], "component": labels[first_idx][is_merged]}
        )

    assigned_texts = texts.join(
        broadcast_if_small(materialise(seats, "seats")), "member"
    )
    tiles = assigned_texts.select(
        "leader", explode("tiles").alias("tile"), "component", "text"
    ).groupBy("leader", "tile")
    return tiles.applyInArrow(verify_tile, "node long, component long")
