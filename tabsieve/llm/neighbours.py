"""Approximate nearest neighbour search by cosine similarity, using an inverted index with balanced posting lists.

Each vector is assigned to its nearest centroid, and replicated to a few more if it lies near a cluster boundary. A
query finds its centroids in an in-memory graph and prunes them by distance ratio. Spark then cogroups each posting
list with the queries that probe it. A list with too many vectors or queries for one task is split into blocks.
Every query block is compared with every vector block, so no candidate is dropped.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from tabsieve.llm.centroids import MAX_CELLS_PER_BATCH, Centroids, blocks
from tabsieve.llm.ragged import to_list_array, list_offsets, lengths_to_offsets
from tabsieve.llm.tables import materialise
from tabsieve.llm.tasks import map_chunks_to_column
from tabsieve.operators.frames import bounded_sample

# Floating-point tolerance for cosines from a matrix product, whose rounding depends on a pair's position.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building a vector index.

    Centroids are fitted on a sample of at most ``sample_numbers`` elements (65,536 vectors of dimension 64). The
    number of posting lists is ``lists_per_root * sqrt(vector count)``, capped at ``max_lists``. Each vector is in
    at most ``replicas`` lists. Search is tuned to reach the target ``recall`` at k = ``neighbours``.
    Each block of queries or indexed vectors in a task holds about ``block_numbers`` elements.
    """

    neighbours: int = 5
    recall: float = 0.97
    replicas: int = 3
    lists_per_root: float = 2.0
    max_lists: int = 4096
    sample_numbers: int = 2**22
    block_numbers: int = MAX_CELLS_PER_BATCH


DEFAULT_INDEX_CONFIG = IndexConfig()


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index: centroids and a materialised table of ``vec_id``, ``embedding`` and posting ``lists``."""

    centroids: Centroids
    entries: DataFrame
    indexing: IndexConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, config: IndexConfig = DEFAULT_INDEX_CONFIG
    ) -> Self:
        """Build an index from the ``vec_id`` and ``embedding`` columns; no other column is read.

        Rows are skipped if the id or vector is null, or if the vector is all zeros or contains a null, NaN or
        infinity. Shorter vectors are treated as zero-padded.
        """
        valid_vectors = _get_distinct_valid_vectors(vectors)
        num_vectors, dimensions = valid_vectors.agg(
            count("*"), coalesce(F.max(size("embedding")), lit(1))
        ).first()
        row_hash = xxhash64("vec_id", "embedding")
        sample = bounded_sample(
            valid_vectors,
            row_hash,
            max(1, config.sample_numbers // dimensions),
            num_vectors,
        ).toArrow()
        num_lists = min(
            config.max_lists, math.ceil(config.lists_per_root * math.sqrt(num_vectors))
        )
        unit_vectors = _to_unit_vectors(
            sample["embedding"].combine_chunks(), dimensions
        )
        centroids = Centroids.fit(
            unit_vectors, num_lists, config.replicas, config.neighbours, config.recall
        )

        def assign_lists(embeddings: pa.ListArray) -> pa.ListArray:
            list_ids = centroids.lists_of(_to_unit_vectors(embeddings, dimensions))
            return to_list_array(
                list_ids[list_ids >= 0], lengths_to_offsets((list_ids >= 0).sum(axis=1))
            )

        entries = valid_vectors.withColumn(
            "lists", map_chunks_to_column(assign_lists, "array<long>", col("embedding"))
        )
        return cls(centroids, materialise(entries, "vector-index"), config)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each valid query's neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

        A query never matches its own id, and ties are broken by the smaller id. Duplicate ids on either side are
        deduplicated, keeping the highest score. The result is empty if the index or ``queries`` is empty.
        """
        centroids = self.centroids
        min_candidates = self.indexing.neighbours + 1

        def select_probes(embeddings: pa.ListArray) -> pa.ListArray:
            unit_vectors = _to_unit_vectors(embeddings, centroids.points.shape[1])
            return pa.array(
                [centroids.probes(vector, min_candidates) for vector in unit_vectors]
            )

        probes = _get_distinct_valid_vectors(queries).withColumn(
            "lists",
            map_chunks_to_column(select_probes, "array<long>", col("embedding")),
        )
        return _search_posting_lists(
            materialise(probes, "probes"), self.entries, self.indexing
        )

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Run a brute-force version of ``search`` that compares every query block with every vector block."""
        single_list_dfs = (
            df.withColumn("lists", array(lit(0)))
            for df in (_get_distinct_valid_vectors(queries), self.entries)
        )
        return _search_posting_lists(*single_list_dfs, self.indexing)

    def recall(self, queries: DataFrame) -> float:
        """Return the fraction of the queries' true neighbours that ``search`` finds, or 1 if there are none."""
        approx_results = self.search(queries).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        joined = self.search_exactly(queries).join(
            approx_results, ["query_id", "vec_id"], "left"
        )
        return joined.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]


def _get_distinct_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid rows, dropping exact duplicates because they would all hash to the same block."""
    # NaN sorts above infinity, so the min and max are enough to detect any non-finite value.
    max_abs = greatest(F.abs(array_max("embedding")), F.abs(array_min("embedding")))
    has_no_null = array_contains("embedding", lit(math.inf).cast("float")).isNotNull()
    is_valid = isnotnull("vec_id") & (max_abs > 0) & (max_abs < math.inf) & has_no_null
    valid_vectors = vectors.filter(is_valid).select(
        col("vec_id").cast("long"), "embedding"
    )
    duplicate_ids = (
        vectors.groupBy("vec_id").agg(count("vec_id").alias("rows")).filter("rows > 1")
    )
    return (
        valid_vectors
        if duplicate_ids.isEmpty()
        else materialise(valid_vectors.distinct(), "vectors")
    )


def _search_posting_lists(
    queries: DataFrame, entries: DataFrame, config: IndexConfig
) -> DataFrame:
    select_exprs = ["vec_id", "embedding", "explode(lists) AS list"]
    queries = queries.selectExpr(*select_exprs)
    entries = entries.selectExpr(*select_exprs)

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("list").agg(
            ceil(F.sum(size("embedding")) / config.block_numbers).alias(output_col)
        )

    def assign_block(side: str) -> Column:
        return pmod(xxhash64("vec_id", "embedding"), f"{side}_blocks").alias(
            f"{side}_block"
        )

    def explode_blocks(side: str) -> Column:
        return explode(sequence(lit(0), col(f"{side}_blocks") - 1)).alias(
            f"{side}_block"
        )

    # Safe to broadcast: one row per posting list, so at most ``max_lists`` rows.
    block_counts = count_blocks(queries, "query_blocks").join(
        count_blocks(entries, "entry_blocks"), "list"
    )
    block_counts = broadcast(materialise(block_counts, "blocks"))
    keys = ["list", "query_block", "entry_block"]
    query_groups = (
        queries.join(block_counts, "list")
        .select(*queries.columns, assign_block("query"), explode_blocks("entry"))
        .groupBy(keys)
    )
    entry_groups = (
        entries.join(block_counts, "list")
        .select(*entries.columns, explode_blocks("query"), assign_block("entry"))
        .groupBy(keys)
    )

    def search_block(query_block: pa.Table, entry_block: pa.Table) -> pa.Table:
        return _find_top_k_pairs(query_block, entry_block, config.neighbours)

    candidates = query_groups.cogroup(entry_groups).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    best_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= config.neighbours
    )


def _find_top_k_pairs(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` entries per query, shortlisting by matrix product and then rescoring each pair."""
    embeddings = [
        table["embedding"].combine_chunks().cast(pa.list_(pa.float64()))
        for table in (queries, entries)
    ]
    query_matrix, entry_matrix = np.split(
        _to_scaled_matrix(pa.concat_arrays(embeddings)), [len(queries)]
    )
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    # Over-fetch, since each duplicate id may take a top-k slot without adding a distinct neighbour.
    limit = k + len(entry_ids) - len(np.unique(entry_ids))
    candidate_idx = _limit_duplicate_vectors(entry_matrix, entry_ids, limit + 1)
    entry_matrix = entry_matrix[candidate_idx]
    entry_ids = entry_ids[candidate_idx]
    limit = min(limit, len(candidate_idx))
    query_norms = np.linalg.norm(query_matrix, axis=1)
    entry_norms = np.linalg.norm(entry_matrix, axis=1)

    results = [(query_ids[:0], entry_ids[:0], np.empty(0))]
    for block in blocks(len(query_matrix) if limit else 0, len(entry_matrix)):
        approx_scores = (
            query_matrix[block]
            / query_norms[block, None]
            @ entry_matrix.T
            / entry_norms
        )
        approx_scores[query_ids[block, None] == entry_ids] = -np.inf
        query_idx, entry_idx = np.nonzero(
            approx_scores
            > np.partition(approx_scores, -limit, axis=1)[:, [-limit]]
            - _ROUNDING_TOLERANCE
        )
        query_idx, scores = query_idx + block.start, np.empty(len(query_idx))
        for batch in blocks(len(query_idx), query_matrix.shape[1]):
            scores[batch] = (
                query_matrix[query_idx[batch]] * entry_matrix[entry_idx[batch]]
            ).sum(axis=1)
        scores /= query_norms[query_idx] * entry_norms[entry_idx]
        order = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < limit
        ]
        results.append(
            (
                query_ids[query_idx[top_idx]],
                entry_ids[entry_idx[top_idx]],
                scores[top_idx],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of the ``limit`` smallest ids per distinct vector. Other copies always lose the tie-break."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(),
        return_inverse=True,
    )
    order = np.lexsort((ids, group_ids))
    return order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < limit
    ]


def _to_scaled_matrix(embeddings: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Return a zero-padded matrix, scaling each row by a power of two so its squares stay within float64 range."""
    sizes = np.diff(list_offsets(embeddings))
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings, dimensions)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimensions]
