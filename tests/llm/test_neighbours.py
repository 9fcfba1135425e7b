"""Tests for the vector index against a brute-force NumPy reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import size

from tabsieve.llm import plans
from tabsieve.llm.centroids import Centroids
from tabsieve.llm.neighbours import IndexConfig, VectorIndex
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import make_table, add_sentinel_columns


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(n_vectors, seed=0):
    """Generate vectors in 20 clusters, skewed so that the first holds a third of them."""
    rng = np.random.default_rng(seed)
    cluster_ids = np.where(
        np.arange(n_vectors) % 3 == 0, 0, rng.integers(1, 20, n_vectors)
    )
    return (
        rng.normal(size=(20, 16))[cluster_ids] + 0.15 * rng.normal(size=(n_vectors, 16))
    ).astype(np.float32)


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(make_table("embeddings", rows))


def find_exact_neighbours(vectors, query_ids):
    normalized = normalize_vectors(vectors.astype(float))
    cosines = {q: (normalized * normalized[q]).sum(axis=1) for q in query_ids}
    top_k = {
        q: [n for n in np.argsort(-cosines[q], kind="stable")[:6] if n != q][:5]
        for q in query_ids
    }
    return [
        (q, rank, int(n), float(cosines[q][n]))
        for q in query_ids
        for rank, n in enumerate(top_k[q], start=1)
    ]


def test_centroids_balance_lists_replicate_boundary_vectors_and_prune_probes():
    vectors = normalize_vectors(make_clustered_vectors(6000))
    centroids = Centroids.fit(vectors, lists=150, replicas=3, neighbours=5, recall=0.97)
    list_ids = centroids.lists_of(vectors)
    assert np.bincount(list_ids[:, 0]).max() < 3 * 6000 / 150
    assert set((list_ids >= 0).sum(axis=1)) == {1, 2, 3}
    probes = [centroids.probes(query, at_least=1) for query in vectors[:300]]
    assert (
        np.mean([query_probes[0] for query_probes in probes] == list_ids[:300, 0])
        > 0.97
    )
    assert (
        np.mean([len(query_probes) for query_probes in probes]) < centroids.beam < 150
    )


def test_measures_recall_against_blockwise_exact_search(spark):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(df, IndexConfig(block_numbers=16 * 100))
    queries_df = df.filter("vec_id % 20 = 0")
    expected = find_exact_neighbours(vectors, range(0, 3000, 20))
    assert_same_rows(index.search_exactly(queries_df).collect(), expected)
    assert index.entries.filter(size("lists") > 0).count() == 3000
    hits = {row[::2] for row in index.search(queries_df).collect()} & {
        row[::2] for row in expected
    }
    assert index.recall(queries_df) == pytest.approx(len(hits) / len(expected)) and len(
        hits
    ) > 0.9 * len(expected)


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (4, [3e38, 0.0]),
        (3, [2.0]),
        (2, [0.0, 1e-40]),
        (2, [0.0, 1e-40]),
        (1, [-1.0, 0.0]),
    ]
    df = make_embeddings_df(
        spark,
        [*rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0]), rows[0]],
    )
    df = add_sentinel_columns(df, "lists list score rank query_id")
    neighbours_df = VectorIndex.build(df).search(
        df.filter("vec_id NOT BETWEEN 1 AND 4")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 3, 1.0),
        (0, 2, 4, 1.0),
        (0, 3, 2, 0.0),
        (0, 4, 1, -1.0),
    ]


def test_indexes_heavily_duplicated_row_once(spark):
    vectors = make_clustered_vectors(200)
    df = make_embeddings_df(
        spark, [*enumerate(vectors.tolist()), *[(0, vectors[0].tolist())] * 100]
    )
    index = VectorIndex.build(df)
    assert index.entries.count() == 200
    assert_same_rows(
        index.search_exactly(df.filter("vec_id < 4")).collect(),
        find_exact_neighbours(vectors, range(4)),
    )


def test_single_vector_has_no_neighbours(spark):
    df = make_embeddings_df(spark, [(0, [1.0, 2.0])])
    assert VectorIndex.build(df).search(df).collect() == []


def test_plan_recall_is_at_least_90_percent(spark, large_dir):
    rows = sorted(
        read_table_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    expected = find_exact_neighbours(vectors, range(0, len(rows), 50))
    normalized = normalize_vectors(vectors)
    actual = sorted(plans.nearest_vectors(spark, large_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        row.score
        == pytest.approx(normalized[row.query_id] @ normalized[row.vec_id], rel=1e-12)
        for row in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
