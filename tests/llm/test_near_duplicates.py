"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode

from tabsieve.llm import near_duplicates, plans
from tabsieve.llm.components import connected_components
from tabsieve.llm.near_duplicates import (
    Likeness,
    drop_near_duplicates,
    group_near_duplicates,
)
from tabsieve.llm.shingles import CirculantMinHash, Shingles
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_sentinel_columns_unchanged,
    make_documents_df,
    numbered,
    prose,
    run_sql,
    add_sentinel_columns,
)


def make_shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low < high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids


def cluster_brute_force(texts, shingle_size):
    sets = [make_shingle_set(text, shingle_size) for text in texts]
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    return [
        (i, len(sets[i]), root, i == root)
        for i, root in find_connected_components(range(len(sets)), edges).items()
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


@settings(deadline=None)
@given(
    st.lists(st.text("abAÉé \n", max_size=30), min_size=1, max_size=6),
    st.sampled_from([1, 2, 5, 30]),
)
def test_shingle_overlap_counts_are_exact(texts, shingle_size):
    sets = [make_shingle_set(text, shingle_size) for text in texts]
    assert Shingles(pa.array(texts), shingle_size).overlaps().tolist() == [
        [len(a & b) for b in sets] for a in sets
    ]


def test_minhash_and_band_collision_rates_follow_jaccard_similarity():
    word_lists = [[f"pair{pair}word{n}" for n in range(100)] for pair in range(400)]
    shingles = Shingles(
        pa.array(
            [
                " ".join(part)
                for words in word_lists
                for part in (words[:90], words[10:])
            ]
        ),
        1,
    )
    minhash = CirculantMinHash(Likeness().bands, 6, seed=1)
    hash_matches, band_matches = (
        h[::2] == h[1::2]
        for h in (minhash.signatures(shingles), minhash.buckets(shingles))
    )
    assert [hash_matches.mean(), band_matches.mean()] == pytest.approx(
        [0.8, 0.8**6], abs=0.01
    )
    assert band_matches.any(axis=1).all() and (1 - 0.8**6) ** Likeness().bands < 1e-6


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = np.random.default_rng(3)
    path = rng.permutation(40).tolist()
    star = [(199, leaf) for leaf in range(100, 200)]
    edges = [*zip(path, path[1:]), *star, *rng.integers(-90, 0, (60, 2)).tolist()]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_groups_edge_cases_transitive_chains_and_pairs_at_threshold(spark):
    tokens = [str(number) for number in range(200)]
    long_text = prose(150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 900, 1),
    ]
    texts += ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    texts += [" ".join(tokens[start : start + 91]) for start in (40, 0, 30, 10, 20, 51)]
    docs_df = add_sentinel_columns(
        numbered(spark, texts), "member component leader kept n_shingles"
    )
    assert sorted(
        group_near_duplicates(docs_df, Likeness(shingle_words=2)).collect()
    ) == cluster_brute_force(texts, 2)


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of documents assigned to each comparison tile."""
    sizes = []
    confirmed_links = near_duplicates._confirmed_links

    def record_tile_sizes(assignments_df, *args):
        tile_counts_df = (
            assignments_df.select("leader", explode("tiles"))
            .groupBy("leader", "col")
            .count()
        )
        sizes.extend(row["count"] for row in tile_counts_df.collect())
        return confirmed_links(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", record_tile_sizes)
    return sizes


def test_splits_large_groups_into_small_tiles_without_losing_edges(
    spark, no_broadcasts, monkeypatch, tile_sizes
):
    original = prose(120, seed=1)
    shared_prefix = prose(40, seed=2)
    texts = [original] * 100 + [
        apply_random_edits(original, 1 + seed % 4, seed) for seed in range(120)
    ]
    texts += [
        f"{shared_prefix} {prose(5 + seed % 9, seed // 2)}" for seed in range(10, 130)
    ]
    random.Random(0).shuffle(texts)
    for name, value in {
        "_CROWDED_BLOCKS": 2,
        "_SAMPLE_SHARE": 0.2,
        "_MIN_HOT_ENTRIES": 50,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    groups_df = group_near_duplicates(
        numbered(spark, texts), Likeness(block_documents=8)
    )
    assert sorted(groups_df.collect()) == cluster_brute_force(texts, 5)
    assert max(tile_sizes) < 40


def test_star_cluster_assigns_about_one_tile_per_document(spark, tile_sizes):
    original = prose(200)
    texts = [*(apply_random_edits(original, 3, seed) for seed in range(2000)), original]
    groups_df = group_near_duplicates(
        numbered(spark, texts), Likeness(block_documents=32)
    )
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(tile_sizes) < 1.2 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = prose(60, seed=1)
    text_b = prose(60, seed=2)
    expected = [
        (1, text_a, "aa", "web"),
        (3, None, None, None),
        (4, None, "aa", None),
        (None, text_a, "aa", "web"),
    ]
    expected += [(5, text_b, "aa", "web"), (5, "another version", "aa", "web")]
    duplicates = [
        (1, text_a, "aa", "web"),
        (2, text_a.upper(), "bb", "books"),
        (6, text_b, "aa", "web"),
        (6, text_b, "aa", "web"),
    ]
    deduped_df = drop_near_duplicates(
        add_sentinel_columns(
            make_documents_df(spark, duplicates + expected), "kept count row"
        )
    )
    assert_same_rows([row[:4] for row in deduped_df.collect()], expected)
    assert_sentinel_columns_unchanged(deduped_df, "kept count row")


@pytest.mark.parametrize(
    "setting",
    [{"shingle_words": 0}, {"threshold": Fraction(0)}, {"miss_chance": 1}],
    ids=str,
)
def test_rejects_invalid_similarity_config(setting):
    with pytest.raises(ValueError):
        Likeness(**setting)


def test_plan_matches_reference_sql(spark, medium_dir):
    groups_df = plans.duplicate_groups(spark, medium_dir)
    assert_same_rows(
        groups_df.collect(), run_sql(plans.DUPLICATE_GROUPS_SQL, medium_dir)
    )
