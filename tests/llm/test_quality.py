"""Tests for text statistics against a Python reference, and robust covariance against known distributions."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabsieve.llm import plans
from tabsieve.llm.covariance import chi_squared_quantile, fit_robust_covariance
from tabsieve.llm.quality import evaluate_quality, filter_by_quality
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_sentinel_columns_unchanged,
    make_documents_df,
    numbered,
    prose,
    add_sentinel_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_base_statistics(doc_id, text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def format_as_table(text):
    """Join words with pipes to simulate low-quality prose."""
    return " | ".join(text.split())


def test_chi_squared_quantiles_match_reference_values():
    actual = [chi_squared_quantile(*case) for case in [(0.5, 2), (0.95, 1), (0.999, 7)]]
    assert actual == pytest.approx([1.3863, 3.8415, 24.322], rel=1e-4)


def test_robust_covariance_tolerates_one_third_outliers_per_cohort(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[4, 1.5, 0], [1.5, 1, 0], [0, 0, 0.25]])
    clean = rng.multivariate_normal([1, 2, 3], covariance, 6000)
    contaminated = np.concatenate([clean[:4000] - 20, np.full((2000, 3), 5.0)])
    points = pa.table(
        {
            "cohort": [0] * 6000 + [1] * 6000 + [2],
            "point": [*clean, *contaminated, np.full(3, 7.0)],
        }
    )
    clean_fit, contaminated_fit, singleton_fit = sorted(
        fit_robust_covariance(spark.createDataFrame(points), [0.01] * 3).collect()
    )
    assert np.linalg.inv(np.reshape(clean_fit.precision, (3, 3))) == pytest.approx(
        covariance, abs=0.3
    )
    assert contaminated_fit.centre == pytest.approx([-19, -18, -17], abs=0.15)
    assert (singleton_fit.centre, singleton_fit.precision[0]) == (
        [7] * 3,
        pytest.approx(1e4),
    )

    # The centre equals the mean of the rows that the fitted model classifies as inliers.
    residuals = contaminated - contaminated_fit.centre
    squared_distances = np.einsum(
        "ni,ij,nj->n",
        residuals,
        np.reshape(contaminated_fit.precision, (3, 3)),
        residuals,
    )
    assert contaminated_fit.centre == pytest.approx(
        contaminated[squared_distances < chi_squared_quantile(0.975, 3)].mean(axis=0),
        abs=0.01,
    )


def test_base_statistics_match_reference_on_edge_cases(spark):
    phrase = " ".join(f"w{n}" for n in range(15))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a\tb\nc",
        "ab c d a bc d",
        "x\n\n \nx\nx\r\n \n#*$%&|<>@",
    ]
    texts += [
        prose(49),
        prose(50),
        f"{phrase} {prose(30)} {phrase}",
        f"{phrase} {prose(29)} {phrase}",
        prose(100_000),
    ]
    verdicts_df = evaluate_quality(
        add_sentinel_columns(numbered(spark, texts), "words lines n_words kept point")
    )
    expected = [
        compute_expected_base_statistics(doc_id, text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(verdicts_df.select(BASE_COLUMNS).collect()) == expected
    assert verdicts_df.where(
        "kept IS NULL OR base_failed AND (kept OR distance IS NOT NULL)"
    ).isEmpty()


def test_quality_is_evaluated_per_cohort(spark, no_broadcasts):
    # Tables are outliers in a prose source but normal in a tabular one; a small source falls back to its language cohort.
    inliers = [(n, prose(200, n), "aa", "web") for n in range(120)]
    inliers += [
        (n, format_as_table(prose(200, n)), "aa", "tables") for n in range(120, 160)
    ]
    inliers += [
        (0, prose(200, 0), "aa", "web"),
        (None, prose(200), None, None),
        (200, prose(200), "aa", None),
    ]
    outliers = [
        (300 + n, format_as_table(prose(200, 1)), "aa", "web") for n in range(15)
    ]
    outliers += [
        (1, prose(200).upper(), "aa", "web"),
        (None, format_as_table(prose(200)), "aa", "tiny"),
        (2, None, None, None),
    ]
    filtered_df = filter_by_quality(
        add_sentinel_columns(
            make_documents_df(spark, inliers + outliers), "fingerprint kept distance"
        )
    )
    assert_same_rows([row[:4] for row in filtered_df.collect()], inliers)
    assert_sentinel_columns_unchanged(filtered_df, "fingerprint kept distance")


def test_quality_verdicts_plan_matches_labels_without_python_udfs(
    spark, medium_dir, stored_plans
):
    verdicts_df = plans.quality_verdicts(spark, medium_dir).checkpoint()
    expected = [
        compute_expected_base_statistics(doc["doc_id"], doc["text"])
        for doc in read_table_rows(medium_dir, "documents")
    ]
    assert sorted(verdicts_df.select(BASE_COLUMNS).collect()) == sorted(expected)
    quality_labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(medium_dir, "labels")
    }
    evaluated_rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in quality_labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept == quality_labels[row.doc_id] for row in evaluated_rows])
        > 0.99
    )
    assert not re.search("Python|Pandas|Arrow", "".join(stored_plans))
