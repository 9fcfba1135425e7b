"""Tests for running totals, exact ranks and the metrics derived from them."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tabsieve.operators.quality import compute_model_metrics
from tabsieve.operators.running import with_running_totals, select_top_fraction
from tabsieve.operators.thresholds import find_best_f1_threshold, sweep_thresholds
from tabsieve.session import settings
from tests import by_hand
from tests.helpers import assert_same_rows, get_physical_plan


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Prevent AQE from coalescing small test inputs into a single range partition."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_scored_df(spark, labels, scores):
    rows = [(1, float(label), float(score)) for label, score in zip(labels, scores)]
    return spark.createDataFrame(rows, "model_id int, label double, score double")


def make_single_model_df(spark):
    return spark.createDataFrame([(1,)], "model_id int")


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    amounts = {
        group: [rng.randrange(9) for _ in range(size)]
        for group, size in zip("abc", (3, 900, 40))
    }
    rows = [
        (group, position, amount)
        for group in amounts
        for position, amount in enumerate(amounts[group])
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "group string, place int, amount int"
    )
    result = with_running_totals(
        df, [col("place")], {"so_far": col("amount")}, ["group"]
    )
    expected = [
        (group, *row)
        for group in amounts
        for row in enumerate(accumulate(amounts[group]))
    ]
    assert_same_rows(result.select("group", "place", "so_far").collect(), expected)


def test_running_totals_shuffle_rows_once_into_balanced_partitions(
    spark, no_broadcasts
):
    result = with_running_totals(spark.range(50_000), [col("id")], {"place": lit(1)})
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan_lines = get_physical_plan(result).splitlines()
    shuffle_inputs = [
        child for parent, child in pairwise(plan_lines) if "Exchange" in parent
    ]
    assert len([child for child in shuffle_inputs if "Project [id#" in child]) == 1
    rows = result.select("id", "place", "final.place", spark_partition_id()).collect()
    assert all(row[1:3] == (row.id + 1, 50_000) for row in rows)
    assert max(Counter(row[3] for row in rows).values()) < 50_000 / 3


@pytest.mark.parametrize("size", [1, 100, 101, 700, 30_000])
@pytest.mark.parametrize("tied_at", [0.5, 1.0])
def test_top_fraction_is_exact_with_tied_scores(spark, size, tied_at):
    rng = random.Random(size)
    users = [(f"u{n}", tied_at if n % 3 == 0 else rng.random()) for n in range(size)]
    top = select_top_fraction(
        spark.createDataFrame(users, "uid string, score double"),
        "score",
        "uid",
        Fraction(1, 100),
    )
    expected = sorted(users, key=lambda user: (-user[1], user[0]))[
        : math.ceil(size / 100)
    ]
    assert sorted(top.select("place", "uid", "score").collect()) == [
        (n, *u) for n, u in enumerate(expected, 1)
    ]


def test_model_metrics_match_brute_force_reference(spark):
    rng = np.random.default_rng(1)
    scores = np.where(np.arange(1500) % 3 == 0, 0.5, rng.random(1500).round(2))
    labels = (rng.random(1500) < scores).astype(float)
    non_binary_df = make_scored_df(spark, [2, 0.5, -1], [0.9, 0.9, 0.1])
    row = compute_model_metrics(
        make_scored_df(spark, labels, scores).union(non_binary_df),
        make_single_model_df(spark),
    ).first()
    assert (row.positives, row.negatives) == (labels.sum(), 1500 - labels.sum())
    assert row.auc == pytest.approx(by_hand.auc(labels, scores), rel=1e-12)
    assert row.rmse == pytest.approx(by_hand.rmse(labels, scores), rel=1e-12)
    assert row.log_loss == pytest.approx(by_hand.log_loss(labels, scores), rel=1e-12)


@pytest.mark.parametrize(
    ("labels", "scores"),
    [
        (
            [1, 1, 0, 0, 1, 0, 2, 1.7, -0.5],
            [0.3, 0.1 + 0.2, 0.0, -0.2, 1.4, 0.9, 0.8, 0.8, 0.8],
        ),
        ([0, 0], [0.05, 0.2]),
        ([1], [0.0]),
        ([], []),
    ],
    ids=[
        "on and beyond the thresholds",
        "no positives",
        "nothing accepted",
        "no lines",
    ],
)
def test_threshold_sweep_matches_reference(spark, labels, scores):
    scored = make_scored_df(spark, labels, scores)
    labels = np.array(labels)
    scores = np.array(scores)
    for rule, classes in {"exact": labels, "truncated": np.trunc(labels)}.items():
        report = sweep_thresholds(scored, label_rule=rule).drop("lines")
        assert get_physical_plan(report).count("Scan") == 1
        assert_same_rows(report.collect(), by_hand.report(classes, scores))


def test_f1_tie_selects_lowest_threshold(spark):
    best = find_best_f1_threshold(
        make_scored_df(spark, [0, 1, 1], [0.25, 0.7, 0.9]), make_single_model_df(spark)
    )
    assert best.collect() == [(1, 0.25, 2, 0, 0, 1.0)]
