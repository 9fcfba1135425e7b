"""Tests for boosted trees: training mechanics on small synthetic inputs, and holdout accuracy on the datasets."""

import subprocess
import sys
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tabsieve.models import boosting
from tabsieve.models.binning import compute_quantile_edges
from tabsieve.models.boosted import BoostedClassifier, BoostedTrees
from tabsieve.models.boosting import BoostingParams
from tabsieve.models.kinds import load_model
from tabsieve.models.trees import bin_features
from tabsieve.operators.features import feature_records
from tabsieve.plans import streams, training
from tabsieve.session import settings
from tabsieve.sources.lines import read_lines
from tabsieve.sources.tables import DataFolder
from tests import by_hand
from tests.helpers import make_lines_df, make_tsv_line, write_text
from tests.test_logistic import exact_plain, exact_ridge

SMALL_BOOSTING_PARAMS = BoostingParams(trees=4, max_depth=4)
DETERMINISTIC_BOOSTING_PARAMS = replace(
    SMALL_BOOSTING_PARAMS,
    row_share=1.0,
    feature_share=1.0,
    holdout_share=0.0,
    leaf_penalty=0.0,
)


def collect_predictions(model, lines_df):
    return [
        row[1]
        for row in sorted(
            model.score(lines_df).select("line_id", model.score_column).collect()
        )
    ]


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return DataFolder(spark, odd_dir)


@pytest.fixture(scope="module")
def small_model(odd):
    return BoostedTrees.fit(odd.lines("train_lines"), boosting=SMALL_BOOSTING_PARAMS)


@pytest.fixture(scope="module")
def full_sample_model(odd):
    return BoostedTrees.fit(
        odd.lines("train_lines"), boosting=DETERMINISTIC_BOOSTING_PARAMS
    )


@pytest.mark.parametrize("label_if_missing", [0, 1])
def test_split_learns_default_direction_for_missing_values(spark, label_if_missing):
    labels = {-2: 0, -1: 0, 0: label_if_missing, 1: 0, 2: 1, 3: 1}
    lines_df = make_lines_df(
        spark, [make_tsv_line("u", label, value) for value, label in labels.items()]
    )
    stump_params = replace(
        DETERMINISTIC_BOOSTING_PARAMS, trees=1, max_depth=1, learning_rate=1.0
    )
    model = BoostedTrees.fit(lines_df, feature_count=1, boosting=stump_params)
    assert collect_predictions(model, lines_df) == pytest.approx(
        list(labels.values()), abs=1e-15
    )
    root = min(model.forest.nodes(spark).collect())
    assert root[:6] == (1, 1, 1, 1.0, label_if_missing == 0, None)


@pytest.mark.parametrize(
    "value",
    ["id + 1D", "-exp(id / 500)", "1e15 + id", "if(id = 7, -1e300, 1e9 + id / 8)"],
)
def test_quantile_bins_are_balanced_and_independent_of_partitioning(spark, value):
    records_df = spark.range(126_000).selectExpr(f"double({value}) AS feature1")
    (edges,) = compute_quantile_edges(records_df, ["feature1"], bins=64)
    bin_sizes = np.bincount(
        edges.searchsorted(records_df.toArrow()["feature1"].to_numpy())
    )[1:]
    assert len(bin_sizes) == 63 and bin_sizes.min() > 0 and bin_sizes.max() < 2 * 2000
    assert compute_quantile_edges(
        records_df.repartition(5), ["feature1"], bins=64
    ).tolist() == [edges.tolist()]


def test_mostly_missing_feature_keeps_fine_grained_bins(spark):
    values = [*range(1, 11), *[0] * 2000]
    lines_df = make_lines_df(
        spark, [make_tsv_line("u", int(value > 7), value, 1) for value in values]
    )
    model = BoostedTrees.fit(
        lines_df,
        feature_count=2,
        boosting=replace(DETERMINISTIC_BOOSTING_PARAMS, trees=1, max_depth=1),
    )
    assert [split[:3] for split in model.forest.splits()] == [(0, 7, True)]


def test_exported_nodes_reproduce_model_predictions(spark, odd, odd_dir, small_model):
    test = by_hand.load_records(odd_dir, "test_lines")
    recomputed = by_hand.staged_predictions(
        small_model.forest.nodes(spark).collect(), test.features
    )
    assert recomputed[:, -1] == pytest.approx(
        collect_predictions(small_model, odd.lines("test_lines")), abs=1e-12
    )


@pytest.mark.parametrize("kind", [BoostedTrees, BoostedClassifier])
def test_leaf_value_is_newton_step_scaled_by_learning_rate(spark, odd, odd_dir, kind):
    regularised_params = replace(
        DETERMINISTIC_BOOSTING_PARAMS, trees=7, leaf_penalty=2.0
    )
    nodes = (
        kind.fit(odd.lines("train_lines"), boosting=regularised_params)
        .forest.nodes(spark)
        .collect()
    )
    train = by_hand.load_records(
        odd_dir, "train_lines", classes=kind.layout_for().classes
    )
    if kind is BoostedTrees:
        base_margin = train.labels.mean()
    else:
        base_margin = np.log(
            (np.sum(train.labels == 1) + 1) / (np.sum(train.labels == 0) + 1)
        )

    def get_leaf_update(leaf):
        return leaf.leaf_value - base_margin * (leaf.tree == 1)

    leaf_sums = defaultdict(lambda: np.zeros(2))
    for label, leaves in zip(
        train.labels, by_hand.find_leaf_nodes(nodes, train.features)
    ):
        margin = base_margin
        for leaf in leaves:
            prob = by_hand.sigmoid(margin)
            leaf_sums[leaf] += (
                (label - margin, 1)
                if kind is BoostedTrees
                else (label - prob, prob * (1 - prob))
            )
            margin += get_leaf_update(leaf)
    assert len(leaf_sums) == sum(node.leaf_value is not None for node in nodes) > 30
    for leaf, (residual_sum, hessian_sum) in leaf_sums.items():
        assert get_leaf_update(leaf) == pytest.approx(
            0.3 * residual_sum / (max(hessian_sum, 1) + 2)
        )


def test_splits_match_exhaustive_search(spark):
    rng = np.random.default_rng(5)
    features = rng.integers(-4, 9, (300, 3)).astype(float)
    labels = (
        (features[:, 0] > 3) * features[:, 1]
        + 4 * (features[:, 2] == 0)
        + rng.normal(size=300)
    )
    lines_df = make_lines_df(
        spark, [make_tsv_line("u", label, *row) for label, row in zip(labels, features)]
    )
    model = BoostedTrees.fit(
        lines_df,
        feature_count=3,
        boosting=replace(DETERMINISTIC_BOOSTING_PARAMS, trees=3, max_depth=3),
    )
    expected = np.full(len(labels), labels.mean())
    for _ in range(3):
        expected += 0.3 * by_hand.predict_greedy_tree(
            features, labels - expected, depth=3
        )
    assert collect_predictions(model, lines_df) == pytest.approx(expected)


def test_partitioning_and_caching_do_not_change_the_model(
    odd, small_model, monkeypatch
):
    monkeypatch.setattr(boosting, "_HISTOGRAMS_PER_MERGE", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    repartitioned_model = BoostedTrees.fit(
        odd.lines("train_lines").repartition(7), boosting=SMALL_BOOSTING_PARAMS
    )
    lines_df = odd.lines("test_lines")
    assert collect_predictions(repartitioned_model, lines_df) == pytest.approx(
        collect_predictions(small_model, lines_df), abs=1e-12
    )


def test_input_split_size_does_not_change_the_model(spark, odd, odd_dir, tmp_path):
    path = write_text(odd_dir, "train_lines", tmp_path)
    results = []
    for split_size in ("4k", "1m"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            lines_df = read_lines(spark, path)
            predictions = collect_predictions(
                BoostedTrees.fit(lines_df, boosting=SMALL_BOOSTING_PARAMS),
                odd.lines("test_lines"),
            )
            results.append(
                (
                    lines_df.rdd.getNumPartitions(),
                    collect_holdout_ids(lines_df),
                    predictions,
                )
            )
    partition_counts, holdout_ids, predictions = zip(*results)
    assert (
        partition_counts[0] > partition_counts[1] and holdout_ids[0] == holdout_ids[1]
    )
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-12)


def test_cache_eviction_during_training_does_not_change_the_model(
    spark, odd, small_model, monkeypatch
):
    original_one_pass = boosting._one_pass

    def clear_cache_and_run_pass(*args):
        spark.catalog.clearCache()
        return original_one_pass(*args)

    monkeypatch.setattr(boosting, "_one_pass", clear_cache_and_run_pass)
    lines_df = odd.lines("train_lines")
    assert collect_predictions(
        BoostedTrees.fit(lines_df, boosting=SMALL_BOOSTING_PARAMS), lines_df
    ) == collect_predictions(small_model, lines_df)


def test_supports_trees_with_more_than_64_leaves(spark, odd, odd_dir):
    model = BoostedTrees.fit(
        odd.lines("train_lines"),
        boosting=replace(DETERMINISTIC_BOOSTING_PARAMS, trees=1, max_depth=12),
    )
    assert len(model.forest.trees[0].leaves) > 64
    test = by_hand.load_records(odd_dir, "test_lines")
    recomputed = by_hand.staged_predictions(
        model.forest.nodes(spark).collect(), test.features
    )
    assert recomputed[:, -1].tolist() == collect_predictions(
        model, odd.lines("test_lines")
    )


def test_feature_importances_sum_to_total_error_reduction(
    spark, odd, odd_dir, full_sample_model
):
    labels = by_hand.load_records(odd_dir, "train_lines").labels
    residual_error = np.sum(
        (labels - collect_predictions(full_sample_model, odd.lines("train_lines"))) ** 2
    )
    rows = sorted(full_sample_model.feature_importance(spark).collect())
    assert [row.place for row in rows] == list(range(1, 10))
    assert {row.feature for row in rows[:2]} == {"feature1", "feature2"}
    assert sum(row.error_reduction for row in rows) == pytest.approx(
        labels.var() * len(labels) - residual_error
    )
    assert sum(row.share for row in rows) == pytest.approx(1)


def collect_holdout_ids(lines_df):
    return {
        row.line_id
        for row in lines_df.filter(SMALL_BOOSTING_PARAMS.is_held_out()).collect()
    }


def test_learning_curve_reports_rmse_after_each_tree(spark, odd, odd_dir, small_model):
    train = by_hand.load_records(odd_dir, "train_lines")
    holdout_mask = np.isin(
        train.line_ids, list(collect_holdout_ids(odd.lines("train_lines")))
    )
    staged_predictions = by_hand.staged_predictions(
        small_model.forest.nodes(spark).collect(), train.features
    )
    curve = sorted(
        small_model.learning_curve(
            feature_records(odd.lines("train_lines")), SMALL_BOOSTING_PARAMS
        ).collect()
    )
    assert [row[:3] for row in curve] == [
        (num_trees, len(holdout_mask), holdout_mask.sum()) for num_trees in (1, 2, 3, 4)
    ]
    for row, predictions in zip(curve, staged_predictions.T):
        errors = [
            by_hand.rmse(train.labels[mask], predictions[mask])
            for mask in (~holdout_mask, holdout_mask)
        ]
        assert [row.fit_rmse, row.holdout_rmse] == pytest.approx(errors)


def test_holdout_rows_are_excluded_from_training(odd, small_model):
    lines_df = odd.lines("train_lines")
    model_without_holdout = BoostedTrees.fit(
        lines_df.filter(~lines_df.line_id.isin(collect_holdout_ids(lines_df))),
        boosting=SMALL_BOOSTING_PARAMS,
    )
    assert collect_predictions(model_without_holdout, lines_df) == collect_predictions(
        small_model, lines_df
    )


def test_samples_rows_per_tree_and_features_per_level(spark, medium_dir, monkeypatch):
    original_one_pass = boosting._one_pass
    row_counts_by_tree = defaultdict(set)
    feature_subsets = []

    def spy_on_pass(blocks, tasks, completed_trees, level, derivatives):
        histogram = original_one_pass(
            blocks, tasks, completed_trees, level, derivatives
        )
        row_counts_by_tree[level.multiplier].add(histogram[1, 0].sum())
        feature_subsets.append(frozenset(level.features))
        return histogram

    monkeypatch.setattr(boosting, "_one_pass", spy_on_pass)
    BoostedTrees.fit(
        DataFolder(spark, medium_dir).lines("train_lines"),
        boosting=SMALL_BOOSTING_PARAMS,
    )
    sample_sizes = [size for (size,) in row_counts_by_tree.values()]
    train_row_count = 0.9 * len(by_hand.load_records(medium_dir, "train_lines").labels)
    assert (
        sample_sizes == pytest.approx([0.7 * train_row_count] * 4, rel=0.03)
        and len(set(sample_sizes)) > 1
    )
    assert list(map(len, feature_subsets)) == [6] * 16 and len(set(feature_subsets)) > 8


@pytest.mark.parametrize(
    "setting",
    [
        {"trees": 0},
        {"row_share": 1.5},
        {"holdout_share": 1},
        {"max_depth": 0},
        {"bins": 257},
    ],
    ids=str,
)
def test_rejects_invalid_params(setting):
    with pytest.raises(ValueError):
        BoostingParams(**setting)


def test_tasks_do_not_need_the_package_to_be_installed(small_model, tmp_path):
    edges, trees = small_model.forest._for_tasks()
    pickled_task = cloudpickle.dumps(
        lambda: trees[0].values(bin_features([pa.array([1.0])] * 9, edges))
    )
    script = "import pickle, sys; sys.modules['tabsieve'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )


@pytest.mark.parametrize("label", [1e120, 1e200, -1e-200])
def test_predicts_constant_label_of_any_magnitude(spark, label):
    lines_df = make_lines_df(spark, [make_tsv_line("u", label, n) for n in range(40)])
    single_tree_params = BoostingParams(trees=1, max_depth=2)
    model = BoostedTrees.fit(lines_df, feature_count=1, boosting=single_tree_params)
    assert collect_predictions(model, lines_df) == pytest.approx(
        [label] * 40, rel=1e-12, abs=0
    )
    errors = model.learning_curve(
        feature_records(lines_df, model.layout), single_tree_params
    ).first()
    assert max(errors.fit_rmse, errors.holdout_rmse) <= 1e-12 * abs(label)


def test_predictions_and_errors_scale_with_labels(spark):
    def compute_normalised_results(scale):
        lines_df = make_lines_df(
            spark, [make_tsv_line("u", n % 7 * scale, n % 7, n % 3) for n in range(60)]
        )
        model = BoostedTrees.fit(
            lines_df, feature_count=2, boosting=BoostingParams(trees=2, max_depth=2)
        )
        last_round = max(
            model.learning_curve(feature_records(lines_df, model.layout)).collect()
        )
        importance_share = model.feature_importance(spark).first().share
        return [
            importance_share,
            *np.divide(
                [
                    *collect_predictions(model, lines_df),
                    last_round.fit_rmse,
                    last_round.holdout_rmse,
                ],
                scale,
            ),
        ]

    assert compute_normalised_results(1e250) == pytest.approx(
        compute_normalised_results(1.0)
    )


def test_huge_labels_still_give_finite_predictions(spark):
    lines_df = make_lines_df(
        spark,
        [
            make_tsv_line("u", label, n)
            for n, label in enumerate(["1e308", "1.5e308", 0, -1e300])
        ],
    )
    assert np.isfinite(
        collect_predictions(
            BoostedTrees.fit(
                lines_df, feature_count=1, boosting=DETERMINISTIC_BOOSTING_PARAMS
            ),
            lines_df,
        )
    ).all()


@pytest.mark.parametrize("kind", [BoostedTrees, BoostedClassifier])
@pytest.mark.parametrize("labels", [[], [1], [0, 1, 1]], ids=str)
def test_model_trained_on_empty_or_tiny_input_can_be_saved_and_loaded(
    spark, tmp_path, kind, labels
):
    lines_df = make_lines_df(
        spark,
        [make_tsv_line("u", label, n, "-1.7e308") for n, label in enumerate(labels)],
    )
    kind.fit(
        lines_df, feature_count=2, boosting=replace(SMALL_BOOSTING_PARAMS, trees=8)
    ).save(spark, str(tmp_path / "model"))
    model = load_model(spark, str(tmp_path / "model"))
    assert (type(model), model.feature_count) == (kind, 2)
    assert (
        np.isfinite(
            collect_predictions(
                model, make_lines_df(spark, ["a\t0\t0\t0", "b\t7\t-3\t1e308"])
            )
        ).sum()
        == 2
    )


def test_reports_every_tree_for_empty_input(spark, no_lines_dir):
    lines_df = DataFolder(spark, no_lines_dir).lines("train_lines")
    model = BoostedTrees.fit(lines_df, boosting=SMALL_BOOSTING_PARAMS)
    curve = sorted(
        model.learning_curve(feature_records(lines_df), SMALL_BOOSTING_PARAMS).collect()
    )
    assert curve == [(num_trees, 0, 0, None, None) for num_trees in (1, 2, 3, 4)]
    leaves_df = model.forest.nodes(spark).select("tree", "node", "leaf_value")
    assert sorted(leaves_df.collect()) == [(tree, 1, 0) for tree in (1, 2, 3, 4)]
    assert (
        model.feature_importance(spark).select("splits", "share").collect()
        == [(0, None)] * 9
    )


def compute_relative_rmse(data_dir, labels, predictions):
    mean_label = by_hand.load_records(data_dir, "train_lines").labels.mean()
    return by_hand.rmse(np.array(labels), np.array(predictions)) / by_hand.rmse(
        np.array(labels), mean_label
    )


def test_job_beats_mean_baseline_on_test_set(spark, large_dir):
    test = by_hand.load_records(large_dir, "test_lines")
    uids, labels, predictions = zip(
        *training.boosted_trees_job(spark, large_dir).collect()
    )
    assert sorted(zip(uids, labels)) == sorted(zip(test.uids, test.labels))
    assert compute_relative_rmse(large_dir, labels, predictions) < 0.81
    assert min(predictions) < 0 and max(predictions) > 1


def test_plan_outputs_are_consistent_with_the_same_model(spark, medium_dir):
    test, train = (
        by_hand.load_records(medium_dir, table)
        for table in ("test_lines", "train_lines")
    )
    nodes = training.boosted_tree_nodes(spark, medium_dir).collect()
    assert {node.tree for node in nodes} == set(range(1, 51)) and max(
        node.node for node in nodes
    ) <= 127
    predictions = by_hand.staged_predictions(nodes, test.features)[:, -1]
    assert compute_relative_rmse(medium_dir, test.labels, predictions) < 1

    reloaded = sorted(training.boosted_trees_reload(spark, medium_dir).collect())
    assert all(row.prediction == row.reloaded_prediction for row in reloaded)
    assert [row.prediction for row in reloaded] == pytest.approx(predictions, abs=1e-9)
    assert sorted(streams.stream_boosted_scores(spark, medium_dir).collect()) == [
        row[:4] for row in reloaded
    ]

    report = sorted(training.boosted_trees_sweep(spark, medium_dir).collect())
    assert report == by_hand.report(test.labels, predictions)
    assert report[5].recall > 0.3 and report[5].precision > 2 * np.mean(
        test.labels == 1
    )

    first_round, *_, last_round = curve = sorted(
        training.boosted_rmse_by_round(spark, medium_dir).collect()
    )
    assert len(curve) == 50 and last_round.fit_rmse < first_round.fit_rmse
    holdout_fraction = last_round.holdout_count / last_round.line_count
    overall_rmse = by_hand.rmse(
        train.labels, by_hand.staged_predictions(nodes, train.features)[:, -1]
    )
    assert 0.08 < holdout_fraction < 0.12
    assert holdout_fraction * last_round.holdout_rmse**2 + (
        1 - holdout_fraction
    ) * last_round.fit_rmse**2 == pytest.approx(overall_rmse**2)

    split_counts = dict(
        training.boosted_feature_importance(spark, medium_dir)
        .select("feature", "splits")
        .collect()
    )
    assert split_counts == {
        f"feature{n}": sum(node.feature == n for node in nodes) for n in range(1, 10)
    }


def test_classifier_exceeds_minimum_auc_on_test_set(spark, medium_dir):
    test = by_hand.load_records(medium_dir, "test_lines")
    rows = sorted(training.boosted_classifier(spark, medium_dir).collect())
    assert [row.line_id for row in rows] == test.line_ids
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in rows
    )
    assert by_hand.auc(test.labels, np.array([row.probability for row in rows])) > 0.87


def test_boosted_trees_outperform_logistic_models_on_large_dataset(spark, large_dir):
    metrics = {
        row.model: row
        for row in training.compare_trained_models(spark, large_dir).collect()
    }
    test = by_hand.load_records(
        large_dir, "test_lines", exact_width=True, classes=(0, 1)
    )
    assert {(row.line_count, row.positives) for row in metrics.values()} == {
        (len(test.labels), test.labels.sum())
    }
    reference_weights = {
        "logistic_plain": [0, *exact_plain(large_dir)[0]],
        "logistic_ridge": exact_ridge(large_dir)[0],
    }
    for name, (intercept, *weights) in reference_weights.items():
        scores = by_hand.sigmoid(intercept + test.features @ weights)
        assert metrics["boosted_trees"].rmse < metrics[name].rmse
        assert metrics["boosted_trees"].auc > metrics[name].auc
        assert metrics[name].rmse == pytest.approx(
            by_hand.rmse(test.labels, scores), abs=1e-5
        )
        assert metrics[name].auc == pytest.approx(
            by_hand.auc(test.labels, scores), abs=1e-5
        )
