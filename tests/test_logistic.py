"""Tests that compare the logistic models with the exact optimum from a reference implementation."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.mllib.classification import LogisticRegressionWithLBFGS
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tabsieve.models import stored
from tabsieve.models.kinds import load_model
from tabsieve.models.logistic import PlainLogistic, RidgeLogistic, ThreeClassLogistic
from tabsieve.operators.features import feature_records
from tabsieve.plans import scoring, training
from tabsieve.sources.tables import read_saved_models
from tests import by_hand
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_lines_df,
    numbered,
    make_tsv_line,
    write_tables,
)
from tests.odd_rows import make_feature_lines

# Allowed score deviation from the exact optimum, since training stops at its convergence tolerance.
SCORE_TOLERANCE = 1e-4


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_plain(data_dir):
    _, weights = by_hand.fit_reference_logistic(
        by_hand.load_records(data_dir, "train_lines", True, (0, 1))
    )
    test = by_hand.load_records(data_dir, "test_lines", exact_width=True)
    return weights, test, by_hand.sigmoid(test.features @ weights)


def exact_ridge(data_dir):
    train = by_hand.load_records(data_dir, "train_lines", classes=(0, 1))
    intercept, weights = by_hand.fit_reference_logistic(train, 0.01, intercept=True)
    test = by_hand.load_records(data_dir, "test_lines")
    return (
        [intercept, *weights],
        test,
        by_hand.sigmoid(intercept + test.features @ weights),
    )


def assert_scores(rows, test, expected_scores):
    rows, expected = sorted(rows), sorted(zip(test.uids, test.labels, expected_scores))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert [row[2] for row in rows] == pytest.approx(
        [row[2] for row in expected], abs=SCORE_TOLERANCE
    )


def assert_report(report_df, labels, expected_scores):
    lower_bounds, upper_bounds = (
        by_hand.report(labels, expected_scores + shift)
        for shift in (-SCORE_TOLERANCE, SCORE_TOLERANCE)
    )
    for row, lower, upper in zip(
        sorted(report_df.collect()), lower_bounds, upper_bounds, strict=True
    ):
        assert (row.threshold, row.positives, row.negatives) == (lower[0], *lower[-2:])
        assert lower[1] <= row.tp <= upper[1] and lower[3] <= row.fp <= upper[3]


def test_plain_weights(spark, data_dir):
    weights, _, _ = exact_plain(data_dir)
    expected = {
        f"feature{n}": pytest.approx(weight, rel=2e-3)
        for n, weight in enumerate(weights, 1)
    }
    assert dict(training.logistic_plain_weights(spark, data_dir).collect()) == expected


def test_ridge_weights(spark, data_dir, capsys):
    weights, _, _ = exact_ridge(data_dir)
    terms = ["intercept", *(f"feature{n}" for n in range(1, 10))]
    expected = {
        term: pytest.approx(weight, rel=2e-3) for term, weight in zip(terms, weights)
    }
    assert dict(training.logistic_ridge_weights(spark, data_dir).collect()) == expected
    assert "regParam" in capsys.readouterr().out


def test_plain_scores_and_report(spark, data_dir):
    _, test, scores = exact_plain(data_dir)
    rows = training.logistic_plain_job(spark, data_dir).collect()
    assert_scores(rows, test, scores)
    assert (
        sum(row.score == 0.5 for row in rows) == (~test.features.any(axis=1)).sum() > 0
    )
    assert_report(
        training.logistic_plain_sweep(spark, data_dir), np.trunc(test.labels), scores
    )


def test_ridge_scores_and_report(spark, data_dir):
    _, test, scores = exact_ridge(data_dir)
    rows = training.logistic_ridge_job(spark, data_dir).collect()
    assert_scores([(row.uid, row.label, row.probability) for row in rows], test, scores)
    assert all(row.prediction == (row.probability > 0.5) for row in rows)
    assert_report(training.logistic_ridge_sweep(spark, data_dir), test.labels, scores)


@pytest.mark.parametrize(
    ("plan", "exact"),
    [
        (training.logistic_plain_reload, exact_plain),
        (training.logistic_ridge_reload, exact_ridge),
    ],
)
def test_reloaded_model_produces_identical_scores(spark, odd_dir, plan, exact):
    _, test, scores = exact(odd_dir)
    line_ids, uids, original_scores, reloaded_scores = map(
        list, zip(*sorted(plan(spark, odd_dir).collect()))
    )
    assert (line_ids, uids) == (test.line_ids, test.uids)
    assert (
        reloaded_scores == original_scores == pytest.approx(scores, abs=SCORE_TOLERANCE)
    )


def test_penalty_search(spark, data_dir):
    datasets = [
        by_hand.load_records(data_dir, table, classes=(0, 1))
        for table in ("train_lines", "test_lines")
    ]
    rows = sorted(training.logistic_penalty_search(spark, data_dir).collect())
    assert [row.penalty for row in rows] == [0.0001, 0.001, 0.01, 0.1, 1.0]
    for penalty, *losses in rows:
        intercept, weights = by_hand.fit_reference_logistic(
            datasets[0], penalty, intercept=True
        )
        expected = [
            by_hand.log_loss(
                dataset.labels, by_hand.sigmoid(intercept + dataset.features @ weights)
            )
            for dataset in datasets
        ]
        assert losses == pytest.approx(expected, abs=1e-5)


def test_three_classes(spark, data_dir):
    test = by_hand.load_records(data_dir, "test_lines")
    train = by_hand.load_records(data_dir, "train_lines", classes=(0, 1, 2))
    rows = sorted(training.logistic_three_class(spark, data_dir).collect())
    probabilities = np.array([(row.p0, row.p1, row.p2) for row in rows])
    assert [row.line_id for row in rows] == test.line_ids
    assert probabilities == pytest.approx(
        by_hand.predict_reference_softmax(train, test.features, 0.01),
        abs=SCORE_TOLERANCE,
    )
    assert [row.prediction for row in rows] == probabilities.argmax(axis=1).tolist()


def test_constant_feature_acts_as_intercept_in_plain_model_and_is_ignored_by_ridge(
    spark,
):
    # The positive rate is 25% when the last feature is 0 and 75% when it is 1.
    samples = [(0, 0), (0, 0), (0, 0), (1, 0), (0, 1), (1, 1), (1, 1), (1, 1)]
    lines_df = make_lines_df(
        spark, [make_tsv_line("u", label, 0, 4, value) for label, value in samples]
    )
    plain_model = PlainLogistic.fit(lines_df, feature_count=3)
    assert plain_model.weights == pytest.approx(
        [0, -np.log(3) / 4, 2 * np.log(3)], abs=1e-4
    )
    ridge_terms = RidgeLogistic.fit(lines_df, feature_count=3).terms
    assert (
        ridge_terms["feature1"]
        == ridge_terms["feature2"]
        == 0
        < ridge_terms["feature3"]
    )


@pytest.mark.parametrize("kind", [PlainLogistic, RidgeLogistic, ThreeClassLogistic])
@pytest.mark.parametrize("labels", [[], [1], [0, 0], [1, 1]], ids=str)
def test_scores_all_rows_when_training_data_lacks_a_class(
    spark, tmp_path, kind, labels
):
    lines_df = make_lines_df(
        spark, [make_tsv_line("u", label, n, 1) for n, label in enumerate(labels)]
    )
    kind.fit(lines_df, feature_count=2).save(spark, str(tmp_path / "model"))
    model = load_model(spark, str(tmp_path / "model"))
    assert (type(model), model.feature_count) == (kind, 2)
    rows = model.score(make_lines_df(spark, ["a\t0\t0\t0", "b\t7\t-3\t2"])).collect()
    assert [0 <= row[model.score_column] <= 1 for row in rows] == [True, True]


@pytest.mark.parametrize("kind", [PlainLogistic, RidgeLogistic, ThreeClassLogistic])
def test_scaling_a_feature_near_max_double_does_not_change_scores(
    spark, tmp_path, kind
):
    def fit_and_score(exponent):
        rows = [
            (int(n % 7 > 3) + (n % 11 == 0), n % 3, f"{n % 7 - n % 4}e{exponent}")
            for n in range(60)
        ]
        lines_df = make_lines_df(spark, [make_tsv_line("u", *row) for row in rows])
        kind.fit(lines_df, feature_count=2).save(spark, str(tmp_path / "model"))
        model = load_model(spark, str(tmp_path / "model"))
        return [
            row[model.score_column] for row in sorted(model.score(lines_df).collect())
        ]

    baseline_scores = fit_and_score(0)
    assert max(baseline_scores) - min(baseline_scores) > 0.5
    assert fit_and_score(307) == pytest.approx(baseline_scores, abs=1e-9)


def test_loss_is_null_for_empty_test_set(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, train_lines=numbered(make_feature_lines(50, seed=3))
    )
    rows = training.logistic_penalty_search(spark, data_dir).collect()
    assert [(row.train_loss > 0, row.test_loss) for row in rows] == [(True, None)] * 5


def test_saved_models_work_outside_the_jobs(spark, tmp_path):
    lines_df = make_lines_df(
        spark,
        [line for line in make_feature_lines(50, seed=3) if line.count("\t") == 10],
    )
    plain_model = PlainLogistic.fit(lines_df)
    ridge_model = RidgeLogistic.fit(lines_df)
    plain_model.save(spark, str(tmp_path / "plain"))
    ridge_model.save(spark, str(tmp_path / "ridge"))

    stored_scores_df = stored.StoredModels(
        read_saved_models(spark, str(tmp_path / "plain"))
    ).score(lines_df)
    assert_same_rows(
        *(
            df.select("line_id", "score").collect()
            for df in (stored_scores_df, plain_model.score(lines_df))
        )
    )
    mllib_rows = (
        PipelineModel.load(str(tmp_path / "ridge"))
        .transform(feature_records(lines_df))
        .collect()
    )
    expected = dict(
        ridge_model.score(lines_df).select("line_id", "probability").collect()
    )
    assert {row.line_id: row.probability[1] for row in mllib_rows} == pytest.approx(
        expected, abs=1e-14
    )


def test_saved_mllib_rdd_model_loads_and_matches_plain_model(spark, odd_dir, tmp_path):
    train = by_hand.load_records(odd_dir, "train_lines", True, (0, 1))
    points_rdd = spark.sparkContext.parallelize(
        list(map(LabeledPoint, train.labels, train.features)), 1
    )
    LogisticRegressionWithLBFGS.train(points_rdd).save(
        spark.sparkContext, str(tmp_path / "model")
    )
    loaded_model = load_model(spark, str(tmp_path / "model"))
    assert loaded_model.terms == pytest.approx(
        dict(training.logistic_plain_weights(spark, odd_dir).collect())
    )


def test_rejects_pipeline_with_unexpected_feature_columns(spark, tmp_path):
    records_df = spark.createDataFrame(
        [(0.0, 1.0), (1.0, 2.0)], "label double, age double"
    )
    stages = [
        VectorAssembler(inputCols=["age"], outputCol="features"),
        LogisticRegression(maxIter=1),
    ]
    Pipeline(stages=stages).fit(records_df).save(str(tmp_path / "model"))
    with pytest.raises(ValueError, match="other features"):
        load_model(spark, str(tmp_path / "model"))


@pytest.mark.parametrize("kind", [PlainLogistic, RidgeLogistic, ThreeClassLogistic])
def test_scoring_works_in_a_session_that_has_observed_metrics(spark, kind):
    """A session that has used an Observation cannot be serialised, and MLlib's training summary may reference it."""
    spark.range(1).observe(Observation(), count("*")).collect()
    lines_df = make_lines_df(spark, [make_tsv_line("u", n % 2, n) for n in range(6)])
    assert len(kind.fit(lines_df, feature_count=1).score(lines_df).collect()) == 6


def test_scores_stored_models_above_inline_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(stored, "MAX_INLINE_MODELS", 2)
    assert_matches_sql(
        scoring.score_saved_models(spark, odd_dir), scoring.SCORES_SQL, odd_dir
    )
    assert_matches_sql(
        scoring.saved_model_quality(spark, odd_dir), scoring.MODEL_QUALITY_SQL, odd_dir
    )
