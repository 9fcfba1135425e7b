"""Training jobs: fit a model on the training set, score the test set, and write the results and a threshold report.

Each job overwrites four subdirectories of its output path: ``model``, ``scores``, ``report`` and ``rejected``.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabsieve.concurrency import meanwhile
from tabsieve.console import log_progress, format_number, preview, print_report
from tabsieve.jobs.rejects import setting_aside
from tabsieve.models.base import Model
from tabsieve.models.boosted import (
    DEFAULT_BOOSTING_PARAMS,
    BoostedClassifier,
    BoostedTrees,
)
from tabsieve.models.boosting import BoostingParams
from tabsieve.models.logistic import (
    PENALTY,
    PlainLogistic,
    RidgeLogistic,
    ThreeClassLogistic,
)
from tabsieve.models.training import training_set
from tabsieve.operators.features import FEATURE_COUNT
from tabsieve.operators.quarantine import get_model_rejects
from tabsieve.sources.lines import read_lines
from tabsieve.sources.results import (
    read_csv,
    read_tsv,
    write_csv,
    write_parquet,
    write_tsv,
)


@dataclass(frozen=True)
class ModelRun:
    """The result of a training job: the fitted model, its test scores and its threshold report."""

    model: Model
    scores: DataFrame
    report: DataFrame


def logistic_plain(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    feature_count: int = FEATURE_COUNT,
) -> ModelRun:
    """Fit logistic regression with no intercept or regularisation, and write its scores as TSV."""
    train_df = read_lines(spark, train_path)
    test_df = read_lines(spark, test_path)
    fitted_model = PlainLogistic.fit(train_df, feature_count)
    with setting_aside(_get_rejected_lines(fitted_model, train_df, test_df), output):
        fitted_model.save(spark, f"{output}/model")
        # Score with the reloaded model to verify that the saved files are complete.
        model = PlainLogistic.load(spark, f"{output}/model")
        scores = _build_score_table(model, test_df)
        write_tsv(scores, f"{output}/scores")
        saved_scores = read_tsv(spark, f"{output}/scores", scores.schema)
        report = _write_report(model, saved_scores, output)
    log_progress(f"Output is in {output}")
    return ModelRun(model, saved_scores, report)


def logistic_ridge(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    feature_count: int = FEATURE_COUNT,
    penalty: float = PENALTY,
) -> ModelRun:
    """Fit L2-regularised logistic regression, and write each test line's class and probability as CSV."""
    train_df = read_lines(spark, train_path)
    test_df = read_lines(spark, test_path)
    model = RidgeLogistic.fit(train_df, feature_count, penalty=penalty)
    print_settings(model)
    return _write_run_with_csv_scores(model, train_df, test_df, output, preview_rows=20)


def boosted_trees(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    feature_count: int = FEATURE_COUNT,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> ModelRun:
    """Fit boosted regression trees, and write each test line's raw prediction as CSV."""
    train_df = read_lines(spark, train_path)
    test_df = read_lines(spark, test_path)
    layout = BoostedTrees.layout_for(feature_count)
    with training_set(train_df, layout) as train_records:
        model = BoostedTrees.fit_records(train_records, layout, boosting)
        final_metrics = (
            model.learning_curve(train_records, boosting)
            .filter(col("trees") == boosting.trees)
            .first()
        )
    log_progress(
        f"RMSE on the fitted training lines: {format_number(final_metrics.fit_rmse, '.6f')}"
    )
    log_progress(
        f"RMSE on the held-out training lines: {format_number(final_metrics.holdout_rmse, '.6f')}"
    )
    return _write_run_with_csv_scores(model, train_df, test_df, output)


def logistic_three_class(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    feature_count: int = FEATURE_COUNT,
    penalty: float = PENALTY,
) -> ModelRun:
    """Fit the regularised model with label 2 as a third class, and write three probabilities per line as CSV."""
    train_df = read_lines(spark, train_path)
    test_df = read_lines(spark, test_path)
    model = ThreeClassLogistic.fit(train_df, feature_count, penalty=penalty)
    print_settings(model)
    return _write_run_with_csv_scores(model, train_df, test_df, output, preview_rows=20)


def boosted_classifier(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    feature_count: int = FEATURE_COUNT,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> ModelRun:
    """Fit boosted trees as a binary classifier, and write each test line's probability and class as CSV."""
    train_df = read_lines(spark, train_path)
    test_df = read_lines(spark, test_path)
    model = BoostedClassifier.fit(train_df, feature_count, boosting=boosting)
    return _write_run_with_csv_scores(model, train_df, test_df, output)


def print_settings(model: RidgeLogistic | ThreeClassLogistic) -> None:
    """Print each estimator parameter with its description, default and current value."""
    log_progress(f"Settings of the learner:\n{model.learner.explainParams()}")


def _build_score_table(model: Model, lines: DataFrame) -> DataFrame:
    return model.score(lines).select("uid", "label", *model.outputs)


def _write_run_with_csv_scores(
    model: Model,
    train_df: DataFrame,
    test_df: DataFrame,
    output: str,
    preview_rows: int = 0,
) -> ModelRun:
    spark = test_df.sparkSession
    save_model = partial(model.save, spark, f"{output}/model")
    with setting_aside(
        _get_rejected_lines(model, train_df, test_df), output
    ), meanwhile(spark, save_model):
        scores = _build_score_table(model, test_df)
        write_csv(scores, f"{output}/scores")
        saved_scores = read_csv(spark, f"{output}/scores", scores.schema)
        if preview_rows:
            preview(saved_scores, preview_rows, "Scored lines")
        for label in (1, 0):
            preview(
                saved_scores.filter(col("label") == label),
                3,
                f"Scored lines labelled {label}",
            )
        report = _write_report(model, saved_scores, output)
    log_progress(f"Output is in {output}")
    return ModelRun(model, saved_scores, report)


def _write_report(model: Model, saved_scores: DataFrame, output: str) -> DataFrame:
    """Write and print the threshold report, using the saved scores to avoid parsing and scoring the input again."""
    report = write_parquet(model.report(saved_scores), f"{output}/report")
    print_report(report)
    return report


def _get_rejected_lines(
    model: Model, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    return get_model_rejects(train_df, test_df, {model.name: model.layout})
