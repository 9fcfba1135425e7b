"""Plans for training, evaluating and inspecting the response models."""

from pyspark.sql import DataFrame, SparkSession

from tabsieve.console import print_report
from tabsieve.jobs import promote, train, tune
from tabsieve.jobs.score import score
from tabsieve.models import selection
from tabsieve.models.base import Model
from tabsieve.models.boosted import BoostedClassifier, BoostedTrees
from tabsieve.models.logistic import (
    PlainLogistic,
    RidgeLogistic,
    ThreeClassLogistic,
    build_weight_table,
)
from tabsieve.models.training import training_set
from tabsieve.sources.scratch import checkpoint_eagerly, scratch_folder
from tabsieve.sources.tables import DataFolder


def _job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return [
        *DataFolder(spark, data_dir).paths("train_lines", "test_lines"),
        scratch_folder(spark, "train"),
    ]


def _fit_and_score(kind: type[Model], data: DataFolder) -> DataFrame:
    model = kind.fit(data.lines("train_lines"))
    return model.score(data.lines("test_lines")).select(
        "line_id", "uid", "label", *model.outputs
    )


def _run_threshold_sweep(kind: type[Model], data: DataFolder) -> DataFrame:
    model = kind.fit(data.lines("train_lines"))
    report_df = checkpoint_eagerly(model.report(model.score(data.lines("test_lines"))))
    print_report(report_df)
    return report_df


def _score_before_and_after_reload(kind: type[Model], data: DataFolder) -> DataFrame:
    """Score the test set with both the in-memory model and a reloaded copy, whose outputs go in ``reloaded_*``."""
    output_dir = scratch_folder(data.spark, "reload")
    model = kind.fit(data.lines("train_lines"))
    model.save(data.spark, f"{output_dir}/model")
    reloaded_df = score(
        data.spark, f"{output_dir}/model", data.path("test_lines"), output_dir
    )
    return model.predict(
        reloaded_df.withColumnsRenamed(
            {name: f"reloaded_{name}" for name in model.outputs}
        )
    )


def logistic_plain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logistic regression job without intercept or regularisation, and return the test scores.

    The job also writes its model, scores, threshold report and rejected lines. Returns one row per test line with
    exactly 11 fields: ``uid``, ``label`` and the raw, unthresholded ``score``.
    """
    return train.logistic_plain(spark, *_job_paths(spark, data_dir)).scores


def logistic_ridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ridge logistic regression job, and return each test line's predicted class and probability.

    The job also writes its model, scores, threshold report and rejected lines. ``prediction`` is 1 where
    ``probability`` exceeds 0.5.
    """
    return train.logistic_ridge(spark, *_job_paths(spark, data_dir)).scores


def boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the boosted regression job, and return each test line's raw prediction.

    The job also prints the training and holdout RMSE, and writes its model, predictions, threshold report and
    rejected lines. Predictions are not clipped.
    """
    return train.boosted_trees(spark, *_job_paths(spark, data_dir)).scores


def logistic_plain_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the plain logistic model's threshold report, with labels truncated toward zero.

    Like the other two sweeps, it reports precision and recall at ten thresholds and includes the class totals in
    every row.
    """
    return _run_threshold_sweep(PlainLogistic, DataFolder(spark, data_dir))


def logistic_ridge_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the ridge logistic model's threshold report.

    The score is the predicted probability. Only labels of exactly 0 or 1 are counted.
    """
    return _run_threshold_sweep(RidgeLogistic, DataFolder(spark, data_dir))


def boosted_trees_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the threshold report for the boosted model's raw predictions.

    Predictions may fall outside [0, 1]. Only labels of exactly 0 or 1 are counted.
    """
    return _run_threshold_sweep(BoostedTrees, DataFolder(spark, data_dir))


def logistic_plain_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain logistic model's test scores before and after a save/load round trip.

    Like the other two reload plans, it shows that a later run needs only the model directory: the two score
    columns are equal in every row.
    """
    comparison_df = _score_before_and_after_reload(
        PlainLogistic, DataFolder(spark, data_dir)
    )
    return comparison_df.select("line_id", "uid", "score", "reloaded_score")


def logistic_ridge_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge logistic model's test probabilities before and after a save/load round trip."""
    comparison_df = _score_before_and_after_reload(
        RidgeLogistic, DataFolder(spark, data_dir)
    )
    return comparison_df.select("line_id", "uid", "probability", "reloaded_probability")


def boosted_trees_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's test predictions before and after a save/load round trip."""
    comparison_df = _score_before_and_after_reload(
        BoostedTrees, DataFolder(spark, data_dir)
    )
    return comparison_df.select(
        "line_id", "uid", "label", "prediction", "reloaded_prediction"
    )


def logistic_plain_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the plain logistic model and return its weights on the original feature scale.

    Returns one row per feature, with ``term`` and ``weight``, so that another system can reproduce the scores.
    """
    return build_weight_table(
        spark, PlainLogistic.fit(DataFolder(spark, data_dir).lines("train_lines")).terms
    )


def logistic_ridge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge logistic model, print its settings, and return its intercept and weights.

    Returns one row per ``term``. Regularisation applies to standardised features, but each ``weight`` is on the
    original feature scale.
    """
    model = RidgeLogistic.fit(DataFolder(spark, data_dir).lines("train_lines"))
    train.print_settings(model)
    return build_weight_table(spark, model.terms)


def logistic_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ridge model's training and test loss at five regularisation strengths around the default.

    Returns one row per ``penalty``, with the mean log loss on the lines labelled 0 or 1. Choose the strength with
    the lowest ``test_loss``.
    """
    data = DataFolder(spark, data_dir)
    return selection.evaluate_penalties(
        data.lines("train_lines"), data.lines("test_lines")
    )


def logistic_three_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model with label 2 (hired) as a third class, and return each test line's class probabilities.

    ``p0``, ``p1`` and ``p2`` sum to 1. ``prediction`` is the most probable class; ties go to the lowest class.
    """
    return _fit_and_score(ThreeClassLogistic, DataFolder(spark, data_dir))


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted trees as a binary classifier and return each test line's probability.

    Unlike the regression output, ``probability`` always lies between 0 and 1. ``prediction`` is 1 where it exceeds
    0.5.
    """
    return _fit_and_score(BoostedClassifier, DataFolder(spark, data_dir))


def boosted_rmse_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout RMSE after each boosting round, to show when adding trees stops helping.

    Returns one row per number of ``trees``, with ``fit_rmse``, ``holdout_rmse`` and the total and holdout line
    counts.
    """
    layout = BoostedTrees.layout_for()
    with training_set(
        DataFolder(spark, data_dir).lines("train_lines"), layout
    ) as records:
        return BoostedTrees.fit_records(records, layout).learning_curve(records)


def boosted_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fitted boosted model as a table of nodes from which its predictions can be recomputed.

    Node 1 is a tree's root, and node n has children 2n and 2n+1. A line goes to 2n if its ``feature`` is 0 and
    ``zero_goes_left`` is true, or if it is nonzero and at most ``split_value``. Its prediction is the sum of the
    ``leaf_value`` reached in each tree.
    """
    model = BoostedTrees.fit(DataFolder(spark, data_dir).lines("train_lines"))
    return model.forest.nodes(spark).drop("gain", "unit")


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by how much they reduce the boosted model's training error.

    Returns one row per feature, with its rank (``place``), number of ``splits``, ``error_reduction`` and ``share``
    of the total error reduction.
    """
    return BoostedTrees.fit(
        DataFolder(spark, data_dir).lines("train_lines")
    ).feature_importance(spark)


def compare_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all three jobs' models and compare their RMSE and ROC AUC on the same test data.

    Returns one row per ``model``. Only test lines with exactly 11 fields and a label of 0 or 1 are evaluated.
    """
    data = DataFolder(spark, data_dir)
    return selection.compare_models(data.lines("train_lines"), data.lines("test_lines"))


def boosted_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the boosted model's depth and learning rate on holdout RMSE, and predict with the saved best model.

    Returns one row per candidate, with its training, holdout and test RMSE. The ``chosen`` row also includes the
    test RMSE of the reloaded pipeline.
    """
    return tune.tune_boosted_trees(spark, *_job_paths(spark, data_dir))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the ridge logistic model, and add it to the saved models only if it beats the latest compatible one.

    Returns one row each for the 'candidate' and 'current' models, with the mean ``log_loss`` on the test lines
    labelled 0 or 1 and whether the model is ``in_use`` afterwards. A candidate is assigned a ``model_id`` only when
    it is promoted.
    """
    paths = DataFolder(spark, data_dir).paths(
        "train_lines", "test_lines", "saved_models"
    )
    return promote.retrain(spark, *paths, scratch_folder(spark, "retrain"))
