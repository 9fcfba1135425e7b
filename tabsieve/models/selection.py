"""Model selection: comparing models and hyperparameters on a shared test set."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabsieve.concurrency import run_concurrently
from tabsieve.models.base import Model
from tabsieve.models.kinds import JOB_MODELS
from tabsieve.models.logistic import PlainLogistic, RidgeLogistic
from tabsieve.models.training import training_set
from tabsieve.operators.features import feature_records
from tabsieve.operators.frames import explode_rows, create_literal_df
from tabsieve.operators.quality import compute_mean_log_loss, compute_model_metrics
from tabsieve.sources.scratch import checkpoint_eagerly

PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)


def _score_with_models(
    records: DataFrame, models: dict[object, Model], key_col: str
) -> DataFrame:
    """Return the ``label`` and ``score`` for each record and model, in a single pass over the records."""
    for index, model in enumerate(models.values()):
        score = col(model.score_column).alias(f"score_{index}")
        records = model.predict(records).select(*records.columns, score)
    scores = explode_rows(
        {key_col: name, "score": col(f"score_{index}")}
        for index, name in enumerate(models)
    )
    return records.select("label", scores)


def evaluate_penalties(
    train_lines: DataFrame,
    test_lines: DataFrame,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Return the mean training and test log loss of ``RidgeLogistic`` for each ``penalty``."""
    spark = train_lines.sparkSession
    layout = RidgeLogistic.layout_for()
    with training_set(train_lines, layout) as train_df:
        fit = RidgeLogistic.fitter(train_df, layout)
        # Fit sequentially, because each running fit caches its own copy of the training set.
        models = {penalty: fit(penalty) for penalty in penalties}

        def compute_losses(records: DataFrame, loss_col: str) -> DataFrame:
            scored_df = _score_with_models(records, models, "penalty")
            return compute_mean_log_loss(scored_df, ["penalty"]).withColumnRenamed(
                "loss", loss_col
            )

        return checkpoint_eagerly(
            create_literal_df(spark, ({"penalty": penalty} for penalty in penalties))
            .join(compute_losses(train_df, "train_loss"), "penalty", "left")
            .join(
                compute_losses(feature_records(test_lines, layout), "test_loss"),
                "penalty",
                "left",
            )
        )


def compare_models(train_lines: DataFrame, test_lines: DataFrame) -> DataFrame:
    """Fit each of ``JOB_MODELS`` with its own input rules and evaluate on the test lines that all of them accept."""
    spark = train_lines.sparkSession
    fit_fns = [partial(model_cls.fit, train_lines) for model_cls in JOB_MODELS]
    models = {model.name: model for model in run_concurrently(spark, *fit_fns)}
    scored_df = _score_with_models(
        feature_records(test_lines, PlainLogistic.layout_for()), models, "model"
    )
    metrics_df = compute_model_metrics(
        scored_df, create_literal_df(spark, ({"model": name} for name in models))
    )
    line_count = (col("positives") + col("negatives")).alias("line_count")
    return metrics_df.select("model", line_count, "positives", "rmse", "auc")
