"""Retrain the ridge logistic regression model and promote it only if it outperforms the current model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tabsieve.console import log_progress, preview
from tabsieve.functions.scores import DECISION_THRESHOLD, log_loss, logistic_score
from tabsieve.jobs.rejects import setting_aside
from tabsieve.models.logistic import PENALTY, RidgeLogistic
from tabsieve.models.stored import get_latest_compatible_model
from tabsieve.models.training import training_set
from tabsieve.operators.features import FEATURE_COUNT, FeatureLayout, feature_records
from tabsieve.operators.frames import create_typed_df
from tabsieve.operators.quarantine import get_model_rejects
from tabsieve.sources.files import glob_paths
from tabsieve.sources.lines import read_lines
from tabsieve.sources.results import write_parquet
from tabsieve.sources.tables import SAVED_MODEL_SCHEMA, read_saved_models

_COMPARISON_SCHEMA = (
    "role string, model_id bigint, line_count bigint, log_loss double, in_use boolean"
)


def retrain(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    models_path: str,
    output: str,
    feature_count: int = FEATURE_COUNT,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit a candidate, and promote it if no stored model is usable or its test loss is below the newest one's.

    ``<output>/saved_models.parquet`` gets all stored models, and a promoted candidate under the next id. The job
    also replaces the subfolders ``rejected`` and ``comparison``, and returns the latter: a row for the
    'candidate', unless a class is missing from the training lines, and one for the 'current' model, if any.
    """
    output_models_path = f"{output}/saved_models.parquet"
    if set(glob_paths(spark, models_path)) & set(glob_paths(spark, output_models_path)):
        raise ValueError(
            "The new model table would replace the one that it is made from; choose another output."
        )
    train = read_lines(spark, train_path)
    test = read_lines(spark, test_path)
    saved_models, layout = read_saved_models(
        spark, models_path
    ), RidgeLogistic.layout_for(feature_count)
    with setting_aside(
        get_model_rejects(train, test, {RidgeLogistic.name: layout}), output
    ):
        candidate = _train_candidate(train, layout, penalty)
        current = next(
            (
                row.asDict() | {"role": "current"}
                for row in get_latest_compatible_model(saved_models, layout).collect()
            ),
            None,
        )
        models = [model for model in (candidate, current) if model]
        _add_log_losses(models, feature_records(test, layout), layout)

        is_promoted = candidate is not None and (
            current is None or _is_better(candidate, current)
        )
        for model in models:
            model["in_use"] = model is (candidate if is_promoted else current)
        if is_promoted:
            candidate["model_id"] = (
                saved_models.agg(F.max("model_id")).first()[0] or 0
            ) + 1
            saved_models = saved_models.union(
                create_typed_df(spark, [candidate], SAVED_MODEL_SCHEMA)
            )
        write_parquet(saved_models, output_models_path)

    comparison = write_parquet(
        create_typed_df(spark, models, _COMPARISON_SCHEMA), f"{output}/comparison"
    )
    preview(comparison, 2, "Models compared")
    log_progress(f"Output is in {output}")
    return comparison


def _train_candidate(
    lines: DataFrame, layout: FeatureLayout, penalty: float
) -> dict | None:
    with training_set(lines, layout) as records:
        if records.select("label").distinct().count() < len(layout.classes):
            return None
        intercept, *weights = RidgeLogistic.fit_records(
            records, layout, penalty
        ).terms.values()
    return {
        "role": "candidate",
        "weights": weights,
        "intercept": intercept,
        "threshold": DECISION_THRESHOLD,
    }


def _is_better(candidate: dict, baseline: dict) -> bool:
    return candidate["line_count"] > 0 and candidate["log_loss"] < baseline["log_loss"]


def _add_log_losses(
    models: list[dict], records: DataFrame, layout: FeatureLayout
) -> None:
    """Add ``line_count`` and mean ``log_loss`` to each model in place, using a single pass over the records."""
    label = col("label")
    scores = [
        logistic_score(layout.features, lit(model["weights"]), lit(model["intercept"]))
        for model in models
    ]
    count, *losses = records.agg(
        F.count("*"), *(avg(log_loss(score, label, 1 - label)) for score in scores)
    ).first()
    for model, loss in zip(models, losses):
        model.update(line_count=count, log_loss=loss)
