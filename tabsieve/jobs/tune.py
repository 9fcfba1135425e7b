"""Grid search over the boosted model's tree depth and learning rate, using holdout RMSE."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tabsieve.concurrency import run_concurrently
from tabsieve.console import log_progress, preview
from tabsieve.jobs.rejects import setting_aside
from tabsieve.models.boosted import BoostedTrees
from tabsieve.models.boosting import BoostingParams
from tabsieve.models.stages import BoostedTreesLearner, SearchPipeline
from tabsieve.models.training import training_set
from tabsieve.operators.features import FEATURE_COUNT, feature_records
from tabsieve.operators.frames import create_typed_df
from tabsieve.operators.quality import compute_rmse
from tabsieve.operators.quarantine import get_model_rejects
from tabsieve.session import small_arrow_batches
from tabsieve.sources.lines import read_lines
from tabsieve.sources.results import read_csv, write_csv, write_parquet
from tabsieve.sources.scratch import cached

DEPTHS = (3, 6)
LEARNING_RATES = (0.1, 0.3)

_CANDIDATE_SCHEMA = """max_depth int, learning_rate double, line_count bigint, holdout_count bigint,
    fit_rmse double, holdout_rmse double, test_rmse double, chosen boolean, reloaded_rmse double"""


def tune_boosted_trees(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    depths: Sequence[int] = DEPTHS,
    learning_rates: Sequence[float] = LEARNING_RATES,
    feature_count: int = FEATURE_COUNT,
    tree_count: int = BoostingParams.trees,
) -> DataFrame:
    """Fit a pipeline for each depth and learning rate, save the best, and reload it to score the test set.

    All candidates use the same holdout split. The one with the lowest holdout RMSE is selected, with ties broken by
    lower depth, then lower learning rate. The test set does not affect selection. Overwrites the subdirectories
    ``model``, ``scores`` (CSV), ``rejected`` and ``candidates``, and returns the candidates table.
    """
    depths, rates = sorted(set(depths)), sorted(set(learning_rates))
    if not depths or not rates:
        raise ValueError("At least one depth and one learning rate are needed.")
    train_df = read_lines(spark, train_path)
    test_df = read_lines(spark, test_path)
    layout = BoostedTrees.layout_for(feature_count)
    with (
        setting_aside(
            get_model_rejects(train_df, test_df, {BoostedTrees.name: layout}), output
        ),
        training_set(train_df, layout) as records,
        cached(feature_records(test_df, layout)) as test_records,
    ):

        def evaluate_candidate(
            depth: int, rate: float, model: PipelineModel
        ) -> tuple[dict, PipelineModel]:
            stats = (
                model.stages[-1]
                .trees.learning_curve(records)
                .filter(f"trees = {tree_count}")
                .first()
                .asDict()
            )
            test_rmse = compute_rmse(model.transform(test_records))
            return {
                "max_depth": depth,
                "learning_rate": rate,
                **stats,
                "test_rmse": test_rmse,
                "chosen": False,
            }, model

        def run_trials(depth: int) -> list[tuple[dict, PipelineModel]]:
            estimator = BoostedTreesLearner(trees=tree_count, max_depth=depth)
            assembler = VectorAssembler(
                inputCols=layout.features, outputCol=estimator.getFeaturesCol()
            )
            param_grid = [{estimator.learning_rate: rate} for rate in rates]
            models = SearchPipeline(stages=[assembler, estimator]).fit(
                records, param_grid
            )
            return [
                evaluate_candidate(depth, rate, model)
                for rate, model in zip(rates, models)
            ]

        # Set the Arrow batch size once for all fits, so the first to finish does not reset it for the others.
        with small_arrow_batches(spark):
            trials_by_depth = run_concurrently(
                spark, *(partial(run_trials, depth) for depth in depths)
            )
        trials = [trial for depth_trials in trials_by_depth for trial in depth_trials]
        best_row, best_model = min(
            trials, key=lambda trial: _error_or_inf(trial[0]["holdout_rmse"])
        )
        best_model.write().overwrite().save(f"{output}/model")
        scores = (
            PipelineModel.load(f"{output}/model")
            .transform(test_records)
            .select("uid", "label", "prediction")
        )
        write_csv(scores, f"{output}/scores")
        best_row.update(
            chosen=True,
            reloaded_rmse=compute_rmse(
                read_csv(spark, f"{output}/scores", scores.schema)
            ),
        )

    candidates = create_typed_df(spark, [row for row, _ in trials], _CANDIDATE_SCHEMA)
    saved_candidates = write_parquet(candidates, f"{output}/candidates")
    preview(saved_candidates, len(trials), "Candidates")
    log_progress(f"Output is in {output}")
    return saved_candidates


def _error_or_inf(error: float | None) -> float:
    return math.inf if error is None else error
