"""Tests for the boosted-tree pipeline stages and the model selection jobs."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql.functions import array, col

from tabsieve.cli import main
from tabsieve.jobs.promote import retrain
from tabsieve.jobs.tune import tune_boosted_trees
from tabsieve.models import boosting
from tabsieve.models.boosted import BoostedTrees
from tabsieve.models.boosting import BoostingParams
from tabsieve.models.kinds import load_model
from tabsieve.models.stages import BoostedTreesLearner, SearchPipeline
from tabsieve.operators.features import DEFAULT_LAYOUT, feature_records
from tabsieve.plans import training
from tabsieve.session import ARROW_BATCH_SETTING, settings
from tabsieve.sources.tables import DataFolder
from tests import by_hand, odd_rows
from tests.helpers import numbered, make_tsv_line, read_table_rows, write_tables
from tests.test_logistic import exact_ridge


def test_saved_pipeline_matches_directly_fitted_model(spark, odd_dir, tmp_path):
    train, test = (
        DataFolder(spark, odd_dir).named_lines("train_lines", "test_lines").values()
    )
    assembler = VectorAssembler(inputCols=DEFAULT_LAYOUT.features, outputCol="vector")
    estimator = BoostedTreesLearner(
        trees=3, max_depth=3, featuresCol="vector", predictionCol="from_pipeline"
    )
    Pipeline(stages=[assembler, estimator]).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(feature_records(train)).save(
        f"{tmp_path}/fitted"
    )

    direct_model = BoostedTrees.fit(
        train, boosting=BoostingParams(trees=3, max_depth=3)
    )
    rows = (
        PipelineModel.load(f"{tmp_path}/fitted")
        .transform(direct_model.score(test))
        .collect()
    )
    assert len({row.prediction for row in rows}) > 5 and all(
        row.from_pipeline == row.prediction for row in rows
    )
    assert load_model(spark, f"{tmp_path}/fitted") == direct_model


def test_estimator_works_with_train_validation_split(spark):
    df = spark.range(200, numPartitions=1).select(
        array_to_vector(array(col("id") % 4 + 1.0, col("id") + 1.0)).alias("features"),
        (col("id") % 4).alias("label"),
    )
    estimator = BoostedTreesLearner(trees=1, learning_rate=1, feature_share=1)
    grid = ParamGridBuilder().addGrid(estimator.max_depth, [1, 2]).build()
    search = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        seed=1,
    )
    shallow_rmse, deep_rmse = search.fit(df).validationMetrics
    assert deep_rmse < 0.1 < 0.4 < shallow_rmse


def test_tuning_selects_candidate_with_lowest_holdout_rmse(spark, odd_dir, tmp_path):
    paths = DataFolder(spark, odd_dir).paths("train_lines", "test_lines")
    main(
        [
            "boosted-tuning",
            *paths,
            str(tmp_path),
            "--tree-count",
            "3",
            "--depths",
            "1",
            "3",
        ]
    )
    rows = sorted(spark.read.parquet(f"{tmp_path}/candidates").collect())
    assert [row[:2] for row in rows] == [(1, 0.1), (1, 0.3), (3, 0.1), (3, 0.3)]
    assert {row[2:4] for row in rows} == {
        (
            len(by_hand.load_records(odd_dir, "train_lines").labels),
            rows[0].holdout_count,
        )
    }
    assert rows[0].fit_rmse > max(rows[1].fit_rmse, rows[2].fit_rmse) > rows[3].fit_rmse

    best = min(rows, key=lambda row: row.holdout_rmse)
    assert [(row.chosen, row.reloaded_rmse is not None) for row in rows] == [
        (row is best,) * 2 for row in rows
    ]
    test = by_hand.load_records(odd_dir, "test_lines")
    nodes = load_model(spark, f"{tmp_path}/model").forest.nodes(spark).collect()
    expected_rmse = by_hand.rmse(
        test.labels, by_hand.staged_predictions(nodes, test.features)[:, -1]
    )
    assert [best.test_rmse, best.reloaded_rmse] == pytest.approx(
        [expected_rmse, expected_rmse], abs=1e-12
    )
    scores = spark.read.csv(f"{tmp_path}/scores", header=True)
    assert (scores.columns, scores.count()) == (
        ["uid", "label", "prediction"],
        len(test.labels),
    )


def test_tuning_selects_simplest_candidate_on_empty_input(
    spark, no_lines_dir, tmp_path
):
    paths = DataFolder(spark, no_lines_dir).paths("train_lines", "test_lines")
    candidates = tune_boosted_trees(
        spark, *paths, str(tmp_path), depths=[2, 1], learning_rates=[0.5], tree_count=1
    )
    empty_metrics = (0, 0, None, None, None)
    assert sorted(candidates.collect()) == [
        (1, 0.5, *empty_metrics, True, None),
        (2, 0.5, *empty_metrics, False, None),
    ]


@pytest.fixture
def passes(spark, monkeypatch):
    """Record the Arrow batch size used by each boosting pass over the data."""
    original_one_pass = boosting._one_pass
    batch_sizes = []

    def one_pass_spy(*args):
        batch_sizes.append(spark.conf.get(ARROW_BATCH_SETTING))
        return original_one_pass(*args)

    monkeypatch.setattr(boosting, "_one_pass", one_pass_spy)
    # Other operators may have set a batch size on the shared session; it is restored after the test.
    with settings(spark, {ARROW_BATCH_SETTING: "64m"}):
        spark.conf.unset(ARROW_BATCH_SETTING)
        yield batch_sizes


def test_extra_learning_rates_do_not_add_passes(spark, odd_dir, tmp_path, passes):
    paths = DataFolder(spark, odd_dir).paths("train_lines", "test_lines")
    result = tune_boosted_trees(
        spark,
        *paths,
        str(tmp_path),
        depths=[1, 2],
        learning_rates=[0.1, 0.5],
        tree_count=2,
    )
    assert len({row.fit_rmse for row in result.collect()}) == 4
    assert passes == ["1m"] * (2 * 1 + 2 * 2)


@pytest.mark.parametrize("chosen", [None, "8m"])
def test_fit_uses_small_arrow_batches_unless_configured(spark, odd_dir, passes, chosen):
    with settings(spark, {ARROW_BATCH_SETTING: chosen} if chosen else {}):
        BoostedTrees.fit(
            DataFolder(spark, odd_dir).lines("train_lines"),
            boosting=BoostingParams(trees=1, max_depth=1),
        )
        assert (
            passes == [chosen or "1m"]
            and spark.conf.get(ARROW_BATCH_SETTING, None) == chosen
        )


@pytest.mark.parametrize(
    ("name", "values"), [("learning_rate", [1.0, 0.1]), ("max_depth", [2, 1])]
)
def test_param_grid_fit_matches_separate_fits(
    spark, odd_dir, monkeypatch, name, values
):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    records = feature_records(DataFolder(spark, odd_dir).lines("train_lines"))
    estimator = BoostedTreesLearner(trees=3, max_depth=4)
    stages = [
        VectorAssembler(inputCols=DEFAULT_LAYOUT.features, outputCol="features"),
        estimator,
    ]
    grid = [{estimator.getParam(name): value} for value in values]
    ensembles = [
        model.stages[-1].trees
        for model in SearchPipeline(stages=stages).fit(records, grid)
    ]
    assert ensembles == [
        Pipeline(stages=stages).fit(records, params).stages[-1].trees for params in grid
    ]
    assert ensembles[0] != ensembles[1]


def compute_test_log_loss(data_dir, intercept, weights):
    test = by_hand.load_records(data_dir, "test_lines", classes=(0, 1))
    return len(test.labels), by_hand.log_loss(
        test.labels, by_hand.sigmoid(intercept + test.features @ weights)
    )


def test_better_candidate_is_promoted_with_next_model_id(spark, medium_dir):
    saved_models = sorted(
        read_table_rows(medium_dir, "saved_models"),
        key=lambda model: -model["model_id"],
    )
    baseline = next(model for model in saved_models if len(model["weights"]) == 9)
    intercept, *weights = exact_ridge(medium_dir)[0]
    candidate, current = sorted(
        training.retrain_and_promote(spark, medium_dir).collect()
    )
    assert (
        candidate[:2] == ("candidate", saved_models[0]["model_id"] + 1)
        and candidate.in_use
    )
    assert candidate[2:4] == pytest.approx(
        compute_test_log_loss(medium_dir, intercept, weights), abs=1e-5
    )
    assert current[:2] == ("current", baseline["model_id"]) and not current.in_use
    assert current[2:4] == pytest.approx(
        compute_test_log_loss(medium_dir, baseline["intercept"], baseline["weights"])
    )


def test_promoted_model_is_saved_and_not_replaced_by_worse_candidate(spark, tmp_path):
    saved_models = [(1, [0.0] * 9, 0.0, None), (9, [1.0] * 12, 0.0, 0.3)]
    data_dir = write_tables(
        tmp_path, **odd_rows.TABLES | {"saved_models": saved_models}
    )
    *data_paths, models_path = DataFolder(spark, data_dir).paths(
        "train_lines", "test_lines", "saved_models"
    )
    first_dir = f"{tmp_path}/first"
    second_dir = f"{tmp_path}/second"
    main(["retrain", *data_paths, models_path, first_dir])
    *existing, promoted = sorted(
        spark.read.parquet(f"{first_dir}/saved_models.parquet").collect()
    )
    assert existing == saved_models and (promoted.model_id, promoted.threshold) == (
        10,
        0.5,
    )

    rerun = retrain(
        spark,
        *data_paths,
        f"{first_dir}/saved_models.parquet",
        second_dir,
        penalty=100.0,
    )
    assert sorted(rerun.drop("line_count", "log_loss").collect()) == [
        ("candidate", None, False),
        ("current", 10, True),
    ]
    assert sorted(
        spark.read.parquet(f"{second_dir}/saved_models.parquet").collect()
    ) == [*existing, promoted]
    with pytest.raises(ValueError, match="another output"):
        retrain(spark, *data_paths, f"{first_dir}/saved_models.parquet", first_dir)


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({"saved_models": []}, [("candidate", 1, True)]),
        ({"test_lines": []}, [("candidate", None, False), ("current", 5, True)]),
        (
            {"train_lines": numbered([make_tsv_line("u", 1, *range(9))])},
            [("current", 5, True)],
        ),
        ({"train_lines": [], "saved_models": []}, []),
    ],
    ids=["no stored model", "no test lines", "one class only", "no model at all"],
)
def test_promotion_with_incomplete_inputs(spark, tmp_path, changes, expected):
    result = training.retrain_and_promote(
        spark, write_tables(tmp_path, **odd_rows.TABLES | changes)
    )
    assert sorted(result.select("role", "model_id", "in_use").collect()) == expected
